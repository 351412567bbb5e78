"""CSV sources and sinks: lookups with a byte-order mark, contracts by header name, index round trip."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hydrotrust import schemas
from hydrotrust.sources.csv import read_contracts_csv, read_index_csv, read_lookup_csv, write_index_csv, write_table_csv
from hydrotrust.sources.tables import CsvTables, read_table, table_path
from hydrotrust.sources.tenders import current_contracts


def test_lookup_csv_with_byte_order_mark(spark, scratch):
    path = os.path.join(scratch, "pipes.csv")
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write("settlement_name,year,pipelength\n Nairobi ,2020,10.5\nMombasa,2021,NA\n")
    rows = read_lookup_csv(spark, path, schemas.PIPE_LENGTHS).orderBy("year").collect()
    assert [tuple(r) for r in rows] == [("Nairobi", 2020, 10.5), ("Mombasa", 2021, None)]


def test_contracts_csv_by_header_name(spark, scratch):
    path = os.path.join(scratch, "contracts.csv")
    names = list(reversed(schemas.TENDERS.fieldNames()))
    # A made-up contract, columns in reverse order plus an extra column.
    values = {
        "contract_id": "7", "revision": "1", "recorded_at": "2020-01-02 00:00:00", "country": "KE",
        "buyer_city": "Nairobi", "buyer_name": "  Water Board ", "bidder_name": "NA", "tender_title": "",
        "tender_cpvs": "45232150", "tender_year": "2020", "tender_finalprice": "12.5",
        "tender_recordedbidscount": "1", "tender_publications_firstcallfortenderdate": "2020-01-01 00:00:00",
        "tender_biddeadline": "2020-01-20 00:00:00", "tender_publications_firstdcontractawarddate": "NA",
        "tender_proceduretype": "OPEN", "tender_isawarded": "true",
    }
    with open(path, "w") as fh:
        fh.write(",".join(names + ["extra"]) + "\n")
        fh.write(",".join(values[n] for n in names) + ",x\n")
    row = current_contracts(read_contracts_csv(spark, path)).collect()[0]
    assert row.contract_id == 7 and row.buyer_name == "Water Board" and row.bidder_name is None
    assert row.tender_title is None and row.tender_finalprice == 12.5 and row.tender_isawarded is True


def test_index_csv_round_trip(spark, scratch):
    rows = [("X", "A", 66.80162793935645, 68.1, 63.3, 70.0), ("X", None, 1.0 / 3, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, schemas.AREA_INDEX)
    path = os.path.join(scratch, "area_index")
    write_index_csv(df, path)
    back = read_index_csv(spark, path, schemas.AREA_INDEX)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "NA" in text and text.startswith("country,settlement_name")
    assert back.where(F.col("settlement_name").isNull()).count() == 1


def test_csv_tables_give_every_value_back(spark, scratch):
    # Made-up rows with text that CSV could damage.
    texts = ["NA", "", " padded ", 'say "water", please', "two\nlines\r\nthree", "back\\slash\\", "'", None, "#1", "é,ø"]
    time = datetime(2020, 1, 2, 3, 4, 5, 678901)
    rows = [(i, 1, time, "XA", t, t, t, t, t, 2020, 0.1 + i, i, None, time, None, t, i % 2 == 0) for i, t in enumerate(texts)]
    tenders = spark.createDataFrame(rows, schemas.TENDERS)
    tables = CsvTables(scratch)
    write_table_csv(tenders.select("tender_title", *[c for c in tenders.columns if c != "tender_title"]), tables.path("tenders"))
    back = read_table(spark, tables, "tenders")
    assert back.schema.simpleString() == schemas.TENDERS.simpleString()
    assert sorted(back.collect()) == sorted(tenders.collect())


def test_a_missing_column_is_an_error(spark, scratch):
    spark.range(3).selectExpr("'a' AS settlement_name", "1.5 AS pipelength").write.parquet(table_path(scratch, "pipe_lengths"))
    with pytest.raises(ValueError, match="pipe_lengths lacks the columns year"):
        read_table(spark, scratch, "pipe_lengths")
