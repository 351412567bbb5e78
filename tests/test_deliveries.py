"""The index store: several deliveries, one of them applied twice, against a single one."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hydrotrust import schemas
from hydrotrust.operators import risk
from hydrotrust.operators.deliveries import IndexStore
from hydrotrust.operators.lookups import survey_scores
from hydrotrust.plans.common import validated_surveys
from hydrotrust.sources.tables import read_table
from hydrotrust.sources.tenders import current_contracts, read_tenders


def rows_of(index):
    return {(r.country, r.settlement_name, r.year): pytest.approx(r.integrity_index) for r in index.collect()}


def test_deliveries_one_by_one_give_the_index_of_all_at_once(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    tenders = read_tenders(spark, folder).where("contract_id % 3 = 0")
    surveys, _ = validated_surveys(spark, folder)

    def store(name):
        return IndexStore(spark, os.path.join(scratch, name), read_table(spark, folder, "cpv_codes"), survey_scores(surveys))

    def recorded(start, end):
        time = F.col("recorded_at")
        return current_contracts(tenders.where((time >= F.lit(start)) & (time < F.lit(end))))

    first, middle, last, end = datetime(1900, 1, 1), datetime(2021, 1, 1), datetime(2023, 1, 1), datetime(2100, 1, 1)
    steps, at_once = store("steps"), store("at_once")
    steps.publish(recorded(first, middle))
    steps.apply(recorded(middle, last), 1)
    steps.apply(recorded(last, end), 2)
    changed = steps.apply(recorded(last, end), 2)  # started again after a failure
    at_once.publish(recorded(first, middle))
    at_once.apply(recorded(middle, end), 1)
    assert rows_of(steps.yearly_index(2)) == rows_of(at_once.yearly_index(1))

    # Area-years without a delivered contract keep their published row as it is.
    before = {(r.country, r.settlement_name, r.year): r.integrity_index for r in steps.yearly_index(1).collect()}
    same = [r for r in changed.collect() if r.n_delivered == 0 and r.contracts_before == r.contracts_after]
    assert same and all(r.index_after == before[r.country, r.settlement_name, r.year] for r in same if r.index_before)
    # A delivery without rows changes nothing.
    nothing = steps.apply(recorded(end, end), 3).collect()
    assert all(r.index_before == r.index_after and r.contracts_before == r.contracts_after for r in nothing)


def test_contracts_are_classed_before_they_are_stored_without_their_texts(spark, scratch, monkeypatch):
    stored = []
    monkeypatch.setattr(risk, "materialise", lambda df, name, write=risk.materialise: stored.append(df.columns) or write(df, name))

    def contracts(*rows):
        return spark.createDataFrame(
            [tuple((dict.fromkeys(schemas.TENDERS.fieldNames()) | row).values()) for row in rows], schemas.TENDERS
        )

    surveys = spark.createDataFrame([], "settlement_name string, year int, cui_survey_int double")
    codes = spark.createDataFrame([("45232150", *[None] * 5)], schemas.CPV_CODES)
    store = IndexStore(spark, scratch, codes, surveys)
    # A listed code, a bidder's name, no texts at all and another sector.
    store.publish(contracts(
        {"contract_id": 1, "revision": 1, "country": "RO", "buyer_city": "Arad", "tender_year": 2020, "tender_cpvs": "45232150"},
        {"contract_id": 2, "revision": 1, "country": "RO", "bidder_name": "Water Works"},
        {"contract_id": 3, "revision": 1, "country": "RO"},
        {"contract_id": 4, "revision": 1, "country": "RO", "tender_cpvs": "45000000", "tender_title": "Road"},
    ))
    assert not {"tender_title", "buyer_name", "bidder_name", "tender_cpvs"} & set(stored[0])
    store.apply(contracts({"contract_id": 3, "revision": 2, "country": "RO", "tender_title": "Sewers"}), 1)

    def classed(delivery):
        columns = ("contract_id", "settlement_name", "year", "in_sector", "inv_contract", "op_contract", "inter_contract")
        return sorted(map(tuple, spark.read.parquet(f"{scratch}/contracts/delivery={delivery}").select(*columns).collect()))

    assert classed(0) == [(1, "Arad", 2020, True, 1, 0, 0), (2, None, None, True, 0, 0, 1),
                          (3, None, None, False, 0, 0, 0), (4, None, None, False, 1, 0, 0)]
    assert classed(1) == [(3, None, None, True, 0, 0, 0)]
