"""Spellings of areas and coverage of the code list, on small made-up rows."""

from __future__ import annotations

from hydrotrust import schemas
from hydrotrust.operators.coverage import area_spellings, code_coverage


def test_spellings_count_for_every_country_that_has_the_area(spark):
    sector = spark.createDataFrame(
        [("XA", "Sao  Tomé"), ("XA", "SAO TOME"), ("XA", "SAO TOME"), ("XB", "São Tome"), ("XA", "Other"), ("XA", None)],
        "country string, settlement_name string",
    )
    lengths = spark.createDataFrame(
        [("sao tome", 2020, 1.0), ("sao tome", 2020, 1.0), ("sao tome", 2021, None), ("Nowhere", 2020, 1.0), ("", 2020, 1.0)],
        schemas.PIPE_LENGTHS,
    )
    surveys = spark.createDataFrame([("SAO TOME", 2019, 1, 1), ("other", 2019, 1, 1)], schemas.BRIBERY_SURVEYS)
    assert sorted(tuple(r) for r in area_spellings(sector, lengths, surveys).collect()) == [
        ("XA", "Other", "Other", 1, 0, 0),
        ("XA", "SAO TOME", "SAO TOME", 2, 0, 1),
        ("XA", "Sao  Tomé", "SAO TOME", 1, 0, 0),
        ("XA", "other", "Other", 0, 0, 1),
        ("XA", "sao tome", "SAO TOME", 0, 2, 0),
        ("XB", "SAO TOME", "São Tome", 0, 0, 1),
        ("XB", "São Tome", "São Tome", 1, 0, 0),
        ("XB", "sao tome", "São Tome", 0, 2, 0),
    ]


def test_codes_without_contracts_and_missed_contracts_both_appear(spark):
    flags = ("water_cpv", "water_buyername", "water_biddername", "water_tendertitle")
    rows = [("45232150-8", 10.0, 1, 0, 0, 0), ("45232150", 5.0, 0, 0, 0, 0), ("45232150", None, 0, 0, 0, 1),
            ("99", 7.0, 0, 0, 0, 0), ("99", 7.0, 0, 1, 0, 0), (None, 3.0, 0, 0, 0, 1)]
    flagged = spark.createDataFrame(rows, "tender_cpvs string, tender_finalprice double, " + ", ".join(f"{f} int" for f in flags))
    listed = [("45232150-8", "", "45232150", "", "", ""), ("11111111", "", "11111111", "", "", "")]
    codes = spark.createDataFrame(listed * 2, schemas.CPV_CODES)
    assert sorted(tuple(r) for r in code_coverage(flagged, codes).collect()) == [
        ("11111111", True, 0, 0, 0, 0, 0, 0.0),
        ("45232150", True, 3, 1, 1, 2, 1, 5.0),
        ("99", False, 2, 0, 0, 1, 0, 0.0),
    ]
