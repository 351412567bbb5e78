"""The index from pillars, including the golden case reconstructed from published tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hydrotrust.operators.index import area_index, yearly_index
from hydrotrust.operators.reports import benchmark, pillar_rows, rank_areas, rounded_labels

PANEL_DDL = (
    "country string, settlement_name string, year int, avg_int_inv double, avg_int_op double, "
    "avg_int_inter double, cui_survey_int double"
)


def golden_panel(spark):
    """Two Nairobi years whose indicators reproduce the published index tables."""
    rows = [
        ("KE", "Nairobi", 2020, 1015 / 17, None, None, 100 - 100 * 66 / 211),
        ("KE", "Nairobi", 2021, 1685 / 22, 190 / 3, 200 / 3, 100 - 100 * 13 / 59),
    ]
    return spark.createDataFrame(rows, PANEL_DDL)


def close(a, b):
    return math.isclose(a, b, rel_tol=0, abs_tol=1e-9)


def test_area_index_golden(spark):
    row = area_index(golden_panel(spark)).collect()[0]
    assert close(row.integrity_index, 66.80162793935645)
    assert close(row.pillar_inv, 68.14839572192514)
    assert close(row.pillar_ops, 63.333333333333336)
    assert close(row.pillar_cui, 70.004953543792)


def test_yearly_index_golden(spark):
    rows = {r.year: r for r in yearly_index(golden_panel(spark)).collect()}
    assert close(rows[2020].integrity_index, 40.61486148036836)
    assert close(rows[2020].pillar_inv, 59.705882352941174)
    assert rows[2020].pillar_ops == 0
    assert close(rows[2020].pillar_cui, 68.72037914691943)
    assert close(rows[2021].integrity_index, 71.28024248270218)
    assert close(rows[2021].pillar_cui, 72.31638418079096)


def test_two_pillar_rule(spark):
    rows = [("X", "A", 1, 80.0, None, 60.0, None), ("X", "B", 1, 80.0, None, None, None)]
    out = yearly_index(spark.createDataFrame(rows, PANEL_DDL)).collect()
    assert len(out) == 1 and out[0].settlement_name == "A"
    assert close(out[0].integrity_index, 12040 / 246)


def test_reports(spark):
    area = area_index(golden_panel(spark))
    bench = benchmark(area).collect()[0]
    assert bench.n_areas == 1 and close(bench.benchmark, 66.80162793935645)
    assert benchmark(area.where(F.lit(False))).collect()[0].asDict() == {"benchmark": None, "n_areas": 0}
    rows = pillar_rows(area, benchmark(area)).collect()
    assert sorted(r.indicator for r in rows) == ["Interactions", "Investment", "Operations"]
    label = rounded_labels(area, benchmark(area)).collect()[0]
    assert label.caption == "Benchmark: 66.8" and label.index_1dp == 66.8 and label.pillar_inv_2dp == 68.15
    assert rank_areas(area).collect()[0]["rank"] == 1


def test_global_rank_matches_sorting(spark):
    import random

    from hydrotrust.operators.reports import global_rank

    rng = random.Random(4)
    rows = [(rng.choice([None, "a", "b", "c"]), i, float(rng.randint(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k int, x double")
    order = [F.col("x").desc(), F.col("g").asc_nulls_last(), F.col("k").asc()]
    got = {r.k: r["rank"] for r in global_rank(df, order, partitions=7).collect()}
    expected = sorted(rows, key=lambda r: (-r[2], r[0] is None, r[0] or "", r[1]))
    assert got == {r[1]: i for i, r in enumerate(expected, start=1)}
