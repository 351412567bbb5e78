"""Exact and approximate ntile against a brute-force ranking."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from hydrotrust.operators.deciles import add_buckets, add_ntile, approx_bucket_bounds, bands_table, bucket_bounds, read_bands


def brute_ntile(values: list, n: int = 10) -> list:
    """SQL ntile over non-NULL values ordered by (value, id); id is the list position."""
    present = sorted((v, i) for i, v in enumerate(values) if v is not None)
    total = len(present)
    q, m = divmod(total, n)
    out = [None] * len(values)
    for rank, (_, i) in enumerate(present, start=1):
        big = m * (q + 1)
        out[i] = (rank - 1) // (q + 1) + 1 if rank <= big else m + (rank - 1 - big) // q + 1
    return out


def frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v int")


def add_approx_ntile(df, value, key, out, **kw):
    return add_buckets(df, {value: out}, key, approx_bucket_bounds(df, [value], key, **kw))


def run(df, fn, **kw):
    out = fn(df, "v", "id", "d", **kw).toPandas().sort_values("id")
    return [None if pd.isna(x) else int(x) for x in out["d"]]


def test_twelve_equal_values_and_a_null(spark):
    values = [7] * 12 + [None]
    assert run(frame(spark, values), add_ntile) == [1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, None]


def test_fewer_rows_than_buckets(spark):
    values = [3, None, 1, 2]
    assert run(frame(spark, values), add_ntile) == brute_ntile(values)


def test_all_null(spark):
    assert run(frame(spark, [None, None]), add_ntile) == [None, None]


@pytest.mark.parametrize("cell_bits", [12, 1])
def test_matches_brute_force_with_heavy_ties(spark, cell_bits):
    rng = random.Random(5)
    # A hot value holds about a third of the rows, as a skewed period would.
    values = [14 if rng.random() < 0.33 else rng.choice([None, *range(0, 40)]) for _ in range(1500)]
    got = run(frame(spark, values), add_ntile, cell_bits=cell_bits)
    assert got == brute_ntile(values)


def test_negative_and_very_large_values_and_ids(spark):
    far = 2**62
    rows = [(-far + i, v) for i, v in enumerate([-far, -far, 3, 3, far, None, -1, 0, 12, far, 7, 3])]
    df = spark.createDataFrame(rows, "id long, v long")
    out = {r.id: r.d for r in add_ntile(df, "v", "id", "d", n=4).collect()}
    assert [out[key] for key, _ in rows] == brute_ntile([v for _, v in rows], 4)


def test_stored_bands_place_rows_that_were_not_ranked(spark):
    bounds = bucket_bounds(frame(spark, [5, 5, 5, 5, 9, 9]), ["v"], "id", n=3)
    assert bounds == {"v": [(5, 0), (5, 2), (9, 4)]}
    others = spark.createDataFrame([(9, 1), (1, 5), (3, 5), (0, 9), (7, 9), (2, None)], "id long, v int")
    out = {(r.id, r.v): r.d for r in add_buckets(others, {"v": "d"}, "id", bounds).collect()}
    assert out == {(9, 1): 1, (1, 5): 1, (3, 5): 2, (0, 9): 2, (7, 9): 3, (2, None): None}


def test_does_not_depend_on_partitioning(spark):
    rng = random.Random(9)
    values = [rng.choice([None, 1, 2, 2, 3, 5, 8]) for _ in range(400)]
    df = frame(spark, values)
    assert run(df.repartition(7), add_ntile) == run(df.coalesce(1), add_ntile) == brute_ntile(values)


def test_approx_stays_within_one_percent_of_boundaries(spark):
    rng = random.Random(3)
    values = [14 if rng.random() < 0.3 else rng.choice([None, *range(0, 60)]) for _ in range(3000)]
    exact = brute_ntile(values)
    got = run(frame(spark, values), add_approx_ntile, accuracy=1000)
    present = sorted((v, i) for i, v in enumerate(values) if v is not None)
    rank = {i: r for r, (_, i) in enumerate(present, start=1)}
    total = len(present)
    q, m = divmod(total, 10)
    bounds = [k * (q + 1) if k <= m else m * (q + 1) + (k - m) * q for k in range(1, 10)]
    for i, (a, e) in enumerate(zip(got, exact, strict=True)):
        if a != e:
            assert min(abs(rank[i] - b) for b in bounds) <= 0.01 * total


@pytest.mark.parametrize("cell_bits", [12, 2])
def test_two_columns_at_once(spark, cell_bits):
    rng = random.Random(11)
    a = [14 if rng.random() < 0.3 else rng.choice([None, *range(0, 30)]) for _ in range(800)]
    b = [rng.choice([None, 1, 2, 3, 3, 3, 9]) for _ in range(800)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(zip(a, b, strict=True))], "id long, a int, b int")
    bounds = bucket_bounds(df, ["a", "b"], "id", cell_bits=cell_bits)
    assert read_bands(bands_table(spark, bounds), ["a", "b"]) == bounds
    out = add_buckets(df, {"a": "da", "b": "db"}, "id", bounds).toPandas().sort_values("id")
    got_a = [None if pd.isna(x) else int(x) for x in out["da"]]
    got_b = [None if pd.isna(x) else int(x) for x in out["db"]]
    assert got_a == brute_ntile(a)
    assert got_b == brute_ntile(b)
    assert len(out) == 800


def test_approx_risk_scores_stay_within_one_decile_of_the_exact_scores(spark, data_root):
    import os

    from hydrotrust.plans.contracts import approx_risk_scores, contract_risk_scores

    folder = os.path.join(data_root, "sf0.001")
    exact = {r.contract_id: r for r in contract_risk_scores(spark, folder).collect()}
    approx = {r.contract_id: r for r in approx_risk_scores(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for cid, e in exact.items():
        a = approx[cid]
        for col in ("advert_days", "decision_days", "singleb", "ncft", "corr_proc"):
            assert getattr(a, col) == getattr(e, col), (cid, col)
        for col in ("submp10", "decp10"):
            x, y = getattr(a, col), getattr(e, col)
            assert (x is None) == (y is None), (cid, col)
            assert x is None or abs(x - y) <= 1, (cid, col, x, y)
