"""Likelihood-ratio tests per country: known tails, single fits, and levels that decide the label."""

from __future__ import annotations

import math
import os
import random

import pytest

from hydrotrust.operators.flag_tests import chi_squared_tail, flag_tests
from hydrotrust.operators.models import fit_factor_logits

FRAME = "country string, year int, corr_proc int, corr_submp int, log_price double, label double"
MODELS = {"both": ("corr_proc", "corr_submp"), "proc": ("corr_proc",), "submp": ("corr_submp",)}


def results(rows):
    return {(r[0], r[1]): r for r in rows}


def test_chi_squared_tail_at_tabulated_points():
    for df, x in ((1, 3.841459), (2, 5.991465), (3, 7.814728), (5, 11.070498), (8, 15.507313), (9, 16.918978)):
        assert chi_squared_tail(x, df) == pytest.approx(0.05, abs=1e-7)
    assert chi_squared_tail(0.0, 4) == 1.0 and chi_squared_tail(3.0, 0) is None
    assert chi_squared_tail(2000.0, 3) == pytest.approx(0.0)


def test_a_level_that_decides_the_label_counts_with_its_limit(spark):
    # Two years, one price: per year and flag level the best fit is the share of single bids.
    counts = {(2020, 0): (3, 7), (2020, 50): (4, 0), (2021, 0): (5, 5), (2021, 50): (6, 0)}
    rows = [("A", year, flag, 0, 2.0, label) for (year, flag), (ones, zeros) in counts.items()
            for label in [1.0] * ones + [0.0] * zeros]
    # One contract, and a country whose label never changes.
    rows += [("B", 2020, 0, 0, 1.0, 1.0)] + [("C", 2020 + i % 2, 50 * (i % 3), 0, float(i), 0.0) for i in range(9)]
    tests = results(flag_tests(spark.createDataFrame(rows, FRAME), MODELS))

    def best(ones, zeros):
        return sum(k * math.log(k / (ones + zeros)) for k in (ones, zeros) if k)

    _, _, n_obs, fitted, controls, df, statistic, p = tests["A", "both"]
    assert (n_obs, df) == (30, 1)
    assert fitted == pytest.approx(best(3, 7) + best(5, 5), abs=1e-5)
    assert controls == pytest.approx(best(7, 7) + best(11, 5), abs=1e-5)
    assert p == pytest.approx(chi_squared_tail(2 * (fitted - controls), 1))
    assert tests["A", "submp"][5:] == (0, 0.0, None)
    assert tests["B", "both"][2:] == (1, 0.0, 0.0, 0, 0.0, None)
    assert tests["C", "proc"][2:] == (9, 0.0, 0.0, 2, 0.0, 1.0)


def test_separation_by_price_and_by_several_flags_together(spark):
    rng = random.Random(4)
    rows = [("price", 2020, rng.choice([0, 50]), 0, float(i), float(i > 20)) for i in range(40)]
    # Only both flags together decide: ones at (0, 0) and (50, 50) mix, (0, 50) has none, (50, 0) only ones.
    for proc, submp, ones, zeros in ((0, 0, 3, 3), (0, 50, 0, 5), (50, 0, 5, 0), (50, 50, 4, 2)):
        rows += [("flags", 2020, proc, submp, 1.0, label) for label in [1.0] * ones + [0.0] * zeros]
    tests = results(flag_tests(spark.createDataFrame(rows, FRAME), MODELS))
    assert tests["price", "both"][3] == pytest.approx(0.0, abs=1e-4)
    limit = 6 * math.log(0.5) + 4 * math.log(4 / 6) + 2 * math.log(2 / 6)
    assert tests["flags", "both"][3] == pytest.approx(limit, abs=1e-4) and tests["flags", "both"][5] == 2
    assert tests["flags", "both"][3] >= max(tests["flags", "proc"][3], tests["flags", "submp"][3])


def test_no_rows(spark):
    assert flag_tests(spark.createDataFrame([], FRAME), MODELS) == []
