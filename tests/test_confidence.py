"""Intervals of the area index against every possible redraw of a small area."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from hydrotrust.config import DEFAULT
from hydrotrust.operators.confidence import _indices, contract_kinds, index_intervals
from hydrotrust.plans.index import area_index_confidence, area_integrity_index

SECTOR = "country string, settlement_name string, year int, cri_integrity double, inv_contract int, op_contract int, inter_contract int"


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def exact_indices(years, surveys):
    """The index of an area in every equally likely redraw (years have the same number of contracts)."""
    found = []
    for redraw in itertools.product(*[itertools.product(rows, repeat=len(rows)) for rows in years]):
        classes = [mean([mean([score for score, *flags in rows if flags[i]]) for rows in redraw]) for i in range(3)]
        pillars = [classes[0], classes[1], mean([classes[2], mean(surveys)])]
        if sum(p is not None for p in pillars) >= 2:
            found.append(sum(w * (p or 0.0) for w, p in zip(DEFAULT.pillar_weights, pillars)) / 246)
    return sorted(found)


def test_ends_lie_in_the_tails_of_the_exact_distribution(spark):
    years = [[(40.0, 1, 0, 0), (75.0, 0, 1, 0), (90.0, 0, 1, 1), (20.0, 1, 0, 0)], [(60.0, 0, 1, 0), (10.0, 0, 0, 1), (50.0, 1, 0, 1)]]
    rows = [("XA", None, year, *c) for year, contracts in zip((2020, None), years) for c in contracts]
    single = [("XA", "one", 2020, 33.0, 1, 0, 1), ("XA", "one", 2021, 44.0, 0, 1, 0)]
    # Only one pillar: no index, so no interval.
    alone = [("XB", "one", 2020, 33.0, 1, 0, 0)] * 5
    surveys = spark.createDataFrame([("one", 2021, 80.0)], "settlement_name string, year int, cui_survey_int double")
    kinds = contract_kinds(spark.createDataFrame(rows + single + alone, SECTOR), surveys)
    bounds = {(r.country, r.settlement_name): r for r in index_intervals(kinds).collect()}
    assert bounds.keys() == {("XA", None), ("XA", "one")}

    exact = exact_indices(years, [None])
    wide = bounds["XA", None]
    assert wide.n_contracts == 7

    def share(limit, strict):
        return sum(x < limit - 1e-9 if strict else x <= limit + 1e-9 for x in exact) / len(exact)

    assert share(wide.lower, True) <= 0.05 and share(wide.lower, False) >= 0.01
    assert share(wide.upper, True) <= 0.99 and share(wide.upper, False) >= 0.95
    one = bounds["XA", "one"]
    assert one.lower == one.upper == pytest.approx((119 * 33 + 85 * 44 + 42 * (33 + 80) / 2) / 246)


def test_every_indexed_area_has_an_interval_and_reruns_agree(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = {(r.country, r.settlement_name): r for r in area_index_confidence(spark, folder).collect()}
    index = {(r.country, r.settlement_name): r.integrity_index for r in area_integrity_index(spark, folder).collect()}
    assert {key: r.integrity_index for key, r in rows.items()} == pytest.approx(index)
    assert all(r.lower <= r.upper for r in rows.values())
    assert {tuple(r) for r in area_index_confidence(spark, folder).collect()} == {tuple(r) for r in rows.values()}


def test_years_with_one_kind_of_contract_need_no_draws():
    parts = np.array([[1.0], [0.0], [1.0], [30.0], [0.0], [60.0]])
    found = _indices(None, [(np.array([4]), parts)], np.nan, np.array([1.0, 1.0, 1.0]), 2, 5)
    assert found.tolist() == [30.0] * 5
