"""Intervals for the area index: a bootstrap that never copies a contract.

Redrawing the contracts of an area-year with replacement changes only how often
each kind of contract occurs.  A kind is an integrity score with its pillar
classes; a score is one of a few dozen values, so an area-year has at most a few
hundred kinds however many contracts it holds.  One count per kind, combined
map-side, is therefore all that leaves the contracts, and a redraw is a
multinomial draw over those counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.operators.panel import AREA_KEYS, PANEL_KEYS

CLASSES = ("inv_contract", "op_contract", "inter_contract")
BOUNDS_DDL = "country string, settlement_name string, n_contracts bigint, lower double, upper double"

#: With 2,000 redraws the ends of a 95% interval lie within 1% and 5% of the tail, but for one area in millions.
REDRAWS = 2_000


def contract_kinds(sector: DataFrame, surveys: DataFrame) -> DataFrame:
    """Contracts per area-year and kind, with the area-year's survey score."""
    kinds = sector.groupBy(*PANEL_KEYS, "cri_integrity", *CLASSES).agg(F.count(F.lit(1)).alias("contracts"))
    return kinds.join(surveys.select("settlement_name", "year", "cui_survey_int"), ["settlement_name", "year"], "left")


def panel_of_kinds(kinds: DataFrame) -> DataFrame:
    """The columns of the area-year panel that the index reads, from the contracts per kind."""
    means = []
    for c, mean in zip(CLASSES, ("avg_int_inv", "avg_int_op", "avg_int_inter"), strict=True):
        contracts = F.sum(F.when(F.col(c) == 1, F.col("contracts")))
        scores = F.sum(F.when(F.col(c) == 1, F.col("contracts") * F.col("cri_integrity")))
        means.append((scores / contracts).alias(mean))
    return kinds.groupBy(*PANEL_KEYS).agg(*means, F.first("cui_survey_int").alias("cui_survey_int"))


def index_intervals(
    kinds: DataFrame, config: IndexConfig = DEFAULT, redraws: int = REDRAWS, coverage: float = 0.95
) -> DataFrame:
    """The interval of each area's index over ``redraws`` redraws of its contracts.

    A redraw that leaves too few pillars has no index and is drawn again.  Areas
    whose contracts never have enough pillars have no row.  Reruns agree: the
    draws depend only on the area's name and its counts.
    """
    tail = (1 - coverage) / 2
    return kinds.groupBy(*AREA_KEYS).applyInPandas(_interval(config, redraws, tail), BOUNDS_DDL)


def _interval(config: IndexConfig, redraws: int, tail: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    weights, needed = np.array(config.pillar_weights, float), config.min_pillars

    def interval(area: pd.DataFrame) -> pd.DataFrame:
        country, name = area["country"].iloc[0], area["settlement_name"].iloc[0]
        rng = np.random.default_rng(zlib.crc32(repr((country, name)).encode()))
        area = area.sort_values(["year", "cri_integrity", *CLASSES])
        year, counts = area["year"].to_numpy(float, na_value=np.nan), area["contracts"].to_numpy()
        surveys, scores = area["cui_survey_int"].to_numpy(float, na_value=np.nan), area["cri_integrity"].to_numpy()
        # For each kind: whether a contract counts in each class, and the score that it adds there.
        member = area[[*CLASSES]].to_numpy() == 1
        parts = np.concatenate([member, np.where(member, scores[:, None], 0.0)], axis=1).T
        first = np.flatnonzero(np.append(True, (year[1:] != year[:-1]) & ~np.isnan(year[:-1])))
        years = [(counts[i:j], parts[:, i:j]) for i, j in zip(first, [*first[1:], len(year)], strict=True)]
        surveyed = surveys[first][~np.isnan(surveys[first])]
        survey = surveyed.mean() if len(surveyed) else np.nan
        drawn = _indices(rng, years, survey, weights, needed, redraws)
        if not len(drawn):
            return pd.DataFrame(columns=["country", "settlement_name", "n_contracts", "lower", "upper"])
        while len(drawn) < redraws:
            drawn = np.concatenate([drawn, _indices(rng, years, survey, weights, needed, redraws)])
        lower, upper = np.quantile(drawn, [tail, 1 - tail], method="inverted_cdf")
        return pd.DataFrame({"country": [country], "settlement_name": [name],
                             "n_contracts": [int(area["contracts"].sum())], "lower": [lower], "upper": [upper]})

    return interval


def _indices(
    rng: np.random.Generator, years: list[tuple[np.ndarray, np.ndarray]], survey: float, weights: np.ndarray,
    needed: int, redraws: int,
) -> np.ndarray:
    """The area's index in each redraw that leaves enough pillars; ``years`` has counts and parts by kind."""
    sums, found = np.zeros((3, redraws)), np.zeros((3, redraws))
    for counts, parts in years:
        # One kind of contract is the same in every redraw.
        drawn = rng.multinomial(counts.sum(), counts / counts.sum(), size=redraws) if len(counts) > 1 else counts[None]
        contracts, scores = np.split(parts @ drawn.T.astype(float), 2)
        sums += np.divide(scores, contracts, out=np.zeros_like(scores), where=contracts > 0)
        found += contracts > 0
    # Means over years; the interactions pillar is the mean of contracts and survey where both are known.
    pillars = np.divide(sums, found, out=np.full(sums.shape, np.nan), where=found > 0)
    if not np.isnan(survey):
        pillars[2] = np.where(np.isnan(pillars[2]), survey, (pillars[2] + survey) / 2)
    enough = (~np.isnan(pillars)).sum(axis=0) >= needed
    return weights @ np.nan_to_num(pillars[:, enough]) / weights.sum()
