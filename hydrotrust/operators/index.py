"""The integrity index: pillars, the two-pillar rule and the weighted mean.

Missing indicators are skipped inside a pillar, but a missing pillar scores 0
and keeps its weight once a row has enough pillars.  The area index averages
indicators over years first and applies the zero at the area grain, so it is
not the mean of the yearly indices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.functions.arith import row_count_present, row_mean, weighted_mean
from hydrotrust.operators.panel import AREA_KEYS, PANEL_KEYS

PILLARS = ("pillar_inv", "pillar_ops", "pillar_cui")
INDICATORS = ("avg_int_inv", "pipe_int", "avg_int_op", "avg_int_inter", "cui_survey_int")


def with_pipe_int(panel: DataFrame) -> DataFrame:
    """Ensure a ``pipe_int`` column; NULL when the pipe model is not applied."""
    if "pipe_int" in panel.columns:
        return panel
    return panel.withColumn("pipe_int", F.lit(None).cast("double"))


def pillar_scores(df: DataFrame) -> DataFrame:
    """Investment = mean(avg_int_inv, pipe_int); operations = avg_int_op;
    interactions = mean(avg_int_inter, cui_survey_int); means skip NULLs."""
    return df.withColumns(
        {
            "pillar_inv": row_mean([F.col("avg_int_inv"), F.col("pipe_int")]),
            "pillar_ops": F.col("avg_int_op").cast("double"),
            "pillar_cui": row_mean([F.col("avg_int_inter"), F.col("cui_survey_int")]),
        }
    )


def enough_pillars(config: IndexConfig = DEFAULT) -> Column:
    """Whether a row has the pillars it needs for an index."""
    return row_count_present([F.col(p) for p in PILLARS]) >= config.min_pillars


def combine_pillars(df: DataFrame, config: IndexConfig = DEFAULT) -> DataFrame:
    """Drop rows with fewer than ``min_pillars`` pillars, zero the rest, weight them."""
    kept = df.where(enough_pillars(config)).fillna(0.0, subset=list(PILLARS))
    index = weighted_mean([F.col(p) for p in PILLARS], config.pillar_weights)
    return kept.withColumn("integrity_index", index)


def yearly_index(panel: DataFrame, config: IndexConfig = DEFAULT) -> DataFrame:
    """Index per area and year, straight from the panel rows (no shuffle)."""
    scored = combine_pillars(pillar_scores(with_pipe_int(panel)), config)
    return scored.select(*PANEL_KEYS, "integrity_index", *PILLARS)


def area_index(panel: DataFrame, config: IndexConfig = DEFAULT) -> DataFrame:
    """Index per area: indicators averaged over years (skipping NULLs), then pillars."""
    per_area = with_pipe_int(panel).groupBy(*AREA_KEYS).agg(*[F.avg(c).alias(c) for c in INDICATORS])
    scored = combine_pillars(pillar_scores(per_area), config)
    return scored.select(*AREA_KEYS, "integrity_index", *PILLARS)


def index_changes(yearly: DataFrame) -> DataFrame:
    """Change of the index and each pillar against the area's previous indexed year.

    Rows without a year are left out; an area's first indexed year has no
    previous year and NULL changes.  A window per area holds one row per
    indexed year, so no partition grows with the number of contracts.
    """
    dated = yearly.where(F.col("year").isNotNull())
    w = Window.partitionBy(*AREA_KEYS).orderBy("year")
    measures = ("integrity_index", *PILLARS)
    changes = {f"{c}_change": F.col(c) - F.lag(c).over(w) for c in measures}
    return dated.select(
        *PANEL_KEYS,
        F.lag("year").over(w).alias("prev_year"),
        "integrity_index",
        *[e.alias(n) for n, e in changes.items()],
    )
