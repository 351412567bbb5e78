"""The area index under changed rules, to see what its scores and ranks depend on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.functions import flags
from hydrotrust.functions.arith import row_mean, weighted_mean
from hydrotrust.operators import index as idx
from hydrotrust.operators.panel import AREA_KEYS, PANEL_KEYS
from hydrotrust.operators.risk import FLAG_COLUMNS

BASE, NO_SURVEY, EQUAL_WEIGHTS = "base", "no_survey", "equal_weights"

#: Class flag of a contract and the indicator that its mean integrity becomes.
CLASS_MEANS = {"inv_contract": "avg_int_inv", "op_contract": "avg_int_op", "inter_contract": "avg_int_inter"}


def _integrity_without(flag: str | None) -> Column:
    """Integrity score from all flags but one; NULL if all others are unknown."""
    used = [flags.sentinel_to_null(F.col(c)) for c in FLAG_COLUMNS if c != flag]
    return F.lit(100.0) - row_mean(used)


def index_scenarios(sector: DataFrame, surveys: DataFrame, config: IndexConfig = DEFAULT) -> DataFrame:
    """``scenario``, area, ``integrity_index`` and ``rank`` for the index as it is and with one change each.

    The contracts are summed up once: an area-year gets the class means of every
    choice of flags side by side, and only areas are multiplied by scenarios.
    """
    scores = {BASE: None, **{f"no_{flag}": flag for flag in FLAG_COLUMNS}}
    scored = sector.withColumns({f"score_{name}": _integrity_without(flag) for name, flag in scores.items()})
    means = [
        F.avg(F.when(F.col(c) == 1, F.col(f"score_{name}"))).alias(f"{name}_{mean}")
        for name in scores for c, mean in CLASS_MEANS.items()
    ]
    panel = scored.groupBy(*PANEL_KEYS).agg(*means).join(
        surveys.select("settlement_name", "year", "cui_survey_int"), ["settlement_name", "year"], "left"
    )
    names = [f"{name}_{mean}" for name in scores for mean in CLASS_MEANS.values()]
    areas = panel.groupBy(*AREA_KEYS).agg(*[F.avg(c).alias(c) for c in (*names, "cui_survey_int")])

    def scenario(name: str, score: str = BASE, surveyed: bool = True, weights: tuple = config.pillar_weights) -> Column:
        survey = F.col("cui_survey_int") if surveyed else F.lit(None).cast("double")
        return F.struct(
            F.lit(name).alias("scenario"), *[F.col(f"{score}_{mean}").alias(mean) for mean in CLASS_MEANS.values()],
            survey.alias("cui_survey_int"), *[F.lit(float(w)).alias(f"weight_{i}") for i, w in enumerate(weights)],
        )

    changes = [scenario(name, score=name) for name in scores]
    changes += [scenario(NO_SURVEY, surveyed=False), scenario(EQUAL_WEIGHTS, weights=(1.0, 1.0, 1.0))]
    rows = areas.select(*AREA_KEYS, F.explode(F.array(*changes)).alias("change")).select(*AREA_KEYS, "change.*")
    pillars = idx.pillar_scores(idx.with_pipe_int(rows)).where(idx.enough_pillars(config)).fillna(0.0, subset=list(idx.PILLARS))
    index = weighted_mean([F.col(p) for p in idx.PILLARS], [F.col(f"weight_{i}") for i in range(3)])
    return ranked(pillars.select("scenario", *AREA_KEYS, index.alias("integrity_index")))


def ranked(rows: DataFrame, digits: int = 6) -> DataFrame:
    """Adds ``rank``: 1 and the number of higher indices in the scenario, both rounded, so equal areas share one.

    Areas are ranked within whole points of the index and raised by the number of
    areas above, so no task sorts all of a scenario.
    """
    rounded = F.round("integrity_index", digits)
    parted = rows.withColumns({"rounded": rounded, "point": F.floor(rounded)})
    above = Window.partitionBy("scenario").orderBy(F.col("point").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = parted.groupBy("scenario", "point").agg(F.count(F.lit(1)).alias("areas"))
    offsets = counts.select("scenario", "point", F.coalesce(F.sum("areas").over(above), F.lit(0)).alias("above"))
    within = F.rank().over(Window.partitionBy("scenario", "point").orderBy(F.col("rounded").desc()))
    placed = parted.withColumn("within", within).join(offsets, ["scenario", "point"])
    return placed.select(*rows.columns, (F.col("above") + F.col("within")).cast("int").alias("rank"))


def rank_changes(scenarios: DataFrame) -> DataFrame:
    """Adds ``rank_change`` against the area's rank in the unchanged index; NULL if it has none there."""
    base = scenarios.where(F.col("scenario") == BASE).select(*AREA_KEYS, F.col("rank").alias("base_rank")).alias("base")
    same = F.expr("changed.country <=> base.country AND changed.settlement_name <=> base.settlement_name")
    return scenarios.alias("changed").join(base, same, "left").select(
        "changed.*", (F.col("rank") - F.col("base_rank")).alias("rank_change")
    )
