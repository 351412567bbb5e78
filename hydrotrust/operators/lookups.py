"""Small dimension tables: validation, purchasing-power factors, survey scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotrust.config import DEFAULT, IndexConfig, PILLAR_INDICATORS
from hydrotrust.functions.arith import safe_div

# Lookups at most this many distinct keys are turned into literal sets.
MAX_LITERAL_KEYS = 50_000


def validate_lookup(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a lookup into one row per key and the rows of conflicting keys.

    Exact repeats count once.  A key whose rows differ in any value (NULL
    included) is rejected.  One aggregation on the key, with map-side partial
    aggregates: per value column its min, max and non-NULL count decide whether
    all rows agree.
    """
    values = [c for c in df.columns if c not in keys]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in values:
        aggs += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"), F.count(c).alias(f"__n_{c}")]
    summary = df.groupBy(*keys).agg(*aggs)
    agree: Column = F.lit(True)
    for c in values:
        n_c = F.col(f"__n_{c}")
        same = (n_c == 0) | ((n_c == F.col("__rows")) & (F.col(f"__min_{c}") == F.col(f"__max_{c}")))
        agree = agree & same
    summary = summary.withColumn("__agree", agree)
    valid = summary.where(F.col("__agree")).select(*keys, *[F.col(f"__min_{c}").alias(c) for c in values])
    conflicting = summary.where(~F.col("__agree")).select(*keys)
    rejected = df.join(conflicting, list(keys), "left_semi")
    return valid, rejected


def ppp_factors(indicators: DataFrame, config: IndexConfig = DEFAULT) -> DataFrame:
    """One purchasing-power factor per country at the configured year.

    Countries without the indicator row are absent; a NULL value stays NULL.
    The indicator table holds at most one row per (country, indicator, year).
    """
    return indicators.where(
        (F.col("indicator") == F.lit(config.ppp_indicator)) & (F.col("year") == F.lit(config.ppp_year))
    ).select("country", F.col("value").alias("bf_wb_ppp"))


def survey_scores(surveys: DataFrame) -> DataFrame:
    """Bribery rate and survey integrity per area-year of validated surveys.

    ``cui_bribery = bribes / n * 100`` and ``cui_survey_int = 100 - cui_bribery``;
    both NULL when ``n`` or ``bribes`` is NULL or ``n`` is 0.  Not clipped.
    """
    rate = safe_div(F.col("bribes"), F.col("n")) * F.lit(100.0)
    return surveys.withColumn("cui_bribery", rate).withColumn("cui_survey_int", F.lit(100.0) - F.col("cui_bribery"))


def pillar_weights(weights: DataFrame) -> DataFrame:
    """The three pillar weights from the indicator weight table (one row).

    A missing indicator contributes 0; other indicators are ignored.
    """
    aggs = []
    for name, members in PILLAR_INDICATORS.items():
        aggs.append(
            F.coalesce(
                F.sum(F.when(F.col("indicator").isin(*members), F.col("weight"))), F.lit(0.0)
            ).alias(name)
        )
    return weights.agg(*aggs)


def bounded_columns(df: DataFrame, cols: list[str], limit: int = MAX_LITERAL_KEYS) -> dict[str, list | None]:
    """Distinct non-NULL values of lookup columns, None for a column with too many, in one job.

    Distinct (column, value) pairs are fetched with a hard row limit, so the
    driver never receives more than ``limit`` values per column plus one.
    """
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("v")) for c in cols])).alias("p")
    ).select("p.*").where(F.col("v").isNotNull()).distinct()
    rows = pairs.limit(limit * len(cols) + 1).collect()
    found: dict[str, list] = {c: [] for c in cols}
    for col, value in rows:
        found[col].append(value)
    overflow = len(rows) > limit * len(cols)
    return {c: (None if overflow or len(v) > limit else sorted(v)) for c, v in found.items()}
