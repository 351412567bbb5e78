"""Report tables built on the index: benchmark, ranking, chart rows and labels.

The benchmark is a one-row aggregate; every row reads it as a scalar
subquery, computed once, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotrust.session import materialise

PILLAR_LABELS = (("Investment", "pillar_inv"), ("Operations", "pillar_ops"), ("Interactions", "pillar_cui"))


def benchmark(area_index: DataFrame) -> DataFrame:
    """One row: mean area index and the number of areas (0 and NULL when empty)."""
    return area_index.agg(
        F.avg("integrity_index").alias("benchmark"), F.count(F.lit(1)).alias("n_areas")
    )


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..N in ``order`` without sorting everything in one task.

    Rows are range-partitioned on the order (sampled bounds) and sorted within
    partitions; each row's position inside its partition is numbered and the
    table is written once so every later read sees the same numbering.  A
    count per partition (one row per partition) gives each partition's offset.
    ``order`` must be a total order (ties broken by a key).
    """
    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = materialise(
        ordered.withColumn("__part", F.spark_partition_id()).withColumn("__pos", F.monotonically_increasing_id()),
        "ranked",
    )
    per_part = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"), F.min("__pos").alias("__first"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    ranked = numbered.join(F.broadcast(offsets.select("__part", "__first", "__offset")), "__part")
    rank = F.col("__offset") + (F.col("__pos") - F.col("__first")) + F.lit(1)
    return ranked.withColumn(rank_col, rank).drop("__part", "__pos", "__first", "__offset")


def rank_areas(area_index: DataFrame) -> DataFrame:
    """Rank 1..N by descending index, ties by country then name (byte order, NULL last)."""
    order = [
        F.col("integrity_index").desc(),
        F.col("country").asc_nulls_last(),
        F.col("settlement_name").asc_nulls_last(),
    ]
    ranked = global_rank(area_index, order)
    return ranked.select("country", "settlement_name", "integrity_index", F.col("rank").cast("int").alias("rank"))


def pillar_rows(area_index: DataFrame, bench: DataFrame) -> DataFrame:
    """Three rows per area (Investment, Operations, Interactions) with index and benchmark."""
    stacked = area_index.select(
        "country",
        "settlement_name",
        "integrity_index",
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("indicator"), F.col(col).alias("value")) for label, col in PILLAR_LABELS])
        ).alias("p"),
    ).select("country", "settlement_name", "p.indicator", "p.value", "integrity_index")
    return stacked.select(
        "country", "settlement_name", "indicator", "value", "integrity_index",
        bench.select("benchmark").scalar().alias("benchmark"),
    )


def rounded_labels(area_index: DataFrame, bench: DataFrame) -> DataFrame:
    """Index to 1 decimal, pillars to 2 (half to even) and a benchmark caption."""
    benchmark_value = bench.select("benchmark").scalar()
    caption = F.concat(F.lit("Benchmark: "), F.format_string("%.1f", F.bround(benchmark_value, 1)))
    return area_index.select(
        "country",
        "settlement_name",
        F.bround("integrity_index", 1).alias("index_1dp"),
        F.bround("pillar_inv", 2).alias("pillar_inv_2dp"),
        F.bround("pillar_ops", 2).alias("pillar_ops_2dp"),
        F.bround("pillar_cui", 2).alias("pillar_cui_2dp"),
        caption.alias("caption"),
    )
