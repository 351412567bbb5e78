"""Exact search for the vectors with the largest inner products.

Vectors are dealt into blocks by descending length.  Every query first meets the
block of the longest vectors, which gives a lower bound for its k-th best score.
In the other blocks a vector is scored in full only if it may still reach the
bound: in coordinates rotated to the data's principal axes, the product over the
first axes plus, by Cauchy-Schwarz, the lengths of what remains bounds the score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hydrotrust.session import materialise

#: Vectors and queries that a task holds at once.
BLOCK = 20_000
#: Vectors scored in one step within a block.
STEP = 2_048


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id``, the components ``floor(scale * x)`` as ``vector``, and its ``length``.

    Rows without a vector, with an empty one or with a null or non-finite
    component are left out.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(doubles, lambda x: F.floor(x * scale).cast("double"))
    rows = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = rows.select(F.col("vec_id").cast("long"), whole.alias("vector"))
    return rows.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each number of components, the data's principal axes (columns), strongest first."""

    def products(batches):
        for batch in batches:
            for size in set(map(len, batch.column("vector"))):
                data = np.array([v for v in batch.column("vector").to_pylist() if len(v) == size])
                yield pa.RecordBatch.from_pydict({"size": [size], "products": [(data.T @ data).ravel()]})

    sums: dict[int, np.ndarray] = {}
    parts = vectors.select("vector").mapInArrow(products, "size long, products array<double>")
    added = parts.select("size", F.posexplode("products")).groupBy("size", "pos").agg(F.sum("col").alias("total"))
    for row in added.collect():  # one number for each pair of components
        sums.setdefault(row["size"], np.zeros(row["size"] ** 2))[row["pos"]] = row["total"]
    return {n: np.linalg.eigh(total.reshape(n, n))[1][:, ::-1] for n, total in sums.items()}


def search_block(queries: pa.Table, block: pa.Table, count: int, axes: dict[int, np.ndarray]) -> list[tuple[int, int, int]]:
    """(query, vector, score) of each query's best vectors in a block, as far as they reach its bound."""
    found = []
    sizes = np.array([len(v) for v in block["vector"]])
    of_query = np.array([len(v) for v in queries["vector"]])
    for size in np.intersect1d(sizes, of_query):
        mine, theirs = np.flatnonzero(of_query == size), np.flatnonzero(sizes == size)
        ids = queries["vec_id"].to_numpy()[mine]
        wanted = np.array(queries["vector"].take(pa.array(mine)).to_pylist())
        bound = queries["bound"].to_numpy()[mine].astype(float)
        others = np.array(block["vector"].take(pa.array(theirs)).to_pylist())
        names = block["vec_id"].to_numpy()[theirs]
        lengths = np.linalg.norm(others, axis=1)
        order = np.lexsort((names, -lengths))
        others, names, lengths = others[order], names[order], lengths[order]
        head = max(1, size // 2)
        turned = wanted @ axes[size]
        rest = np.linalg.norm(turned[:, head:], axis=1)
        reach = np.linalg.norm(wanted, axis=1)
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
        for start in range(0, len(names), STEP):
            slack = 1e-6 * reach * lengths[start] + 1e-6  # rounding of the rotated products
            alive = np.flatnonzero(reach * lengths[start] + slack >= bound)
            if not len(alive):
                break
            part, part_names = others[start : start + STEP], names[start : start + STEP]
            around = part @ axes[size]
            most = turned[alive, :head] @ around[:, :head].T + np.outer(rest[alive], np.linalg.norm(around[:, head:], axis=1))
            may = most + slack[alive, None] >= bound[alive, None]
            scores = wanted[alive] @ part.T  # whole numbers below 2**53: exact
            for row, query in enumerate(alive):
                hit = may[row] & (scores[row] >= bound[query]) & (part_names != ids[query])
                if not hit.any():
                    continue
                all_scores = np.concatenate([best[query][0], scores[row, hit]])
                all_names = np.concatenate([best[query][1], part_names[hit]])
                if len(all_scores) > count:
                    least = np.partition(all_scores, -count)[-count]
                    bound[query] = max(bound[query], least)
                    keep = all_scores >= least
                    all_scores, all_names = all_scores[keep], all_names[keep]
                    first = np.lexsort((all_names, -all_scores))[:count]
                    all_scores, all_names = all_scores[first], all_names[first]
                best[query] = (all_scores, all_names)
        found.extend((int(q), int(n), int(s)) for q, (scores, hits) in zip(ids, best, strict=True) for s, n in zip(scores, hits, strict=True))
    return found


def top_products(vectors: DataFrame, is_query: Column, count: int = 10, scale: int = 1024) -> DataFrame:
    """The ``count`` vectors with the largest inner products for every row that ``is_query`` selects by ``vec_id``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the product
    of the vectors' components ``floor(scale * x)``.  Ties go to the smaller
    ``vec_id``; a vector isn't its own result.  Vectors of different sizes aren't
    compared.  Rows with null or non-finite components take no part.
    """
    usable = integer_vectors(vectors, scale)
    total = usable.count()
    blocks = max(1, math.ceil(total / BLOCK))
    placed = usable.repartitionByRange(blocks, F.desc("length"), F.col("vec_id"))
    placed = materialise(placed.withColumn("block", F.spark_partition_id()), "vectors_by_length")
    axes = principal_axes(placed)

    asked = placed.where(is_query).select("vec_id", "vector")
    groups = max(1, math.ceil(asked.count() / BLOCK))
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    group_ids = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    rows = "query_id long, vec_id long, score long"

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = search_block(queries, block, count, axes) if queries.num_rows and block.num_rows else []
        names = ("query_id", "vec_id", "score")
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(names)})

    def meet(queries: DataFrame, chosen: DataFrame) -> DataFrame:
        """Every query with a bound against every chosen vector, a block of each at a time."""
        present = chosen.agg(F.collect_set("block").alias("blocks")).head().blocks or [0]
        left = queries.withColumn("block", F.explode(F.array(*map(F.lit, present))))
        # Aliases tell the two sides apart: both come from one table.
        right = chosen.select(*[F.col(c).alias(c) for c in ("vec_id", "vector", "block")], group_ids.alias("query_block"))
        keys = ("query_block", "block")
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, rows)

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    lowest = -float(2**62)
    first = materialise(best(meet(asked.withColumn("bound", F.lit(lowest)), placed.where("block = 0"))).drop("rank"), "first_products")
    bounds = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    bound = F.when(F.col("n") >= count, F.col("least").cast("double")).otherwise(F.lit(lowest)).alias("bound")
    bounded = asked.join(bounds, "vec_id", "left").select("vec_id", "vector", "query_block", bound)
    found = best(first.union(meet(bounded, placed.where("block > 0"))))
    return found.select("query_id", "rank", "vec_id", "score")
