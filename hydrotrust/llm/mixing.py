"""Mixing document sources to target weights.

Sources share a number of words by weight; none gives more than a fixed number
of times its own words, and what that leaves over is shared again among the
others.  Within a source the documents stand in the order of a hash-random key.
The mix takes them in this order, again from the start if needed, and stops at
the source's exact budget.

The leading bits of the keys cut each source into ranges of equal expected size.
Words are summed by range, and running sums over the ranges tell in which one the
budget ends; only that range is ordered by key.  So a source of any size is spread
over all tasks, and one row for each source says where its documents are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotrust.operators.reports import global_rank
from hydrotrust.session import materialise

#: Ranges of keys in each source, as a number of leading bits.
RANGE_BITS = 12


def _source_key() -> Column:
    """The source as a join key without nulls."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def sized_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words of the whole text) and the random ``key`` of each row."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    return documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), key.alias("key"))


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most_repeats: int) -> DataFrame:
    """Words in each source and the words that the mix should take from it.

    ``weights`` go to the sources in order of their names' code points, null
    last, and repeat.  The targets add up to ``share`` times all words, unless
    all sources reach their limit of ``most_repeats`` times their own words.
    """
    totals = materialise(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    ranked = global_rank(totals, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    sources = ranked.select(_source_key(), "source_size", weight.alias("weight"), (most_repeats * F.col("source_size")).alias("most"))
    rate = 0.0
    wanted = None
    while True:  # each turn fixes at least one more source at its limit
        free = F.col("weight") * rate < F.col("most")
        sums = sources.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(free, F.col("weight"))).alias("weight"),
            F.sum(F.when(~free, F.col("most"))).alias("fixed"),
        ).head()
        wanted = share * (sums.words or 0)
        if not sums.weight:
            break
        higher = (wanted - (sums.fixed or 0)) / sums.weight
        if higher <= rate * (1 + 1e-12):
            break
        rate = higher
    target = F.least(F.col("weight") * rate, F.col("most").cast("double"))
    return sources.select("source_key", "source_size", target.alias("target"))


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """One row for each source: how often all its documents are taken and where the last turn ends.

    Rows whose key is below ``cut_key`` are taken once more.  Rows with this very
    key (one document, or repeated rows of it) share ``cut_words`` by their size.
    """
    budget = F.round("target").cast("long")
    turns = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    wanted = targets.withColumn("turns", turns).withColumn("rest", budget - F.col("turns") * F.col("source_size"))

    span = F.shiftright("key", 63 - RANGE_BITS).alias("span")
    keyed = sized.select(_source_key(), span, "key", "size")
    order = Window.partitionBy("source_key").orderBy("span")
    spans = keyed.groupBy("source_key", "span").agg(F.sum("size").alias("words"))
    ended = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = (
        spans.withColumn("ended", ended)
        .join(wanted.select("source_key", "rest"), "source_key")
        .where((F.col("ended") > F.col("rest")) & (F.col("ended") - F.col("words") <= F.col("rest")))
        .select("source_key", "span", (F.col("rest") - F.col("ended") + F.col("words")).alias("rest"))
    )
    by_key = keyed.join(last, ["source_key", "span"]).groupBy("source_key", "rest", "key").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source_key").orderBy("key")
    ended = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cut = (
        by_key.withColumn("ended", ended)
        .where((F.col("ended") > F.col("rest")) & (F.col("ended") - F.col("words") <= F.col("rest")))
        .select(
            "source_key",
            F.col("key").alias("cut_key"),
            F.col("words").alias("cut_size"),
            (F.col("rest") - F.col("ended") + F.col("words")).alias("cut_words"),
        )
    )
    return wanted.join(cut, "source_key", "left").drop("rest")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 0,
    whole: bool = False,
) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of the
    source) and ``taken`` (repeats counted) for every row.  At most one document
    of a source is taken in part, so that the source's words match its target; with
    ``whole`` it is taken whole or not at all, whichever is nearer to the target.
    Null texts have no words; null sources form a source of their own; the same
    input and seed give the same mix.
    """
    sized = materialise(sized_documents(documents, seed), "sized_documents")
    targets = materialise(source_targets(sized, weights, share, most_repeats), "source_targets")
    cuts = materialise(source_cuts(sized, targets), "source_cuts")
    part = F.when(F.col("key") < F.col("cut_key"), F.col("size"))
    cut = "if(2 * cut_words >= cut_size, size, 0)" if whole else "size * cut_words div cut_size"
    part = part.when(F.col("key") == F.col("cut_key"), F.expr(cut)).otherwise(0)
    rows = sized.withColumn("source_key", _source_key()).join(cuts, "source_key")
    taken = (F.col("turns") * F.col("size") + part).alias("taken")
    return rows.select("doc_id", "source", "size", "source_size", "target", taken)


def mixed_documents(documents: DataFrame, taken: DataFrame) -> DataFrame:
    """The rows of ``documents`` as often as ``taken`` (from ``mix_sources``) says.

    A document taken in part comes with that many words from its start.
    """
    # Neutral names, so that no column of the documents clashes with those of the mix.
    names = {c: f"column_{i}" for i, c in enumerate(documents.columns)}
    docs = documents.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()])
    counts = taken.groupBy(F.col("doc_id").alias(names["doc_id"])).agg(F.max(F.struct("taken", "size")).alias("mix"))
    rows = docs.join(counts, names["doc_id"]).where(F.col("mix.taken") > 0)
    whole = F.floor(F.col("mix.taken") / F.col("mix.size")).cast("int")
    rest = (F.col("mix.taken") % F.col("mix.size")).cast("int")
    parts = F.concat(F.array_repeat(F.lit(0), whole), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))
    words = F.regexp_extract_all(names["text"], F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    start = F.array_join(F.slice(words, F.lit(1), F.greatest("part", F.lit(1))), "")
    text = F.when(F.col("part") == 0, F.col(names["text"])).otherwise(start)
    columns = [(text if c == "text" else F.col(name)).alias(c) for c, name in names.items()]
    return rows.withColumn("part", F.explode(parts)).select(*columns)
