"""Document fingerprints that add up over paragraphs.

A fingerprint is a vector of whole numbers: the sum over a text's paragraphs of
the vectors hashed from them, each number modulo a power of two.  The order of
paragraphs doesn't matter, and a paragraph is inserted or deleted by adding or
subtracting its own vector.

A paragraph's vector has two parts.  Four numbers come from hashes of the whole
paragraph and tell texts apart.  The others make similar texts comparable: the
paragraph is cut into groups of up to four words that end with the sentence, and
each bit of a group's hash adds to a counter of its own.  The counters are a
random projection of the text's groups, so their distance estimates how many
groups two texts don't share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a number; a sum over fewer than 2**31 groups or paragraphs is exact before the modulus.
BITS = 31
LOW = (1 << BITS) - 1
#: Each of these sums holds two counters, for two bits of the groups' hashes.
COUNTERS = [f"counter_{i}" for i in range(BITS)]
#: Up to four words, or fewer if a sentence ends.
GROUP = r"(?:[^\s.!?]+\s+){0,3}\S+"


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the ``numbers`` of the fingerprint (array of long) of each text.

    ``texts`` has the keys, which tell its rows apart, and a ``text`` without
    nulls.  An empty text has one empty paragraph.  If the rows are already
    distributed by some of the keys, nothing is shuffled.
    """
    lines = texts.select(*keys, F.explode(F.split("text", "\n")).alias("line"))
    groups = F.regexp_extract_all("line", F.lit(GROUP), F.lit(0))
    # The paragraph stands before its groups, at 0.
    parts = lines.select(*keys, F.posexplode(F.concat(F.array("line"), groups)).alias("at", "piece"))
    whole = F.col("at") == 0
    hashes = parts.select(*keys, whole.alias("whole"), F.xxhash64("piece", whole).alias("h"), F.when(whole, F.xxhash64("piece")).alias("again"))
    of_line = [F.when(F.col("whole"), x) for x in (F.col("h").bitwiseAND(LOW), F.shiftrightunsigned("h", 33), F.col("again").bitwiseAND(LOW), F.shiftrightunsigned("again", 33))]
    pair = (1 << BITS) | 1
    of_group = [F.when(~F.col("whole"), F.shiftrightunsigned("h", i).bitwiseAND(F.lit(pair))) for i in range(BITS)]
    sums = [F.coalesce(F.sum(x), F.lit(0)).alias(f"line_{i}") for i, x in enumerate(of_line)]
    sums += [F.sum(F.when(F.col("whole"), 0).otherwise(1)).alias("groups")]
    sums += [F.coalesce(F.sum(x), F.lit(0)).alias(name) for name, x in zip(COUNTERS, of_group, strict=True)]
    added = hashes.groupBy(*keys).agg(*sums)
    numbers = [F.col(f"line_{i}").bitwiseAND(LOW) for i in range(4)] + [F.col("groups"), *map(F.col, COUNTERS)]
    return added.select(*keys, F.array(*numbers).alias("numbers"))


def _with_sums(sums: Column) -> Column:
    """A fingerprint from sums of two: the four numbers of whole paragraphs are taken modulo a power of two."""
    return F.concat(F.transform(F.slice(sums, 1, 4), lambda x: x.bitwiseAND(LOW)), F.slice(sums, 5, 1 + BITS))


def with_paragraphs(numbers: Column, added: Column) -> Column:
    """The fingerprint of a text with more paragraphs, from its own and that of the paragraphs added."""
    return _with_sums(F.zip_with(numbers, added, lambda x, y: x + y))


def without_paragraphs(numbers: Column, removed: Column) -> Column:
    """The fingerprint of a text with fewer paragraphs; it must hold those removed.

    Without all its paragraphs a text has a fingerprint of zeros, which no text has
    itself: an empty text has one empty paragraph.
    """
    return _with_sums(F.zip_with(numbers, removed, lambda x, y: x - y))


def as_text(numbers: Column) -> Column:
    """A fingerprint's numbers in hexadecimal digits, separated by dots."""
    return F.lower(F.array_join(F.transform(numbers, F.hex), "."))


def _product(a: Column, b: Column) -> Column:
    """Inner product of two fingerprints' projections: counters, less half the number of groups."""
    count_a, count_b = F.element_at(a, 5), F.element_at(b, 5)

    def both(x: Column, y: Column) -> Column:
        low = (2.0 * x.bitwiseAND(LOW) - count_a) * (2.0 * y.bitwiseAND(LOW) - count_b)
        return low + (2.0 * F.shiftright(x, BITS) - count_a) * (2.0 * F.shiftright(y, BITS) - count_b)

    terms = F.zip_with(F.slice(a, 6, BITS), F.slice(b, 6, BITS), both)
    return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word groups that two texts have in common, 0 to 1; 1 for equal fingerprints."""
    squares = _product(a, a) + _product(b, b)
    shared = F.when(squares > 0, 2 * _product(a, b) / squares).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), shared)))


def with_next_text(documents: DataFrame) -> DataFrame:
    """Each row with the ``next_text`` by ascending ``doc_id``; the first text follows the last.

    Ids are cut into ranges with about as many rows each.  The first row of a
    range is also sent to the range before, so each range is ordered by itself
    and texts are shuffled once.  ``part`` and ``place`` tell the rows apart.
    Null ids come first, repeated ids in the order of a hash of their text.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Two levels of cuts, so that finding a range takes few comparisons.
    side = math.ceil(math.sqrt(4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    shares = [i / side**2 for i in range(1, side**2)]
    cuts = rows.agg(F.percentile_approx("doc_id", shares, 100 * side**2).alias("cuts")).head().cuts or []
    cuts = sorted(set(cuts))
    coarse = cuts[::side]
    fine = F.array(*[F.array(*map(F.lit, cuts[i : i + side])) for i in range(0, len(cuts), side)]) if cuts else None

    def below(bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda x: x <= F.col("doc_id")))

    if cuts:
        above = below(F.array(*map(F.lit, coarse)))
        part = F.when(above == 0, 0).otherwise((above - 1) * side + below(F.element_at(fine, F.greatest(above, F.lit(1)))))
    else:
        part = F.lit(0)
    placed = rows.withColumn("part", part.cast("int"))
    firsts = placed.groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first"))
    order = Window.orderBy("part")
    last = F.max("part").over(Window.partitionBy())
    guests = firsts.select(
        F.col("part").alias("home"), "first.doc_id", F.coalesce(F.lag("part").over(order), last).alias("before")
    )
    # One row for each range.
    seen = placed.join(F.broadcast(guests.withColumnRenamed("doc_id", "first_id")), F.col("part") == F.col("home"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id"))
    places = F.array(F.struct(F.lit(False).alias("guest"), F.col("part").alias("part")))
    copies = F.when(is_first, F.concat(places, F.array(F.struct(F.lit(True).alias("guest"), F.col("before").alias("part"))))).otherwise(places)
    sent = seen.select("doc_id", "text", F.explode(copies).alias("to")).select("doc_id", "text", "to.guest", "to.part")
    order = Window.partitionBy("part").orderBy("guest", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    ordered = sent.select("*", F.lead("text").over(order).alias("next_text"), F.row_number().over(order).alias("place"))
    return ordered.where(~F.col("guest")).drop("guest")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy's last quarter (``n_chars`` / 4 code points, rounded down) is
    replaced by as many from the start of the next document, or all it has.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the fingerprint to the copy's
    (``near_edited``) and to the next document's (``near_next``).  A null text
    counts as empty.
    """
    rows = with_next_text(documents).withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring("next_text", F.lit(1), quarter))
    texts = F.array(F.col("text"), F.col("edited"), F.col("next_text"))
    keys = ["part", "place", "doc_id", "n_chars", "edited_sha256"]
    versions = (
        rows.withColumn("edited", edited)
        .withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
        .select(*keys, F.posexplode(texts).alias("version", "text"))
    )
    found = fingerprints(versions, [*keys, "version"])
    together = found.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("version", "numbers"))).alias("three"))
    own, copy, following = (F.col("three")[i]["numbers"] for i in range(3))
    return together.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(own).alias("fingerprint"),
        as_text(copy).alias("edited_fingerprint"),
        likeness(own, copy).alias("near_edited"),
        likeness(own, following).alias("near_next"),
    )
