"""Documents linked by the Jaccard similarity of their word n-grams, by PartEnum signatures.

Two sets of similar size that reach the threshold differ in at most k elements.  If
the domain of elements is cut into k+1 parts, one part has no difference, so both
sets have the same elements there.  A signature is the hash of a set's elements in
one part; sets are compared only if they share one.

Signatures give groups of documents that may be linked.  A large group of near
copies would have very many pairs, so each group is measured from one of its sets,
the pivot, and every set is kept as its difference from it.  Sets linked to the
pivot are connected already.  Any other link joins two sets whose differences from
the pivot overlap in a known number of elements, so these pairs share one of a few
elements of each difference, the rarest of the group first: neither a phrase that very
many texts quote nor copies edited independently bring sets together.

Where many sets share an element, each is first compared with one of them only.  Sets
that are connected by then make no more pairs, so a family of copies of an edited copy
isn't compared pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hydrotrust.llm.batches import slices, split_words
from hydrotrust.llm.components import connected_components
from hydrotrust.session import discard, materialise

#: Sets of a group from which its pivot is chosen.
PIVOT_SAMPLE = 32
#: Elements of each set, the smallest ones, by which the pivot is chosen.
PIVOT_ELEMENTS = 128
#: Sets of a group that go to one task, twice this number where they are compared.
BLOCK = 2000
#: Bits of the filter on texts, a power of two: 4 MB.
FILTER_BITS = 1 << 25
#: Threshold from which sets have enough parts with two elements.
PAIRED_PERCENT = 80
#: Ways in which a set is cut into parts before single elements count.
CUTS = 16
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct n-grams of lower-case (A-Z) words.

    A text with fewer words has one n-gram, all of it; one without words has none.
    """
    distinct, places, starts = split_words(pc.ascii_lower(texts))
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct], np.uint64)[places] if distinct else np.zeros(0, np.uint64)
    out = []
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        own = hashes[start:end]
        count = max(len(own) - words + 1, min(len(own), 1))
        grams = np.zeros(count, np.uint64)
        for i in range(min(words, len(own))):
            grams = mixed(grams * MIX + own[i : i + count])
        out.append(np.unique(grams))
    return out


def size_bands(most: int, percent: int) -> np.ndarray:
    """Largest size of each band; a set's partners are in its own band or a neighbouring one."""
    bounds = [1]
    while bounds[-1] < most:
        bounds.append(max(bounds[-1] + 1, (bounds[-1] + 1) * 100 // percent))
    return np.array(bounds)


def signatures(grams: np.ndarray, percent: int, bands: np.ndarray) -> np.ndarray:
    """Signatures of a sorted set, for pairs whose larger set is in its band or in the next one.

    From a threshold of 80 % on, only parts with two elements or more count: texts
    that have one common phrase would share a part with a single element, and nearly all
    documents would end in one group.  A set that has too few such parts is cut
    in other ways too, and at last into ever smaller parts that count with one element,
    until a partner must share a part that counts.
    """
    if not len(grams):
        return grams
    out = []
    # Some more parts than differences, as a few don't count: most in the smallest sets of a band's pairs.
    fill = (100 + percent) / (2 * max(1, 100 - percent)) * (percent / 100) ** 2
    pairs = percent >= PAIRED_PERCENT
    weak = 1.6 * math.exp(-fill) * (1 + fill * pairs)
    own, size = int(np.searchsorted(bands, len(grams))), len(grams)
    for band in (own, own + 1):
        most = int(bands[band])
        usual = (100 - percent) * 2 * most // (100 + percent)
        spare = weak * usual
        parts = usual + 1 + math.ceil(spare + (1 if pairs else 2) * math.sqrt(spare))
        # What a partner of this set can differ in.
        differences = (100 - percent) * (size + min(most, size * 100 // max(1, percent))) // (100 + percent)
        for level in range(64):
            least = min(2, size) if pairs and level < CUTS else 1
            elements = np.sort(mixed(grams ^ np.uint64(level))) if pairs and level else grams
            part = ((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            first = np.flatnonzero(np.diff(part, prepend=part[0] + np.uint64(1)))
            counts = np.diff(first, append=size) >= least
            salt = mixed(part[first] * MIX + np.uint64(band * 64 + level))
            out.append(mixed(np.add.reduceat(mixed(elements + np.uint64(1)), first) ^ salt)[counts])
            if counts.sum() > differences:  # so many parts count
                break
            if least == 1:
                parts *= 2
    return np.concatenate(out)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), _signed(np.concatenate([*arrays, np.zeros(0, np.uint64)])))


def sized_documents(documents: DataFrame, words: int) -> DataFrame:
    """``n_shingles`` of each document and two sums that tell different sets apart."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), words)
            columns = [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                _signed(np.array([s.sum() for s in sets], np.uint64)),
                _signed(np.array([mixed(s + MIX).sum() for s in sets], np.uint64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "sum_a", "sum_b"])

    return documents.mapInArrow(measure, "doc_id long, n_shingles long, sum_a long, sum_b long")


def document_signatures(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows of ``doc_id`` and ``signature``.

    Of the documents of a batch that share a signature only the first keeps it; it
    has another signature, of its own, in common with each of the others.  So a
    group of very many copies has few rows for each signature.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = size_bands(1000, percent)
        for batch in slices(batches, 2000):
            found = []
            for part in slices([batch]):  # words and n-grams of few texts at a time
                sets = shingle_sets(part.column("text"), words)
                if (most := max(map(len, sets), default=0)) >= bands[-2]:
                    bands = size_bands(2 * most, percent)
                found += [signatures(s, percent, bands) for s in sets]
            ids = batch.column("doc_id").to_numpy()
            flat = np.concatenate([*found, np.zeros(0, np.uint64)])
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            _, first, which = np.unique(flat, return_index=True, return_inverse=True)
            keeper = owner[first][which]
            kept = keeper == owner
            links = np.unique(np.stack([owner[~kept], keeper[~kept]]), axis=1)
            near = mixed(ids.astype(np.uint64) ^ MIX)
            rows = np.concatenate([owner[kept], links[0], np.unique(links[1])])
            values = np.concatenate([flat[kept], near[links[1]], near[np.unique(links[1])]])
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), _signed(values)], ["doc_id", "signature"])

    return documents.mapInArrow(sign, "doc_id long, signature long")


def candidate_groups(signed: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the groups in which documents share signatures."""
    first = F.min("doc_id").over(Window.partitionBy("signature").orderBy("doc_id"))
    return connected_components(signed.select(F.col("doc_id").alias("a"), first.alias("b")))


def _linked(size_a, size_b, differences, percent: int):
    """Whether sets of these sizes reach the threshold; works on numbers, arrays and columns."""
    return 100 * (size_a + size_b - differences) >= percent * (size_a + size_b + differences)


def wanted_rows(rows: DataFrame, wanted: DataFrame, *on: str) -> DataFrame:
    """The ``rows`` whose ``doc_id`` (or columns ``on``) is in ``wanted``, and few others: no row is shuffled.

    A bitmap of the wanted values' hashes, of fixed size, tells them apart.  If very
    many are wanted it lets more through.
    """
    place = F.xxhash64(*(on or ["doc_id"])).bitwiseAND(FILTER_BITS - 1)
    # A bitmap of the aggregate has 2**15 bits.
    part, bit = F.shiftright(place, 15).alias("part"), place.bitwiseAND((1 << 15) - 1)
    bitmaps = wanted.groupBy(part).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), bit.bitwiseAND(7).cast("int") + 1)
    found = rows.select("*", part).join(F.broadcast(bitmaps), "part").where(byte.bitwiseAND(mask) != 0)
    return found.select(*rows.columns)


def group_pivots(sets: DataFrame) -> DataFrame:
    """``root``, ``block``, ``pivot`` and its set ``center``: the set nearest to what most sets of the group hold.

    What most of them hold is taken from a sample, and sets are compared by their
    smallest elements.  Each block of a group has a row of its own.
    """
    lowest = sets.select("root", "block", "blocks", "doc_id", F.slice("grams", 1, PIVOT_ELEMENTS).alias("low"))
    order = Window.partitionBy("root").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = lowest.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PIVOT_SAMPLE)

    def usual(group: pd.DataFrame) -> pd.DataFrame:
        values, counts = np.unique(np.concatenate(list(group.low)), return_counts=True)
        blocks = np.arange(group.blocks.iloc[0])
        return pd.DataFrame({"root": group.root.iloc[0], "block": blocks, "usual": [values[2 * counts > len(group)]] * len(blocks)})

    held = sample.groupBy("root").applyInPandas(usual, "root long, block int, usual array<long>")
    far = F.size("low") + F.size("usual") - 2 * F.size(F.array_intersect("low", "usual"))
    nearest = lowest.join(held, ["root", "block"]).groupBy("root").agg(F.min(F.struct(far.alias("far"), "doc_id")).alias("nearest"))
    pivots = materialise(nearest.select(F.col("nearest.doc_id").alias("doc_id")), "pivots")
    blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    return wanted_rows(sets, pivots).join(pivots, "doc_id").select("root", blocks, F.col("doc_id").alias("pivot"), F.col("grams").alias("center"))


def parity_sketch(elements: np.ndarray, size: int) -> bytes:
    """Whether an odd number of ``elements`` falls on each of some ``size`` bits.

    Two sketches differ in no more bits than their sets differ in elements.
    """
    bits = max(64, 1 << (size - 1).bit_length())
    return np.packbits(np.bincount(elements & (bits - 1), minlength=bits) & 1).tobytes()


def least_difference(one: bytes, two: bytes) -> int:
    """The number of elements in which the sets of two sketches differ at least."""
    short, long = sorted((np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)), key=len)
    long = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count(short ^ long).sum())


def measured_sets(sets: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Each set's difference from its group's pivot.

    ``new`` are its elements that the pivot lacks, ``gone`` the pivot's that it
    lacks.  Let all of them be in one order for all sets of the group, whichever it is.
    If two sets of a group are linked and the first isn't linked to the pivot, the first
    element that they share is among the first ``keys`` of the first set and the
    first ``partner_keys`` of the second.  ``sketch`` is the ``parity_sketch`` of the difference.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            out = []
            for row in batch.to_pylist():
                own, center = np.array(row["grams"], np.int64), np.array(row["center"], np.int64)
                new = np.setdiff1d(own, center, assume_unique=True)
                gone = np.setdiff1d(center, own, assume_unique=True)
                far, size = len(new) + len(gone), len(own)
                linked = bool(_linked(size, len(center), far, percent))
                # Common elements of two differences are at least (far + partner's far - allowed) / 2.
                allowed = (100 - percent) * (size + size * 100 // percent) // (100 + percent)
                common = max(1, far - allowed)
                # With a set that is too far from the pivot they are more.
                shared = max(common, (percent * len(new) + 100 * len(gone)) // (100 + percent) + 1)
                out.append(
                    {
                        "root": row["root"], "block": row["block"], "blocks": row["blocks"], "doc_id": row["doc_id"],
                        "pivot": row["pivot"], "size": size, "linked": linked,
                        "new": new, "gone": gone, "keys": 0 if linked else far - common + 1,
                        "partner_keys": max(0, far - shared + 1) if far else 0,
                        "sketch": parity_sketch(np.concatenate([new, gone]), size),
                    }
                )
            yield pa.RecordBatch.from_pylist(out, schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [("root", pa.int64()), ("block", pa.int32()), ("blocks", pa.int32()), ("doc_id", pa.int64()), ("pivot", pa.int64())]
        + [("size", pa.int64()), ("linked", pa.bool_()), ("new", longs), ("gone", longs), ("keys", pa.int32()), ("partner_keys", pa.int32()), ("sketch", pa.binary())]
    )
    text = "root long, block int, blocks int, doc_id long, pivot long, size long, linked boolean, "
    text += "new array<long>, gone array<long>, keys int, partner_keys int, sketch binary"
    return sets.join(pivots, ["root", "block"]).mapInArrow(measure, text)


def shared_elements(measured: DataFrame) -> DataFrame:
    """The elements by which sets of a group may be linked otherwise than by its pivot.

    Rows of ``root``, ``key`` (the element), ``doc_id`` and what is known of the set.  ``at`` is
    the element's place in the set's difference, in which the elements that fewest sets of
    the group have come first.  ``one`` tells that it is among the ``keys`` of a set that isn't
    linked to the pivot, ``two`` that it is among the ``partner_keys``.  ``class`` is the pivot of
    sets that are linked to it, else the set's own id.
    """
    # Groups in which every set is linked to the pivot are done.
    unresolved = wanted_rows(measured, measured.where("not linked").select("root").distinct(), "root")
    elements = unresolved.select("root", "doc_id", "linked", F.explode(F.concat("new", "gone")).alias("key"))
    # Elements of one set, or of linked sets only, make no pair: they are first in the order and are not shuffled again.
    counts = elements.groupBy("root", "key").agg(F.count(F.lit(1)).alias("sets"), F.bool_and("linked").alias("done"))
    counts = materialise(counts.where("sets > 1 and not done").drop("done"), "element_counts")
    common = wanted_rows(elements.drop("linked"), counts, "root", "key").join(counts, ["root", "key"])
    ordered = common.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("sets", "key"))).alias("common"))
    rows = measured.select(
        "root", "doc_id", "size", "linked", "keys", "partner_keys", (F.size("new") + F.size("gone")).alias("far"),
        F.when(F.col("linked"), F.col("pivot")).otherwise(F.col("doc_id")).alias("class"),
    )
    rows = rows.join(ordered, "doc_id").select("*", F.posexplode("common.key").alias("place", "key"))
    at = F.col("far") - F.size("common") + F.col("place")
    one, two = (at < F.col("keys")).alias("one"), (at < F.col("partner_keys")).alias("two")
    return rows.select("root", "key", "doc_id", "size", "linked", "far", "class", at.alias("at"), one, two).where("one or two")


def open_pairs(elements: DataFrame) -> int:
    """The number of pairs of sets of different classes that have one of the ``elements`` in common."""
    ones, twos = F.sum(F.col("one").cast("long")).alias("ones"), F.sum(F.col("two").cast("long")).alias("twos")
    classes = elements.groupBy("root", "key", "class").agg(ones, twos)
    pairs = classes.groupBy("root", "key").agg((F.sum("ones") * F.sum("twos") - F.sum(F.col("ones") * F.col("twos"))).alias("pairs"))
    return int(pairs.agg(F.sum(F.col("pairs").cast("decimal(38,0)"))).head()[0] or 0)


def _near(percent: int):
    """Whether rows of two sets with an element in common may belong to linked sets of different classes."""
    # If this is the first element that two differences share, they share no more than follow it.
    common = F.least(F.col("one.far") - F.col("one.at"), F.col("two.far") - F.col("two.at"))
    least = F.col("one.far") + F.col("two.far") - 2 * common
    same = (F.col("one.root") == F.col("two.root")) & (F.col("one.key") == F.col("two.key"))
    return same & (F.col("one.class") != F.col("two.class")) & _linked(F.col("one.size"), F.col("two.size"), least, percent)


def other_links(measured: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that with those to the pivots connect all linked sets of a group."""
    elements = materialise(shared_elements(measured), "shared_elements")
    sides = F.col("one.root").alias("root"), F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b")

    def verified(pairs: DataFrame) -> DataFrame:
        near = materialise(near_pairs(pairs.distinct(), measured, percent), "candidate_pairs")
        return materialise(verified_links(near, measured, percent), "other_links")

    found, few = [], measured.count()
    pairs, before = open_pairs(elements), math.inf
    # While there are many pairs and far fewer each time, sets are compared with one set for each element.
    while pairs > few and 2 * pairs < before:
        order = F.struct(F.xxhash64("doc_id", F.lit(len(found))), "doc_id", "size", "far", "class", "at")
        centers = elements.groupBy("root", "key").agg(F.min(order).alias("center")).select("root", "key", "center.*")
        links = verified(elements.alias("one").join(centers.alias("two"), _near(percent)).select(*sides))
        found.append(links)
        classes = elements.select("doc_id", "class").distinct()
        for side in ("a", "b"):
            links = links.join(classes.withColumnsRenamed({"doc_id": side, "class": f"class_{side}"}), side)
        merged = connected_components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
        merged = merged.select(F.col("node").alias("class"), F.col("root").alias("merged"))
        elements = elements.join(merged, "class", "left").withColumn("class", F.coalesce("merged", "class")).drop("merged")
        elements = materialise(elements, "shared_elements")
        pairs, before = open_pairs(elements), pairs
    # Two sets that both aren't linked to the pivot are found from either side.
    once = F.col("two.linked") | (F.col("one.doc_id") < F.col("two.doc_id"))
    rest = elements.where("one").alias("one").join(elements.where("two").alias("two"), _near(percent) & once)
    return reduce(DataFrame.union, found, verified(rest.select(*sides)))


def near_pairs(pairs: DataFrame, measured: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` without those whose sketches show that they miss the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("size_a", "size_b", "sketch_a", "sketch_b")]
            near = [_linked(m, n, least_difference(x, y), percent) for m, n, x, y in zip(*columns, strict=True)]
            yield batch.select(["root", "a", "b", "block_a", "block_b"]).filter(pa.array(near, pa.bool_()))

    for name in ("a", "b"):
        own = measured.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("size", "sketch", "block")])
        pairs = pairs.join(own, name)
    return pairs.mapInArrow(compare, "root long, a long, b long, block_a int, block_b int")


def verified_links(pairs: DataFrame, measured: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``root``, ``a``, ``b`` and their blocks) whose sets reach the threshold.

    Sets are sent to tasks by group, not by pair: a task holds those sets of two
    blocks of a group that have a pair there.
    """
    keys = ("root", "first", "second")
    asked = pairs.select("root", F.col("block_a").alias("first"), F.col("block_b").alias("second"), "a", "b")
    needed = asked.select(*keys, F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sent = needed.join(measured.select("doc_id", "size", "new", "gone"), "doc_id")
    sent = sent.withColumnsRenamed({key: f"sent_{key}" for key in keys})

    def verify(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        if not pairs.num_rows:
            return pairs.select(["a", "b"])
        known = {r["doc_id"]: (r["size"], frozenset(r["new"]), frozenset(r["gone"])) for r in sets.to_pylist()}
        hits = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True):
            (size_a, new_a, gone_a), (size_b, new_b, gone_b) = known[a], known[b]
            hits.append(_linked(size_a, size_b, len(new_a ^ new_b) + len(gone_a ^ gone_b), percent))
        return pairs.select(["a", "b"]).filter(pa.array(hits, pa.bool_()))

    return asked.groupBy(*keys).cogroup(sent.groupBy(*[f"sent_{key}" for key in keys])).applyInArrow(verify, "a long, b long")


def ngram_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of ``words``-grams have a Jaccard similarity
    of at least ``percent`` / 100.  ``component_id`` is the smallest ``doc_id`` that a
    document reaches by links, its own included.  Null and empty texts have no
    n-gram and no link.  Rows with a null ``doc_id`` take no part in the links and have
    a null ``component_id``.  Other ids must be unique; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    all_sized = materialise(sized_documents(texts, words), "sized_documents")
    nameless = all_sized.where("doc_id is null").select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"))
    sized, texts = all_sized.where("doc_id is not null"), texts.where("doc_id is not null")
    groups = materialise(candidate_groups(document_signatures(texts, words, percent)), "candidate_groups")

    # Equal sets are one from here on: the one with the smallest id stands for them.
    members = groups.join(sized, groups.node == sized.doc_id)
    members = materialise(members.groupBy("root", "sum_a", "sum_b", "n_shingles").agg(F.min("doc_id").alias("doc_id")), "members")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams = _lists([np.sort(s.view(np.int64)).view(np.uint64) for s in shingle_sets(batch.column("text"), words)])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), grams], [*kept, "grams"])

    # A group is dealt to tasks in blocks, so a very large one does not stay in one task.
    kept = ["root", "block", "blocks", "doc_id"]
    counted = members.groupBy("root").count().where("count > 1")
    counted = counted.select("root", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block")
    several = materialise(members.join(counted, "root").select("root", block, "blocks", "doc_id"), "several")
    sets = several.join(wanted_rows(texts, several), "doc_id").select(*kept, "text").mapInArrow(to_sets, "root long, block int, blocks int, doc_id long, grams array<long>")
    sets = materialise(sets, "sets")
    measured = materialise(measured_sets(sets, group_pivots(sets), percent), "measured_sets")
    discard(sets)
    to_pivot = measured.where("linked").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
    classes = connected_components(to_pivot.union(other_links(measured, percent)))
    discard(measured)

    named = sized.join(groups, sized.doc_id == groups.node, "left").select("doc_id", "n_shingles", "sum_a", "sum_b", "root")
    member = members.withColumnRenamed("doc_id", "set_id")
    named = named.join(member, ["root", "sum_a", "sum_b", "n_shingles"], "left")
    named = named.join(classes.select(F.col("node").alias("set_id"), F.col("root").alias("class")), "set_id", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("class", "set_id", "doc_id").alias("component_id")).union(nameless)
