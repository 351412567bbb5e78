"""Equal-count buckets (``ntile``) over a whole table without ranking its rows.

``ntile`` over an unpartitioned window sorts every row in one task.  Buckets of
rows ordered by ``(value, id)`` are fully described by the first row of each
one, at most ``n`` pairs per column.  Those pairs are exact order statistics,
found by narrowing the range that holds them:

1. One aggregate gives each column's row count and its range of values and ids.
2. The range around a wanted rank is cut into equal cells, the rows per cell are
   counted, and the cell that holds the rank becomes the next range.  First the
   value is found like this, then the id among the rows with that value.  Every
   pass is a count with map-side combining that serves all columns and ranks at
   once and returns a few thousand rows at most, whatever the table's size.
3. A row's bucket is the number of first rows that are not after it: a
   projection.  No row is shuffled, and one value holding a third of all rows
   costs nothing extra.

The pairs can be stored and applied to rows that were not ranked themselves,
so that scores of later or older records follow the same bands.

Buckets follow SQL ``ntile``: sizes differ by at most one, larger buckets first,
rows ordered by value and then id; NULL values get no bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: First ``(value, id)`` of each bucket, in order, per column.
Bounds = dict[str, list[tuple[int, int]]]

# A range is cut into at most 2**CELL_BITS + 1 cells per pass.
CELL_BITS = 12

BANDS_DDL = "measure string, bucket int, first_value bigint, first_id bigint"


def bucket_starts(total: int, n: int) -> list[int]:
    """1-based rank of the first row of every bucket that has rows."""
    size, larger = divmod(total, n)
    return [j * size + min(j, larger) + 1 for j in range(min(n, total))]


@dataclass
class _Search:
    """The row with rank ``rank`` among the rows of ``column`` whose value, or id, is within a range."""

    column: str
    rank: int
    low: int
    high: int
    value: int | None = None  # set once the value is known and its rows' ids are searched
    shift: int = field(default=0, compare=False)

    def cell_range(self, cell: int) -> tuple[int, int]:
        first = cell << self.shift
        return max(self.low, first), min(self.high, first + (1 << self.shift) - 1)


def _narrow(df: DataFrame, searches: list[_Search], id_col: str, cell_bits: int) -> None:
    """Find the value, or the id, of every search, one counting pass per ``cell_bits`` bits of its range."""
    while open_searches := [s for s in searches if s.low < s.high]:
        # Ranges of one column are the same or disjoint, so a row belongs to one of them at most.
        ranges: dict[tuple, int] = {}
        cells: dict[str, list[str]] = {}
        for s in open_searches:
            s.shift = max(0, (s.high - s.low).bit_length() - cell_bits)
            key = (s.column, s.value, s.low, s.high)
            if key not in ranges:
                ranges[key] = len(ranges)
                searched = f"`{s.column}`" if s.value is None else f"`{id_col}`"
                within = f"{searched} BETWEEN {s.low}L AND {s.high}L"
                if s.value is not None:
                    within += f" AND `{s.column}` = {s.value}L"
                cell = f"shiftright(CAST({searched} AS BIGINT), {s.shift})"
                cells.setdefault(s.column, []).append(
                    f"WHEN {within} THEN named_struct('part', {ranges[key]}, 'cell', {cell})"
                )
        found = F.expr("array(" + ", ".join(f"CASE {' '.join(whens)} END" for whens in cells.values()) + ")")
        counts: dict[int, list[tuple[int, int]]] = {}
        rows = df.select(F.explode(found).alias("at")).where("at IS NOT NULL").groupBy("at.part", "at.cell").count()
        for part, cell, rows_in_cell in rows.collect():
            counts.setdefault(part, []).append((cell, rows_in_cell))
        ordered = {part: sorted(found_cells) for part, found_cells in counts.items()}
        for s in open_searches:
            for cell, rows_in_cell in ordered[ranges[s.column, s.value, s.low, s.high]]:
                if s.rank <= rows_in_cell:
                    s.low, s.high = s.cell_range(cell)
                    break
                s.rank -= rows_in_cell


def _value_searches(df: DataFrame, columns: Sequence[str], id_col: str, n: int, cell_bits: int):
    """Searches for the first row of every bucket, their values found, and each column's range of ids."""
    aggs = []
    for i, c in enumerate(columns):
        key = F.when(F.col(c).isNotNull(), F.col(id_col))
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"low{i}"), F.max(c).alias(f"high{i}"),
                 F.min(key).alias(f"first{i}"), F.max(key).alias(f"last{i}")]
    row = df.agg(*aggs).collect()[0]
    searches = [
        _Search(c, rank, int(row[f"low{i}"]), int(row[f"high{i}"]))
        for i, c in enumerate(columns) for rank in bucket_starts(row[f"n{i}"], n)
    ]
    _narrow(df, searches, id_col, cell_bits)
    return searches, {c: (row[f"first{i}"], row[f"last{i}"]) for i, c in enumerate(columns)}


def bucket_bounds(
    df: DataFrame, columns: Sequence[str], id_col: str, n: int = 10, cell_bits: int = CELL_BITS
) -> Bounds:
    """The first ``(value, id)`` of every bucket of each integer column, exactly.

    ``df`` is scanned a few times, so pass a written table.  ``id_col`` is an
    integer that differs between rows.  A column without values has no bounds.
    """
    searches, ids = _value_searches(df, columns, id_col, n, cell_bits)
    for s in searches:
        s.value = s.low
    # Ranks so far count from the first row with the value that was found.
    for s in searches:
        s.low, s.high = ids[s.column]
    _narrow(df, searches, id_col, cell_bits)
    return {c: [(s.value, s.low) for s in searches if s.column == c] for c in columns}


def approx_bucket_bounds(
    df: DataFrame, columns: Sequence[str], id_col: str, n: int = 10, accuracy: int = 10_000,
    cell_bits: int = CELL_BITS,
) -> Bounds:
    """As :func:`bucket_bounds`, with the ids from one ``percentile_approx`` sketch per value.

    The values are exact, so a row can only land in a neighbouring bucket if its
    rank lies within ``rows / accuracy`` of a boundary.
    """
    searches, _ = _value_searches(df, columns, id_col, n, cell_bits)
    if not searches:
        return {c: [] for c in columns}
    wanted = sorted({(s.column, s.low) for s in searches})
    same = {key: F.when(F.col(key[0]) == F.lit(key[1]), F.col(id_col)) for key in wanted}
    rows = df.agg(*[F.count(same[key]).alias(f"n{i}") for i, key in enumerate(wanted)]).collect()[0]
    count = {key: rows[f"n{i}"] for i, key in enumerate(wanted)}
    shares = {key: [s.rank / count[key] for s in searches if (s.column, s.low) == key] for key in wanted}
    cuts = df.agg(
        *[F.percentile_approx(same[key], shares[key], accuracy).alias(f"c{i}") for i, key in enumerate(wanted)]
    ).collect()[0]
    bounds: Bounds = {c: [] for c in columns}
    for i, (column, value) in enumerate(wanted):
        bounds[column] += [(value, cut) for cut in cuts[f"c{i}"]]
    return bounds


def bucket_of(value: Column, key: Column, bounds: Sequence[tuple[int, int]]) -> Column:
    """The last bucket whose first row is not after ``(value, key)``; the first one if there is none.

    For the rows that the bounds were found on this is their ``ntile``.
    """
    bucket = F.lit(1)
    for first_value, first_id in bounds[1:]:
        after = (value > first_value) | ((value == first_value) & (key >= F.lit(first_id)))
        bucket = bucket + after.cast("int")
    return F.when(value.isNotNull(), bucket).cast("int")


def add_buckets(df: DataFrame, names: Mapping[str, str], id_col: str, bounds: Bounds) -> DataFrame:
    """Add a bucket column for each entry ``value column: new column`` of ``names``: a projection."""
    return df.withColumns({out: bucket_of(F.col(c), F.col(id_col), bounds[c]) for c, out in names.items()})


def add_ntile(
    df: DataFrame, value_col: str, id_col: str, out_col: str, n: int = 10, cell_bits: int = CELL_BITS
) -> DataFrame:
    """Add ``out_col`` = exact ``ntile(n)`` over non-NULL ``value_col`` ordered by (value, id)."""
    return add_buckets(df, {value_col: out_col}, id_col, bucket_bounds(df, [value_col], id_col, n, cell_bits))


def bands_table(spark: SparkSession, bounds: Bounds) -> DataFrame:
    """The bounds as rows, to be stored for records that are scored later."""
    rows = [(c, j, *first) for c, firsts in bounds.items() for j, first in enumerate(firsts, 1)]
    return spark.createDataFrame(rows, BANDS_DDL)


def read_bands(bands: DataFrame, columns: Sequence[str]) -> Bounds:
    """The bounds that :func:`bands_table` stored, one row per bucket of a column."""
    found: Bounds = {c: [] for c in columns}
    for row in sorted(bands.where(F.col("measure").isin(*columns)).collect(), key=lambda r: (r.measure, r.bucket)):
        found[row.measure].append((row.first_value, row.first_id))
    return found
