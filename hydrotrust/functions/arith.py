"""Row-wise arithmetic that treats missing values the way the index needs.

Division by zero, logarithms of non-positive numbers and empty means give NULL
directly, never an infinity or NaN that would poison a later average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def ln_positive(col: Column) -> Column:
    """Natural log, NULL for zero, negative or NULL input."""
    return F.when(col > 0, F.ln(col))


def row_mean(cols: Sequence[Column]) -> Column:
    """Mean of a row's non-NULL values; NULL if all are NULL."""
    total = None
    count = None
    for c in cols:
        value = F.coalesce(c.cast("double"), F.lit(0.0))
        present = c.isNotNull().cast("int")
        total = value if total is None else total + value
        count = present if count is None else count + present
    return F.when(count > 0, total / count)


def row_count_present(cols: Sequence[Column]) -> Column:
    """How many of ``cols`` are non-NULL in a row."""
    count = None
    for c in cols:
        present = c.isNotNull().cast("int")
        count = present if count is None else count + present
    return count


def weighted_mean(cols: Sequence[Column], weights: Sequence[float | Column]) -> Column:
    """``sum(w * x) / sum(w)`` per row; the caller decides how NULLs were filled."""
    num = None
    den = None
    for c, w in zip(cols, weights, strict=True):
        wc = w if isinstance(w, Column) else F.lit(float(w))
        num = c * wc if num is None else num + c * wc
        den = wc if den is None else den + wc
    return safe_div(num, den)


def scrub_non_finite(col: Column) -> Column:
    """NaN and infinities become NULL."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)
