"""Whole-day periods between tender dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed whole days from ``start`` to ``end``: seconds floored to days.

    ``datediff`` would count 23:00 to 01:00 as one day; flooring the elapsed
    seconds does not.  NULL when either date is NULL.
    """
    seconds = F.timestamp_diff("SECOND", start, end)
    return F.floor(seconds / F.lit(86400)).cast("int")


def advert_days(call: Column, deadline: Column, max_days: int = 365) -> Column:
    """Advertisement period: negative becomes 0, over ``max_days`` is NULL."""
    days = whole_days(call, deadline)
    return F.when(days > F.lit(max_days), F.lit(None).cast("int")).when(days < 0, F.lit(0)).otherwise(days)


def decision_days(deadline: Column, award: Column, max_days: int = 365) -> Column:
    """Decision period: NULL outside 1..``max_days``."""
    days = whole_days(deadline, award)
    return F.when(days.between(1, max_days), days)
