"""The five corruption red flags, each scored 0, 50 or 100, with 99 for unknown.

99 is a category of its own when flags are validated by regression, and is
treated as missing when flags are averaged into the risk score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrotrust.config import PROCEDURE_HIGH, PROCEDURE_MEDIUM, PROCEDURE_OPEN

UNKNOWN = 99


def single_bid_flag(bids: Column) -> Column:
    """``singleb``: more than one bid scores 0, one or none 100, unknown 99."""
    return F.when(bids.isNull(), F.lit(UNKNOWN)).when(bids > 1, F.lit(0)).otherwise(F.lit(100))


def no_call_flag(deadline: Column, awarded: Column) -> Column:
    """``ncft``: awarded without a bid deadline scores 100, anything else 0."""
    return F.when(deadline.isNull() & (awarded == F.lit(True)), F.lit(100)).otherwise(F.lit(0))


def procedure_flag(
    proc_type: Column,
    open_types: Sequence[str] = PROCEDURE_OPEN,
    medium_types: Sequence[str] = PROCEDURE_MEDIUM,
    high_types: Sequence[str] = PROCEDURE_HIGH,
) -> Column:
    """``corr_proc``: open 0, restricted-ish 50, restricted 100, other or NULL 99."""
    return (
        F.when(proc_type.isin(*open_types), F.lit(0))
        .when(proc_type.isin(*medium_types), F.lit(50))
        .when(proc_type.isin(*high_types), F.lit(100))
        .otherwise(F.lit(UNKNOWN))
    )


def advert_flag(decile: Column) -> Column:
    """``corr_submp``: decile 1 scores 0, 2-6 50, 7-10 100; NULL 99. Long adverts are riskier."""
    return (
        F.when(decile == 1, F.lit(0))
        .when(decile.between(2, 6), F.lit(50))
        .when(decile.between(7, 10), F.lit(100))
        .otherwise(F.lit(UNKNOWN))
    )


def decision_flag(decile: Column) -> Column:
    """``corr_decp``: deciles 1-4 score 50, 5-8 100, 9-10 0; NULL 99. Not monotonic."""
    return (
        F.when(decile.between(1, 4), F.lit(50))
        .when(decile.between(5, 8), F.lit(100))
        .when(decile.between(9, 10), F.lit(0))
        .otherwise(F.lit(UNKNOWN))
    )


def sentinel_to_null(flag: Column) -> Column:
    """A flag as a number with the unknown level 99 turned into NULL."""
    return F.nullif(flag, F.lit(UNKNOWN)).cast("double")
