"""Red-flag scoring of contracts: periods, deciles, flags, risk and integrity.

All contracts are scored before any sector or area filter, because the decile
bands of the two period flags are computed over the whole feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.functions import flags
from hydrotrust.functions.arith import row_mean
from hydrotrust.functions.periods import advert_days, decision_days
from hydrotrust.operators.deciles import Bounds, add_buckets, approx_bucket_bounds, bucket_bounds
from hydrotrust.session import materialise

FLAG_COLUMNS = ("singleb", "ncft", "corr_proc", "corr_submp", "corr_decp")

SCORE_COLUMNS = (
    "contract_id",
    "advert_days",
    "decision_days",
    "submp10",
    "decp10",
    "singleb",
    "ncft",
    "corr_proc",
    "corr_submp",
    "corr_decp",
    "cri",
    "cri_integrity",
)


def add_periods_and_flags(contracts: DataFrame, config: IndexConfig = DEFAULT) -> DataFrame:
    """Periods and the three flags that need no ranking (a projection only)."""
    call = F.col("tender_publications_firstcallfortenderdate")
    deadline = F.col("tender_biddeadline")
    award = F.col("tender_publications_firstdcontractawarddate")
    return contracts.withColumns(
        {
            "advert_days": advert_days(call, deadline, config.max_period_days),
            "decision_days": decision_days(deadline, award, config.max_period_days),
            "singleb": flags.single_bid_flag(F.col("tender_recordedbidscount")),
            "ncft": flags.no_call_flag(deadline, F.col("tender_isawarded")),
            "corr_proc": flags.procedure_flag(
                F.col("tender_proceduretype"), config.procedure_open, config.procedure_medium, config.procedure_high
            ),
        }
    )


def add_risk_from_deciles(df: DataFrame) -> DataFrame:
    """Period flags from the deciles, then ``cri`` and ``cri_integrity``."""
    scored = df.withColumns(
        {
            "corr_submp": flags.advert_flag(F.col("submp10")),
            "corr_decp": flags.decision_flag(F.col("decp10")),
        }
    )
    cri = row_mean([flags.sentinel_to_null(F.col(c)) for c in FLAG_COLUMNS])
    return scored.withColumn("cri", cri).withColumn("cri_integrity", F.lit(100.0) - F.col("cri"))


# Columns of a flagged table before the deciles: the key, periods and rank-free flags.
FLAGGED_BASE = ("contract_id", "advert_days", "decision_days", "singleb", "ncft", "corr_proc")


def flagged_table(contracts: DataFrame, config: IndexConfig = DEFAULT, keep: Sequence[str] | None = None) -> DataFrame:
    """Periods and rank-free flags, materialised with ``keep`` input columns (all when None).

    The decile step reads this table a few times, so it is written once below
    the shared checkpoint folder.  Naming the input columns a job needs keeps
    long text it never reads out of that write.
    """
    flagged = add_periods_and_flags(contracts, config)
    if keep is not None:
        flagged = flagged.select(*FLAGGED_BASE, *[c for c in keep if c not in FLAGGED_BASE])
    return materialise(flagged, "scored_contracts")


#: The ranked periods and the column that holds each one's decile.
DECILES = {"advert_days": "submp10", "decision_days": "decp10"}


def score_on_bands(flagged: DataFrame, bands: Bounds) -> DataFrame:
    """Flagged rows with the deciles that ``bands`` give them, all flags, ``cri`` and ``cri_integrity``.

    The rows need not be those that the bands were found on: a superseded or a
    later record takes the decile of the last banded contract that is not after it.
    """
    return add_risk_from_deciles(add_buckets(flagged, DECILES, "contract_id", bands))


def period_bands(flagged: DataFrame) -> Bounds:
    """The exact decile bands of both periods over all rows of ``flagged``."""
    return bucket_bounds(flagged, list(DECILES), "contract_id")


def score_contracts(contracts: DataFrame, config: IndexConfig = DEFAULT, keep: Sequence[str] | None = None) -> DataFrame:
    """The ``keep`` input columns (all when None) plus the periods, deciles, flags, ``cri`` and ``cri_integrity``.

    ``contracts`` must hold one row per ``contract_id``.
    """
    flagged = flagged_table(contracts, config, keep)
    return score_on_bands(flagged, period_bands(flagged))


def score_contracts_approx(
    contracts: DataFrame, config: IndexConfig = DEFAULT, accuracy: int = 10_000, keep: Sequence[str] | None = None
) -> DataFrame:
    """As :func:`score_contracts`, with deciles split approximately inside tied periods.

    Every column but the two deciles and what follows from them is exact.
    """
    flagged = flagged_table(contracts, config, keep)
    return score_on_bands(flagged, approx_bucket_bounds(flagged, list(DECILES), "contract_id", accuracy=accuracy))


def revision_scores(tenders: DataFrame, config: IndexConfig = DEFAULT) -> DataFrame:
    """Every delivered revision once, with its full score and whether it is the contract's current one.

    Only current rows define the decile bands, so a superseded revision changes
    no other row.  Flags are set before the shuffle, which leaves fixed-width
    rows whose repeats are combined map-side; the current revision then comes
    from a window over a contract's few distinct revisions.
    """
    flagged = add_periods_and_flags(tenders, config)
    values = [c for c in FLAGGED_BASE if c != "contract_id"]
    once = flagged.groupBy("contract_id", "revision").agg(
        F.max("recorded_at").alias("recorded_at"), *[F.max_by(c, "recorded_at").alias(c) for c in values]
    )
    latest = F.max("revision").over(Window.partitionBy("contract_id"))
    revisions = materialise(once.withColumn("is_current", F.col("revision") == latest), "revisions")
    return score_on_bands(revisions, period_bands(revisions.where("is_current")))
