"""Monitoring tables: buyer and bidder profiles, flag prevalence and feed quality.

All of them are single aggregations with map-side combining, so a buyer or
bidder holding a large share of contracts adds one partial row per task to the
shuffle rather than all of its contracts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotrust import schemas
from hydrotrust.functions.periods import whole_days
from hydrotrust.functions.text import fold_text
from hydrotrust.operators.risk import FLAG_COLUMNS

# A well-formed procurement code: eight digits, optionally a dash and a check digit.
CODE_PATTERN = r"^[0-9]{8}(-[0-9])?$"


def _profile_aggs() -> list[Column]:
    singleb = F.col("singleb")
    return [
        F.count(F.lit(1)).alias("n_contracts"),
        F.try_divide(
            F.count(F.when(singleb == 100, F.lit(1))).cast("double"),
            F.nullif(F.count(F.when(singleb != 99, F.lit(1))), F.lit(0)).cast("double"),
        ).alias("single_bid_share"),
        F.avg("cri_integrity").alias("avg_cri_integrity"),
        F.sum(F.coalesce(F.col("tender_finalprice"), F.lit(0.0))).alias("total_value"),
    ]


def buyer_profiles(scored: DataFrame) -> DataFrame:
    """Per (country, folded buyer name): contracts, single-bid share, mean integrity, value."""
    named = scored.withColumn("buyer_folded", fold_text(F.col("buyer_name"))).where(F.col("buyer_folded").isNotNull())
    return named.groupBy("country", "buyer_folded").agg(*_profile_aggs())


def bidder_profiles(scored: DataFrame) -> DataFrame:
    """Per (country, folded bidder name): as buyers, plus the number of distinct buyers."""
    named = scored.withColumns(
        {"bidder_folded": fold_text(F.col("bidder_name")), "buyer_folded": fold_text(F.col("buyer_name"))}
    ).where(F.col("bidder_folded").isNotNull())
    aggs = _profile_aggs()
    aggs.insert(1, F.count_distinct("buyer_folded").alias("n_buyers"))
    return named.groupBy("country", "bidder_folded").agg(*aggs)


def flag_prevalence(scored: DataFrame) -> DataFrame:
    """Contracts per (year, flag, level) and their share of the year's contracts.

    The flags are stacked into (flag, level) rows and counted in one
    aggregation; the year totals come from a window over that small result.
    """
    stacked = scored.select(
        "tender_year",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("flag"), F.col(c).cast("int").alias("level")) for c in FLAG_COLUMNS])
        ).alias("f"),
    ).select("tender_year", "f.flag", "f.level")
    counts = stacked.groupBy("tender_year", "flag", "level").agg(F.count(F.lit(1)).alias("n_contracts"))
    year_total = F.sum("n_contracts").over(Window.partitionBy("tender_year", "flag"))
    return counts.withColumn("share", F.col("n_contracts") / year_total)


def procedure_audit(scored: DataFrame) -> DataFrame:
    """Each trimmed procedure type (NULL included), its frequency and its flag."""
    return scored.groupBy("tender_proceduretype").agg(
        F.count(F.lit(1)).alias("n_contracts"), F.first("corr_proc").alias("corr_proc")
    )


def sector_match_audit(sector: DataFrame) -> DataFrame:
    """Sector contracts per year and combination of the four match rules."""
    keys = ["year", "water_cpv", "water_buyername", "water_tendertitle", "water_biddername"]
    return sector.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_contracts"))


def _quality_checks() -> list[tuple[str, Column]]:
    """(check, failing-row predicate) over current contracts."""
    call = F.col("tender_publications_firstcallfortenderdate")
    deadline = F.col("tender_biddeadline")
    award = F.col("tender_publications_firstdcontractawarddate")
    advert = whole_days(call, deadline)
    decision = whole_days(deadline, award)
    checks = [(f"null:{c}", F.col(c).isNull()) for c in schemas.TENDERS.fieldNames()]
    checks += [
        ("negative_bids", F.col("tender_recordedbidscount") < 0),
        ("zero_price", F.col("tender_finalprice") == 0),
        ("negative_advert", deadline < call),
        ("long_advert", advert > 365),
        ("decision_out_of_range", deadline.isNotNull() & award.isNotNull() & ~decision.between(1, 365)),
        ("year_mismatch", F.col("tender_year") != F.year(call)),
        ("unknown_code", F.col("tender_cpvs").isNotNull() & ~F.col("tender_cpvs").rlike(CODE_PATTERN)),
    ]
    return checks


def feed_quality(raw: DataFrame, current: DataFrame) -> DataFrame:
    """Row counts of every quality check: feed-level repeats and revisions, then per-column checks.

    Rows equal in (contract_id, revision) are copies, so distinct rows are the
    distinct (contract_id, revision) pairs; every pair but a contract's highest
    is a superseded revision.
    """
    pairs = raw.groupBy("contract_id", "revision").agg(F.count(F.lit(1)).alias("copies"))
    per_contract = pairs.groupBy("contract_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    feed = per_contract.agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        (F.sum("distinct_rows") - F.count(F.lit(1))).alias("superseded_revisions"),
    )
    checks = _quality_checks()
    current_counts = current.agg(
        F.count(F.lit(1)).alias("contracts"), *[F.count_if(pred).alias(name) for name, pred in checks]
    )
    names = ["rows", "repeated_rows", "superseded_revisions"]
    feed_rows = feed.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("n_rows")) for n in names]))
    ).select("col.*")
    names2 = ["contracts"] + [n for n, _ in checks]
    cur_rows = current_counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check"), F.col(f"`{n}`").cast("long").alias("n_rows")) for n in names2])
        )
    ).select("col.*")
    return feed_rows.unionByName(cur_rows)


def quality_failures(current: DataFrame) -> DataFrame:
    """One row per (contract_id, check) that a current contract fails, for quarantine."""
    checks = _quality_checks()
    failed = F.filter(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in checks]), lambda x: x.isNotNull()
    )
    return current.select("contract_id", F.explode(failed).alias("check"))


def bidder_concentration(contracts: DataFrame, keys: Sequence[str] = ("country", "settlement_name", "year")) -> DataFrame:
    """Per group of ``keys`` (by default area-year): how concentrated contract value is among winning bidders.

    Bidders are identified by folded name within the country, as in the bidder
    profile.  Shares are of the value won by named bidders (NULL prices count
    0); contracts without a bidder count in ``n_contracts`` and
    ``n_unattributed`` only.  ``hhi`` is the sum of squared value shares (1 when
    one bidder wins everything), ``top_bidder`` the bidder with the largest
    value (ties to the smaller name) and ``top_bidder_share`` its share; all
    three are NULL when the named value is 0.

    Two aggregations, both combined map-side: per (group, bidder), then per
    group, so a dominant bidder, buyer or capital city adds one partial row per
    task to each shuffle.
    """
    keys = list(keys)
    won = (
        contracts.withColumn("bidder_folded", fold_text(F.col("bidder_name")))
        .groupBy(*keys, "bidder_folded")
        .agg(
            F.count(F.lit(1)).alias("n_won"),
            F.sum(F.coalesce(F.col("tender_finalprice"), F.lit(0.0))).alias("value_won"),
        )
    )
    named = F.col("bidder_folded").isNotNull()
    value = F.when(named, F.col("value_won"))
    per_area = won.groupBy(*keys).agg(
        F.sum("n_won").alias("n_contracts"),
        F.sum(F.when(~named, F.col("n_won")).otherwise(F.lit(0))).alias("n_unattributed"),
        F.count(F.when(named, F.lit(1))).alias("n_bidders"),
        F.sum(value).alias("named_value"),
        F.sum(value * value).alias("sum_sq"),
        F.max(value).alias("top_value"),
        F.min_by(F.col("bidder_folded"), F.when(named, F.struct(-F.col("value_won"), F.col("bidder_folded")))).alias(
            "top_bidder"
        ),
    )
    total = F.nullif(F.col("named_value"), F.lit(0.0))
    return per_area.select(
        *keys,
        "n_contracts",
        "n_unattributed",
        "n_bidders",
        F.coalesce(F.col("named_value"), F.lit(0.0)).alias("named_value"),
        F.try_divide(F.col("sum_sq"), total * total).alias("hhi"),
        F.when(total.isNotNull(), F.col("top_bidder")).alias("top_bidder"),
        F.try_divide(F.col("top_value"), total).alias("top_bidder_share"),
    )


REVISION_FLAGS = ("singleb", "ncft", "corr_proc")


def revision_changes(revisions: DataFrame) -> DataFrame:
    """Rank-free red flags of every distinct revision and which changed from the previous one.

    ``revisions`` holds feed rows with the single-bid, no-call and procedure
    flags.  Copies of a (contract, revision) collapse to the latest recorded
    one; Spark keeps one row per pair already before the shuffle.  A second
    window per contract, over its few distinct revisions, compares each with
    the next lower revision: ``prev_awarded`` tells whether that one was
    already awarded, the ``*_changed`` columns and ``n_flag_changes`` which
    flags moved.  A contract's first revision has NULL comparisons.
    """
    copies = Window.partitionBy("contract_id", "revision").orderBy(F.col("recorded_at").desc())
    distinct = revisions.withColumn("__rn", F.row_number().over(copies)).where(F.col("__rn") == 1).drop("__rn")
    w = Window.partitionBy("contract_id").orderBy("revision")
    changed = {f"{c}_changed": F.col(c) != F.lag(c).over(w) for c in REVISION_FLAGS}
    out = distinct.select(
        "contract_id",
        "revision",
        "recorded_at",
        F.lag("revision").over(w).alias("prev_revision"),
        *REVISION_FLAGS,
        F.lag("tender_isawarded").over(w).alias("prev_awarded"),
        *[e.alias(n) for n, e in changed.items()],
    )
    n_changes = None
    for name in changed:
        term = F.col(name).cast("int")
        n_changes = term if n_changes is None else n_changes + term
    return out.withColumn("n_flag_changes", n_changes)
