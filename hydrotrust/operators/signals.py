"""Signals found across contracts: purchases split in parts, and words that tell a sector's contracts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.functions.text import fold_text
from hydrotrust.operators.classify import CODE_LEVELS, add_sector_flags, is_sector, sector_code_levels

CALL = "tender_publications_firstcallfortenderdate"


def split_purchases(contracts: DataFrame, within: timedelta = timedelta(days=30)) -> DataFrame:
    """Contracts called shortly after others with the same buyer, bidder and two-digit code.

    A contract's set is itself and those called at most ``within`` before it or at
    the same moment.  The history of a buyer and bidder is cut into periods of
    that length: a contract is counted in its own period and seen in the next one,
    so a pair with very many contracts is spread over many tasks.
    """
    micros = within // timedelta(microseconds=1)
    called = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(CALL))
    related = contracts.select(
        "contract_id", "country", fold_text(F.col("buyer_name")).alias("buyer"), fold_text(F.col("bidder_name")).alias("bidder"),
        F.substring("tender_cpvs", 1, 2).alias("division"), called.alias("called"), F.col(CALL).alias("call"), "tender_finalprice",
    ).dropna(subset=["buyer", "bidder", "division", "called"])
    period = F.floor(F.col("called") / micros)
    seen = related.withColumn("own", period).withColumn("period", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    together = (
        Window.partitionBy("country", "buyer", "bidder", "division", "period").orderBy("called").rangeBetween(-micros, 0)
    )
    sets = seen.select(
        "contract_id", "own", "period",
        F.count(F.lit(1)).over(together).alias("n_together"),
        F.min("call").over(together).alias("first_call"),
        F.coalesce(F.sum("tender_finalprice").over(together), F.lit(0.0)).alias("value_together"),
        F.max("tender_finalprice").over(together).alias("largest_price"),
    )
    return sets.where("period = own AND n_together > 1").drop("own", "period")


def keyword_evidence(contracts: DataFrame, codes: DataFrame, config: IndexConfig = DEFAULT) -> DataFrame:
    """Per field and word: contracts with it, those with a listed code, and those that the sector rules leave out.

    A contract counts once per field and word.  Texts are cut into words before
    the shuffle, which carries counts combined map-side.
    """
    levels = tuple(level for level in CODE_LEVELS if level[0] == "water_cpv_8")
    flagged = sector_code_levels(add_sector_flags(contracts, codes, config), codes, levels)
    fields = {"title": "title_folded", "buyer": "buyer_folded", "bidder": "bidder_folded"}
    texts = F.array(*[F.struct(F.lit(name).alias("field"), F.col(c).alias("text")) for name, c in fields.items()])
    listed, outside = F.col("water_cpv_8") == 1, ~is_sector(flagged)
    rows = flagged.select(listed.alias("listed"), outside.alias("outside"), F.explode(texts).alias("t"))
    words = F.array_distinct(F.regexp_extract_all("t.text", F.lit(r"\p{L}+"), F.lit(0)))
    found = rows.select("listed", "outside", "t.field", F.explode(words).alias("word"))
    return found.groupBy("field", "word").agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.count_if("listed").alias("n_listed"),
        F.count_if("outside").alias("n_outside"),
        F.count_if(F.col("listed") & F.col("outside")).alias("n_outside_listed"),
    )
