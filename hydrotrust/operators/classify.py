"""Water-sector classification of contracts by procurement code and keyword."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.functions.text import fold_text, keyword_match
from hydrotrust.operators.lookups import bounded_columns

# Contract columns the sector rules, pillar classes and area-year roll-ups read.
SECTOR_INPUTS = ("country", "buyer_city", "buyer_name", "bidder_name", "tender_title", "tender_cpvs",
                 "tender_year", "tender_finalprice")

CODE_LEVELS = (("water_cpv", "cpv_full", None), ("water_cpv_8", "cpv_short_8", 8),
               ("water_cpv_6", "cpv_short_6", 6), ("water_cpv_4", "cpv_short_4", 4),
               ("water_cpv_2", "cpv_short_2", 2))


def code_prefix(code: Column, length: int | None) -> Column:
    """The first ``length`` characters of a code (the whole code if shorter)."""
    return code if length is None else F.substring(code, 1, length)


def _membership(
    contracts: DataFrame, codes: DataFrame, out: str, lookup_col: str, length: int | None, listed: list | None
) -> DataFrame:
    """Add ``out`` = 1 when the code prefix is listed in ``codes[lookup_col]``.

    The lookup is deduplicated first, so repeated rows never add output rows.
    A lookup of bounded size becomes a literal hash set inside the projection;
    a larger one is joined on its distinct keys and AQE picks the strategy from
    the measured size.
    """
    prefix = code_prefix(F.col("tender_cpvs"), length)
    if listed is not None:
        hit = prefix.isin(*listed) if listed else F.lit(False)
        return contracts.withColumn(out, F.when(hit, F.lit(1)).otherwise(F.lit(0)))
    keys = codes.select(F.col(lookup_col).alias(f"__key_{out}")).where(F.col(f"__key_{out}").isNotNull()).distinct()
    joined = contracts.join(keys, prefix == F.col(f"__key_{out}"), "left")
    return joined.withColumn(out, F.when(F.col(f"__key_{out}").isNotNull(), 1).otherwise(0)).drop(f"__key_{out}")


def listed_codes(codes: DataFrame, levels: tuple = CODE_LEVELS) -> dict[str, list | None]:
    """Distinct codes per lookup column (None where too many to inline), in one job."""
    return bounded_columns(codes, [lookup_col for _, lookup_col, _ in levels])


def sector_code_levels(
    contracts: DataFrame, codes: DataFrame, levels: tuple = CODE_LEVELS, listed: dict | None = None
) -> DataFrame:
    """Flags for the code listed at full, 8, 6, 4 and 2-character length; NULL code gives 0."""
    listed = listed if listed is not None else listed_codes(codes, levels)
    out = contracts
    for name, lookup_col, length in levels:
        out = _membership(out, codes, name, lookup_col, length, listed[lookup_col])
    return out


def add_folded_text(contracts: DataFrame) -> DataFrame:
    """Folded title, buyer and bidder text the keyword rules match on."""
    return contracts.withColumns(
        {
            "title_folded": fold_text(F.col("tender_title")),
            "buyer_folded": fold_text(F.col("buyer_name")),
            "bidder_folded": fold_text(F.col("bidder_name")),
        }
    )


def add_sector_flags(
    scored: DataFrame, codes: DataFrame, config: IndexConfig = DEFAULT, listed: dict | None = None
) -> DataFrame:
    """Code, buyer, bidder and title match flags (0/1) on folded text."""
    folded = add_folded_text(scored)
    with_code = sector_code_levels(folded, codes, levels=(CODE_LEVELS[0],), listed=listed)
    return with_code.withColumns(
        {
            "water_buyername": keyword_match(F.col("buyer_folded"), config.organisation_any, config.organisation_all),
            "water_biddername": keyword_match(F.col("bidder_folded"), config.organisation_any, config.organisation_all),
            "water_tendertitle": keyword_match(F.col("title_folded"), config.title_any, config.title_all),
        }
    )


def is_sector(df: DataFrame) -> Column:
    """A sector contract matches on code, buyer, title or bidder."""
    return (
        (F.col("water_cpv") == 1)
        | (F.col("water_buyername") == 1)
        | (F.col("water_tendertitle") == 1)
        | (F.col("water_biddername") == 1)
    )


def add_pillar_classes(sector: DataFrame, config: IndexConfig = DEFAULT) -> DataFrame:
    """Investment, operations, interactions and pipe classes (0/1; may overlap).

    Codes compare as strings; interactions is the bidder match.
    """
    division = F.substring(F.col("tender_cpvs"), 1, 2)
    code8 = F.substring(F.col("tender_cpvs"), 1, 8)
    pipe_title = keyword_match(F.col("title_folded"), config.pipe_title_any)
    return sector.withColumns(
        {
            "inv_contract": F.when(division.isin(*config.investment_divisions), 1).otherwise(0),
            "op_contract": F.when(division.isin(*config.operations_divisions), 1).otherwise(0),
            "inter_contract": F.col("water_biddername"),
            "pipe_contract": F.when(code8.isin(*config.pipe_codes) | (pipe_title == 1), 1).otherwise(0),
        }
    )


def sector_contracts(scored: DataFrame, codes: DataFrame, config: IndexConfig = DEFAULT) -> DataFrame:
    """Scored contracts that match the sector, with match flags, classes and panel keys."""
    flagged = add_sector_flags(scored, codes, config)
    sector = flagged.where(is_sector(flagged))
    return add_pillar_classes(sector, config).withColumns(
        {"settlement_name": F.col("buyer_city"), "year": F.col("tender_year")}
    )


def top_areas(sector: DataFrame, k: int = 10, minimum: int = 10) -> DataFrame:
    """Cities with at least ``minimum`` sector contracts, the ``k`` largest ranked 1..k.

    Ties break by city name ascending, NULL last.  The aggregate has one row per
    city and is combined map-side before its shuffle; the final sort holds at
    most one row per city.
    """
    counts = sector.groupBy("buyer_city").agg(F.count(F.lit(1)).alias("n_water_contracts"))
    kept = counts.where(F.col("n_water_contracts") >= minimum)
    ranked = kept.orderBy(F.col("n_water_contracts").desc(), F.col("buyer_city").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("n_water_contracts").desc(), F.col("buyer_city").asc_nulls_last())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def select_areas(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep sector contracts or panel rows of the named areas (names compare exactly)."""
    return rows.where(F.col("settlement_name").isin(*names))
