"""How well the lookups fit the contracts: spellings of one area, and codes found against codes listed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotrust.functions.text import WHITESPACE, fold_text
from hydrotrust.operators.classify import code_prefix, is_sector


def area_key(name: Column) -> Column:
    """The form that all spellings of an area share: folded text with single spaces."""
    return F.regexp_replace(fold_text(name), f"[{WHITESPACE}]+", " ")


def area_spellings(sector: DataFrame, pipe_lengths: DataFrame, surveys: DataFrame) -> DataFrame:
    """Every spelling of the areas that have more than one, with what is recorded under it.

    An area is a country and a key with sector contracts.  The lookups name no
    country, so their spellings belong to every country with that area.  Rows are
    counted per spelling before anything is joined; names are free of outer
    white space, and NULL and empty ones are left out.
    """
    measures = ("n_contracts", "length_years", "survey_years")

    def counted(rows: DataFrame, measure: str, count: Column, *keys: str) -> DataFrame:
        counts = rows.where("settlement_name <> ''").groupBy(*keys, "settlement_name").agg(count.alias(measure))
        return counts.withColumns({m: F.lit(0).cast("long") for m in measures if m != measure})

    found = counted(sector, "n_contracts", F.count(F.lit(1)), "country").withColumn("area", area_key(F.col("settlement_name")))
    years = F.count_distinct("year")
    listed = counted(pipe_lengths, "length_years", years).unionByName(counted(surveys, "survey_years", years))
    areas = found.select("country", "area").distinct()
    listed = listed.withColumn("area", area_key(F.col("settlement_name"))).join(areas, "area")
    spellings = found.unionByName(listed).groupBy("country", "area", "settlement_name").agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    area = Window.partitionBy("country", "area")
    usual_first = area.orderBy(F.col("n_contracts").desc(), "settlement_name")
    named = spellings.withColumns(
        {"main_name": F.first("settlement_name").over(usual_first), "spellings": F.count(F.lit(1)).over(area)}
    )
    return named.where("spellings > 1").select("country", "settlement_name", "main_name", *measures)


def code_coverage(flagged: DataFrame, codes: DataFrame) -> DataFrame:
    """Contracts per eight-character code and how many the sector rules find, with every listed code.

    ``flagged`` has the sector's match flags of all contracts.  A contract is
    missed if its code is listed but no rule selects it, as when only the check
    digit differs.  Codes are counted map-side before the outer join, so a code
    that most contracts share costs no more than another.
    """
    code = code_prefix(F.col("tender_cpvs"), 8)
    outside = ~is_sector(flagged)
    found = flagged.where("tender_cpvs IS NOT NULL").groupBy(code.alias("code")).agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.sum("water_cpv").alias("n_exact"),
        F.sum("water_tendertitle").alias("n_title"),
        F.count_if(~outside).alias("n_sector"),
        F.count_if(outside).alias("n_outside"),
        F.sum(F.when(outside, F.col("tender_finalprice"))).alias("value_outside"),
    )
    listed = codes.select(F.col("cpv_short_8").alias("code"), F.lit(True).alias("listed")).distinct()
    missed = F.col("listed").isNotNull()

    def number(column: str, when: Column | None = None) -> Column:
        return F.coalesce(F.col(column) if when is None else F.when(when, F.col(column)), F.lit(0))

    return found.join(listed, "code", "full").select(
        "code",
        missed.alias("listed"),
        *[number(c).alias(c) for c in ("n_contracts", "n_exact", "n_title", "n_sector")],
        number("n_outside", missed).alias("n_missed"),
        number("value_outside", missed).cast("double").alias("value_missed"),
    )
