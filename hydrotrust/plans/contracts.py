"""Contract-level jobs: ingest, risk scores, text folding and sector selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotrust import schemas
from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.operators.classify import add_folded_text, sector_code_levels as code_levels
from hydrotrust.operators.risk import SCORE_COLUMNS, revision_scores, score_contracts_approx
from hydrotrust.plans.common import output_folder, scored_contracts, sector_table, unscored_sector_table
from hydrotrust.sources.tables import read_table
from hydrotrust.sources.tenders import clean_tenders, current_contracts, load_current_contracts, read_tenders
from hydrotrust.plans.reference_sql import (
    CURRENT_CTE,
    REVISIONS_CTE,
    SCORES_CTE,
    SECTOR_CTE,
    banded_cte,
    fold_sql,
    periods_cte,
    score_cte,
    with_ctes,
)

SECTOR_COLUMNS = (
    "contract_id", "country", "settlement_name", "year", "water_cpv", "water_buyername",
    "water_biddername", "water_tendertitle", "cri_integrity", "tender_finalprice",
)


def tender_feed_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the current contracts table: one clean row per contract, highest revision.

    Returns the written table read back with its declared schema.
    """
    path = output_folder(spark, "current_contracts", output)
    current_contracts(read_tenders(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.TENDERS).parquet(path)


def contract_risk_scores(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Red flags, deciles, ``cri`` and ``cri_integrity`` of every current contract."""
    return scored_contracts(spark, data_dir, config, keep=()).select(*SCORE_COLUMNS)


def approx_risk_scores(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Risk scores with decile splits from approximate id quantiles, for very large feeds."""
    return score_contracts_approx(load_current_contracts(spark, data_dir), config, keep=()).select(*SCORE_COLUMNS)


def revision_risk_history(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """The full risk score of every revision of every contract, on the bands of the current contracts.

    Follows a score through the amendments of its record: revisions of one
    contract differ in score only if what they record differs.
    """
    scores = revision_scores(clean_tenders(read_tenders(spark, data_dir)), config)
    return scores.select("contract_id", "revision", "recorded_at", "is_current", *SCORE_COLUMNS[1:])


def normalised_tender_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded title, buyer and bidder text of every current contract."""
    folded = add_folded_text(load_current_contracts(spark, data_dir))
    return folded.select("contract_id", "title_folded", "buyer_folded", "bidder_folded")


def sector_code_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each contract's code is listed at full, 8, 6, 4 and 2-character length."""
    codes = read_table(spark, data_dir, "cpv_codes")
    flagged = code_levels(load_current_contracts(spark, data_dir), codes)
    return flagged.select("contract_id", "water_cpv", "water_cpv_8", "water_cpv_6", "water_cpv_4", "water_cpv_2")


def sector_contracts(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Water-sector contracts with their four match flags and integrity score."""
    return sector_table(spark, data_dir, config).select(*SECTOR_COLUMNS)


def contract_pillar_classes(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Investment, operations, interactions and pipe class of each sector contract."""
    return unscored_sector_table(spark, data_dir, config).select(
        "contract_id", "inv_contract", "op_contract", "inter_contract", "pipe_contract"
    )


def period_decile_bands(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Size and day range of each advert and decision decile."""
    scores = scored_contracts(spark, data_dir, config, keep=())
    long = scores.select(
        F.explode(
            F.array(
                F.struct(F.lit("advert").alias("measure"), F.col("submp10").alias("decile"),
                         F.col("advert_days").alias("days")),
                F.struct(F.lit("decision").alias("measure"), F.col("decp10").alias("decile"),
                         F.col("decision_days").alias("days")),
            )
        ).alias("m")
    ).select("m.*")
    return (
        long.where(F.col("decile").isNotNull())
        .groupBy("measure", "decile")
        .agg(
            F.count(F.lit(1)).alias("n_contracts"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
        )
    )


# Reference SQL (DuckDB) stating what each job returns, for tests.

CONTRACT_RISK_SCORES_SQL = with_ctes(CURRENT_CTE, SCORES_CTE) + """
SELECT contract_id, advert_days, decision_days, submp10::INT AS submp10, decp10::INT AS decp10, singleb, ncft,
       corr_proc, corr_submp, corr_decp, cri, cri_integrity
FROM scores"""

REVISION_RISK_HISTORY_SQL = with_ctes(
    CURRENT_CTE,
    SCORES_CTE,
    REVISIONS_CTE,
    periods_cte("revisions", "revision_periods"),
    banded_cte("revision_periods", "revision_bands"),
    score_cte("revision_bands", "revision_scores"),
) + """
SELECT contract_id, revision, recorded_at, revision = max(revision) OVER (PARTITION BY contract_id) AS is_current,
       advert_days, decision_days, submp10::INT AS submp10, decp10::INT AS decp10, singleb, ncft, corr_proc,
       corr_submp, corr_decp, cri, cri_integrity
FROM revision_scores"""

TENDER_FEED_INGEST_SQL = with_ctes(CURRENT_CTE) + "\nSELECT * FROM current"

NORMALISED_TENDER_TEXT_SQL = with_ctes(CURRENT_CTE) + f"""
SELECT contract_id, {fold_sql('tender_title')} AS title_folded, {fold_sql('buyer_name')} AS buyer_folded,
       {fold_sql('bidder_name')} AS bidder_folded
FROM current"""

SECTOR_CODE_LEVELS_SQL = with_ctes(CURRENT_CTE) + """
SELECT contract_id,
  CASE WHEN tender_cpvs IN (SELECT cpv_full FROM cpv_codes) THEN 1 ELSE 0 END AS water_cpv,
  CASE WHEN substr(tender_cpvs, 1, 8) IN (SELECT cpv_short_8 FROM cpv_codes) THEN 1 ELSE 0 END AS water_cpv_8,
  CASE WHEN substr(tender_cpvs, 1, 6) IN (SELECT cpv_short_6 FROM cpv_codes) THEN 1 ELSE 0 END AS water_cpv_6,
  CASE WHEN substr(tender_cpvs, 1, 4) IN (SELECT cpv_short_4 FROM cpv_codes) THEN 1 ELSE 0 END AS water_cpv_4,
  CASE WHEN substr(tender_cpvs, 1, 2) IN (SELECT cpv_short_2 FROM cpv_codes) THEN 1 ELSE 0 END AS water_cpv_2
FROM current"""

SECTOR_CONTRACTS_SQL = with_ctes(CURRENT_CTE, SCORES_CTE, SECTOR_CTE) + """
SELECT contract_id, country, settlement_name, year, water_cpv, water_buyername, water_biddername,
       water_tendertitle, cri_integrity, tender_finalprice
FROM sector"""

CONTRACT_PILLAR_CLASSES_SQL = with_ctes(CURRENT_CTE, SCORES_CTE, SECTOR_CTE) + """
SELECT contract_id, inv_contract, op_contract, inter_contract, pipe_contract FROM sector"""

PERIOD_DECILE_BANDS_SQL = with_ctes(CURRENT_CTE, SCORES_CTE) + """
SELECT 'advert' AS measure, submp10::INT AS decile, count(*) AS n_contracts, min(advert_days) AS min_days,
       max(advert_days) AS max_days
FROM scores WHERE submp10 IS NOT NULL GROUP BY submp10
UNION ALL
SELECT 'decision', decp10::INT, count(*), min(decision_days), max(decision_days)
FROM scores WHERE decp10 IS NOT NULL GROUP BY decp10"""
