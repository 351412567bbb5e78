"""Streaming jobs: the current-contracts table and sector counts maintained from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.plans.common import output_folder
from hydrotrust.plans.contracts import TENDER_FEED_INGEST_SQL
from hydrotrust.plans.reference_sql import CURRENT_CTE, LOOKUPS_CTE, SCORES_CTE, SECTOR_CTE, panel_cte, with_ctes
from hydrotrust.streaming.upsert import read_current_contracts, read_sector_counts, run_tender_stream


def tender_stream_upsert(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Read the feed as a stream and upsert the current-contracts table; return the table."""
    paths = run_tender_stream(spark, data_dir, output_folder(spark, "tender_stream", output))
    return read_current_contracts(spark, paths)


def streaming_sector_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, config: IndexConfig = DEFAULT
) -> DataFrame:
    """Read the feed as a stream and maintain sector counts per area-year; return the counts."""
    paths = run_tender_stream(spark, data_dir, output_folder(spark, "tender_stream", output), config=config)
    return read_sector_counts(spark, paths)


# Reference SQL (DuckDB) stating what each job returns, for tests: once the whole
# feed has streamed through, the tables equal their batch counterparts.
TENDER_STREAM_UPSERT_SQL = TENDER_FEED_INGEST_SQL

STREAMING_SECTOR_COUNTS_SQL = with_ctes(CURRENT_CTE, SCORES_CTE, SECTOR_CTE, LOOKUPS_CTE, panel_cte()) + """
SELECT country, settlement_name, year, count_total, contract_value_total FROM panel"""
