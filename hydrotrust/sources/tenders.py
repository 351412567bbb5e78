"""The tender feed: cleaning and the current row of every contract.

The raw feed delivers revisions of a contract in any order, repeats some rows
exactly and pads text.  A contract's current row is its highest revision; the
row is the same whatever order or file layout the feed arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrotrust import schemas
from hydrotrust.functions.text import clean_string
from hydrotrust.sources.tables import Tables, finite_numbers, read_table


def read_tenders(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Scan the raw tender feed with its declared schema."""
    return read_table(spark, data_dir, "tenders")


def clean_tenders(tenders: DataFrame) -> DataFrame:
    """Trim outer white space from every text column; empty text becomes NULL."""
    return tenders.withColumns({c: clean_string(F.col(c)) for c in schemas.TENDER_STRING_COLUMNS})


def latest_revision(df: DataFrame, key: str = "contract_id", order: str = "revision") -> DataFrame:
    """Keep the highest ``order`` row per ``key``.

    Rows equal in key and revision are copies, so which copy survives does not
    matter; ``recorded_at`` breaks the tie so the choice is still deterministic.
    One shuffle on ``key``; Spark inserts a partial per-key limit before it, so
    superseded revisions are dropped map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc(), F.col("recorded_at").desc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def current_contracts(tenders: DataFrame) -> DataFrame:
    """One clean current row per contract: highest revision, trimmed text.

    Cleaning never changes which revision wins (that depends on id, revision
    and time only), so it runs after the shuffle, on current rows only and
    with the parallelism of the shuffle rather than of the scan.
    """
    return clean_tenders(latest_revision(tenders)).select(*schemas.TENDERS.fieldNames())


def load_current_contracts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Current contracts of the raw feed in ``data_dir``, for scores and sums: a NaN price is missing."""
    return finite_numbers(current_contracts(read_tenders(spark, data_dir)))
