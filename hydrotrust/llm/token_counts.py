"""Token totals by source, language and tokenizer version, kept up to date by batches.

A batch holds signed rows: +1 for a document that comes, -1 for one that goes, and
both, with the old and the new count, for one that is revised.  Totals add up, so a
batch is stored as its own sums and nothing stored is read to commit it.  A batch
that is committed again, after a failure or by mistake, counts once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


def inserts(counted: DataFrame) -> DataFrame:
    """Signed rows for new documents, from rows with the keys and ``n_tokens``."""
    return counted.select(*KEYS, "n_tokens", F.lit(1).alias("sign"))


def removals(counted: DataFrame) -> DataFrame:
    """Signed rows for documents that go, with the keys and ``n_tokens`` they were delivered with."""
    return counted.select(*KEYS, "n_tokens", F.lit(-1).alias("sign"))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed rows that turn one state of the documents into another.

    Both have ``doc_id``, the keys and ``n_tokens``.  Documents of which nothing
    changed give no row.
    """
    row = F.struct(*KEYS, "n_tokens")
    old = before.select("doc_id", row.alias("old"))
    new = after.select("doc_id", row.alias("new"))
    changed = old.join(new, "doc_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    signed = F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("row"))
    )
    rows = changed.select(F.explode(signed).alias("change")).where("change.row is not null")
    return rows.select("change.row.*", "change.sign")


def commit_batch(signed: DataFrame, ledger: str, batch: str) -> None:
    """Store the sums of a batch of signed rows in the folder ``ledger``.

    Null counts are 0; null keys are keys of their own.
    """
    sums = signed.groupBy(*KEYS).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("tokens")
    )
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)}).write.mode("append").parquet(ledger)


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``documents`` and ``tokens`` for each source, language and tokenizer version.

    Of a batch committed several times the first attempt counts.  Keys without
    documents left are dropped.
    """
    rows = spark.read.schema(SCHEMA).parquet(ledger)
    first = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    totals = rows.join(first, ["batch", "attempt"]).groupBy(*KEYS)
    totals = totals.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents <> 0 or tokens <> 0")
