"""Keep the current-contracts table and sector counts up to date from a tender stream.

The feed is read with Structured Streaming and every micro-batch is merged in
``foreachBatch``:

1. Within the batch, keep each contract's highest revision (cleaned text).
2. Look up the contract's current row *as of the earlier batches*.  The table is
   split by a hash of the contract's id and by ``batch_id``.  Every few batches the
   current rows of all earlier ones are written as a snapshot, so a batch reads
   one snapshot and the few changes since, of the splits that it touches only.
3. A batch row wins when its revision is higher than the current one (a late,
   lower revision never replaces a higher one; an exact repeat changes
   nothing).  Winning rows are written to the batch's own partition.
4. For sector counts, each change withdraws the old row's contribution from
   its (country, area, year) and adds the new row's; the per-batch deltas are
   written to the batch's own partition of the counts table.

Because a batch reads only earlier partitions and overwrites only its own,
replaying a batch after a failure writes exactly the same files, so restarts
neither lose nor repeat rows.  Reading the tables resolves them: the current
row per contract is the highest revision, and counts are the sums of deltas.
Values are summed as exact decimals so withdrawals cancel exactly.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotrust import schemas
from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.functions.arith import scrub_non_finite
from hydrotrust.operators.classify import CODE_LEVELS, SECTOR_INPUTS, add_sector_flags, is_sector, listed_codes
from hydrotrust.sources.tables import read_table, table_path
from hydrotrust.sources.tenders import current_contracts, latest_revision

COUNT_KEYS = ("country", "settlement_name", "year")
VALUE_TYPE = "decimal(38,6)"


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its progress and its two tables."""

    checkpoint: str
    contracts: str
    counts: str

    @property
    def snapshots(self) -> str:
        return f"{self.contracts}_snapshots"

    @classmethod
    def under(cls, root: str) -> StreamPaths:
        root = root.rstrip("/")
        return cls(f"{root}/_checkpoint", f"{root}/current_contracts", f"{root}/sector_counts")


def _existing(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except Exception as exc:  # an empty or missing table has nothing to read yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


_CONTRACTS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TENDERS.fields) + ", split int"

#: Splits of the current-contracts table by a hash of the contract's id.
SPLITS = 16
#: Batches between two snapshots of the table.
BATCHES_PER_SNAPSHOT = 16


def _changed_since(spark: SparkSession, paths: StreamPaths, snapshot: int, batch_id: int) -> DataFrame:
    """Rows of a snapshot (none if 0) and of the batches from it up to ``batch_id``, with their split."""
    # The condition shows the planner that there are no rows, so it plans no joins with them.
    rows = spark.createDataFrame([], _CONTRACTS_DDL).where(F.lit(False))
    if snapshot:
        rows = spark.read.schema(_CONTRACTS_DDL).parquet(f"{paths.snapshots}/before={snapshot}")
    if snapshot == batch_id:
        return rows
    batches = [f"{paths.contracts}/batch_id={i}" for i in range(snapshot, batch_id)]
    reader = spark.read.schema(f"{_CONTRACTS_DDL}, batch_id long").option("basePath", paths.contracts)
    return rows.unionByName(reader.parquet(*batches).drop("batch_id"))


def current_state(spark: SparkSession, paths: StreamPaths, batch_id: int, every: int = BATCHES_PER_SNAPSHOT) -> DataFrame:
    """Rows that were current before ``batch_id`` or since the last snapshot: the highest revision per contract is."""
    return _changed_since(spark, paths, batch_id - batch_id % every, batch_id)


class TenderUpsert:
    """``foreachBatch`` handler merging micro-batches into the two tables."""

    def __init__(self, spark: SparkSession, paths: StreamPaths, codes: DataFrame, config: IndexConfig = DEFAULT,
                 batches_per_snapshot: int = BATCHES_PER_SNAPSHOT):
        self.spark = spark
        self.paths = paths
        self.codes = codes
        self.config = config
        self.every = batches_per_snapshot
        # The lookup is static for the life of the stream: collect it once.
        self.listed = listed_codes(codes, (CODE_LEVELS[0],))

    def _contribution(self, rows: DataFrame, sign: int) -> DataFrame:
        flagged = add_sector_flags(rows, self.codes, self.config, self.listed)
        sector = flagged.where(is_sector(flagged))
        return sector.select(
            F.col("country"),
            F.col("buyer_city").alias("settlement_name"),
            F.col("tender_year").alias("year"),
            F.lit(sign).cast("long").alias("d_count"),
            (F.coalesce(scrub_non_finite(F.col("tender_finalprice")), F.lit(0.0)).cast(VALUE_TYPE) * F.lit(sign)).alias("d_value"),
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        incoming = current_contracts(batch).persist()
        try:
            self._merge(incoming, int(batch_id))
        finally:
            incoming.unpersist()

    def _write_snapshot(self, batch_id: int) -> None:
        """The current row of every contract before the batch, from the snapshot before and the changes since."""
        state = _changed_since(self.spark, self.paths, batch_id - self.every, batch_id)
        rows = latest_revision(state).hint("rebalance", "split")
        rows.write.mode("overwrite").partitionBy("split").parquet(f"{self.paths.snapshots}/before={batch_id}")

    def _merge(self, incoming: DataFrame, batch_id: int) -> None:
        spark = self.spark
        if batch_id and batch_id % self.every == 0:
            self._write_snapshot(batch_id)
        incoming = incoming.withColumn("split", F.pmod(F.hash("contract_id"), F.lit(SPLITS)))
        # At most SPLITS numbers; as literals they prune the files that are read.
        touched = [row.split for row in incoming.select("split").distinct().collect()]
        state = current_state(spark, self.paths, batch_id, self.every).where(F.col("split").isin(*touched))
        prior = latest_revision(state.join(incoming.select("contract_id"), "contract_id", "left_semi"))
        revisions = incoming.select("contract_id", F.col("revision").alias("new_revision"))
        prior = prior.select("contract_id", "revision", *SECTOR_INPUTS).join(revisions, "contract_id")
        if batch_id:  # before the first batch nothing is stored
            prior = prior.persist()
        # A row without a revision gives way to any other; one that has a revision only to a higher one.
        stays = F.col("revision").isNotNull() & ~F.coalesce(F.col("new_revision") > F.col("revision"), F.lit(False))
        new_rows = incoming.join(prior.where(stays), "contract_id", "left_anti")
        old_rows = prior.where("new_revision > revision")
        try:
            (
                new_rows.hint("rebalance", "split")
                .write.mode("overwrite")
                .partitionBy("split")
                .parquet(f"{self.paths.contracts}/batch_id={batch_id}")
            )
            deltas = self._contribution(new_rows, 1).unionByName(self._contribution(old_rows, -1))
            summed = deltas.groupBy(*COUNT_KEYS).agg(F.sum("d_count").alias("d_count"), F.sum("d_value").alias("d_value"))
            (
                summed.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(self.paths.counts)
            )
        finally:
            prior.unpersist()


#: Older than any file: late deliveries count whatever their time stamp.
MAX_FILE_AGE = "36500d"


def stream_source(path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for a feed stored at ``path``.

    A feed is normally a folder of files that grows over time.  A single local
    file is watched through its folder, filtered to that file name.
    """
    scheme = urlparse(path).scheme
    if scheme in ("", "file"):
        local = urlparse(path).path if scheme else path
        if os.path.isfile(local):
            return os.path.dirname(local), os.path.basename(local)
    return path, None


def start_tender_stream(
    spark: SparkSession,
    source: str,
    codes: DataFrame,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    config: IndexConfig = DEFAULT,
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
):
    """Start the upsert stream over the tender files at ``source``; returns the query."""
    # By default a stream passes over files much older than the newest one it has seen.
    reader = spark.readStream.schema(schemas.TENDERS).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name_filter = stream_source(source)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    stream = reader.parquet(folder)
    writer = stream.writeStream.foreachBatch(TenderUpsert(spark, paths, codes, config, batches_per_snapshot)).option(
        "checkpointLocation", paths.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_contracts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current-contracts table: highest revision per contract.

    Reads what every batch changed; ``current_state`` reads less while a stream
    runs, but needs to know how far it got.  After a first load in one batch, each
    contract has one row and the files are read as they are.
    """
    table = _existing(spark, paths.contracts, f"{_CONTRACTS_DDL}, batch_id long")
    if table is None:
        return spark.createDataFrame([], schemas.TENDERS)
    # Asked after the table's files were listed: a batch written since then isn't among them.
    if _existing(spark, f"{paths.contracts}/batch_id=1", _CONTRACTS_DDL) is not None:
        table = latest_revision(table)
    return table.select(*schemas.TENDERS.fieldNames())


def read_sector_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Sector contract counts and values per (country, area, year): sums of the deltas."""
    ddl = f"country string, settlement_name string, year int, d_count long, d_value {VALUE_TYPE}, batch_id long"
    table = _existing(spark, paths.counts, ddl)
    if table is None:
        return spark.createDataFrame([], "country string, settlement_name string, year int, "
                                         "count_total bigint, contract_value_total double")
    totals = table.groupBy(*COUNT_KEYS).agg(F.sum("d_count").alias("count_total"), F.sum("d_value").alias("v"))
    return totals.where(F.col("count_total") > 0).select(
        *COUNT_KEYS, "count_total", F.col("v").cast("double").alias("contract_value_total")
    )


def run_tender_stream(
    spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None,
    config: IndexConfig = DEFAULT,
) -> StreamPaths:
    """Process every tender file currently in ``data_dir`` and wait for completion."""
    paths = StreamPaths.under(root)
    codes = read_table(spark, data_dir, "cpv_codes")
    query = start_tender_stream(spark, table_path(data_dir, "tenders"), codes, paths, max_files_per_trigger, True, config)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return paths
