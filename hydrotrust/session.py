"""Session helpers: a sensibly configured session and the shared work folder.

Jobs that cut lineage or persist intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be visible to every
executor (HDFS, S3, a shared mount), so the library never invents a local one.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE for runtime re-planning and skew splitting,
# UTC so that whole-day periods do not move with the machine's time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Folders that this process wrote, by the table that reads them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str | None = None, app_name: str = "hydrotrust", **conf: str) -> SparkSession:
    """Return a session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set on the context if needed.

    Reads the context's checkpoint folder or ``spark.checkpoint.dir``.  If neither
    is set, a folder in the session's warehouse is used, which all executors share
    as well; a job must not fall back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/hydrotrust/{name}/{uuid.uuid4().hex}"


def materialise(df, name: str = "table"):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Used where a table is read several times (decile passes, the panel behind
    the index reports).  Later reads scan the written columns, with pruning and
    filter pushdown, instead of recomputing the plan, and a lost executor never
    forces the upstream plan to rerun.  Unlike ``DataFrame.checkpoint`` this
    runs the plan once.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'tables')}/{name}"
    df.write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``materialise`` returned and nothing reads any more.

    Tables from elsewhere are left alone.  A table may only be discarded once
    everything derived from it is written, or a lost task could not run again.
    """
    for table in tables:
        path = _written.pop(table, None)
        if path:
            hadoop = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(hadoop, True)
