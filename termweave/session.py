"""Session settings and the shared work folder.

Jobs that write tables (saved weights, text output, streaming sinks and their
checkpoints) place them under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Only a local
session without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings this library expects; all are standard Spark SQL options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (counts, seen pairs) grows with the corpus; keep it off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

#: Number of partitions that the text of a table is dealt out to before it is split into terms; unset: as it is read.
INPUT_PARTITIONS = "termweave.inputPartitions"


def build_session(app_name: str = "termweave", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings this library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints.

    Taken from the session's ``spark.checkpoint.dir``.  A local session
    without it gets a new folder under the system temp directory, which is
    then registered as the checkpoint folder; a cluster session without it
    is an error, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="termweave-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing location under the shared folder."""
    return f"{shared_dir(spark)}/termweave/{name}/{uuid.uuid4().hex}"


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme that Spark gives it, so that tasks write and read where Spark does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString()


def file_system(location: str):
    """``(pyarrow file system, path)`` of a folder or file named by path or URI."""
    from pyarrow import fs

    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    if "://" not in location:
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "rdd-checkpoints"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used by iterative jobs so that a lost executor recomputes from the last
    checkpoint instead of from the start of the job.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new compressed table under the shared folder, and read from there.

    Like ``cut_lineage``, for rows that grow with the corpus: the table takes
    a fraction of a checkpoint's space, and later steps read only the columns
    they use.
    """
    path = fresh_dir(df.sparkSession, "stored")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as the caller has set in ``termweave.inputPartitions``, or as it is.

    A table in one small file is read by one task; the setting deals its rows
    out.  Large inputs arrive in many splits and need none.  Rows are dealt by
    a hash of their whole content, not of the document id, so the lines of
    one huge document land in many tasks, and a task that is run again sees
    the same rows.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions), F.xxhash64(*df.columns)) if partitions else df
