"""Session settings and the shared storage folder.

Jobs that publish tables write them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared, fault-tolerant file system on a real
cluster). ``spark.marquee.store`` overrides the location of published tables.
Only when neither is set, as in a local test run, does ``storage_root`` make a
fresh local folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "spark.marquee.store"

# Settings a local session needs; a cluster sets its own sizes.
LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, app: str = "marquee") -> SparkSession:
    """A local session with the settings the jobs expect (tests and benchmarks)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC: every stored time is UTC and times are parsed as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; a fresh local one only when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    folder = configured or tempfile.mkdtemp(prefix="marquee-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def storage_root(spark: SparkSession) -> str:
    """Folder under which published tables and stream state live."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/marquee-store"


def materialize(df):
    """Cut the lineage of a DataFrame that later steps read more than once.

    The rows are written by ``checkpoint()`` into the session's checkpoint
    directory (a shared file system on a cluster), so reuse does not rerun the
    plan and a lost executor does not force recomputation from the sources.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
