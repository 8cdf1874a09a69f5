"""Versioned tables on plain files.

A published table is a set of complete versions under ``<root>/<name>/``. A
version becomes visible only after its data write has committed, when one row
naming it is appended to the table's manifest ``<root>/<name>/_manifest``. Readers take the
newest version listed there, so they see either the old or the new table and
never a partial write; earlier versions stay readable by their id.

Streaming sinks name versions after the micro-batch id. Publishing a version
that the manifest already lists does nothing, so a replayed batch is harmless.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def new_version() -> str:
    """A version id that sorts after every earlier one made by this clock."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def batch_version(batch_id: int) -> str:
    """The version id of a streaming micro-batch."""
    return f"batch-{batch_id:012d}"


class Store:
    """Publishes and reads versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def manifest_path(self, name: str) -> str:
        return f"{self.root}/{name}/_manifest"

    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first (a small, bounded list)."""
        try:
            manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path(name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return []
            raise
        rows = (manifest.filter(F.col("table_name") == name)
                .select("version").distinct().orderBy("version").collect())
        return [r.version for r in rows]

    def latest(self, name: str) -> str | None:
        found = self.versions(name)
        return found[-1] if found else None

    def publish(self, df: DataFrame, name: str, version: str | None = None) -> str:
        """Write ``df`` as a new complete version of ``name`` and return its path."""
        if version is None:
            version = new_version()
        elif version in self.versions(name):
            return self.version_path(name, version)
        path = self.version_path(name, version)
        df.write.mode("overwrite").parquet(path)
        entry = self.spark.createDataFrame(
            [(name, version, None)], MANIFEST_SCHEMA
        ).withColumn("committed_at", F.current_timestamp())
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path(name))
        return path

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """Read the newest committed version of ``name`` (or the one named)."""
        version = version or self.latest(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(self.version_path(name, version))

    def read_or(self, name: str, empty: DataFrame) -> DataFrame:
        """The newest version of ``name``, or ``empty`` when none is committed."""
        version = self.latest(name)
        return empty if version is None else self.spark.read.schema(empty.schema).parquet(
            self.version_path(name, version))

    def publish_and_read(self, df: DataFrame, name: str, version: str | None = None) -> DataFrame:
        """Publish, then return what readers of the table now see."""
        path = self.publish(df, name, version)
        return self.spark.read.parquet(path)

    def append(self, df: DataFrame, name: str, batch: str | None = None) -> str:
        """Add ``df`` to an append-only table as one committed batch."""
        return self.publish(df, name, batch)

    def read_all(self, name: str, empty: DataFrame, after: str | None = None, until: str | None = None) -> DataFrame:
        """Every committed batch of an append-only table, or those ``after`` a version and up to
        ``until`` one (``empty`` when there is none)."""
        paths = [self.version_path(name, v) for v in self.versions(name)
                 if (after is None or v > after) and (until is None or v <= until)]
        if not paths:
            return empty
        return self.spark.read.schema(empty.schema).parquet(*paths)
