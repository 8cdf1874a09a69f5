"""What every job needs: the session in UTC, the raw tables and its table store."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.ratings import current_ratings
from marquee.session import materialize, prepare, storage_root
from marquee.sources.store import Store, new_version
from marquee.sources.tables import Tables


def store_for(spark: SparkSession, root: str) -> Store:
    """The store of tables derived from the raw tables under ``root``.

    Each input folder gets its own namespace, so tables published from one
    data set are never merged with those of another.
    """
    tail = "-".join(p for p in root.rstrip("/").split("/")[-2:] if p)
    slug = re.sub(r"[^A-Za-z0-9._-]", "_", tail)[:60]
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return Store(spark, f"{storage_root(spark)}/{slug}-{digest}")


class Job:
    """Raw tables and store of one job run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root
        self.t = Tables(self.spark, root)
        self.store = store_for(self.spark, root)
        self._current = None

    def trial(self, ratings: DataFrame) -> Job:
        """The same job on another rating log, with a store of its own: published tables stay as they are."""
        other = Job(self.spark, self.root)
        other.t.replace("ratings", ratings)
        other.store = Store(self.spark, f"{self.store.root}/_trials/{new_version()}")
        return other

    def current(self, reused: bool = False):
        """Current ratings of the log.

        Jobs that read them more than once pass ``reused=True``: the rows are
        then computed once and checkpointed, and later reads start from there.
        """
        if self._current is not None:
            return self._current
        current = current_ratings(self.t.ratings)
        if reused:
            self._current = materialize(current)
            return self._current
        return current
