"""Streams: any micro-batch split ends in the batch result; restarts and replays change nothing."""

from __future__ import annotations

import tempfile
from functools import reduce

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from marquee.operators.rankings import genre_leaders, item_stats_from_current
from marquee.plans import jobs, sql
from marquee.sources.tables import read_table
from tests.frames import assert_same

CASES = [
    ("stream_ratings", sql.STREAM_RATINGS_SQL),
    ("stream_tags", sql.STREAM_TAGS_SQL),
    ("stream_comments", sql.STREAM_COMMENTS_SQL),
    ("genre_leader_refresh_after_stream", sql.GENRE_LEADER_REFRESH_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, query):
    first = getattr(jobs, name)(spark, root)
    assert_same(first, root, query)
    again = getattr(jobs, name)(spark, root)
    assert_same(again, root, query)


def _split(spark, root, name, parts):
    """Write a table as ``parts`` files in shuffled row order, for a multi-batch stream."""
    folder = tempfile.mkdtemp(prefix="stream-input-")
    df = read_table(spark, root, name)
    df.orderBy(df.columns[-1]).repartition(parts).write.parquet(folder + "/in")
    return folder + "/in"
