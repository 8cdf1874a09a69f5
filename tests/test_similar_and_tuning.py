"""Similar movies, recommender evaluation and penalty tuning; the fetcher's work list and comment counts."""

from __future__ import annotations

import datetime as dt
import io

import numpy as np
import pyarrow.parquet as pq
import pytest
from marquee.plans import jobs, sql
from marquee.plans.context import Job
from tests.frames import assert_same

CASES = [
    ("comment_counts", sql.COMMENT_COUNTS_SQL),
    ("metadata_to_fetch", sql.METADATA_TO_FETCH_SQL),
    ("similar_movies", sql.SIMILAR_MOVIES_SQL),
    ("evaluate_recommenders", sql.EVALUATE_RECOMMENDERS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, query):
    assert_same(getattr(jobs, name)(spark, root), root, query)


def test_evaluation_leaves_the_store_alone(spark, root):
    job = Job(spark, root)
    jobs.recommend_all(spark, root)
    names = ["ratings_current_view", "item_stats", "front_page", "factor_start", "factors"]
    before = {name: job.store.versions(name) for name in names}
    jobs.evaluate_recommenders(spark, root).collect()
    assert {name: job.store.versions(name) for name in names} == before


def test_penalties_are_compared_and_the_best_is_stored(spark, root):
    job = Job(spark, root)
    before = job.store.versions("factors_als")
    rows = jobs.tune_factors(spark, root).collect()
    assert len(rows) == 3 and len({(r.n_train, r.n_test, r.baseline_rmse) for r in rows}) == 1
    assert [r.reg for r in rows if r.chosen] == [min(rows, key=lambda r: (r.test_rmse, r.reg)).reg]
    assert rows[0].n_train + rows[0].n_test == job.current().count()
    after = job.store.versions("factors_als")
    assert len(after) == len(before) + 1 and after[:len(before)] == before
