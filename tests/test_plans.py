"""Physical plans: built-in expressions only, filters and pruning at the scan, no global sorts."""

from __future__ import annotations

import pytest

from marquee.plans import jobs

PURE_JOBS = ["item_stats", "most_rated", "top_rated", "genre_leaders", "rating_timeline",
             "seen_items", "rated_count", "history_genres", "genre_affinity", "favourite_genre",
             "search_titles", "item_cards", "lookup_users", "user_ratings", "comment_activity",
             "normalise_times", "exclude_seen", "predict_ratings", "site_totals"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_in_plan(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} evaluates Python: {node}"


def test_rating_filter_reaches_the_scan(spark, root):
    plan = _plan(jobs.item_stats(spark, root).select("movie_id"))
    scan = jobs.item_popularity(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,0.5)" in scan
    assert "ReadSchema" in plan


def test_catalogue_scan_is_pruned(spark, root):
    plan = _plan(jobs.lookup_titles(spark, root))
    assert "ReadSchema: struct<movie_id:bigint,title:string>" in plan
    assert "ReadSchema: struct<movie_id:bigint>" in plan


def test_no_unpartitioned_window_over_ratings(spark, root):
    plan = _plan(jobs.rating_timeline(spark, root))
    assert "SinglePartition" not in plan
