"""Activity, metadata and profiling jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators import activity
from marquee.plans import jobs, sql
from tests.frames import assert_same

CASES = [
    ("lookup_users", sql.LOOKUP_USERS_SQL),
    ("user_ratings", sql.USER_RATINGS_SQL),
    ("user_comments", sql.USER_COMMENTS_SQL),
    ("item_comments", sql.ITEM_COMMENTS_SQL),
    ("rating_timeline", sql.RATING_TIMELINE_SQL),
    ("page_results", sql.PAGE_RESULTS_SQL),
    ("normalise_times", sql.NORMALISE_TIMES_SQL),
    ("comment_activity", sql.COMMENT_ACTIVITY_SQL),
    ("poster_urls", sql.POSTER_URLS_SQL),
    ("append_tags", sql.APPEND_TAGS_SQL),
    ("site_totals", sql.SITE_TOTALS_SQL),
    ("register_users", sql.REGISTER_USERS_SQL),
    ("column_counts", sql.COLUMN_COUNTS_SQL),
    ("rated_count_calls", sql.RATED_COUNT_CALLS_SQL),
    ("movie_pages", sql.MOVIE_PAGES_SQL),
    ("user_retention", sql.USER_RETENTION_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, query):
    assert_same(getattr(jobs, name)(spark, root), root, query)


def test_time_layouts_agree(spark):
    rows = [(1, "2020-02-29 12:00:00"), (2, "2020-02-29T12:00:00Z"), (3, "1582977600"),
            (4, "1582977600000"), (5, " 2020-02-29T12:00:00 "), (6, "0000-00-00 00:00:00"),
            (7, "2020-13-01 00:00:00"), (8, "yesterday"), (9, ""), (10, None),
            (11, "158297760"), (12, "2020-02-29 12:00")]
    comments = spark.createDataFrame(rows, "comment_id long, posted string")
    got = {r.comment_id: r.posted_text for r in activity.normalise_times(comments).collect()}
    noon = "2020-02-29 12:00:00"
    assert got == {1: noon, 2: noon, 3: noon, 4: noon, 5: noon, 6: None, 7: None, 8: None,
                   9: None, 10: None, 11: None, 12: None}


def test_append_comments_falls_back_to_now(spark):
    rows = [(1, 7, 3, "ok", "2020-02-29 12:00:00"), (2, 7, 3, "ok", "junk"),
            (3, 7, 3, None, None)]
    comments = spark.createDataFrame(
        rows, "comment_id long, user_id long, movie_id long, body string, posted string")
    now = dt.datetime(2024, 1, 2, 3, 4, 5)
    out = {r.comment_id: r for r in
           activity.append_comments(comments, F.lit(now).cast("timestamp")).collect()}
    assert out[1].commented_at == dt.datetime(2020, 2, 29, 12, 0, 0)
    assert out[2].commented_at == now and out[3].commented_at == now
    assert out[3].body is None


def test_hot_user_positions_are_exact(spark):
    # Made-up rows: one user with many ratings spread over days, another with few.
    base = dt.datetime(2020, 1, 1)
    rows = [(1, m, 3.0, base + dt.timedelta(hours=7 * m), m) for m in range(1, 400)]
    rows += [(2, m, 4.0, base + dt.timedelta(days=m), 1000 + m) for m in range(1, 4)]
    ratings = spark.createDataFrame(
        rows, "user_id long, movie_id long, rating double, rated_at timestamp, seq long")
    users = spark.createDataFrame([(1, "a"), (2, "b")], "user_id long, username string")
    movies = spark.createDataFrame([(1, "x", "Drama")], "movie_id long, title string, genres string")
    got = activity.rating_timeline(users, ratings, movies).collect()
    for user in (1, 2):
        mine = sorted((r for r in got if r.user_id == user), key=lambda r: r.position)
        assert [r.position for r in mine] == list(range(1, len(mine) + 1))
        times = [r.rated_at for r in mine]
        assert times == sorted(times, reverse=True)
