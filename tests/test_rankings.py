"""Ratings, statistics and rankings against their reference SQL."""

from __future__ import annotations

import pytest

from marquee.operators import rankings
from marquee.plans import jobs, sql
from tests.frames import assert_same

CASES = [
    ("item_popularity", sql.ITEM_POPULARITY_SQL),
    ("item_stats", sql.ITEM_STATS_SQL),
    ("min_support", sql.MIN_SUPPORT_SQL),
    ("most_rated", sql.MOST_RATED_SQL),
    ("top_rated", sql.TOP_RATED_SQL),
    ("genre_leaders", sql.GENRE_LEADERS_SQL),
    ("genre_item_stats", sql.GENRE_ITEM_STATS_SQL),
    ("publish_rankings", sql.PUBLISH_RANKINGS_SQL),
    ("recommend_top_rated", sql.RECOMMEND_TOP_RATED_SQL),
    ("recommend_trending", sql.RECOMMEND_TRENDING_SQL),
    ("sample_fraction", sql.SAMPLE_FRACTION_SQL),
    ("load_ratings", sql.LOAD_RATINGS_SQL),
    ("quarantine_ratings", sql.QUARANTINE_RATINGS_SQL),
    ("upsert_ratings", sql.UPSERT_RATINGS_SQL),
    ("seen_items", sql.SEEN_ITEMS_SQL),
    ("rated_count", sql.RATED_COUNT_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, query):
    assert_same(getattr(jobs, name)(spark, root), root, query)


# Made-up statistics: 3 and 5 tie at the top, 7 and 8 tie at the cut, 2 is one rating short of the floor.
STATS = [(2, 9, 5.0), (5, 10, 4.5), (3, 12, 4.5), (8, 30, 4.0), (7, 30, 4.0), (9, 11, 1.0)]
# 4 has no ratings, 9 no genre of the vocabulary.
MOVIES = [(2, "B", "Drama"), (3, "C", "Drama|Comedy"), (4, "D", "Comedy"), (5, "E", "Drama"),
          (7, "G", "Drama"), (8, "H", "Drama|Comedy"), (9, "I", "Cookery")]


@pytest.fixture(scope="module")
def stats(spark):
    return spark.createDataFrame(STATS, "movie_id long, n_ratings long, avg_rating double")


def test_top_rated_applies_floor_ties_and_cut(stats):
    found = rankings.top_rated(stats, min_ratings=10, n=3).collect()
    assert sorted((r["rank"], r.movie_id) for r in found) == [(1, 3), (2, 5), (3, 7)]


def test_most_rated_breaks_ties_by_id(stats):
    found = rankings.most_rated(stats, n=3).collect()
    assert sorted((r["rank"], r.movie_id, r.n_ratings) for r in found) == [(1, 7, 30), (2, 8, 30), (3, 3, 12)]


def test_genre_leaders_apply_floor_ties_and_cut_per_genre(spark, stats):
    movies = spark.createDataFrame(MOVIES, "movie_id long, title string, genres string")
    found = rankings.genre_leaders(movies, stats, min_ratings=10, n=3).collect()
    assert sorted((r.genre, r["rank"], r.movie_id) for r in found) == [
        ("Comedy", 1, 3), ("Comedy", 2, 8), ("Drama", 1, 3), ("Drama", 2, 5), ("Drama", 3, 7)]
