"""Genre affinity and the genre recommender against their reference SQL."""

from __future__ import annotations

import pytest

from marquee.operators import genre
from marquee.plans import jobs, sql
from tests.frames import assert_same

CASES = [
    ("history_genres", sql.HISTORY_GENRES_SQL),
    ("genre_affinity", sql.GENRE_AFFINITY_SQL),
    ("favourite_genre", sql.FAVOURITE_GENRE_SQL),
    ("recommend_by_genre", sql.RECOMMEND_BY_GENRE_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, query):
    assert_same(getattr(jobs, name)(spark, root), root, query)


def test_no_history_gives_first_genre(spark):
    users = spark.createDataFrame([(1, "a"), (2, "b")], "user_id long, username string")
    current = spark.createDataFrame(
        [(2, 10, 4.0)], "user_id long, movie_id long, rating double")
    movie_genres = spark.createDataFrame([(10, "Drama"), (10, "IMAX")],
                                         "movie_id long, genre string")
    fav = {r.user_id: (r.genre, r.score) for r in
           genre.favourite_genre(genre.genre_affinity(users, current, movie_genres)).collect()}
    assert fav == {1: ("Action", 0.0), 2: ("Drama", 4.0)}


def test_genre_picks_come_from_leaders(spark):
    favourites = spark.createDataFrame([(1, "Drama"), (2, "War")], "user_id long, genre string")
    leaders = spark.createDataFrame([("Drama", m) for m in range(100, 130)],
                                    "genre string, movie_id long")
    got = genre.recommend_by_genre(favourites, leaders).collect()
    assert {r.user_id for r in got} == {1}
    assert sorted(r.rank for r in got) == list(range(1, 11))
    assert len({r.movie_id for r in got}) == 10
