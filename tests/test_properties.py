"""Hand-built cases and properties: batch-split invariance, literal search, sign-ups, laws."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from marquee.functions import decimal_id, keyed_uniform
from marquee.operators import activity, catalogue, ratings, rankings
from marquee.sources.store import Store

RATING_SCHEMA = "user_id long, movie_id long, rating double, rated_at timestamp, seq long"


def _log(n=300, seed=7):
    # Made-up rating log with re-ratings, copies, late rows and invalid values.
    rng = random.Random(seed)
    base = dt.datetime(2015, 1, 1)
    rows = []
    for seq in range(1, n + 1):
        user, movie = rng.randint(1, 6), rng.randint(1, 8)
        when = base + dt.timedelta(hours=rng.randint(0, 500))
        value = rng.choice([0.5, 1.0, 3.5, 5.0, 4.5, None, 0.0, 6.0, 2.0])
        rows.append((user, movie, value, when, seq))
        if rng.random() < 0.1:
            rows.append((user, movie, value, when, seq))
    return rows


def test_upsert_ignores_batch_split_and_replays(spark):
    rows = _log()
    whole = ratings.merge_ratings(spark.createDataFrame([], RATING_SCHEMA),
                                  spark.createDataFrame(rows, RATING_SCHEMA))
    want = sorted(whole.collect())
    rng = random.Random(1)
    for _ in range(3):
        shuffled = rows[:]
        rng.shuffle(shuffled)
        cuts = sorted(rng.sample(range(1, len(shuffled)), 3))
        store = spark.createDataFrame([], RATING_SCHEMA)
        for lo, hi in zip([0] + cuts, cuts + [len(shuffled)]):
            batch = spark.createDataFrame(shuffled[lo:hi], RATING_SCHEMA)
            store = ratings.merge_ratings(store, batch)
            store = ratings.merge_ratings(store, batch)
            store = spark.createDataFrame(store.collect(), RATING_SCHEMA)
        assert sorted(store.collect()) == want


def test_late_older_rating_never_wins(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [(1, 1, 4.0, t, 2), (1, 1, 1.0, t - dt.timedelta(days=1), 3), (1, 1, 2.0, t, 1)]
    out = ratings.current_ratings(spark.createDataFrame(rows, RATING_SCHEMA)).collect()
    assert [(r.rating, r.seq) for r in out] == [(4.0, 2)]


def test_decimal_ids(spark):
    df = spark.createDataFrame([(" 42 ",), ("0042",), ("4a",), ("",), (None,), ("-3",),
                                ("99999999999999999999",), ("\t7\n",)], "arg string")
    got = [r.v for r in df.select(decimal_id("arg").alias("v")).collect()]
    assert got == [42, 42, None, None, None, None, None, 7]


def test_search_is_literal_and_case_blind(spark):
    movies = spark.createDataFrame(
        [(1, "Alpha (1999)", "Drama"), (2, "BETA.* (2001)", "Drama"), (3, "Café (2002)", "War"),
         (4, "Cafe Noir", "War"), (5, "gamma (", "War")], "movie_id long, title string, genres string")
    # Made-up request log for the test.
    calls = spark.createDataFrame(
        [(1, "searchmovie", ".*"), (2, "searchmovie", "("), (3, "searchmovie", "CAFÉ"),
         (4, "searchmovie", ""), (5, "searchmovie", "zz"), (6, "searchmovie", "a"),
         (7, "other", "a")],
        "call_id long, route string, arg string")
    got = {}
    for r in catalogue.search_titles(calls, movies).collect():
        got.setdefault(r.call_id, []).append((r.rank, r.movie_id))
    assert sorted(got[1]) == [(1, 2)]
    assert sorted(got[2]) == [(1, 1), (2, 2), (3, 3), (4, 5)]
    assert sorted(got[3]) == [(1, 3)]
    assert sorted(got[4]) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    assert 5 not in got and 7 not in got
    assert [m for _, m in sorted(got[6])] == [1, 2, 3, 4, 5]


def test_clean_catalogue_examples(spark):
    movies = spark.createDataFrame(
        [(1, "Gamma (Part 2) (2010)", "Action|Drama"), (2, "Delta", "(no genres listed)"),
         (3, " Harbor, The (1994) ", "War| War|Drama"), (4, "Odd (19999)", "")],
        "movie_id long, title string, genres string")
    got = {r.movie_id: (r.title, r.release_year, r.genres)
           for r in catalogue.clean_catalogue(movies).collect()}
    assert got[1] == ("Gamma (Part 2)", 2010, ["Action", "Drama"])
    assert got[2] == ("Delta", None, [])
    assert got[3] == ("Harbor, The", 1994, ["War", "Drama"])
    assert got[4] == ("Odd (19999)", None, [])


def test_registration_rules(spark):
    t = dt.datetime(2021, 5, 1)
    users = spark.createDataFrame([(5, "ann"), (9, "Bob")], "user_id long, username string")
    # Made-up sign-up requests for the test.
    calls = spark.createDataFrame(
        [(1, t, "register", "cid"), (2, t, "register", "ann"), (3, t, "register", "cid"),
         (4, t + dt.timedelta(days=3), "register", "bob"), (5, t, "register", ""),
         (6, t, "register", None), (7, t - dt.timedelta(days=1), "register", "dee")],
        "call_id long, called_at timestamp, route string, arg string")
    got = {r.call_id: (r.accepted, r.user_id) for r in
           activity.register_users(calls, users).collect()}
    assert got == {7: (True, 10), 1: (True, 11), 2: (False, None), 3: (False, None),
                   4: (True, 12), 5: (False, None), 6: (False, None)}


def test_draws_are_distinct_pool_members(spark):
    users = spark.createDataFrame([(u, f"u{u}") for u in range(1, 40)],
                                  "user_id long, username string")
    pool = spark.createDataFrame([(r, 100 + r) for r in range(1, 26)], "rank int, movie_id long")
    picks = rankings.recommend_from_list(users, pool).collect()
    by_user = {}
    for r in picks:
        by_user.setdefault(r.user_id, []).append(r)
    assert len(by_user) == 39
    for rows in by_user.values():
        ids = [r.movie_id for r in sorted(rows, key=lambda r: r.rank)]
        assert len(ids) == len(set(ids)) == 10 and set(ids) <= set(range(101, 126))
    u = users.crossJoin(pool).select(
        "user_id", "movie_id", keyed_uniform(0, F.col("user_id"), F.col("movie_id")).alias("u"))
    assert all(0.0 <= r.u < 1.0 for r in u.collect())
    small = rankings.recommend_from_list(users, pool.limit(3)).collect()
    assert len(small) == 39 * 3


def test_draws_take_the_smallest_uniforms_without_sorting_a_pool_of_rows(spark):
    users = spark.createDataFrame([(1,), (22,), (None,), (-3,)], "user_id long")
    pool = spark.createDataFrame([(r, 7 * r - 20) for r in range(1, 41)], "rank int, movie_id long")
    drawn = rankings.recommend_from_list(users, pool, k=6, seed=4)
    u = users.crossJoin(pool).select("user_id", keyed_uniform(4, "user_id", "movie_id").alias("u"), "movie_id").collect()
    want = {(user, rank, movie) for user in (1, 22, None, -3)
            for rank, (_, movie) in enumerate(sorted((r.u, r.movie_id) for r in u if r.user_id == user)[:6], 1)}
    assert {tuple(r) for r in drawn.collect()} == want
    assert "sort_array" not in drawn._jdf.queryExecution().optimizedPlan().toString()
    assert rankings.recommend_from_list(users, pool.limit(0)).count() == 0


def test_store_versions_and_replays(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-test-"))
    one = spark.createDataFrame([(1,)], "x long")
    two = spark.createDataFrame([(2,), (3,)], "x long")
    store.publish(one, "t")
    first = store.latest("t")
    store.publish(two, "t")
    assert store.read("t").count() == 2
    assert store.read("t", first).count() == 1
    store.publish(one, "s", "batch-000000000001")
    store.publish(two, "s", "batch-000000000001")
    assert store.read("s").count() == 1 and len(store.versions("s")) == 1


def test_lookup_by_exact_name(spark):
    users = spark.createDataFrame([(1, "ann"), (2, "Ann"), (3, "bo"), (4, "bo")],
                                  "user_id long, username string")
    names = spark.createDataFrame([(10, "ann"), (11, " ann"), (12, "bo")],
                                  "request_id long, username string")
    got = sorted((r.request_id, r.user_ids, r.found, r.shared)
                 for r in activity.lookup_user_names(names, users).collect())
    assert got == [(10, [1], True, False), (11, [], False, False), (12, [3, 4], True, True)]
