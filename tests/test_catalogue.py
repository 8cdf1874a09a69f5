"""Catalogue jobs against their reference SQL."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from marquee.functions import keyed_uniform
from marquee.operators import catalogue, rankings
from marquee.plans import jobs, sql
from tests.frames import assert_same

CASES = [
    ("drop_unlabelled", sql.DROP_UNLABELLED_SQL),
    ("explode_genres", sql.EXPLODE_GENRES_SQL),
    ("filter_genres", sql.FILTER_GENRES_SQL),
    ("clean_catalogue", sql.CLEAN_CATALOGUE_SQL),
    ("lookup_titles", sql.LOOKUP_TITLES_SQL),
    ("expand_id_lists", sql.EXPAND_ID_LISTS_SQL),
    ("item_cards", sql.ITEM_CARDS_SQL),
    ("search_titles", sql.SEARCH_TITLES_SQL),
    ("sample_exact", sql.SAMPLE_EXACT_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, query):
    assert_same(getattr(jobs, name)(spark, root), root, query)


def test_search_answers_terms_of_every_length(spark):
    titles = ["Anna", "An (odd) one", "ÉTÉ", "Banana", None, "nan"]
    movies = spark.createDataFrame(list(enumerate(titles)), "movie_id long, title string")
    terms = ["", "A", "an", "NAN", "anan", "(odd)", "é", "e.*", "zzz", None] + ["anna"] * 500
    calls = spark.createDataFrame([(k, "searchmovie", t) for k, t in enumerate(terms)],
                                  "call_id long, route string, arg string")
    found = {(r.call_id, r["rank"], r.movie_id) for r in catalogue.search_titles(calls, movies, n=2).collect()}
    want = set()
    for call, term in enumerate(terms):
        hits = [m for m, t in enumerate(titles) if term is not None and (term == "" or term.lower() in (t or "").lower())]
        want |= {(call, rank, movie) for rank, movie in enumerate(hits[:2], 1)}
    assert found == want


def test_exact_sample_of_a_crowded_genre(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 50 == 0, "War").otherwise("Drama").alias("genre"),
                                      F.col("id").alias("movie_id"), F.lit("t").alias("title"))
    sample = rankings.sample_exact(rows.repartition(7), n=25, seed=3)
    got = {(r.genre, r["rank"], r.movie_id) for r in sample.collect()}
    drawn = sorted((r.genre, r.u, r.movie_id) for r in rows.withColumn("u", keyed_uniform(3, "genre", "movie_id")).collect())
    want = {(g, rank, movie) for g in ("War", "Drama")
            for rank, (_, _, movie) in enumerate([d for d in drawn if d[0] == g][:25], 1)}
    assert got == want
    # Each partition cuts its groups before the shuffle.
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert plan.index("WindowGroupLimit") < plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_years_of_titles_that_span_lines(spark):
    movies = spark.createDataFrame([(1, "Two\nlines (2010)", "Drama"), (2, "Two (2010)\nlines", "")], "movie_id long, title string, genres string")
    got = {r.movie_id: (r.title, r.release_year) for r in catalogue.clean_catalogue(movies).collect()}
    assert got == {1: ("Two\nlines", 2010), 2: ("Two (2010)\nlines", None)}


def test_search_never_broadcasts_parts_of_titles(spark, tmp_path):
    # Spark knows the size of a stored table and takes its parts to be as small.
    spark.createDataFrame([(1, "Up")], "movie_id long, title string").write.parquet(f"{tmp_path}/movies")
    movies = spark.read.parquet(f"{tmp_path}/movies")
    calls = spark.createDataFrame([(1, "searchmovie", "up")], "call_id long, route string, arg string")
    plan = catalogue.search_titles(calls, movies)._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for at, line in enumerate(plan):
        if "BroadcastExchange" in line:
            below = itertools.takewhile(lambda x: depth(x) > depth(line), plan[at + 1:])
            assert not any("Generate explode" in x for x in below)
