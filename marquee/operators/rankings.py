"""Per-movie statistics and the three published rankings, plus pool sampling.

Statistics come from current ratings (see ``marquee.operators.ratings``).
Global top lists use ``orderBy(...).limit(n)``, which Spark plans as a
per-partition top-n followed by a merge of n rows per partition; ranks are
numbered after the limit, over at most n rows. Per-genre top lists filter a
``row_number`` against a literal, which Spark plans with a partial group
limit before the shuffle.

Recommendation from a bounded pool (a top list) draws, per user, the k pool
movies with the smallest keyed uniform. The pool is gathered into one array
of at most n ids, attached to each user row, and the draw hashes its movies in
Arrow batches, so no (user, movie) rows are materialised beyond the k kept.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import keyed_uniform
from marquee.operators.catalogue import GENRE_VOCABULARY, exact_genres, explode_genres
from marquee.operators.ratings import current_ratings


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Number of current ratings per movie id of the log."""
    return (current_ratings(ratings).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings")))


def item_stats_from_current(current: DataFrame) -> DataFrame:
    return current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))


def item_stats(ratings: DataFrame) -> DataFrame:
    """Count and mean of current ratings per movie id of the log."""
    return item_stats_from_current(current_ratings(ratings))


def min_support(stats: DataFrame, n: int = 200) -> DataFrame:
    """Movies with at least ``n`` current ratings."""
    return stats.filter(F.col("n_ratings") >= n)


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_rated(stats: DataFrame, n: int = 250) -> DataFrame:
    """The ``n`` movies with the most current ratings, ties to the smaller id."""
    ranked = _ranked(stats.select("movie_id", "n_ratings"),
                     [F.desc("n_ratings"), F.asc("movie_id")], n)
    return ranked.select("rank", "movie_id", "n_ratings")


def top_rated(stats: DataFrame, min_ratings: int = 200, n: int = 250) -> DataFrame:
    """The ``n`` best movies by mean rating among those with at least ``min_ratings``."""
    ranked = _ranked(min_support(stats, min_ratings), [F.desc("avg_rating"), F.asc("movie_id")], n)
    return ranked.select("rank", "movie_id", "n_ratings", "avg_rating")


def genre_item_stats(movies: DataFrame, stats: DataFrame) -> DataFrame:
    """Statistics attached to each (movie, genre); unrated and uncatalogued movies drop out."""
    return (explode_genres(movies).join(stats, "movie_id", "inner")
            .select("movie_id", "title", "genre", "n_ratings", "avg_rating"))


def genre_leaders(movies: DataFrame, stats: DataFrame, min_ratings: int = 200, n: int = 50,
                  genres=GENRE_VOCABULARY) -> DataFrame:
    """Per vocabulary genre, the ``n`` best supported movies by mean rating."""
    supported = min_support(stats, min_ratings)
    labelled = exact_genres(movies).filter(F.col("genre").isin(list(genres)))
    joined = labelled.join(supported, "movie_id", "inner")
    order = Window.partitionBy("genre").orderBy(F.desc("avg_rating"), F.asc("movie_id"))
    return (joined.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= n)
            .select("genre", "rank", "movie_id", "title", "n_ratings", "avg_rating"))


def pool_array(pool: DataFrame, key: list[str] | None = None) -> DataFrame:
    """A bounded pool of movie ids gathered into one array per ``key`` (one row without a key)."""
    items = F.collect_list("movie_id").alias("_pool")
    return pool.groupBy(*(key or [])).agg(items)


def _spread(users: DataFrame) -> DataFrame:
    """Users dealt out over all cores: few bytes, but hundreds of draws each."""
    return users.repartition(users.sparkSession.sparkContext.defaultParallelism, "user_id")


def _smallest_draws(k: int, pool_type: T.ArrayType):
    """The ``k`` movies of a pool with the smallest ``keyed_uniform``, given the text of its first keys."""
    @F.arrow_udf(pool_type)
    def draw(start: pa.Array, pool: pa.Array) -> pa.Array:
        bounds, ids, pools, picked = pool.offsets.to_numpy(), pool.values.to_numpy(), {}, []
        for text, at, end in zip(start.to_pylist(), bounds, bounds[1:]):
            same = ids[at:end].tobytes()
            if same not in pools:
                movies = np.sort(ids[at:end])
                pools[same] = movies, [b":%d" % m for m in movies.tolist()]
            movies, keys = pools[same]
            begun, digests = hashlib.md5(text.encode(), usedforsecurity=False), []
            for key in keys:
                one = begun.copy()
                one.update(key)
                digests.append(one.digest())
            # The first 4 of 16 bytes are the uniform's 8 hex digits.
            draws = np.frombuffer(b"".join(digests), ">u4")[::4]
            picked.append(movies[np.argsort(draws, kind="stable")[:k]])
        ends = np.cumsum([0, *map(len, picked)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([ids[:0], *picked])))
    return draw


def draw_from_pool(users: DataFrame, pools: DataFrame, k: int = 10, seed: int = 0,
                   key: list[str] | None = None) -> DataFrame:
    """Per user, the ``k`` pool movies with the smallest keyed uniform u, ties to the smaller id.

    ``pools`` holds one row per ``key`` with a ``_pool`` array (``pool_array``);
    it is broadcast, as every pool is a bounded top list. Output columns:
    the user columns, ``rank`` 1..k and ``movie_id``.
    """
    users = _spread(users)
    if key:
        joined = users.join(F.broadcast(pools), key, "inner")
    else:
        joined = users.crossJoin(F.broadcast(pools))
    start = F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"))
    picked = joined.withColumn("_picked", _smallest_draws(k, pools.schema["_pool"].dataType)(start, "_pool")).drop("_pool")
    # The outer form keeps the optimizer from copying the draw into a derived
    # non-empty filter, which would evaluate it twice per user.
    out = picked.select(*[c for c in picked.columns if c != "_picked"],
                        F.posexplode_outer("_picked").alias("_pos", "_p"))
    return (out.filter(F.col("_p").isNotNull())
            .withColumn("rank", (F.col("_pos") + 1).cast("int"))
            .withColumn("movie_id", F.col("_p"))
            .drop("_pos", "_p"))


def recommend_from_list(users: DataFrame, ranked_list: DataFrame, k: int = 10,
                        seed: int = 0) -> DataFrame:
    """Ten movies per user drawn from one published top list; history plays no part."""
    pools = pool_array(ranked_list)
    return draw_from_pool(users.select("user_id").distinct(), pools, k, seed).select(
        "user_id", "rank", "movie_id")


def sample_fraction(users: DataFrame, ranked_list: DataFrame, fraction: float = 11 / 250,
                    n: int = 10, seed: int = 0) -> DataFrame:
    """Per user, a Bernoulli sample of the list (keyed u < fraction), cut to its first ``n`` by rank."""
    pools = ranked_list.groupBy().agg(
        F.sort_array(F.collect_list(F.struct("rank", "movie_id"))).alias("_pool"))
    joined = _spread(users.select("user_id").distinct()).crossJoin(F.broadcast(pools))
    kept = F.filter("_pool", lambda p: keyed_uniform(seed, F.col("user_id"), p["movie_id"])
                    < F.lit(fraction))
    return (joined.select("user_id", F.explode_outer(F.slice(kept, 1, n)).alias("_p"))
            .filter(F.col("_p").isNotNull())
            .select("user_id", F.col("_p.rank").alias("rank"), F.col("_p.movie_id").alias("movie_id")))


def sample_exact(movie_genres: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Exactly ``n`` random movies of every genre, or all of a genre that has fewer.

    Each row has its own reproducible random number, and the ``n`` smallest of a genre are
    the sample. Samples of parts merge into the sample of the whole: every partition passes
    on ``n`` rows of a genre at most, so a genre with most of the catalogue is no burden.
    """
    u = keyed_uniform(seed, "genre", "movie_id")
    order = Window.partitionBy("genre").orderBy("_u", "movie_id")
    return (movie_genres.select("genre", "movie_id", "title", u.alias("_u"))
            .withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)
            .select("genre", "rank", "movie_id", "title"))


def stack_rankings(most: DataFrame, top: DataFrame, genre: DataFrame) -> DataFrame:
    """The three rankings in one table, labelled by list; nothing is removed."""
    cols = ["list", "genre", "rank", "movie_id", "n_ratings", "avg_rating"]
    a = most.select(F.lit("most_rated").alias("list"), F.lit(None).cast("string").alias("genre"),
                    "rank", "movie_id", "n_ratings",
                    F.lit(None).cast("double").alias("avg_rating"))
    b = top.select(F.lit("top_rated").alias("list"), F.lit(None).cast("string").alias("genre"),
                   "rank", "movie_id", "n_ratings", "avg_rating")
    c = genre.select(F.lit("genre").alias("list"), "genre", "rank", "movie_id", "n_ratings",
                     "avg_rating")
    return a.select(*cols).unionByName(b.select(*cols)).unionByName(c.select(*cols))
