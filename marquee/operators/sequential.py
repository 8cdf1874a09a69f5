"""Training latent factors rating by rating, in parallel and yet as one after another.

Each rating changes its user's and its movie's vector at once, and the next one sees the
change. Ratings that share neither user nor movie do not affect each other. Users and
movies are therefore dealt into ``PARTS`` parts by their ids. In turn t, each part u of users
meets part u + t of the movies; these pairs share nothing and run side by side. After
``PARTS`` turns every rating has had its turn. The result is that of a plain loop over the
ratings by turn, part of users, time and ``seq``.

Within such a pair of parts, a rating waits only for the earlier ones of its user and of its
movie. Its level is the length of that chain; ratings of one level share nothing and are
applied together, level by level. A task reads its ratings as a sorted stream and holds only
the vectors of its part. The order allows ``PARTS`` tasks at a time, however large the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.factors import MOVIE, USER
from marquee.session import materialize

PARTS = 8

_VECTORS = "side string, id long, vector array<double>"


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the ratings of each turn and part by the longest chain of earlier ones that they wait for."""
    group, users, movies = None, {}, {}
    for batch in batches:
        levels = []
        for *its_group, user, movie in zip(*[batch.column(c).to_pylist() for c in ("turn", "part", "id", "movie_id")]):
            if its_group != group:
                group, users, movies = its_group, {}, {}
            level = max(users.get(user, 0), movies.get(movie, 0)) + 1
            users[user] = movies[movie] = level
            levels.append(level)
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("turn", "part", "id", "movie_id", "rating")], pa.array(levels, pa.int64())],
                                         ["turn", "part", "id", "movie_id", "rating", "level"])


def _side(vectors: list[pa.RecordBatch], side: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ids of one side and their vectors."""
    rows = pa.Table.from_batches(vectors).select(["side", "id", "vector"])
    rows = rows.filter(pc.equal(rows["side"], side)).sort_by("id").combine_chunks()
    flat = pc.list_flatten(rows["vector"]).to_numpy()
    return rows["id"].to_numpy(), flat.reshape(len(rows), -1).copy() if len(rows) else np.empty((0, 0))


def _apply(lr: float, lo: float, hi: float):
    """Applies the ratings of a partition by level; its vectors come before them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sides = [], None
        for batch in batches:
            n = batch.column("level").null_count
            if n:
                vectors.append(batch.slice(0, n))
            if n == batch.num_rows:
                continue
            if sides is None:
                sides = _side(vectors, USER), _side(vectors, MOVIE)
            (user_ids, p), (movie_ids, q) = sides
            user, movie, rating, level = (batch.column(c).slice(n).to_numpy() for c in ("id", "movie_id", "rating", "level"))
            user, movie = np.searchsorted(user_ids, user), np.searchsorted(movie_ids, movie)
            ends = [*(np.flatnonzero(np.diff(level)) + 1).tolist(), len(level)]
            for start, end in zip([0, *ends], ends):
                u, m = user[start:end], movie[start:end]
                mine, its = p[u], q[m]
                step = (lr * (rating[start:end] - np.clip((mine * its).sum(axis=1), lo, hi)))[:, None]
                p[u] = mine = mine + step * its
                q[m] = its + step * mine
        if sides is None and vectors:
            sides = _side(vectors, USER), _side(vectors, MOVIE)
        for side, (ids, values) in zip((USER, MOVIE), sides or ()):
            if len(ids):
                ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([side] * len(ids)), pa.array(ids), pa.ListArray.from_arrays(ends, values.ravel())],
                                                 ["side", "id", "vector"])
    return run


def train_in_order(current: DataFrame, vectors: DataFrame, epochs: int = 10, lr: float = 0.01,
                   lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """The vectors (side, id, vector) after ``epochs`` passes over the current ratings.

    ``vectors`` holds one for every user and movie that occurs. With the error e of a rating,
    the user's vector p moves by lr * e * q, then the movie's vector q by lr * e * p.
    """
    part = lambda key: F.pmod(F.col(key), F.lit(PARTS))
    turn = F.pmod(part("movie_id") - part("user_id"), F.lit(PARTS))
    ratings = current.select(turn.cast("int").alias("turn"), part("user_id").cast("int").alias("part"), F.col("user_id").alias("id"),
                             "movie_id", "rating", "rated_at", "seq")
    levels = materialize(ratings.repartition(PARTS * PARTS, "turn", "part").sortWithinPartitions("turn", "part", "rated_at", "seq")
                         .mapInArrow(_levels, "turn int, part int, id long, movie_id long, rating double, level long"))
    turns = [materialize(levels.where(F.col("turn") == t).drop("turn")) for t in range(PARTS)]
    for _ in range(epochs):
        for t in range(PARTS):
            own = F.when(F.col("side") == USER, part("id")).otherwise(F.pmod(part("id") - t, F.lit(PARTS)))
            rows = vectors.withColumn("part", own.cast("int")).unionByName(turns[t], allowMissingColumns=True)
            # Vectors have no level and come first.
            sorted_rows = rows.repartitionById(PARTS, F.col("part")).sortWithinPartitions(F.col("level").asc_nulls_first())
            vectors = sorted_rows.select("side", "id", "vector", "movie_id", "rating", "level").mapInArrow(_apply(lr, lo, hi), _VECTORS)
        vectors = materialize(vectors)
    return vectors
