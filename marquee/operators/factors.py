"""Latent-factor collaborative filtering on stored factor cells.

Factors are stored as cells (side, id, dim, value). A vector is complete when
every dim 1..rank has exactly one value; other ids start from reproducible
cold-start values. Predictions are clamped dot products. The learning step is
one pass of gradient descent over each user's current ratings in time order:

    e_j = r_j - clamp(p . q_j)             errors from the starting vectors
    P_j = p + lr * (e_1 q_1 + ... + e_j q_j)
    user: p' = P_m       movie j: mean over its raters of lr * e_j * P_j

P_j is a running sum per user, over as many ratings as there are movies at most;
the movie updates are means with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import clamp, decimal_id, keyed_uniform

USER = "user"
MOVIE = "movie"
BROADCAST_MOVIES = 1_000_000  # vectors of so many movies are sent to all tasks


def unify_ids(user_cells: DataFrame, movie_cells: DataFrame) -> DataFrame:
    """Stored cells of both sides in one layout; user ids read from text, repeats once."""
    users = user_cells.select(F.lit(USER).alias("side"), decimal_id("uid").alias("id"),
                              "dim", F.col("num").alias("value")).filter(F.col("id").isNotNull())
    movies = movie_cells.select(F.lit(MOVIE).alias("side"), F.col("iid").alias("id"),
                                "dim", F.col("num").alias("value"))
    return users.unionByName(movies).distinct()


def assemble_factors(cells: DataFrame, rank: int = 5) -> DataFrame:
    """One vector per complete (side, id), values in dim order."""
    per_dim = (cells.filter(F.col("dim").between(1, rank))
               .groupBy("side", "id", "dim")
               .agg(F.min("value").alias("_lo"), F.max("value").alias("_hi")))
    complete = (per_dim.groupBy("side", "id")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.min((F.col("_lo") == F.col("_hi")).cast("int")).alias("_single"),
                     F.array_sort(F.collect_list(F.struct("dim", "_lo"))).alias("_cells"))
                .filter((F.col("_n") == rank) & (F.col("_single") == 1)))
    return complete.select("side", "id", F.transform("_cells", lambda c: c["_lo"]).alias("vector"))


def cells_of(vectors: DataFrame) -> DataFrame:
    """Vectors back to (side, id, dim, value) cells."""
    return vectors.select("side", "id", F.posexplode("vector").alias("_pos", "value")).select(
        "side", "id", (F.col("_pos") + 1).cast("int").alias("dim"), "value")


def init_factors(ids: DataFrame, vectors: DataFrame, rank: int = 5, seed: int = 0) -> DataFrame:
    """Cold-start cells for (side, id) rows of ``ids`` without a complete vector.

    value = first 8 hex digits of md5('seed:side:id:dim') / 2^32, in [0, 1).
    """
    return cells_of(cold_vectors(ids, vectors, rank, seed))


def cold_vectors(ids: DataFrame, vectors: DataFrame, rank: int = 5, seed: int = 0) -> DataFrame:
    """The values of ``init_factors`` as one vector per (side, id)."""
    missing = ids.select("side", "id").distinct().join(
        vectors.select("side", "id"), ["side", "id"], "left_anti")
    values = [keyed_uniform(seed, F.col("side"), F.col("id"), F.lit(d)) for d in range(1, rank + 1)]
    return missing.select("side", "id", F.array(*values).alias("vector"))


def starting_vectors(ids: DataFrame, vectors: DataFrame, rank: int = 5,
                     seed: int = 0) -> DataFrame:
    """Vectors for every (side, id) of ``ids``: the stored one, else the cold-start values."""
    stored = vectors.join(ids.select("side", "id").distinct(), ["side", "id"], "left_semi")
    return stored.unionByName(cold_vectors(ids, vectors, rank, seed))


def side_ids(side: str, *frames_and_columns) -> DataFrame:
    """(side, id) rows from the given (DataFrame, column) pairs."""
    out = None
    for df, column in frames_and_columns:
        part = df.select(F.lit(side).alias("side"), F.col(column).alias("id"))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def dot(a: Column, b: Column, rank: int) -> Column:
    """Dot product of two rank-length arrays, unrolled so it stays in generated code."""
    total = None
    for i in range(rank):
        term = F.get(a, i) * F.get(b, i)
        total = term if total is None else total + term
    return total


def _by_side(vectors: DataFrame, side: str, id_name: str, vec_name: str) -> DataFrame:
    return vectors.filter(F.col("side") == side).select(
        F.col("id").alias(id_name), F.col("vector").alias(vec_name))


def predict_ratings(current: DataFrame, vectors: DataFrame, rank: int = 5,
                    lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """Clamped dot-product prediction for every current rating."""
    scored = (current.join(_by_side(vectors, USER, "user_id", "_p"), "user_id", "inner")
              .join(_by_side(vectors, MOVIE, "movie_id", "_q"), "movie_id", "inner"))
    return scored.select("user_id", "movie_id", "rating",
                         clamp(dot(F.col("_p"), F.col("_q"), rank), lo, hi).alias("prediction"))


def fit_error(predictions: DataFrame) -> DataFrame:
    """Number of predictions and root mean squared error (null when there are none)."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"))


def gradient_step(current: DataFrame, vectors: DataFrame, lr: float = 0.5, rank: int = 5,
                  simultaneous: bool = False, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """New cells of every user and movie with a current rating after one pass.

    With ``simultaneous`` a movie moves along the user vector before its own
    rating's update (P_(j-1)) instead of after it (P_j).

    Each rating travels to its user, and from there as a new value to its movie;
    nothing is stored in between.
    """
    dims = range(rank)
    users = vectors.filter(F.col("side") == USER).select(
        F.col("id").alias("user_id"), *[F.get("vector", F.lit(d)).alias(f"_p{d}") for d in dims])
    movies = vectors.filter(F.col("side") == MOVIE).select(
        F.col("id").alias("movie_id"), *[F.get("vector", F.lit(d)).alias(f"_q{d}") for d in dims])
    users = users.hint("merge")
    dot_product = sum((F.col(f"_p{d}") * F.col(f"_q{d}") for d in dims[1:]), F.col("_p0") * F.col("_q0"))
    rows = current.select("user_id", "movie_id", "rating", "rated_at")
    if movies.limit(BROADCAST_MOVIES + 1).count() <= BROADCAST_MOVIES:
        # Ratings go to their users without the vectors of their movies, which are there already.
        rows = rows.join(users, "user_id").join(F.broadcast(movies), "movie_id")
    else:
        rows = rows.join(movies, "movie_id").join(users, "user_id")
    rows = rows.withColumn("_e", F.col("rating") - clamp(dot_product, lo, hi))
    # A user has one current rating of a movie at most, which bounds the rows of a window.
    so_far = Window.partitionBy("user_id").orderBy("rated_at", "movie_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = Window.partitionBy("user_id").orderBy("rated_at", "movie_id")
    steps = rows.select("*", *[F.sum(F.col("_e") * F.col(f"_q{d}")).over(so_far).alias(f"_run{d}") for d in dims],
                        F.lead(F.lit(True)).over(following).isNull().alias("_last"))

    def user_at(d: int) -> Column:
        moved = F.col(f"_p{d}") + lr * F.col(f"_run{d}")
        return moved - lr * F.col("_e") * F.col(f"_q{d}") if simultaneous else moved

    movie_moved = F.struct(F.lit(MOVIE).alias("side"), F.col("movie_id").alias("id"), *[
        (F.col(f"_q{d}") + lr * F.col("_e") * user_at(d)).alias(f"_v{d}") for d in dims])
    user_moved = F.struct(F.lit(USER).alias("side"), F.col("user_id").alias("id"), *[
        (F.col(f"_p{d}") + lr * F.col(f"_run{d}")).alias(f"_v{d}") for d in dims])
    moved = steps.select(F.explode(F.when(F.col("_last"), F.array(movie_moved, user_moved)).otherwise(F.array(movie_moved))).alias("_m"))
    # A user has one row here; a movie takes the mean over its raters.
    means = moved.select("_m.*").groupBy("side", "id").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v{d}").alias(f"_s{d}") for d in dims])
    return cells_of(means.select("side", "id", F.array(*[F.col(f"_s{d}") / F.col("_n") for d in dims]).alias("vector")))


def replace_cells(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Cells of ``base`` with those of ``changes`` inserted or replaced by (side, id, dim)."""
    kept = base.join(changes.select("side", "id", "dim"), ["side", "id", "dim"], "left_anti")
    return kept.unionByName(changes.select("side", "id", "dim", "value"))
