"""The rating log: validation, the current rating per (user, movie), and merges.

A rating counts when it is non-null and within 0.5-5. The current rating of a
(user, movie) is the valid row with the greatest (rated_at, seq): a late row
carrying an older time never replaces a newer one, and redelivered copies
(equal seq) collapse. The pick is an aggregate with a map-side partial step,
so it is associative and a log split into any batches merges to the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "seq"]

NULL_RATING = "null_rating"
BAD_RATING = "bad_rating"
UNKNOWN_USER = "unknown_user"
UNKNOWN_MOVIE = "unknown_movie"


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is non-null and within 0.5-5 (pushed down to the scan)."""
    return ratings.filter(F.col("rating").isNotNull() & F.col("rating").between(0.5, 5.0))


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """Per (user_id, movie_id), the row with the greatest (rated_at, seq)."""
    picked = rows.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "seq", "rating")).alias("_c"))
    return picked.select("user_id", "movie_id", "_c.rating", "_c.rated_at", "_c.seq")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user_id, movie_id)."""
    return latest_per_pair(valid_ratings(ratings).select(*RATING_COLUMNS))


def merge_ratings(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a batch of changes into a one-row-per-pair store.

    Invalid changes are ignored; the greatest (rated_at, seq) wins, so applying
    a batch twice, or batches in any order, gives the same store.
    """
    return latest_per_pair(
        store.select(*RATING_COLUMNS).unionByName(valid_ratings(changes).select(*RATING_COLUMNS)))


def _rejection(users: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    known_users = users.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    known_movies = movies.select("movie_id").distinct().withColumn("_movie_known", F.lit(True))
    distinct_rows = ratings.select(*RATING_COLUMNS).dropDuplicates(["seq"])
    r = F.col("rating")
    reason = (
        F.when(r.isNull(), F.lit(NULL_RATING))
        .when(~(r.between(0.5, 5.0) & (F.floor(r * 2) == r * 2)), F.lit(BAD_RATING))
        .when(F.col("_user_known").isNull(), F.lit(UNKNOWN_USER))
        .when(F.col("_movie_known").isNull(), F.lit(UNKNOWN_MOVIE))
    )
    return (distinct_rows
            .join(known_users, "user_id", "left")
            .join(known_movies, "movie_id", "left")
            .withColumn("reason", reason)
            .drop("_user_known", "_movie_known"))


def load_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct log rows that pass validation: a half-star rating by a known user of a known movie."""
    checked = _rejection(users, movies, ratings)
    return checked.filter(F.col("reason").isNull()).select(*RATING_COLUMNS)


def quarantine_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct log rows that fail validation, with the first check they fail."""
    checked = _rejection(users, movies, ratings)
    return checked.filter(F.col("reason").isNotNull()).select(
        "seq", "user_id", "movie_id", "rating", "rated_at", "reason")


def split_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Every distinct log row with its rejection reason (null when it passes)."""
    return _rejection(users, movies, ratings)


def seen_items(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user, the movies with a valid event, in order of each movie's earliest valid event.

    The list is one output value per user, bounded by the catalogue size: events
    are first reduced to one row per (user, movie) with a partial aggregate.
    """
    first = (valid_ratings(ratings)
             .groupBy("user_id", "movie_id")
             .agg(F.min(F.struct("rated_at", "seq")).alias("_first")))
    lists = (first.groupBy("user_id")
             .agg(F.array_sort(F.collect_list(
                 F.struct(F.col("_first.rated_at").alias("t"), F.col("_first.seq").alias("s"),
                          F.col("movie_id").alias("m")))).alias("_events"))
             .select("user_id", F.transform("_events", lambda e: e["m"]).alias("movie_ids")))
    return (users.select("user_id").distinct()
            .join(lists, "user_id", "left")
            .select("user_id", F.coalesce("movie_ids", F.array().cast("array<bigint>"))
                    .alias("movie_ids")))


def rated_count(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Number of distinct movies each user has a valid rating for; 0 for none."""
    counts = (valid_ratings(ratings).select("user_id", "movie_id").distinct()
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rated")))
    return (users.select("user_id").distinct()
            .join(counts, "user_id", "left")
            .select("user_id", F.coalesce("n_rated", F.lit(0)).cast("bigint").alias("n_rated")))
