"""Genre affinity and the genre recommender.

A user's affinity for a genre is the sum of their current ratings of movies in
that genre; each genre of a movie receives the full rating. The favourite genre
is the highest sum, ties to the earlier vocabulary genre, so a user with no
ratings gets the first genre. Recommendations draw from that genre's leader
list, a bounded pool that is broadcast to the users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.catalogue import GENRE_VOCABULARY, vocabulary_positions
from marquee.operators.rankings import draw_from_pool, pool_array


def history_genres(current: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Each current rating with each genre of its movie attached."""
    return (current.join(movie_genres.select("movie_id", "genre"), "movie_id", "inner")
            .select("user_id", "movie_id", "genre", "rating"))


def genre_affinity(users: DataFrame, current: DataFrame, movie_genres: DataFrame,
                   genres=GENRE_VOCABULARY) -> DataFrame:
    """One row per user and vocabulary genre with the summed rating (0 where none)."""
    sums = (history_genres(current, movie_genres)
            .filter(F.col("genre").isin(list(genres)))
            .groupBy("user_id", "genre").agg(F.sum("rating").alias("_score")))
    grid = users.select("user_id").distinct().select(
        "user_id", F.explode(vocabulary_positions(genres)).alias("_v")).select(
        "user_id", F.col("_v.genre").alias("genre"), F.col("_v.position").alias("position"))
    return (grid.join(sums, ["user_id", "genre"], "left")
            .select("user_id", "genre", F.col("position").cast("int").alias("position"),
                    F.coalesce("_score", F.lit(0.0)).cast("double").alias("score")))


def favourite_genre(affinity: DataFrame) -> DataFrame:
    """Each user's highest-scoring genre; ties to the earlier vocabulary position."""
    best = affinity.groupBy("user_id").agg(
        F.max(F.struct(F.col("score"), (-F.col("position")).alias("_p"), F.col("genre")))
        .alias("_b"))
    return best.select("user_id", F.col("_b.genre").alias("genre"),
                       F.col("_b.score").alias("score"))


def recommend_by_genre(favourites: DataFrame, leaders: DataFrame, k: int = 10,
                       seed: int = 0) -> DataFrame:
    """Per user, ``k`` movies drawn at random from the leader list of their favourite genre."""
    pools = pool_array(leaders, ["genre"])
    drawn = draw_from_pool(favourites.select("user_id", "genre"), pools, k, seed, ["genre"])
    return drawn.select("user_id", "genre", "rank", "movie_id")
