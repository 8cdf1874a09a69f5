"""The movie catalogue: genre lists, typed rows, title search and card lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import decimal_id, round_half_up, strip_space

NO_GENRES = "(no genres listed)"

# The fixed genre vocabulary of the genre rankings, in its canonical order.
GENRE_VOCABULARY = (
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary",
    "Drama", "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi",
    "Thriller", "War", "Western",
)


def drop_unlabelled(movies: DataFrame) -> DataFrame:
    """Movies whose genre text, stripped, is neither empty nor the no-genre sentinel."""
    g = strip_space("genres")
    return movies.filter((g != "") & (g != NO_GENRES)).select("movie_id", "title", "genres")


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per labelled movie and genre: pieces of the '|' list, stripped, blanks dropped."""
    pieces = drop_unlabelled(movies).select(
        "movie_id", "title", F.explode(F.split("genres", r"\|", -1)).alias("genre"))
    return (pieces.withColumn("genre", strip_space("genre"))
            .filter(F.col("genre") != "")
            .dropDuplicates(["movie_id", "genre"]))


def exact_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, title, genre) for each '|' piece exactly as written; the sentinel gives none."""
    return (movies.filter(F.col("genres") != NO_GENRES)
            .select("movie_id", "title", F.explode(F.split("genres", r"\|", -1)).alias("genre"))
            .dropDuplicates(["movie_id", "genre"]))


def filter_genres(movie_genres: DataFrame, genres=GENRE_VOCABULARY) -> DataFrame:
    """Keep rows whose genre is one of ``genres`` exactly (case-sensitive)."""
    return movie_genres.filter(F.col("genre").isin(list(genres)))


def vocabulary_positions(genres=GENRE_VOCABULARY):
    """The vocabulary as an array column of (position, genre) structs."""
    return F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(g).alias("genre"))
                     for i, g in enumerate(genres)])


def clean_catalogue(movies: DataFrame) -> DataFrame:
    """Typed catalogue: title without a trailing ' (YYYY)', the year as int, genres as a list."""
    title = strip_space("title")
    year_at_end = r"(?s)^(.*) \((\d{4})\)$"  # titles may span lines
    has_year = title.rlike(year_at_end)
    pieces = F.filter(F.transform(F.split(F.col("genres"), r"\|", -1), lambda p: strip_space(p)),
                      lambda p: p != "")
    blank = (strip_space("genres") == "") | (strip_space("genres") == NO_GENRES)
    genres = F.when(blank, F.array().cast("array<string>")).otherwise(F.array_distinct(pieces))
    return movies.select(
        "movie_id",
        F.when(has_year, F.regexp_extract(title, year_at_end, 1)).otherwise(title).alias("title"),
        F.when(has_year, F.regexp_extract(title, year_at_end, 2).cast("int")).alias("release_year"),
        genres.alias("genres"),
    )


def lookup_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every distinct movie id of the rating log with its catalogue title and a found flag."""
    ids = ratings.select("movie_id").distinct()
    titles = movies.select("movie_id", "title", F.lit(True).alias("_found"))
    return (ids.join(titles, "movie_id", "left")
            .select("movie_id", "title", F.coalesce("_found", F.lit(False)).alias("found")))


def expand_id_lists(calls: DataFrame, route: str = "getmovieinfor") -> DataFrame:
    """One row per comma-separated piece of each card request, with its 1-based position."""
    requests = calls.filter((F.col("route") == route) & F.col("arg").isNotNull())
    pieces = requests.select("call_id", F.posexplode(F.split("arg", ",", -1)).alias("_pos", "_raw"))
    return pieces.select(
        "call_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        strip_space("_raw").alias("piece"),
        decimal_id("_raw").alias("movie_id"),
    )


def item_cards(id_lists: DataFrame, movies: DataFrame, stats: DataFrame) -> DataFrame:
    """Card rows for requested ids in request order; unknown or unrated ids give nulls."""
    wanted = id_lists.filter(F.col("movie_id").isNotNull())
    return (wanted
            .join(movies.select("movie_id", "title", "genres"), "movie_id", "left")
            .join(stats.select("movie_id", "avg_rating"), "movie_id", "left")
            .select("call_id", "position", "movie_id", "title", "genres",
                    round_half_up("avg_rating").alias("avg_rating")))


def _title_parts(movies: DataFrame, lengths: DataFrame) -> DataFrame:
    """Each distinct part of the lower-case titles that has one of the ``lengths`` (one row, array ``sizes``)."""
    starts = F.sequence(F.lit(1), F.length("_low") - F.col("size") + 1)
    # Few bytes, but hundreds of parts each: dealt out over all cores.
    spread = movies.repartition(movies.sparkSession.sparkContext.defaultParallelism, "movie_id")
    return (spread.select("movie_id", "title", F.lower("title").alias("_low")).crossJoin(F.broadcast(lengths))
            .select("movie_id", "title", "_low", F.explode("sizes").alias("size"))
            .filter(F.length("_low") >= F.col("size"))
            .select("movie_id", "title", F.explode(F.array_distinct(F.transform(
                starts, lambda i: F.substring(F.col("_low"), i, F.col("size"))))).alias("term")))


def _first_matches(matches: DataFrame, key: str, n: int) -> DataFrame:
    """The first ``n`` movies by id of each ``key``, cut in each partition before the shuffle."""
    order = Window.partitionBy(key).orderBy("movie_id")
    return (matches.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= n).select(F.col(key).alias("term"), "rank", "movie_id", "title"))


def search_titles(calls: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` movies per logged search whose lower-cased title contains the literal term.

    Each distinct term is matched once and its answer joined back to the searches,
    so a popular term costs one match. Titles are cut into all their parts of the
    lengths that were searched for, and a part that equals a term is a match: no term
    is compared with every title. The semi-join can only broadcast the terms, never the
    parts, which are many more than the titles. The empty term matches every movie.
    """
    searches = (calls.filter((F.col("route") == "searchmovie") & F.col("arg").isNotNull())
                .select("call_id", F.lower("arg").alias("term")))
    terms = searches.select("term").distinct().filter(F.col("term") != "")
    everything = movies.select("movie_id", "title").orderBy("movie_id").limit(n).withColumn("term", F.lit(""))
    lengths = terms.agg(F.collect_set(F.length("term")).alias("sizes"))
    matches = _title_parts(movies, lengths).join(terms, "term", "left_semi").dropDuplicates(["term", "movie_id"])
    answers = _first_matches(everything, "term", n).unionByName(_first_matches(matches, "term", n))
    # Answers look as few as the movies and may be many more; they are not broadcast either.
    return searches.join(answers.hint("merge"), "term").select("call_id", "rank", "movie_id", "title")
