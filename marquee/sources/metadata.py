"""Fetched metadata documents: nested JSON text to typed columns, and image addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Image host path for original-size pictures, followed by a backdrop path.
IMAGE_PREFIX = "https://image.tmdb.org/t/p/original"

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()


def _f(name, kind):
    return T.StructField(name, kind)


MOVIE = T.StructType([
    _f("movieId", _L), _f("tmdbMovieId", _L), _f("imdbMovieId", _S), _f("title", _S),
    _f("originalTitle", _S), _f("mpaa", _S), _f("runtime", T.IntegerType()),
    _f("releaseDate", _S), _f("dvdReleaseDate", _S), _f("genres", T.ArrayType(_S)),
    _f("languages", T.ArrayType(_S)), _f("directors", T.ArrayType(_S)),
    _f("actors", T.ArrayType(_S)), _f("posterPath", _S), _f("backdropPaths", T.ArrayType(_S)),
    _f("youtubeTrailerIds", T.ArrayType(_S)), _f("plotSummary", _S), _f("numRatings", _L),
    _f("avgRating", _D), _f("releaseYear", _S),
])

MOVIE_USER_DATA = T.StructType([
    _f("userId", _L), _f("movieId", _L), _f("rating", _D), _f("dateRated", _S),
    _f("prediction", _D), _f("wishlist", _B), _f("hidden", _B),
    _f("predictionDetails", T.StructType([
        _f("primaryPrediction", _D), _f("primaryPredictionType", _S),
        _f("components", T.ArrayType(T.StructType([_f("pred", _D), _f("type", _S)]))),
    ])),
])

DOCUMENT = T.StructType([
    _f("status", _S),
    _f("data", T.StructType([_f("movieDetails", T.StructType([
        _f("movieId", _L), _f("movie", MOVIE), _f("movieUserData", MOVIE_USER_DATA),
    ]))])),
])


def _is_document() -> Column:
    """True where ``doc`` is one JSON value and nothing else.

    The parser stops after the first value. Text behind it shows only when the document stands
    inside another one: as the single element of a list, and as a field.
    """
    inside = lambda before, after: F.try_parse_json(F.concat(F.lit(before), "doc", F.lit(after)))
    element = lambda k: F.try_variant_get(inside("[", "]"), f"$[{k}]", "variant")
    return element(0).isNotNull() & element(1).isNull() & inside('{"doc":', "}").isNotNull()


def _checked(docs: DataFrame) -> DataFrame:
    """The documents, read with the last value where one names a field twice, as JSON allows."""
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return docs


def readable(docs: DataFrame) -> DataFrame:
    """Documents whose text is valid JSON."""
    return _checked(docs).filter(_is_document())


def unreadable(docs: DataFrame) -> DataFrame:
    """Documents whose text is not valid JSON, for the quarantine table."""
    return _checked(docs).filter(~_is_document()).select("movie_id", "fetched_at", "doc")


def ingest_metadata(docs: DataFrame) -> DataFrame:
    """One typed row per movie from its latest readable fetch.

    Parsing uses the declared nested schema; an absent, null or mistyped field
    is null while the rest of the document is kept.
    """
    latest = (readable(docs).groupBy("movie_id")
              .agg(F.max_by(F.struct("fetched_at", "doc"), "fetched_at").alias("_d"))
              .select("movie_id", "_d.fetched_at", "_d.doc"))
    parsed = latest.withColumn("_j", F.from_json("doc", DOCUMENT, {"mode": "PERMISSIVE"}))
    m = F.col("_j.data.movieDetails.movie")
    value = F.try_parse_json("doc")

    field = lambda name, kind: F.try_variant_get(value, f"$.data.movieDetails.movie.{name}", kind)

    def text(name: str) -> Column:
        """A text field; null where the document holds a number or another type."""
        return F.when(F.schema_of_variant(field(name, "variant")) == "STRING", m[name])

    def texts(name: str) -> Column:
        """A list of texts; null where the document holds anything else, also within the list."""
        is_text = lambda x: x.isNull() | F.schema_of_variant(x).isin("STRING", "VOID")
        return F.when(F.forall(field(name, "array<variant>"), is_text), m[name])

    return parsed.select(
        "movie_id", "fetched_at",
        F.col("_j.status").alias("status"),
        m["tmdbMovieId"].alias("tmdb_id"),
        text("imdbMovieId").alias("imdb_id"),
        text("title").alias("title"),
        text("originalTitle").alias("original_title"),
        text("mpaa").alias("mpaa"),
        m["runtime"].alias("runtime"),
        F.try_to_date(m["releaseDate"], "yyyy-MM-dd").alias("release_date"),
        m["releaseYear"].try_cast("int").alias("release_year"),
        texts("genres").alias("genres"),
        texts("languages").alias("languages"),
        texts("directors").alias("directors"),
        texts("actors").alias("actors"),
        text("posterPath").alias("poster_path"),
        texts("backdropPaths").alias("backdrop_paths"),
        text("plotSummary").alias("plot_summary"),
    )


def _poster_url(prefix: str = IMAGE_PREFIX) -> Column:
    first = F.get(F.col("backdrop_paths"), 0)
    return F.when((F.col("status") == "success") & first.isNotNull(), F.concat(F.lit(prefix), first))


def poster_urls(metadata: DataFrame, prefix: str = IMAGE_PREFIX) -> DataFrame:
    """Image address per movie: ``prefix`` plus the first backdrop path of a successful fetch."""
    return metadata.select("movie_id", _poster_url(prefix).alias("poster_url"))


def metadata_to_fetch(movies: DataFrame, docs: DataFrame) -> DataFrame:
    """Catalogue movies without an image address, the reason, and their last fetch of any kind."""
    fetched = docs.groupBy("movie_id").agg(F.max("fetched_at").alias("last_fetched_at"),
                                           F.lit(True).alias("_fetched"))
    known = ingest_metadata(docs).select("movie_id", "status", _poster_url().alias("_url"), F.lit(True).alias("_read"))
    reason = (F.when(F.col("_fetched").isNull(), "never_fetched")
              .when(F.col("_read").isNull(), "unreadable")
              .when(F.col("status").isNull() | (F.col("status") != "success"), "failed")
              .otherwise("no_image"))
    return (movies.select("movie_id").join(fetched, "movie_id", "left").join(known, "movie_id", "left")
            .filter(F.col("_url").isNull()).select("movie_id", reason.alias("reason"), "last_fetched_at"))
