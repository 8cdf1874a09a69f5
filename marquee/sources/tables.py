"""Declared schemas of the raw tables and a reader that never infers types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
])

COMMENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("posted", T.StringType()),
])

TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tagged_at", T.TimestampType()),
])

MOVIE_DOCS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

USER_FACTORS = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("dim", T.IntegerType()),
    T.StructField("num", T.DoubleType()),
])

MOVIE_FACTORS = T.StructType([
    T.StructField("iid", T.LongType()),
    T.StructField("dim", T.IntegerType()),
    T.StructField("num", T.DoubleType()),
])

TAG_VECTORS = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

VECTOR_ROWS = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("movie_id", T.LongType()),
])

API_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("arg", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "users": USERS,
    "comments": COMMENTS,
    "tags": TAGS,
    "movie_docs": MOVIE_DOCS,
    "user_factors": USER_FACTORS,
    "movie_factors": MOVIE_FACTORS,
    "tag_vectors": TAG_VECTORS,
    "vector_rows": VECTOR_ROWS,
    "api_calls": API_CALLS,
}

# The tables that the site itself keeps; the sign-in log comes from outside.
RAW_TABLES = tuple(SCHEMAS)
SCHEMAS["sign_ins"] = T.StructType([
    T.StructField("sign_in_id", T.LongType()),
    T.StructField("signed_in_at", T.TimestampType()),
    T.StructField("username", T.StringType()),
])


# Headed CSV files as the site exports them for its offline rankings; times are epoch seconds.
RATINGS_EXPORT = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])
MOVIES_EXPORT = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])


# Documents of the site's comment collection.
COMMENT_FIELDS = {"comment_id": ("_id", "bigint"), "user_id": ("uid", "bigint"), "movie_id": ("movieid", "bigint"),
                  "body": ("comment", "string"), "posted": ("date", "string")}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema (no inference pass)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_csv_table(spark: SparkSession, path: str, name: str, sep: str = ",",
                   bad_rows: str | None = None) -> DataFrame:
    """Read a headed CSV export of a raw table with its declared schema (see ``read_csv``)."""
    return read_csv(spark, path, SCHEMAS[name], sep, bad_rows)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             bad_rows: str | None = None) -> DataFrame:
    """Read headed CSV files with a declared schema.

    Values keep their outer spaces and may span lines inside quotes, since
    titles, names and comment bodies carry both. Tables without text, such as
    the ratings, have no such lines, so Spark can split their files.

    A row with a value of another type fails the read. With ``bad_rows`` such
    rows stay, nulls in place of what could not be read, and the column of that
    name holds their raw text; it is null for good rows.
    """
    spans_lines = any(isinstance(f.dataType, T.StringType) for f in schema)
    reader = (spark.read.option("header", True).option("sep", sep).option("escape", '"')
              .option("multiLine", spans_lines)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if bad_rows is None:
        return reader.schema(schema).option("mode", "FAILFAST").csv(path)
    kept = T.StructType([*schema.fields, T.StructField(bad_rows, T.StringType())])
    return reader.schema(kept).option("columnNameOfCorruptRecord", bad_rows).csv(path)


def read_documents(spark: SparkSession, path: str, fields: dict[str, tuple[str, str]],
                   bad_rows: str | None = None) -> DataFrame:
    """Load a dump of a document collection, one JSON document per line, as a typed table.

    ``fields`` says which columns to make: ``{column: (name in the documents, type)}``. Other
    fields are skipped while parsing; an absent field is null. Text is taken as it is, also when
    it looks like a number. Files are split over tasks, and filters on plain columns reach the
    parser. A line that is no such document fails the read. With ``bad_rows`` it stays, with nulls
    in place of what could not be read, and the column of that name holds the line.
    """
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [(bad_rows or "_line", "string"), *fields.values()])
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE" if bad_rows else "FAILFAST")
    rows = reader.option("columnNameOfCorruptRecord", bad_rows or "_line").option("encoding", "UTF-8").json(path)
    return rows.select(*[F.col(f"`{name}`").alias(column) for column, (name, _) in fields.items()], *([bad_rows] if bad_rows else []))


def read_format(spark: SparkSession, fmt: str, path: str | None = None,
                schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Load a stored collection in any Spark data source format (JSON lines, Parquet, a connector)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def project_columns(df: DataFrame, mapping: dict[str, str | tuple[str, str]]) -> DataFrame:
    """Keep and rename columns: ``{new: old}`` or ``{new: (old, type)}`` to cast as well.

    Used to bring exported tables whose id columns are spelled differently
    (``movieId``, ``movieID``, ``iid``) to one layout; unlisted columns,
    such as a document store's ``_id``, are dropped.
    """
    cols = []
    for new, old in mapping.items():
        if isinstance(old, tuple):
            cols.append(df[old[0]].cast(old[1]).alias(new))
        else:
            cols.append(df[old].alias(new))
    return df.select(*cols)


class Tables:
    """Lazy access to the raw tables under one folder, each read once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def replace(self, name: str, rows: DataFrame) -> None:
        """Read ``rows`` in place of a table from now on."""
        self._cache[name] = rows
