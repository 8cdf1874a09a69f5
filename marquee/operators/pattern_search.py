"""Title search with regular expressions, through an index of title substrings.

Most patterns hold plain text that every match must contain. The rarest 3-letter
substring of that text leads to the few titles worth matching. Patterns without any,
such as ``.*`` or ``[xy]\\d``, meet all titles, in blocks of both.

Patterns are matched by the ``regex`` package, which gives up on a title after
``SECONDS``: a search like ``(a+)+b`` cannot hold up the others.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAM = 3
SECONDS = 1.0
TITLES_PER_BLOCK, PATTERNS_PER_BLOCK = 50_000, 500

# The pieces of a pattern: an escaped sign, a class or other escape, a repetition, anything else.
_PIECE = regex.compile(r"(?P<sign>\\[^\w\s])|(?P<some>\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|[.^$])"
                       r"|(?P<times>[*+?]|\{[0-9]*,?[0-9]*\})|(?P<plain>.)", regex.S)


@lru_cache(maxsize=10_000)
def compiled(pattern: str) -> regex.Pattern | None:
    """The pattern, ignoring case, or None when it is not valid."""
    try:
        re.compile(pattern)  # stricter than ``regex``, for example with '^*'
        return regex.compile(pattern, regex.I)
    except (re.error, regex.error, OverflowError, RecursionError):
        return None


def matches(pattern: str, title: str) -> bool:
    found = compiled(pattern)
    try:
        return found is not None and found.search(title, timeout=SECONDS) is not None
    except TimeoutError:
        return False


def fixed_texts(pattern: str) -> list[str]:
    """Texts that every match of a valid pattern contains, case aside; not necessarily all of them.

    Groups are passed over, and a repeated letter is not counted on. With alternatives
    outside of groups, or flags, nothing is certain.
    """
    texts, depth = [""], 0
    if "(?" in pattern:
        return []
    for piece in _PIECE.finditer(pattern):
        kind, text = piece.lastgroup, piece[0]
        if kind == "plain" and text == "|" and not depth:
            return []
        if kind == "plain" and text in "()":
            depth += 1 if text == "(" else -1
            texts.append("")
        elif depth:
            continue
        elif kind == "times":
            texts[-1] = texts[-1][:-1]
            texts.append("")
        elif kind == "some":
            texts.append("")
        else:
            texts[-1] += text[-1]
    return [text for text in texts if text]


@F.arrow_udf(T.ArrayType(T.StringType()))
def _fixed_texts(patterns: pa.Array) -> pa.Array:
    """The fixed texts of each pattern; null for an invalid one."""
    return pa.array([fixed_texts(p) if compiled(p) else None for p in patterns.to_pylist()], pa.list_(pa.string()))


@F.arrow_udf(T.BooleanType())
def _matches(patterns: pa.Array, titles: pa.Array) -> pa.Array:
    return pa.array([matches(p, t) for p, t in zip(patterns.to_pylist(), titles.to_pylist())], pa.bool_())


def _folded(text: Column) -> Column:
    """Text in one case, also where letters have several small or capital forms."""
    return F.upper(F.lower(F.translate(text, "\u0130", "I")))


def _grams(text: Column) -> Column:
    """All substrings of ``GRAM`` letters; none for a shorter text."""
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1))), lambda i: i + GRAM - 1 <= F.length(text))
    return F.transform(starts, lambda i: F.substring(text, i, GRAM))


def _first_of_block(n: int):
    def run(group: pa.Table) -> pa.Table:
        titles = group.filter(group.column("pattern").is_null()).sort_by("movie_id")
        ids, names = titles.column("movie_id").to_numpy(), titles.column("title").to_pylist()
        patterns, movies = [], []
        for pattern in group.column("pattern").drop_null().to_pylist():
            found = []
            for at, name in enumerate(names):
                if matches(pattern, name):
                    found.append(at)
                    if len(found) == n:
                        break
            patterns += [pattern] * len(found)
            movies += found
        at = np.array(movies, np.int64)
        return pa.table({"pattern": pa.array(patterns, pa.string()), "movie_id": ids[at],
                         "title": pa.array([names[k] for k in movies], pa.string())})
    return run


def _among_all(patterns: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """The first matches of each pattern in every block of titles."""
    sizes = [max(1, -(-rows.count() // most)) for rows, most in ((patterns, PATTERNS_PER_BLOCK), (movies, TITLES_PER_BLOCK))]
    mine = lambda key, k: F.pmod(F.xxhash64(key), F.lit(sizes[k])).cast("int")
    every = lambda k: F.explode(F.sequence(F.lit(0), F.lit(sizes[k] - 1)))
    asked = patterns.select("pattern", mine("pattern", 0).alias("p"), every(1).alias("t"))
    given = movies.select("movie_id", "title", mine("movie_id", 1).alias("t"), every(0).alias("p"))
    return (asked.unionByName(given, allowMissingColumns=True).groupBy("p", "t")
            .applyInArrow(_first_of_block(n), "pattern string, movie_id long, title string"))


def read_patterns(calls: DataFrame) -> DataFrame:
    """Logged title searches with their ``pattern`` and its ``fixed`` texts; these are null for an invalid pattern."""
    searches = calls.where((F.col("route") == "searchmovie") & F.col("arg").isNotNull()).select("call_id", F.col("arg").alias("pattern"))
    return searches.join(searches.select("pattern").distinct().withColumn("fixed", _fixed_texts("pattern")), "pattern")


def search_by_pattern(searches: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` movies by id whose title matches, for each search of ``read_patterns``.

    A pattern matches anywhere in a title, ignoring case. Each distinct pattern is looked up once.
    Searches with an invalid pattern give no rows.
    """
    movies = movies.select("movie_id", "title").where("title IS NOT NULL")
    asked = searches.where("fixed IS NOT NULL").select("pattern", "fixed").distinct()
    grams = F.array_distinct(F.flatten(F.transform("fixed", lambda text: _grams(_folded(text)))))
    asked = asked.select("pattern", grams.alias("grams"))
    index = movies.select("movie_id", "title", F.explode(F.array_distinct(_grams(_folded(F.col("title"))))).alias("gram"))
    often = index.groupBy("gram").agg(F.count(F.lit(1)).alias("often"))
    # A substring in no title drops out here; the others still lead to no match.
    rarest = (asked.select("pattern", F.explode("grams").alias("gram")).join(often, "gram")
              .groupBy("pattern").agg(F.min_by("gram", F.struct("often", "gram")).alias("gram")))
    likely = rarest.join(index, "gram").where(_matches("pattern", "title")).select("pattern", "movie_id", "title")
    found = likely.unionByName(_among_all(asked.where(F.size("grams") == 0), movies, n))
    order = Window.partitionBy("pattern").orderBy("movie_id")
    first = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return searches.select("call_id", "pattern").join(first, "pattern").select("call_id", "rank", "movie_id", "title")
