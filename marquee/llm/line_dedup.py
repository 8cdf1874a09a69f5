"""Removing lines that many sites share.

A line that appears on ``min_sites`` different sites or more is boilerplate. Its first
occurrence, by doc_id, stays, so that nothing vanishes from the corpus; all others go.

The number of sites of each line is first estimated: a small HyperLogLog sketch per
line hash, merged by the aggregation. Only lines whose estimate lies near the threshold
are then counted exactly. Texts are never split into rows: hashes of a document's lines
travel, and what is to go comes back to the document as line numbers.

Lines are compared without outer white space and in lower case. Defined results: blank
lines, also with tabs or a carriage return, never count and always stay; a null text stays null; a null source is a site of its own; rows that
repeat a doc_id are separate documents, and rows that are equal throughout lose the same
lines, but the first occurrence stays in each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import packed, unpacked
from marquee.session import materialize

# Relative error of the sketches; 64 registers.
SKETCH_ERROR = 0.15
# White space as Unicode has it; line feeds never occur within a line.
SPACE = " \t\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"
# A very common line is looked up in this many parts.
PARTS = 16


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The lines on at least ``min_sites`` sites, from ``line``, ``site`` and ``doc_id``: line and first_doc.

    Estimates below half of the threshold or above twice the threshold decide at once.
    """
    spread = (lines.groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"),
                                        F.min("doc_id").alias("first_doc"))
              .where(F.col("sites") >= min_sites / 2))
    spread = materialize(spread)
    near = spread.where(F.col("sites") <= 2 * min_sites).select("line", "first_doc")
    # Distinct first: a line has then a row for each of its sites, not for each occurrence.
    exact = (lines.select("line", "site").distinct().join(near, "line").groupBy("line", "first_doc")
             .agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= min_sites))
    clear = spread.where(F.col("sites") > 2 * min_sites)
    return clear.select("line", "first_doc").union(exact.select("line", "first_doc"))


def without_shared_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """The documents with shared lines taken out of ``text``, and ``lines_removed``."""
    split = F.split("text", "\n", -1)
    bare = F.transform(split, lambda x: F.lower(F.trim(x, F.lit(SPACE))))
    hashes = F.transform(bare, lambda x: F.when(x != "", F.xxhash64(x)))
    rows = packed(docs, text=F.col("text"), id=F.xxhash64("doc_id", "source", "text"))
    # Documents without doc_id come first.
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63))
    hashed = materialize(docs.select(
        F.xxhash64("doc_id", "source", "text").alias("id"), number.alias("doc_id"),
        F.xxhash64("source").alias("site"), hashes.alias("lines")).where("lines IS NOT NULL"))
    lines = (hashed.select("id", "doc_id", "site", F.posexplode("lines").alias("at", "line"))
             .where("line IS NOT NULL"))
    shared = (shared_lines(lines.select("line", "site", "doc_id"), min_sites)
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    found = materialize(lines.withColumn("part", F.pmod("id", F.lit(PARTS)).cast("int")).join(shared, ["line", "part"])
                        .select("line", "id", "at", (F.col("doc_id") == F.col("first_doc")).alias("in_first")))
    # The first document may hold a line several times, and its doc_id may stand on several rows.
    place = F.struct("id", "at")
    ties = found.where("in_first")
    first = ties.groupBy("line").agg(F.min(place).alias("first"))
    gone = (found.where("NOT in_first").select("id", "at")
            .union(ties.join(first, "line").where(place != F.col("first")).select("id", "at")))
    marks = gone.groupBy("id").agg(F.collect_set("at").alias("gone"))
    kept = F.filter(F.split("text", "\n", -1), lambda x, k: ~F.array_contains("gone", k))
    joined = rows.join(marks, "id", "left")
    return unpacked(joined.select(
        "row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed")), "text", "lines_removed")
