"""Mixing sources to target weights by systematic sampling.

Each source gets a target size: its weight's share of all words, at most
``max_repeats`` times its own size, with the excess shared out again by weight.
Every document of a source is then expected ``target / source size`` times. The
expectations are summed up along the source's documents, a random offset is added,
and a document is taken once for each integer that its stretch of the sum crosses.

Documents stand in order of size, so the sample has the source's own mixture of short and
long documents, and a source misses its target by less than its longest document. Places
come from counts: within a size, from size to size among like sizes, and from there to the
whole source, so no source is sorted in one task.

Defined results: null text has size 0; null is a source of its own; a source
without a weight, and an empty source, has target 0; repeated rows count each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import numbered, packed, sliced, unpacked, word_count


def _source_key(source: Column | str) -> Column:
    """The source's name as a key that is never null."""
    source = F.col(source) if isinstance(source, str) else source
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with ``key``, ``source_size`` and ``weight``.

    Sources are filled in the order in which they reach their limit as the common
    level per unit of weight rises; the level of the first that stays below its
    limit holds for all after it.
    """
    limit, weight = F.col("source_size") * F.lit(max_repeats), F.coalesce("weight", F.lit(0)).cast("double")
    ranked = sources.select("key", "source_size", weight.alias("weight"), limit.alias("limit"))
    whole = Window.partitionBy(F.lit(0))
    earlier = (whole.orderBy(F.try_divide("limit", "weight").asc_nulls_last(), "key")
               .rowsBetween(Window.unboundedPreceding, -1))
    room = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    heavy = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    below = F.col("limit") * F.col("heavy") > F.col("room") * F.col("weight")
    levels = (ranked.withColumns({"room": room, "heavy": heavy})
              .withColumn("level", F.max(F.when(below & (F.col("weight") > 0), F.try_divide("room", "heavy"))).over(whole)))
    target = (F.when(F.col("weight") <= 0, 0.0)
              .otherwise(F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight"))))
    return levels.select("key", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: DataFrame | None = None, size: Column | None = None,
        max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The documents with size, source_size, target and ``copies``, how often the mix takes each.

    ``weights`` has ``source`` and ``weight``; without it a source weighs its size
    to the power 0.7, which lifts small sources. ``size`` is the number of words of
    the text unless another measure is given. ``docs`` is read twice. Equal input and
    ``seed`` give an equal mix, however the rows are partitioned.
    """
    size = word_count("text") if size is None else F.coalesce(size, F.lit(0)).cast("long")
    rows = packed(docs, key=_source_key("source"), size=size)
    rows = rows.withColumns({"step": F.floor(F.log2(F.col("size") + 1) * 8).cast("int"),
                             "spread": F.xxhash64("row")}).withColumn("slice", sliced(F.col("spread")))
    counts = rows.groupBy("key", "step", "size", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = lambda order, *group: F.coalesce(
        F.sum("n").over(Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = counts.groupBy("key", "step", "size").agg(F.sum("n").alias("n")).withColumn("earlier", before("size", "key", "step"))
    steps = (sizes.groupBy("key", "step").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("size")).alias("words"))
             .withColumn("first", before("step", "key")))
    sources = steps.groupBy("key").agg(F.sum("words").alias("source_size"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("source_size", F.lit(0.7)))
    else:
        sources = sources.join(weights.select(_source_key("source").alias("key"), "weight"), "key", "left")
    # Targets reach the many counts by way of steps and sizes, never by a join on the source alone.
    steps = steps.select("key", "step", "first").join(source_targets(sources, max_repeats), "key")
    parts = counts.join(sizes.drop("n").join(steps, ["key", "step"]), ["key", "step", "size"])

    ranked = numbered(rows, parts, ["key", "step", "size"], ["slice"], ["spread"], "place")
    rate, nth = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.col("first") + F.col("earlier") + F.col("place")
    offset = (F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) + 0.5) / (1 << 30)
    copies = F.floor(rate * (nth + 1) + offset) - F.floor(rate * nth + offset)
    return unpacked(ranked.withColumn("copies", copies.cast("int")), "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, in its own columns."""
    own = packed(docs, source=F.col("source"), text=F.col("text"))
    taken = mix(own, **options).withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return unpacked(taken.select("row"))
