"""Near-duplicate vectors by an epsilon grid order join.

Vectors of length one are close in angle where they are close in space: a cosine of at
least c means a distance of at most sqrt(2 - 2c), epsilon. The vectors are turned onto
their principal axes and sorted by the cells of a grid on the leading ones. Stretches of
that order are then joined with each other: each pair of stretches whose bounding boxes
are further apart than epsilon is skipped, the others are halved and tried again, and what
is left of small stretches is compared by the full cosine in double precision.

Equal vectors are joined into one with a count first, and a pair of stretches returns
counts and a forest of links, so a group of thousands of copies yields no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marquee.llm.components import connected_components, local_roots
from marquee.llm.vectors import matrix, usable
from marquee.session import materialize

AXES = 8  # leading principal axes of the grid
CELLS = 4  # grid cells per epsilon
BLOCK, LEAF = 8192, 1024  # vectors that travel, and that are compared, together
MEETING = 256  # blocks that one task pairs with the others


def _unit(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    rows = matrix(lists, width)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The leading principal axes as columns, from sums of products over all vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            rows = _unit(batch.column("vector"), width)
            products += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(products.ravel())], ["at", "x"])

    sums = vectors.select("vector").mapInArrow(run, "at long, x double").groupBy("at").agg(F.sum("x")).collect()
    products = np.zeros(width * width)
    for at, x in sums:
        products[at] = x
    return np.linalg.eigh(products.reshape(width, width))[1][:, ::-1][:, :AXES]


def _join(width: int, axes: np.ndarray, cosine: float):
    reach = 2 - 2 * cosine + 1e-9

    def run(group: pa.Table) -> pa.Table:
        low = group.column("low")[0].as_py() == group.column("high")[0].as_py()
        units, ids = _unit(group.column("vector"), width), group.column("first_id").to_numpy()
        turned, side = units @ axes, group.column("block").to_numpy()
        cells = np.floor(turned * (CELLS / np.sqrt(reach)))
        order = np.lexsort((*cells.T[::-1], side))
        units, ids, turned = units[order], ids[order], turned[order]
        copies, side = group.column("copies").to_numpy()[order].astype(float), side[order]
        links, pairs = np.zeros(len(ids)), []

        def compare(a: slice, b: slice) -> None:
            close = units[a] @ units[b].T >= cosine
            if a == b:
                np.fill_diagonal(close, False)
            links[a] += close @ copies[b]
            if a != b:
                links[b] += copies[a] @ close
            left, right = np.nonzero(close)
            if len(left):
                n = a.stop - a.start
                at = np.concatenate([np.arange(a.start, a.stop), np.arange(b.start, b.stop)])
                root = local_roots(len(at), left, right + n)
                pairs.append((at, at[root]))

        def join(a: slice, b: slice) -> None:
            if a.start >= a.stop or b.start >= b.stop:
                return
            if a != b:
                gap = np.maximum(turned[a].min(0) - turned[b].max(0), turned[b].min(0) - turned[a].max(0))
                if (np.maximum(gap, 0) ** 2).sum() > reach:
                    return
            if max(a.stop - a.start, b.stop - b.start) <= LEAF:
                compare(a, b)
                return
            halves = [(slice(s.start, m), slice(m, s.stop)) for s in (a, b) for m in [(s.start + s.stop) // 2]]
            for i, x in enumerate(halves[0]):
                for j, y in enumerate(halves[1]):
                    if a != b or i <= j:
                        join(x, y)

        cut = int(np.searchsorted(side, side[0], "right")) if len(side) else 0
        if low:
            join(slice(0, len(ids)), slice(0, len(ids)))
        else:
            join(slice(0, cut), slice(cut, len(ids)))
        if pairs:
            a, b = (np.concatenate(x) for x in zip(*pairs))
            root = local_roots(len(ids), a, b)
        else:
            root = np.arange(len(ids))
        linked = links > 0
        return pa.table({"a": ids[linked], "b": ids[root[linked]], "links": links[linked].astype(np.int64)})
    return run


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``embeddings`` has ``vec_id`` and ``embedding``. ``n_links`` is the number of other vectors
    with a cosine of at least ``cosine``; ``component_id`` the smallest vec_id that links reach.
    Vectors that are null, zero or hold null or non-finite components link with nothing;
    shorter vectors are filled up with zeros; a row without vec_id has no component and is kept.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    takes_part = usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    classes = materialize(rows.where(takes_part).groupBy("vector")
                          .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    n, width = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    axes = principal_axes(classes, width)
    names = [f"axis{k}" for k in range(axes.shape[1])]

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _unit(batch.column("vector"), width) @ axes
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, turned.T.copy())], [*batch.schema.names, *names])

    schema = StructType([*classes.schema.fields, *(StructField(name, DoubleType()) for name in names)])
    epsilon = float(np.sqrt(2 - 2 * cosine))
    cells = [F.floor(F.col(name) * (CELLS / epsilon)) for name in names]
    ordered = materialize(classes.mapInArrow(turn, schema)
                          .repartitionByRange(4 * -(-n // BLOCK) or 1, *cells, F.col("first_id"))
                          .withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
             .select("part", F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / BLOCK).alias("block")))
    blocked = ordered.join(parts, "part")

    boxes = materialize(blocked.groupBy("block").agg(
        *[f(name).alias(f"{f.__name__}_{name}") for name in names for f in (F.min, F.max)]))
    # Blocks meet where their stretches of the first axis, widened by epsilon, share a bin. Bins are
    # few, so one side is dealt into shares by its block, and the other goes to every share.
    shares = -(-n // (BLOCK * MEETING)) or 1
    bins = F.sequence(F.floor(F.col("min_axis0") / epsilon), F.floor(F.col("max_axis0") / epsilon))
    wider = F.sequence(F.floor(F.col("min_axis0") / epsilon) - 1, F.floor(F.col("max_axis0") / epsilon) + 1)
    a = boxes.withColumn("share", F.pmod("block", F.lit(shares))).withColumn("bin", F.explode(bins)).alias("a")
    b = boxes.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).withColumn("bin", F.explode(wider)).alias("b")
    gaps = [F.greatest(F.col(f"a.min_{x}") - F.col(f"b.max_{x}"), F.col(f"b.min_{x}") - F.col(f"a.max_{x}"), F.lit(0.0))
            for x in names]
    near = sum((g * g for g in gaps), F.lit(0.0)) <= epsilon * epsilon + 1e-9
    pairs = (a.join(b, ["bin", "share"]).where(near)
             .select(F.least("a.block", "b.block").alias("low"), F.greatest("a.block", "b.block").alias("high")).distinct())
    ends = pairs.withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    found = materialize(blocked.select("block", "first_id", "copies", "vector").join(ends, "block")
                        .groupBy("low", "high").applyInArrow(_join(width, axes, cosine), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("a != b")).withColumnRenamed("node", "first_id")
    known = (classes.join(links, "first_id", "left").join(components, "first_id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "first_id").alias("component")))
    mine = F.when(takes_part, F.col("vector"))
    return (rows.select("vec_id", mine.alias("vector")).join(known, "vector", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
