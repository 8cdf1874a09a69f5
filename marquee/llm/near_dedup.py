"""Near-duplicate documents by SuperMinHash signatures, banding and checks on full shingle sets.

1. Each text becomes its set of word shingles, and the set a signature. Documents
   with the same set form a class, which its smallest doc_id represents.
2. Classes that agree in a band of the signature share a bucket. Buckets with the
   same members are kept once.
3. The members of a bucket are compared on their whole sets. Large buckets are cut
   into blocks, and each pair of blocks is a group of its own. A group returns its
   links as a forest, one row per document at most, never all pairs.
4. Connected components of the links are the groups of near duplicates.

With 24 bands of 6 slots, two documents at the similarity threshold of 0.85 miss
each other with a probability of 0.00001, at 0.8 with 0.0007.

Defined results: a text without words (or null) has no shingles and links with
nothing; a row without doc_id takes no part and is kept; repeated rows are in one
group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import packed, unpacked
from marquee.llm.components import connected_components, local_roots
from marquee.llm.minhash import band_keys, signatures
from marquee.llm.shingles import shingle_sets
from marquee.session import materialize

BANDS, BAND_ROWS = 24, 6
# Documents and shingles of a block; a group of two blocks holds twice as many.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1_000_000
_TEXTS, _COLUMNS = 128, 4096  # texts hashed, and shingles compared, at a time


def _pieces(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches, _TEXTS):
            sets = list(shingle_sets(piece.column("text"), width))
            keys = band_keys(signatures(sets, BANDS * BAND_ROWS), BAND_ROWS)
            totals = [(np.add.reduce(s), np.bitwise_xor.reduce(s * s)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 *(pa.array(np.array([t[k] for t in totals], np.uint64).view(np.int64)) for k in (0, 1)),
                 pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(keys.ravel()))],
                ["doc_id", "n_shingles", "total", "parity", "keys"])
    return run


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets; elements of one set only are left out first."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column][shared[column]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [at, at + _COLUMNS])
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        common += has @ has.T
    return common.astype(np.int64)


def _link(width: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        sets = [s for piece in group.select(["text"]).to_batches(_TEXTS) for s in shingle_sets(piece.column(0), width)]
        order = np.argsort(ids, kind="stable")
        ids, sets = ids[order], [sets[k] for k in order]
        common, sizes = common_counts(sets), np.array([len(s) for s in sets])
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        root = local_roots(len(ids), *np.nonzero(np.triu(linked, 1)))
        joined = root != np.arange(len(ids))
        return pa.table({"a": ids[joined], "b": ids[root[joined]]})
    return run


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents link where their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths (80 or more, for which the
    bands are laid out). ``component_id`` is the smallest doc_id that links
    reach; ``kept`` marks the document that has it.
    """
    if percent < 80:
        raise ValueError("the bands find pairs of at least 80 percent similarity")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = materialize(texts.mapInArrow(
        _sign(width), "doc_id long, n_shingles long, total long, parity long, keys array<long>"))
    same = ["n_shingles", "total", "parity"]
    classes = materialize(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
                          .agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys")))

    banded = classes.select("first_id", "n_shingles", F.explode("keys").alias("key"))
    buckets = (banded.groupBy("key")
               .agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("shingles"),
                    F.min("first_id").alias("least"), F.bit_xor(F.xxhash64("first_id")).alias("parity"))
               .where("members > 1")
               .groupBy("members", "shingles", "least", "parity").agg(F.min("key").alias("key")))
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_DOCUMENTS, F.col("shingles") / BLOCK_SHINGLES))
    members = (banded.join(buckets.select("key", blocks.cast("int").alias("blocks")), "key")
               .withColumn("mine", F.pmod(F.xxhash64("first_id", F.lit(7)), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.col("first_id").alias("doc_id"), "key",
                       F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")))
    links = (texts.join(members, "doc_id").groupBy("key", "low", "high")
             .applyInArrow(_link(width, percent), "a long, b long"))
    components = connected_components(links)
    grouped = (classes.select(*same, "first_id")
               .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select(*same, F.coalesce("component", "first_id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.drop("keys").join(grouped, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The documents less all but one of each group of near duplicates; columns stay as they are.

    Texts decide, not ids: where several texts bear one doc_id, each is a document of its own.
    Of rows with equal doc_id and text one stays. Rows without doc_id all stay.
    """
    own = packed(docs, id=F.col("doc_id").cast("long"), text=F.col("text").cast("string"))
    hashed = F.xxhash64("id", "text")
    shared = materialize(own.where("id IS NOT NULL").select("id", hashed.alias("text")).groupBy("id")
                         .agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a <> b").select("id"))
    if not shared.isEmpty():
        own = own.join(shared.withColumn("shared", F.lit(True)), "id", "left").select(
            "row", F.when(F.col("shared"), hashed).otherwise(F.col("id")).alias("id"), "text")
    found = near_duplicates(own.select(F.col("id").alias("doc_id"), "text"), percent, width)
    stays = found.where("doc_id IS NOT NULL AND kept").select(F.col("doc_id").alias("id")).distinct()
    chosen = own.where("id IS NOT NULL").join(stays, "id")
    once = chosen.groupBy("id").agg(F.first("row").alias("row")).select("row")
    return unpacked(once.union(own.where("id IS NULL").select("row")))
