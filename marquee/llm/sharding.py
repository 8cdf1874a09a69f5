"""Even shards by histogram sort.

Documents are ordered by a hash of their text, then by a hash of the row. The shards
are stretches of that order that hold near equal numbers of bytes. Their boundaries
are found by counting: each pass sums up the exact bytes below a set of candidate
keys, and the next pass probes between the two candidates around each boundary, until
every boundary is within tolerance. Only then are the documents exchanged, once.

Candidates fall between two texts while any such place is left, so equal texts stay
in one shard unless they alone are more than the tolerance allows.

Defined results: null text has no bytes; repeated rows count each; with fewer
documents than shards some shards stay empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import numbered, packed, sliced, unpacked
from marquee.session import materialize

# A key has 39 bits of the text's hash, then 24 bits of the row's.
ROW_BITS = 24
KEYS = 1 << 63
PROBES = 64  # for each boundary and pass


def _bytes_between(keys: DataFrame, probes: list[int]) -> list[int]:
    """Exact bytes below each of the ascending probes, and in all."""
    bounds = np.array(probes, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(bounds) + 1, np.int64)
        for batch in batches:
            np.add.at(total, np.searchsorted(bounds, batch.column("key").to_numpy(), "right"),
                      batch.column("bytes").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["stretch", "bytes"])

    sums = keys.select("key", "bytes").mapInArrow(run, "stretch long, bytes long").groupBy("stretch").agg(F.sum("bytes"))
    found = dict(tuple(r) for r in sums.collect())
    return np.cumsum([found.get(k, 0) for k in range(len(probes) + 1)]).tolist()


def splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The first key of each shard but the first, for the columns ``key`` and ``bytes``."""
    total = _bytes_between(keys, [])[-1]
    below = {0: 0, KEYS - 1: total}
    targets = [total * k // shards for k in range(1, shards)]
    while True:
        known, probes = sorted(below), set()
        sums = [below[k] for k in known]
        chosen = []
        for target in targets:
            k = int(np.searchsorted(sums, target, "right"))
            low, high = known[max(k - 1, 0)], known[min(k, len(known) - 1)]
            best = min((low, high), key=lambda key: abs(below[key] - target))
            chosen.append(best)
            if abs(below[best] - target) > tolerance * total / shards:
                unit = 1 << ROW_BITS if high - low > 1 << ROW_BITS else 1
                inner = {(low + (high - low) * j // PROBES) // unit * unit for j in range(1, PROBES)}
                probes |= {p for p in inner if low < p < high}
        if not probes:
            return sorted(chosen)
        probes = sorted(probes)
        below |= zip(probes, _bytes_between(keys, probes))


def shard(docs: DataFrame, shards: int = 24, size: Column | None = None, group: Column | None = None,
          tolerance: float = 0.01) -> DataFrame:
    """The documents with ``shard`` from 0 and ``slot``, their place in it, gapless from 0.

    ``size`` is what the shards share evenly: the text's UTF-8 bytes plus 8 unless given.
    ``group`` is a hash by which documents stay together: the text's unless given. Shards
    differ from an equal share by at most twice ``tolerance``, or by one document.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8 if size is None else size
    group = F.xxhash64("text") if group is None else group
    rows = packed(docs, bytes=size.cast("long"), group=group).withColumn("spread", F.xxhash64("row"))
    key = (F.shiftrightunsigned("group", 64 - 39) * F.lit(1 << ROW_BITS)
           + F.col("spread").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
    rows = rows.withColumns({"key": key, "slice": sliced(F.col("spread"))}).drop("group")
    keys = materialize(rows.select("key", "bytes", "slice"))
    bounds = F.array(*[F.lit(b) for b in splitters(keys, shards, tolerance)]).cast("array<long>")
    place = F.size(F.filter(bounds, lambda b: b <= F.col("key")))
    counts = keys.withColumn("shard", place).groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
    return unpacked(numbered(rows.withColumn("shard", place), counts, ["shard"], ["slice"], ["key", "spread"], "slot"),
                    "shard", "slot")
