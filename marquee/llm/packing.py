"""Packing documents into training sequences of fixed length, shortest pack first.

Documents become token ids with an end mark. Longer ones are cut into whole sequences and
a rest. The number of pieces of each length, a histogram of at most ``limit`` entries, is
all that the packing itself needs: lengths are placed from the longest down, each into the
patterns with the shortest content that still have room, many sequences at a time. The
finished patterns say, for the k-th piece of a length, its sequence and its place there,
and the pieces are joined to them by that rank.
"""

from __future__ import annotations

import heapq
import struct
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import numbered, packed, sliced, unpacked
from marquee.llm.word_splits import Memo, text_chunks

LIMIT = 4096


@cache
def _chunk_ids(path: str) -> Memo:
    """Token ids of a chunk between ASCII white space, as little-endian 32-bit numbers.

    A chunk is normalised and split as the tokenizer does it, and the model runs once for
    each distinct part: "word", "Word" and "word," share one.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    normalize, split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    packed_ids = lambda ids: struct.pack(f"<{len(ids)}I", *ids)
    parts = Memo(lambda part: packed_ids([t.id for t in tokenizer.model.tokenize(part)]))

    # Plain words, and those with a stop behind them, need no splitting where the tokenizer treats them so.
    plain = [part for part, _ in split(normalize("Ab."))] == ["ab", "."]

    def encode(chunk: bytes) -> bytes:
        word = chunk[:-1] if chunk[-1:] in (b".", b",") else chunk
        if plain and word.isalpha():
            return parts[word.lower().decode()] + (parts[chunk[-1:].decode()] if len(word) < len(chunk) else b"")
        text = chunk.decode()
        if any(a in text for a in added):
            return packed_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join([parts[part] for part, _ in split(normalize(text))])

    return Memo(encode)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 2, limit: int = LIMIT) -> DataFrame:
    """One row for each piece of a document: doc_id, start, length, doc_tokens and ``ids``.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers. The tokenizer, a
    ``tokenizers`` file that every worker can read, must drop white space. Null text is
    empty: its one piece is the end mark.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = _chunk_ids(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                out = []
                for doc_id, chunks in zip(part.column("doc_id").to_pylist(), text_chunks(part.column("text"))):
                    tokens = b"".join(map(ids.__getitem__, chunks)) + end
                    n = len(tokens) // 4
                    out += [(doc_id, k, min(limit, n - k), n, tokens[4 * k:4 * (k + limit)])
                            for k in range(0, n, limit)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in out], kind) for k, kind in enumerate([pa.int64()] * 4 + [pa.binary()])],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack_lengths(histogram: dict[int, int], limit: int = LIMIT) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each, shortest pack first.

    Open patterns are held by their content; of those with room for a length, the one
    with the shortest content is filled first, as far as its count or the pieces last.
    """
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    contents: list[int] = []
    done = []

    def put(pattern: tuple[int, ...], count: int, content: int) -> None:
        if content >= limit:
            done.append((pattern, count))
            return
        if not open_packs[content]:
            heapq.heappush(contents, content)
        open_packs[content].append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            content = contents[0] if contents else 0
            if contents and content + length <= limit:
                pattern, count = open_packs[content].pop()
                if not open_packs[content]:
                    heapq.heappop(contents)
                used = min(count, left)
                if count > used:
                    put(pattern, count - used, content)
                put((*pattern, length), used, content + length)
            else:
                used = left
                put((length,), used, length)
            left -= used
    return done + [p for packs in open_packs.values() for p in packs]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, rank after the last, first sequence, offset) for all patterns."""
    used, rows, sequence = Counter(), [], 0
    for pattern, count in sorted(patterns, reverse=True):
        offset = 0
        for length in pattern:
            rows.append((length, used[length], used[length] + count, sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return rows


def pack(pieces: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, start and ``length`` (1 to limit).

    ``pieces`` is read twice. The table of places has a bounded number of rows, which
    depends on ``limit`` alone, and is broadcast.
    """
    rows = packed(pieces, length=F.col("length").cast("long"), spread=F.xxhash64("doc_id", "start"))
    rows = rows.withColumn("slice", sliced(F.col("spread")))
    counts = rows.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    histogram = dict(tuple(r) for r in counts.groupBy("length").agg(F.sum("n")).collect())
    found = places(pack_lengths(histogram, limit))
    table = pieces.sparkSession.createDataFrame(
        found, "length long, first_rank long, end_rank long, first_sequence long, offset long")
    ranked = numbered(rows, counts, ["length"], ["slice"], ["spread"], "rank")
    inside = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    return unpacked(ranked.join(F.broadcast(table), "length").where(inside)
                    .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank")),
                    "sequence_id", "offset")
