"""Counting word pieces with a linear longest-match automaton.

Greedy word-piece splitting takes the longest vocabulary piece at each position of a
word. The automaton is a trie of the vocabulary. Where the next character has no edge,
the pieces that are certain by then are popped, and a failure link leads to the node for
what is left. The number of popped pieces is stored with each link, so a word's length in
pieces comes from one pass over its characters, without building a piece.

The vocabulary marks the start of a word with a sign of its own, as sentencepiece models
do. A character that the vocabulary lacks counts one piece for each of its UTF-8 bytes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import unpacked
from marquee.llm.word_splits import Memo, text_chunks

WORD_START = "▁"


class PieceCounter:
    """Number of greedy longest-match pieces of a word."""

    def __init__(self, pieces: Iterable[str]):
        pieces = {p for p in pieces if p}
        # Every character stands as a piece, so a match can always be finished.
        self.known = {c for p in pieces for c in p}
        self.bytes_of_single = {c: len(c.encode()) for c in self.known - pieces}
        edges, final = [{}], [False]
        for piece in pieces | self.known:
            node = 0
            for c in piece:
                if c not in edges[node]:
                    edges[node][c] = len(edges)
                    edges.append({})
                    final.append(False)
                node = edges[node][c]
            final[node] = True
        self.edges, self.link, self.popped = edges, [0] * len(edges), [0] * len(edges)
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for c, child in edges[node].items():
                waiting.append(child)
                if final[child]:
                    self.popped[child] = self.bytes_of_single.get(c, 1) if node == 0 else 1
                else:
                    at, popped = self.link[node], self.popped[node]
                    while c not in edges[at]:
                        popped += self.popped[at]
                        at = self.link[at]
                    self.link[child], self.popped[child] = edges[at][c], popped

    def __call__(self, word: str) -> int:
        edges, link, popped = self.edges, self.link, self.popped
        node = count = 0
        for c in word:
            while node and c not in edges[node]:
                count += popped[node]
                node = link[node]
            if c in edges[node]:
                node = edges[node][c]
            else:
                count += len(c.encode())
        while node:
            count += popped[node]
            node = link[node]
        return count


@cache
def _counter(model_path: str) -> Memo:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    plain = (i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    count = PieceCounter(model.id_to_piece(i) for i in plain)
    return Memo(lambda chunk: count(WORD_START + chunk.decode()))


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """The documents with ``n_words`` and ``n_tokens``, the word pieces of the whole text.

    ``model_path`` is a sentencepiece model that every worker can read; only its
    vocabulary is used. Null and blank texts have no words and no tokens.
    """
    names = ["n_words", "n_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(model_path)
        for batch in batches:
            chunks = [(len(c), sum(map(count.__getitem__, c))) for c in text_chunks(batch.column("text"))]
            counts = [pa.array([c[k] for c in chunks], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *counts], ["row", *names])

    rest = docs.select(*[c for c in docs.columns if c.lower() != "text"])
    rows = docs.select(F.struct(*rest.columns).alias("row"), F.col("text").cast("string"))
    schema = rows.select("row").schema.add("n_words", "long").add("n_tokens", "long")
    return unpacked(rows.mapInArrow(run, schema), *names)
