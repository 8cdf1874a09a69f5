"""Splitting texts into chunks, and remembering what each chunk comes to.

Tokenizers that drop white space treat the chunks between ASCII white space apart, and
chunks repeat. A ``Memo`` works a chunk out once and looks it up from then on. It holds a
bounded number of chunks: when full, it starts anew and keeps the last generation to fall
back on, so frequent chunks stay. Long chunks, such as whole paragraphs of scripts without
spaces, seldom repeat and are never kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa


LONGEST = 64  # length of the longest chunk that is kept


class Memo(dict):
    """A dict that fills itself from ``work`` and holds at most twice ``size`` entries, none with a long key."""

    def __init__(self, work: Callable, size: int = 300_000):
        super().__init__()
        self.work, self.size, self.older = work, size, {}

    def __missing__(self, key):
        if len(key) > LONGEST:
            return self.work(key)
        value = self.older.get(key)
        if value is None:
            value = self.work(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The chunks of each text as UTF-8 bytes; none for null."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").split()
