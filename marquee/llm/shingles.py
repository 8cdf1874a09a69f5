"""Word shingles of whole texts as sets of 64-bit hashes, computed on UTF-8 bytes.

A word is a run of anything but ASCII white space; A-Z count as a-z. The shingles
of a text are its runs of ``width`` words; a text with fewer words is one shingle,
a text without words has none. Texts are hashed many at a time with numpy:
each byte gives a random number times a power of an odd multiplier, and the sum
over a word, shifted back to the word's start, is the word's hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes hashed at a time. Longer texts are cut between words, and their words joined again.
BLOCK = 1 << 20
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_STEP = 0x9E3779B97F4A7C15
_MULTIPLIER = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return np.where(_SPACE, np.uint64(0), mix((folded + np.uint64(1)) * np.uint64(_STEP)))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0.. of the multiplier and of its inverse modulo 2^64."""
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    factors = np.full((2, size), [[_MULTIPLIER], [inverse]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def _hash_words(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word; a word also ends where a text begins (``begins``)."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = begins[begins < len(data)]
    first[at] = inside[at]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    forth, back = _powers(max(BLOCK * 2, 1 << int(len(data)).bit_length()))
    sums = np.add.reduceat(_byte_values()[data] * forth[:len(data)], starts)
    return mix(sums * back[starts]), starts


def _blocks(data: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about BLOCK bytes that end where a text ends or between two words."""
    at = 0
    while at < len(data):
        end = at + BLOCK
        if end < len(data):
            k = int(np.searchsorted(begins, end, "right")) - 1
            if k >= 0 and begins[k] > at:
                end = int(begins[k])
            else:
                while end < len(data) and not _SPACE[data[end:end + BLOCK]].any():
                    end += BLOCK
                end = min(len(data), end + int(np.argmax(_SPACE[data[end:end + BLOCK]])) if end < len(data) else end)
        end = min(end, len(data))
        yield at, end
        at = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and where each text's begin (one more entry than texts)."""
    begins, hashes, starts = offsets[:-1], [], []
    for at, end in _blocks(data, begins):
        inner = begins[np.searchsorted(begins, at):np.searchsorted(begins, end)] - at
        h, s = _hash_words(data[at:end], inner)
        hashes.append(h)
        starts.append(s + at)
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles."""
    data, offsets = text_bytes(texts)
    hashes, begins = words(data, offsets)
    weights = mix(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
    runs = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for j in range(width):
        runs += hashes[j:j + len(runs)] * weights[j]
    runs = mix(runs)
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if b - a >= width:
            run = np.sort(runs[a:b - width + 1])
            yield run[np.concatenate([[True], run[1:] != run[:-1]])]
        elif b > a:
            yield mix(np.sum(hashes[a:b] * weights[:b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)
