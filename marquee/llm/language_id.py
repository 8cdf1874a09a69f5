"""Language identification by a small convolutional network over bytes.

A text is cut into windows of fixed length that cover all of it. Filters of several widths
slide over the bytes of a window, each keeps its strongest response, and a softmax over
these gives the window's language. A text's probabilities are the mean over its windows,
weighted by their length. The network is trained here with numpy on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import unpacked
from marquee.llm.shingles import text_bytes

WINDOW = 256
WIDTHS, FILTERS, CODES = (2, 3, 4), 8, 8  # filter widths, filters of each, numbers per byte
UNKNOWN = "und"
_AT_ONCE = 128  # windows evaluated together


@dataclass
class ByteConvNet:
    """Weights of the network; ``languages`` are its classes."""

    languages: list[str]
    codes: np.ndarray  # 256 x CODES
    filters: np.ndarray  # (widest filter x CODES) x all filters
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def spread(self, windows: np.ndarray) -> np.ndarray:
        """The codes below the widest filter at each position of each window."""
        codes, n = self.codes[windows], windows.shape[1] - max(WIDTHS) + 1
        return np.concatenate([codes[:, k:k + n] for k in range(max(WIDTHS))], axis=2)

    def pool(self, spread: np.ndarray) -> np.ndarray:
        n, positions, inputs = spread.shape
        return (spread.reshape(-1, inputs) @ self.filters).reshape(n, positions, -1)

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.classify(self.pool(self.spread(windows[k:k + _AT_ONCE])).max(axis=1))
                 for k in range(0, len(windows), _AT_ONCE)]
        return np.concatenate(parts) if parts else np.empty((0, len(self.languages)))


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 600,
          batch: int = 64, rate: float = 0.01, seed: int = 0) -> ByteConvNet:
    """Fit the network to windows (n x WINDOW bytes) and their class numbers with Adam."""
    rng, kinds = np.random.default_rng(seed), len(WIDTHS) * FILTERS
    reach = np.repeat(np.repeat(WIDTHS, FILTERS)[None], max(WIDTHS) * CODES, axis=0)
    open_taps = (np.arange(max(WIDTHS) * CODES)[:, None] // CODES < reach).astype(np.float32)
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = ByteConvNet(languages, normal(256, CODES), normal(max(WIDTHS) * CODES, kinds) * open_taps,
                      np.zeros(kinds, np.float32), normal(kinds, len(languages)), np.zeros(len(languages), np.float32))
    weights = [net.codes, net.filters, net.bias, net.out, net.out_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), batch)
        x, y = windows[pick], labels[pick]
        spread = net.spread(x)
        responses = net.pool(spread)
        best = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, best[:, None], axis=1)[:, 0]
        active = np.maximum(pooled + net.bias, 0)
        error = net.classify(pooled)
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ net.out.T) * (active > 0)
        seen = spread[np.arange(batch)[:, None], best]  # batch x filters x inputs
        to_codes = (back[:, :, None] * net.filters.T).reshape(batch, kinds, max(WIDTHS), CODES)
        codes = np.zeros_like(net.codes)
        np.add.at(codes, x[np.arange(batch)[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))], to_codes)
        slopes = [codes, np.einsum("bf,bfi->if", back, seen) * open_taps, back.sum(0), active.T @ error, error.sum(0)]
        for w, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


def cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over all bytes of all texts, padded with zeros; their lengths and their texts' numbers."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    windows = np.zeros((int(counts.sum()), WINDOW), np.uint8)
    flat, at = windows.reshape(-1), np.concatenate([[0], np.cumsum(counts)]) * WINDOW
    for k, size in enumerate(sizes.tolist()):
        flat[at[k]:at[k] + size] = data[offsets[k]:offsets[k] + size]
    owner = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(owner)) - np.repeat(at[:-1] // WINDOW, counts)
    return windows, np.minimum(sizes[owner] - nth * WINDOW, WINDOW), owner


def fit_languages(docs: DataFrame, per_language: int = 1000, seed: int = 0) -> ByteConvNet | None:
    """A network for the values of ``lang``, learned from ``text``; None without labelled text.

    It learns from a sample of about ``per_language`` documents of each language, four
    windows from each, which bounds what the Spark driver receives.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", F.col("lang").cast("string"), "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / counts[k])]), F.col("lang"))
    part = lambda k: F.substring("text", F.floor(F.length("text") * k / 4).cast("int") + 1, F.lit(WINDOW))
    sample = (known.where(draw < share).select("lang", F.explode(F.array(*[part(k) for k in range(4)])).alias("text"))
              .where("text <> ''").toPandas().sort_values(["lang", "text"]))
    if sample.empty:
        return None
    windows, _, owner = cut(pa.array(sample["text"]))
    labels = np.searchsorted(languages, sample["lang"].to_numpy(str))
    return train(windows, labels[owner], languages, seed=seed)


def with_language(docs: DataFrame, net: ByteConvNet | None) -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, the probability of that language.

    Only the text decides. Text that is null or has no letter, and any text when ``net`` is
    None, gets ``und`` with score 0.
    """
    outputs = ["lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                best, score = np.full(part.num_rows, -1), np.zeros(part.num_rows)
                if net is not None:
                    windows, sizes, owner = cut(part.column("row").field("text"))
                    sums = np.zeros((part.num_rows, len(net.languages)))
                    np.add.at(sums, owner, net.probabilities(windows) * sizes[:, None])
                    some = part.column("lettered").to_numpy(zero_copy_only=False) & (sums.sum(axis=1) > 0)
                    best[some] = sums[some].argmax(axis=1)
                    score[some] = sums[some].max(axis=1) / sums[some].sum(axis=1)
                names = [net.languages[k] if k >= 0 else UNKNOWN for k in best]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(names, pa.string()), pa.array(score)],
                                                 ["row", *outputs])

    docs = docs.withColumn("text", F.col("text").cast("string"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    schema = rows.select("row").schema.add("lang_pred", "string").add("score", "double")
    return unpacked(rows.mapInArrow(run, schema), *outputs)
