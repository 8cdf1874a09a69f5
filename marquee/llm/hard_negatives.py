"""Mining hard negatives: rows of another label that score close to an anchor's positives.

Scores are exact inner products of whole numbers, computed with float32 matrix products.
Vectors are reduced modulo several small primes. Products of such residues stay below 2**24,
where float32 is exact, and the residues of a score under all primes give the signed score
back by the Chinese remainder theorem. As many primes are used as the largest possible
score needs.

Anchors and rows are cut into blocks of bounded size that meet pairwise, each pair in a
group of its own, so neither side has to fit anywhere as a whole. They meet twice: first
rows of the anchor's own label, for its positives; then all rows, for those of other labels
whose score lies within the window of a positive. Each group returns its best rows only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.vector_search import _best
from marquee.llm.vectors import matrix
from marquee.session import materialize

# Primes below 2**8, largest first. A product of 256 pairs of residues stays below 2**24.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
TERMS = 256
BLOCK_NUMBERS = 1 << 20  # numbers in a block of rows, and in one of anchors
LABEL_PARTS = 16  # labels are dealt into so many parts when anchors look for their own
_AT_ONCE = 32  # anchors scored together
_NONE = np.iinfo(np.int64).min + 1  # below all scores, and its negative still fits


def primes_for(bound: int) -> tuple[int, ...]:
    """As many primes as tell all whole numbers from -bound to bound apart."""
    product = 1
    for k, prime in enumerate(PRIMES):
        product *= prime
        if product > 2 * bound:
            return PRIMES[:k + 1]
    raise ValueError("scores are too large")


def residues(values: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """The matrix modulo each prime, in float32."""
    return [(values % p).astype(np.float32) for p in primes]


def signed_products(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """The exact inner products of the rows of two matrices given as residues."""
    total, product = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for left, right, prime in zip(a, b, primes):
        rest = np.zeros(total.shape, np.float32)
        for at in range(0, left.shape[1], TERMS):
            rest = np.fmod(rest + np.fmod(left[:, at:at + TERMS] @ right[:, at:at + TERMS].T, prime), prime)
        # The next digit of the score in the mixed base of the primes.
        total += product * ((rest.astype(np.int64) - total % prime) * pow(product, -1, prime) % prime)
        product *= prime
    return np.where(total > product // 2, total - product, total)


def _meet(anchors: DataFrame, rows: DataFrame, blocks: dict[str, int], part: Column) -> DataFrame:
    """Anchors and rows by pair of blocks, ``a`` and ``r``, and by ``part``."""
    mine = {k: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for k, n in blocks.items()}
    every = {k: F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for k, n in blocks.items()}
    asked = anchors.withColumns({"is_anchor": F.lit(True), "part": part, "a": mine["a"]}).withColumn("r", every["r"])
    given = rows.withColumns({"is_anchor": F.lit(False), "part": part, "r": mine["r"]}).withColumn("a", every["a"])
    return asked.unionByName(given, allowMissingColumns=True)


def _scored(group: pa.Table, primes: tuple[int, ...], dims: int, choose: Callable[..., list]) -> list[np.ndarray]:
    """``choose``'s columns for the anchors of a group, a few at a time, given all scores with the group's rows."""
    asked, given = (group.filter(pc.equal(group.column("is_anchor"), v)) for v in (True, False))
    given = given.sort_by("vec_id")
    right = residues(matrix(given.column("weights"), dims, "i8"), primes)
    left = residues(matrix(asked.column("weights"), dims, "i8"), primes)
    ids, labels = given.column("vec_id").to_numpy(), given.column("label").to_numpy()
    found = []
    for at in range(0, len(asked) if len(given) else 0, _AT_ONCE):
        some = asked.slice(at, _AT_ONCE)
        scores = signed_products([m[at:at + _AT_ONCE] for m in left], right, primes)
        own = some.column("vec_id").to_numpy()[:, None] == ids
        same = some.column("label").to_numpy()[:, None] == labels
        found += choose(some, ids, scores, same, own)
    return [np.concatenate(c) for c in zip(*found)]


def _top(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest allowed scores of each row."""
    scores = np.where(allowed, scores, _NONE)
    row, column = _best(scores, min(k, scores.shape[1]))
    real = scores[row, column] != _NONE
    return row[real], column[real]


def _positives(primes: tuple[int, ...], dims: int, k: int):
    def choose(some: pa.Table, ids: np.ndarray, scores: np.ndarray, same: np.ndarray, own: np.ndarray) -> list:
        row, column = _top(scores, same & ~own, k)
        return [(some.column("vec_id").to_numpy()[row], ids[column], scores[row, column])]

    def run(group: pa.Table) -> pa.Table:
        columns = _scored(group, primes, dims, choose) or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("vec_id", "positive_id", "positive_score"), columns)))
    return run


def _negatives(primes: tuple[int, ...], dims: int, k: int, low: int, high: int):
    def choose(some: pa.Table, ids: np.ndarray, scores: np.ndarray, same: np.ndarray, own: np.ndarray) -> list:
        found, anchors, positives = [], some.column("vec_id").to_numpy(), some.column("positives").to_pylist()
        for nth in range(max(map(len, positives))):
            has = np.array([row for row, listed in enumerate(positives) if len(listed) > nth])
            level = np.array([positives[row][nth]["positive_score"] for row in has])
            mine, other = scores[has], ~same[has] & ~own[has]
            near = (100 * mine >= low * level[:, None]) & (100 * mine <= high * level[:, None])
            row, column = _top(mine, other & near, k)
            found.append((anchors[has[row]], np.full(len(row), nth), ids[column], mine[row, column]))
        return found

    def run(group: pa.Table) -> pa.Table:
        columns = _scored(group, primes, dims, choose) or [np.empty(0, np.int64)] * 4
        return pa.table(dict(zip(("vec_id", "nth", "negative_id", "negative_score"), columns)))
    return run


def _first(rows: DataFrame, by: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives, up to ``negatives`` rows of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``weights`` (array<long>). An anchor's positives are
    the ``positives`` other rows of its label with the highest score. A negative's score is at
    least ``window[0]`` and at most ``window[1]`` percent of the positive's. Higher scores come
    first, ties by vec_id. Returns anchor_id, positive_id, rank from 1, negative_id,
    positive_score and negative_score.

    Defined results: rows that lack vec_id, label or weights take no part; a shorter vector is
    filled up with zeros; an anchor without positives, or a positive without negatives, gives no
    rows. Rows that repeat a vec_id count each, but never pair with an anchor of that vec_id, and
    of several such anchors only the least by label and weights asks. An empty table gives no
    rows. ``label`` is a whole number. A hundred times a score must fit 63 bits.
    """
    rows = materialize(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "weights", is_anchor.alias("asks"))
                       .dropna(subset=["vec_id", "label", "weights"]))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asked"), F.max(F.size("weights")).alias("dims"),
                    F.max(F.array_max(F.transform("weights", F.abs))).alias("largest")).first()
    dims, bound = size.dims or 0, (size.dims or 0) * (size.largest or 0) ** 2
    primes = primes_for(100 * bound) and primes_for(bound)
    fitting = max(BLOCK_NUMBERS // max(dims, 1), 1)
    blocks = {"a": -(-size.asked // fitting) or 1, "r": -(-size.n // fitting) or 1}
    rows, anchors = rows.drop("asks"), rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "weights")).alias("least"))
    anchors = anchors.select("vec_id", "least.*")

    own = _meet(anchors, rows, blocks, F.pmod(F.xxhash64("label"), F.lit(LABEL_PARTS))).groupBy("part", "a", "r").applyInArrow(
        _positives(primes, dims, positives), "vec_id long, positive_id long, positive_score long")
    listed = (_first(own, ["vec_id"], "positive_score", "positive_id", positives).groupBy("vec_id")
              .agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives")))
    listed = materialize(listed)
    found = _meet(anchors.join(listed, "vec_id"), rows, blocks, F.lit(0)).groupBy("part", "a", "r").applyInArrow(
        _negatives(primes, dims, negatives, *window), "vec_id long, nth long, negative_id long, negative_score long")
    best = _first(found, ["vec_id", "nth"], "negative_score", "negative_id", negatives)
    positive = F.get("positives", F.col("nth").cast("int"))
    return best.join(listed, "vec_id").select(
        F.col("vec_id").alias("anchor_id"), positive["positive_id"].alias("positive_id"), "rank", "negative_id",
        positive["positive_score"].alias("positive_score"), "negative_score")
