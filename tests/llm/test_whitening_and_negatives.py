"""Exact integer arithmetic of whitening and hard-negative mining against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import hard_negatives, queries, whitening


@pytest.mark.parametrize("low, high", [(-130, 120), (0, 1), (5, 5), (-2 ** 40, 2 ** 40), (-2 ** 62, 2 ** 62)])
def test_cross_products_are_exact(low, high):
    values = np.random.default_rng(0).integers(low, high, (201, 7), endpoint=True)
    whole = values.astype(object)
    assert (whitening.cross_products(values) == whole.T @ whole).all()


def whiten_plainly(rows, k):
    """Whole-number vectors (equal lengths) whitened by the definition."""
    x = np.array(sorted(set(map(tuple, rows))), float)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return len(x), (np.array(rows) - x.mean(axis=0)) @ vectors[:, ::-1][:, :k] / np.sqrt(values[::-1][:k]), values[::-1] / values.sum()


def test_whitened_vectors_equal_plain_version(spark):
    rng = np.random.default_rng(1)
    rows = [tuple(map(int, v)) for v in rng.integers(-9, 9, (300, 6)) * [7, 5, 3, 2, 1, 1]]
    rows += [rows[0]] * 100  # copies count once in the fit
    extra = [(900, None, "none")]
    df = spark.createDataFrame([(k, list(v), "kept") for k, v in enumerate(rows)] + extra, "vec_id long, x array<long>, row string")
    got = whitening.whitened_vectors(df, 3).toPandas().sort_values("vec_id")
    n, white, explained = whiten_plainly(rows, 3)
    assert list(got.vec_id) == list(range(400)) and set(got["row"]) == {"kept"} and set(got.n) == {n}
    mine = np.array(got.whitened.tolist())
    assert np.allclose(np.abs(mine), np.abs(white)) and np.allclose(got.explained.iloc[0], explained[:3])
    sums = np.array(sorted(set(rows)), object).sum(axis=0)
    assert [int(d) for d in got.deviation] == [sum((n * a - s) ** 2 for a, s in zip(v, sums)) for v in rows]
    assert got.identity_error.iloc[0] < 1e-9


def test_whitening_without_variance(spark):
    make = lambda rows: spark.createDataFrame([(k, v) for k, v in enumerate(rows)], "vec_id long, x array<long>")
    flat = whitening.whitened_vectors(make([[3, 4]] * 5)).collect()
    assert [r.whitened for r in flat] == [[None, None]] * 5 and flat[0].identity_error is None and flat[0].deviation == 0
    line = whitening.whitened_vectors(make([[1], [1, 2], [1, 4]])).collect()  # short rows end in zeros
    assert all(r.whitened[0] is not None and r.whitened[1] is None for r in line)
    assert whitening.whitened_vectors(make([[1]]).where("vec_id < 0")).count() == 0


def test_whitened_embeddings(spark, root):
    got = queries.whitened_embeddings(spark, root)
    assert got.where("identity_error > 1e-9 OR whitened IS NULL OR deviation IS NULL").count() == 0
    per_row = got.groupBy("vec_id").count().select("count").distinct().collect()
    assert [r["count"] % 4 for r in per_row] == [0] * len(per_row)


@pytest.mark.parametrize("size", [1, 200, 2 ** 12, 2 ** 26])
def test_signed_products_are_exact(size):
    rng = np.random.default_rng(2)
    a, b = rng.integers(-size, size, (5, 300)), rng.integers(-size, size, (9, 300))
    a[0], b[0], b[1] = size, size, -size
    primes = hard_negatives.primes_for(300 * size * size)
    got = hard_negatives.signed_products(hard_negatives.residues(a, primes), hard_negatives.residues(b, primes), primes)
    assert (got == a @ b.T).all()


def mine_plainly(rows, anchors, positives=5, negatives=10):
    found = set()
    for anchor, label, v in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(np.dot(v, w)), k, other) for k, other, w in rows if k != anchor)
        for level, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 30 * -level <= 100 * -s[0] <= 90 * -level][:negatives]
            found |= {(anchor, positive, nth, k, -level, -score) for nth, (score, k, _) in enumerate(near, 1)}
    return found


def test_hard_negatives_equal_full_sort(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 300)
    rng = np.random.default_rng(3)
    # Small numbers, so that many scores tie; label 0 holds most rows, label 9 a single one.
    rows = [(k, int(rng.choice([0, 0, 0, 1, 2])), rng.integers(-2, 4, 6).tolist()) for k in range(240)] + [(240, 9, [1] * 6)]
    extra = [(300, None, [1] * 6), (301, 1, None), (None, 1, [1] * 6)]
    df = spark.createDataFrame(rows + extra, "vec_id long, label int, weights array<long>").withColumn("rank", F.lit("clash"))
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 20 == 0).collect()
    want = mine_plainly(rows, set(range(0, 241, 20)))
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert hard_negatives.hard_negatives(df.where("vec_id < 0"), F.lit(True)).count() == 0


def test_repeated_rows_do_not_find_themselves(spark):
    rows = [(1, 0, [3, 1]), (1, 0, [3, 1]), (2, 0, [3, 2]), (2, 0, [3, 2]), (3, 1, [2, 1]), (4, 1, [])]
    df = spark.createDataFrame(rows, "vec_id long, label int, weights array<long>")
    got = hard_negatives.hard_negatives(df, F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 11, 7)] * 2


def test_mined_negatives_of_tables(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").dropna().collect()
    rows = [(r.vec_id, r.label, np.floor(np.array(r.embedding, float) * 256).astype(int)) for r in rows
            if None not in r.embedding and np.isfinite(np.array(r.embedding, float)).all()]
    got = {tuple(r) for r in queries.mined_negatives(spark.read.parquet(f"{root}/embeddings.parquet")).collect()}
    assert got == mine_plainly(rows, {k for k, *_ in rows if k % 100 == 0})
