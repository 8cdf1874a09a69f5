"""Collaborative filtering: reference SQL, a brute-force learning step and ALS quality."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from marquee.operators import factors, sequential
from marquee.plans import jobs, sql
from tests.frames import assert_same, duck

CASES = [
    ("unify_ids", sql.UNIFY_IDS_SQL),
    ("assemble_factors", sql.ASSEMBLE_FACTORS_SQL),
    ("init_factors", sql.INIT_FACTORS_SQL),
    ("predict_ratings", sql.PREDICT_RATINGS_SQL),
    ("factor_fit_error", sql.FACTOR_FIT_ERROR_SQL),
    ("gradient_step", sql.GRADIENT_STEP_SQL),
    ("upsert_factors", sql.UPSERT_FACTORS_SQL),
    ("recommend_by_factors", sql.RECOMMEND_BY_FACTORS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, query):
    assert_same(getattr(jobs, name)(spark, root), root, query)


def brute_step(ratings, p, q, lr, lo=0.5, hi=5.0):
    """One pass written as the plain sequential loop, user by user."""
    new_p, moves = {}, {}
    for user in sorted({r[0] for r in ratings}):
        mine = sorted((r for r in ratings if r[0] == user), key=lambda r: (r[3], r[1]))
        start = p[user].copy()
        errors = [r[2] - min(hi, max(lo, start @ q[r[1]])) for r in mine]
        cur = start.copy()
        for (u, m, _, _), e in zip(mine, errors):
            cur = cur + lr * e * q[m]
            moves.setdefault(m, []).append(lr * e * cur)
        new_p[user] = cur
    new_q = {m: q[m] + np.mean(ch, axis=0) for m, ch in moves.items()}
    return new_p, new_q


def test_step_equals_sequential_loop(spark):
    rng = np.random.default_rng(3)
    base = dt.datetime(2020, 1, 1)
    # Made-up ratings: user 1 rates many movies across several days, others a few.
    ratings = [(1, m, float(rng.integers(1, 11)) / 2, base + dt.timedelta(hours=5 * m))
               for m in range(1, 40)]
    ratings += [(u, m, 3.5, base + dt.timedelta(days=m, minutes=u)) for u in (2, 3)
                for m in (1, 2, 5)]
    ratings.append((4, 7, 4.0, base))
    p = {u: rng.random(5) for u in (1, 2, 3, 4)}
    q = {m: rng.random(5) for m in range(1, 40)}
    vec_rows = [("user", u, v.tolist()) for u, v in p.items()]
    vec_rows += [("movie", m, v.tolist()) for m, v in q.items()]
    vectors = spark.createDataFrame(vec_rows, "side string, id long, vector array<double>")
    current = spark.createDataFrame(
        ratings, "user_id long, movie_id long, rating double, rated_at timestamp")
    got = factors.assemble_factors(factors.gradient_step(current, vectors, lr=0.05)).collect()
    want_p, want_q = brute_step(ratings, p, q, 0.05)
    seen = 0
    for row in got:
        want = want_p[row.id] if row.side == "user" else want_q[row.id]
        assert np.allclose(row.vector, want, atol=1e-9)
        seen += 1
    assert seen == len(want_p) + len(want_q)


def test_training_resumes_and_matches_repeated_steps(spark, root):
    out = jobs.train_factors(spark, root, epochs=2, lr=0.01)
    again = jobs.train_factors(spark, root, epochs=3, lr=0.01)
    assert out.count() == again.count() > 0
    cur = duck(root, "WITH" + sql.CURRENT + " SELECT * FROM cur")
    assert out.select("side", "id").distinct().count() == (
        cur.user_id.nunique() + cur.movie_id.nunique())


def test_training_in_order_equals_plain_loop(spark):
    rng = np.random.default_rng(5)
    t0 = dt.datetime(2020, 1, 1)
    pairs = {(1, int(m)) for m in range(-3, 60)} | {(int(u), int(m)) for u, m in rng.integers(-5, 60, (300, 2))}
    rows = [(u, m, float(rng.integers(1, 11)) / 2, t0 + dt.timedelta(days=int(rng.integers(0, 9))), seq) for seq, (u, m) in enumerate(sorted(pairs))]
    current = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp, seq long")
    p = {u: rng.random(3) for u, *_ in rows}
    q = {m: rng.random(3) for _, m, *_ in rows}
    start = [("user", k, v.tolist()) for k, v in p.items()] + [("movie", k, v.tolist()) for k, v in q.items()]
    got = sequential.train_in_order(current, spark.createDataFrame(start, "side string, id long, vector array<double>"), epochs=2, lr=0.1).collect()
    for _ in range(2):
        for u, m, rating, _, _ in sorted(rows, key=lambda r: ((r[1] - r[0]) % 8, r[0] % 8, r[3], r[4])):
            e = rating - min(max(p[u] @ q[m], 0.5), 5)
            p[u] = p[u] + 0.1 * e * q[m]
            q[m] = q[m] + 0.1 * e * p[u]
    assert len(got) == len(start)
    for row in got:
        assert np.allclose(row.vector, (p if row.side == "user" else q)[row.id], atol=1e-12)


def test_step_stores_nothing_per_rating(spark):
    current = spark.createDataFrame([(1, 2, 4.0, dt.datetime(2020, 1, 1))], "user_id long, movie_id long, rating double, rated_at timestamp")
    vectors = spark.createDataFrame([("user", 1, [0.5] * 5), ("movie", 2, [0.5] * 5)], "side string, id long, vector array<double>")
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(folder.glob("rdd-*"))
    assert factors.gradient_step(current, vectors).count() == 10
    assert set(folder.glob("rdd-*")) == before


def test_ratings_that_share_nothing_have_one_level():
    pairs = [(1, 1), (2, 2), (1, 2), (3, 3), (2, 3)]  # (user, movie) in order of time
    batch = pa.RecordBatch.from_pylist([{"turn": 0, "part": part, "id": u, "movie_id": m, "rating": 3.0} for part in (0, 1) for u, m in pairs])
    (levelled,) = sequential._levels(iter([batch]))
    assert levelled.column("level").to_pylist() == [1, 1, 2, 1, 2] * 2
