"""Tag-embedding jobs: reference SQL, learned-vector laws and approximate recall."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from marquee.plans import jobs, sql
from marquee.sources.tables import read_table
from tests.frames import assert_same

CASES = [
    ("load_item_vectors", sql.LOAD_ITEM_VECTORS_SQL),
    ("user_profiles", sql.USER_PROFILES_SQL),
    ("cosine_neighbours", sql.COSINE_NEIGHBOURS_SQL),
    ("recommend_by_tag", sql.RECOMMEND_BY_TAG_SQL),
    ("exclude_seen", sql.EXCLUDE_SEEN_SQL),
    ("tag_documents", sql.TAG_DOCUMENTS_SQL),
    ("recommendation_reasons", sql.RECOMMENDATION_REASONS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, query):
    assert_same(getattr(jobs, name)(spark, root), root, query)


def _cos(a, b):
    a, b = np.asarray(a), np.asarray(b)
    return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))


def test_learned_vectors_keep_shared_tags_close(spark, root):
    docs = {r.movie_id: r.tokens for r in jobs.tag_documents(spark, root).collect()}
    vecs = {r.movie_id: r.vector for r in jobs.train_item_vectors(spark, root).collect()}
    assert set(docs) == set(vecs)
    assert all(len(v) == 32 and np.all(np.isfinite(v)) for v in vecs.values())
    shared, apart = [], []
    for a, b in itertools.combinations(sorted(docs), 2):
        c = _cos(vecs[a], vecs[b])
        if sorted(docs[a]) == sorted(docs[b]):
            assert c >= 0.9
        (shared if set(docs[a]) & set(docs[b]) else apart).append(c)
    if shared and apart:
        assert np.mean(shared) >= np.mean(apart) + 0.1


def test_approximate_recall(spark, root):
    exact = {}
    for r in jobs.cosine_neighbours(spark, root).collect():
        exact.setdefault(r.user_id, set()).add(r.movie_id)
    approx = {}
    for r in jobs.approx_neighbours(spark, root).collect():
        approx.setdefault(r.user_id, []).append(r)
    recalls = []
    for user, want in exact.items():
        got = approx.get(user, [])
        assert len(got) >= len(want) / 2
        assert len({r.movie_id for r in got}) == len(got)
        recalls.append(len(want & {r.movie_id for r in got}) / len(want))
    assert np.mean(recalls) >= 0.9
