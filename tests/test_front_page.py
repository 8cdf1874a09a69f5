"""The combined front page, replayed calls and display cards against reference SQL."""

from __future__ import annotations

import pytest

from marquee.plans import jobs, sql
from tests.frames import assert_same

CASES = [
    ("recommend_all", sql.RECOMMEND_ALL_SQL),
    ("answer_recommendation_calls", sql.ANSWER_RECOMMENDATION_CALLS_SQL),
    ("recommendation_cards", sql.RECOMMENDATION_CARDS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, query):
    assert_same(getattr(jobs, name)(spark, root), root, query)


def test_trained_tag_recommendations_obey_their_laws(spark, root):
    rows = jobs.recommend_by_trained_tags(spark, root).collect()
    current = {(r.user_id, r.movie_id) for r in jobs.upsert_ratings(spark, root).collect()}
    tagged = {r.movie_id for r in jobs.tag_documents(spark, root).collect()}
    by_user = {}
    for r in rows:
        assert (r.user_id, r.movie_id) not in current
        assert r.movie_id in tagged
        assert -1.0 - 1e-9 <= r.score <= 1.0 + 1e-9
        by_user.setdefault(r.user_id, []).append(r)
    for mine in by_user.values():
        mine.sort(key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1)) and len(mine) <= 10
        assert all(a.score >= b.score - 1e-9 for a, b in zip(mine, mine[1:]))
