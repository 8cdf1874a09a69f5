"""Jobs run again: on the same tables, on tables that grew, and side by side in one store."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

import numpy as np
import pytest

from marquee.operators import factors as fac
from marquee.plans import jobs, sql
from marquee.session import materialize
from marquee.sources.metadata import ingest_metadata
from marquee.sources.tables import SCHEMAS, read_table
from tests.conftest import data_root
from tests.frames import assert_same

SMALL = data_root("sf0.001")


@pytest.fixture
def grown(spark, tmp_path):
    """A copy of the small tables whose logs are folders; the second call adds the rest of the rows."""
    for name in SCHEMAS:
        if name not in ("ratings", "api_calls"):
            shutil.copy(os.path.join(SMALL, f"{name}.parquet"), tmp_path)

    def add(part: int) -> str:
        for name, key in (("ratings", "seq"), ("api_calls", "call_id")):
            rows = read_table(spark, SMALL, name)
            rows.where(f"{key} % 2 = {part}").repartition(3).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return add


@pytest.mark.parametrize("first", ["stream_ratings", "stream_factors"])
def test_two_streams_share_a_store(spark, grown, first):
    second = {"stream_ratings": "stream_factors", "stream_factors": "stream_ratings"}[first]
    getattr(jobs, first)(spark, grown(0))
    root = grown(1)
    getattr(jobs, second)(spark, root)
    want = jobs.upsert_ratings(spark, SMALL).count()
    assert jobs.stream_ratings(spark, root).count() == want


def test_sign_ups_keep_their_decisions(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([(7, "ann")], SCHEMAS["users"]).write.parquet(f"{root}/users.parquet")

    def sign_up(call_id: int, *names: str | None) -> dict:
        rows = [(call_id + k, datetime(2020, 1, call_id + k), "register", None, name) for k, name in enumerate(names)]
        spark.createDataFrame(rows, SCHEMAS["api_calls"]).write.mode("append").parquet(f"{root}/api_calls.parquet")
        return {r.call_id: (r.accepted, r.user_id) for r in jobs.register_users(spark, root).collect()}

    first = sign_up(1, "bo", "ann", None, "cy", "bo")
    assert first == {1: (True, 8), 2: (False, None), 3: (False, None), 4: (True, 9), 5: (False, None)}
    assert {r.call_id: (r.accepted, r.user_id) for r in jobs.register_users(spark, root).collect()} == first
    assert sign_up(6, "cy", "dee") == first | {6: (False, None), 7: (True, 10)}

    rows = [(1, datetime(2020, 2, 1), "dee"), (2, datetime(2020, 2, 1), "ann"), (3, datetime(2020, 2, 1), "eve")]
    spark.createDataFrame(rows, SCHEMAS["sign_ins"]).write.parquet(f"{root}/sign_ins.parquet")
    found = jobs.user_lookup_by_name(spark, root, jobs.all_users(spark, root)).collect()
    assert {r.sign_in_id: r.user_ids for r in found} == {1: [10], 2: [7], 3: []}


def test_training_equals_repeated_steps_and_sees_new_ratings(spark, grown):
    root = grown(0)
    got = {(r.side, r.id, r.dim): r.value for r in jobs.train_factors(spark, root, epochs=2).collect()}
    job = jobs.Job(spark, root)
    current = materialize(job.current())
    vectors = fac.starting_vectors(jobs._rated_ids(current), jobs._stored_vectors(job, 5), 5)
    for _ in range(2):
        cells = materialize(fac.gradient_step(current, vectors, lr=0.01, rank=5))
        vectors = fac.assemble_factors(cells, 5)
    want = {(r.side, r.id, r.dim): r.value for r in cells.collect()}
    assert got.keys() == want.keys()
    assert np.allclose([got[k] for k in want], list(want.values()), atol=1e-9)
    again = jobs.train_factors(spark, grown(1), epochs=2)
    assert again.select("side", "id").distinct().count() > len(got) / 5


def test_sign_in_names(spark, root):
    assert_same(jobs.user_lookup_by_name(spark, root), root, sql.USER_LOOKUP_BY_NAME_SQL)


def test_numbers_in_text_fields_are_null(spark):
    # Made up: a document with a number for its title.
    doc = '{"status": "success", "data": {"movieDetails": {"movie": {"title": 12, "mpaa": "PG", "runtime": 90}}}}'
    row = ingest_metadata(spark.sql(f"SELECT 1L movie_id, timestamp '2020-01-01' fetched_at, '{doc}' doc")).first()
    assert (row.title, row.mpaa, row.runtime) == (None, "PG", 90)
