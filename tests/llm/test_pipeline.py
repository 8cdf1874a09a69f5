"""Each stage of the corpus pipeline by itself, on odd rows, and all of them in a row."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd(spark):
    return brute.odd_documents(spark).cache()


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, odd, name):
    got = STAGES[name](spark, odd, "")
    if name != "pack":
        assert got.columns == odd.columns and got.count() <= 3 * odd.count()
    assert STAGES[name](spark, odd.where("doc_id < 0"), "").count() == 0


def test_unlabelled_documents_stay(spark):
    rows = [(k, f"A plain text with the number {k}.", None, "site", 30) for k in range(20)] + [(20, None, None, None, None)]
    docs = spark.createDataFrame(rows, brute.DOCUMENTS)
    assert Counter(STAGES["language"](spark, docs, "").collect()) == Counter(docs.collect())


def test_documents_in_no_language_go(spark, odd):
    kept = {r.doc_id for r in STAGES["language"](spark, odd, "").collect()}
    assert kept == {3, 4, 5, 6, 7, 8, 9, 10, None}


def test_lines_of_many_sites_go(spark):
    # Made up: a menu on twelve sites, the last of which has nothing else.
    rows = [(k, "Menu" if k == 11 else f"Menu\nbody {k}", "en", f"site{k}", 1) for k in range(12)]
    got = {r.doc_id: (r.text, r.n_chars) for r in STAGES["lines"](spark, spark.createDataFrame(rows, brute.DOCUMENTS), "").collect()}
    assert got == {0: ("Menu\nbody 0", 11)} | {k: (f"body {k}", len(f"body {k}")) for k in range(1, 11)}


def test_whole_pipeline_keeps_what_it_should(spark, root):
    packed = corpus_pipeline.run(spark, root)
    assert packed.count() > 0 and {"sequence_id", "offset", "ids"} <= set(packed.columns)
