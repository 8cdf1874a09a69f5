"""Title search by regular expression against matching every title with every pattern."""

from __future__ import annotations

import random
import re

import pytest

from marquee.operators import pattern_search
from marquee.plans import jobs, sql
from marquee.plans.context import store_for
from marquee.sources.tables import read_table
from tests.frames import assert_same

# Made-up titles with letters that have several forms, line breaks and signs of patterns.
TITLES = ["Anna (1999)", "An [odd] one", "ÉTÉ à Paris", "Banana.Split", "nan", "", "two\nlines", "ſtrasse Straße", "a+b = c", "İstanbul ΣΑΣ",
          "The Long Harbour Night (2001)", "the long harbour day", None]


def found_plainly(patterns, titles, n):
    want = set()
    for call, pattern in enumerate(patterns):
        try:
            form = re.compile(pattern, re.I)
        except re.error:
            continue
        hits = [k for k, t in enumerate(titles) if t is not None and form.search(t)]
        want |= {(call, rank, movie, titles[movie]) for rank, movie in enumerate(hits[:n], 1)}
    return want


def search(spark, patterns, titles, n):
    movies = spark.createDataFrame(list(enumerate(titles)), "movie_id long, title string")
    calls = spark.createDataFrame([(k, "searchmovie", p) for k, p in enumerate(patterns)] + [(-1, "searchmovie", None), (-2, "other", "a")],
                                  "call_id long, route string, arg string")
    return {tuple(r) for r in pattern_search.search_by_pattern(pattern_search.read_patterns(calls), movies, n).collect()}


def random_patterns(count):
    rng = random.Random(5)
    parts = ["ann", "AN", "a", "é", "long", "harb", "(", ")", "(?:", "|", "*", "+", "?", "{2}", "{0,1}", "[a-n]", "[^a]", ".", r"\w", r"\d", r"\(",
             r"\.", "^", "$", r"\b", " ", "the", "(19", "nan", "ß", "σασ", "s"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 5))) for _ in range(count)]


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_patterns_find_what_matching_every_title_finds(spark, monkeypatch):
    monkeypatch.setattr(pattern_search, "TITLES_PER_BLOCK", 5)
    monkeypatch.setattr(pattern_search, "PATTERNS_PER_BLOCK", 40)
    patterns = ["", ".*", "(", "[", "ann", "harbour (n|d)", "l.ng", "étÉ", r"\d{4}\)", "two.lines", "two\\slines", "a+b", r"a\+b", *random_patterns(1500)]
    assert search(spark, patterns, TITLES, 3) == found_plainly(patterns, TITLES, 3)


def test_fixed_texts():
    for pattern, texts in {"harbour": ["harbour"], "har.*bour": ["har", "bour"], "colou?r": ["colo", "r"], r"a\(b": ["a(b"], "(ab)+cd": ["cd"],
                           "ab|cd": [], "(?x)a b": [], "x[a|b]y": ["x", "y"], "x(a|b)y": ["x", "y"], "ab+": ["a"]}.items():
        assert pattern_search.fixed_texts(pattern) == texts, pattern


def test_a_costly_pattern_does_not_hold_up_the_search(spark, monkeypatch):
    monkeypatch.setattr(pattern_search, "SECONDS", 0.05)
    assert not pattern_search.matches("(a|aa)+$", "a" * 60 + "!")


def test_logged_searches(spark, root):
    assert_same(jobs.search_titles_by_pattern(spark, root), root, sql.SEARCH_TITLES_BY_PATTERN_SQL)
    logged = [r.arg for r in read_table(spark, root, "api_calls").where("route = 'searchmovie' AND arg IS NOT NULL").collect()]
    invalid = store_for(spark, root).read("invalid_searches")
    assert sorted(r.pattern for r in invalid.collect()) == sorted(p for p in logged if not valid(p))


def valid(pattern):
    try:
        return re.compile(pattern) is not None
    except re.error:
        return False
