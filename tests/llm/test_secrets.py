"""Secret scanning against plain searches, and weak candidates beside the parts that complete them."""

from __future__ import annotations

import random
import re

import pandas as pd

from marquee.llm import queries, secrets
from tests.llm import brute

# The plain kinds as they are defined: every match of a pattern, unless its value is too short.
PATTERNS = {"assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}


def plain_spans(text):
    return {(kind, *m.span()) for kind, (pattern, group, least) in PATTERNS.items()
            for m in re.finditer(pattern, text) if len(m[group]) >= least}


def kinds(text, **options):
    return [(kind, text[a:b]) for kind, a, b in secrets.find_secrets(text, **options)]


def test_plain_secrets_equal_plain_searches():
    rng = random.Random(1)
    # Made-up texts from pieces that begin, end and break secrets.
    parts = ["token", "TOKEN", "apikey", "api_key", "ſecret", "=", ":", " ", '"', "'", "AKIA", "AKIA" + "Z9" * 8, "abc", "0f" * 12,
             "deadbeef", "x", "\n", "é", "漢", "user: me", "http://a.example", "Ab1" * 6]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        found = secrets.find_secrets(text)
        assert {s for s in found if s[0] in secrets.PLAIN} == plain_spans(text), text
        assert found == sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_weak_candidates_need_their_counterparts():
    # Made-up credentials.
    login, value, host = "user: reader7", "Zq81kLmN03xYwTt5", "https://db.example.com:5432"
    assert kinds(f"{value} and {host}") == []
    assert kinds(login) == []
    assert kinds(f"{login}\n{value}\n{host}/x") == [("login", login), ("random", value), ("endpoint", host)]
    assert kinds(f"{login}\n\n{value}") == []  # a blank line ends the scope
    assert kinds(f"{login} {'x ' * 30}{value}", reach=60) == []
    assert kinds(f"{login} {'x ' * 29}{value}", reach=60) == [("login", login), ("random", value)]
    access = "AKIA" + "B2" * 8
    assert kinds(f"{access} {value}") == [("access", access), ("random", value)]
    assert kinds(f"{login} token=abcdef") == [("login", login), ("assign", "token=abcdef")]


def test_long_texts_take_no_longer_per_letter():
    for text in ("x" * 2_000_000, "token " * 300_000, "\n " * 500_000, "user=a1 " * 100_000, "a1B" * 500_000 + " user: me"):
        assert len(secrets.find_secrets(text)) <= 2


def test_spans_of_tables(spark, root):
    table = pd.read_parquet(f"{root}/documents.parquet")
    texts = dict(zip(table.doc_id, table.text))
    got = queries.document_secrets(spark, root).toPandas()
    assert len(got) == len(table)
    for row in got.drop_duplicates("doc_id").itertuples():
        text = texts[row.doc_id]
        want = plain_spans(text if isinstance(text, str) else "")
        listed = [s.split(":") for s in row.spans.split(",") if s]
        assert {(k, int(a), int(b)) for k, a, b in listed if k in secrets.PLAIN} == want
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[0] == k for s in want) for k in secrets.PLAIN)


def test_odd_rows_keep_their_columns(spark):
    odd = brute.odd_documents(spark)
    got = odd.withColumn("secrets", secrets.secret_spans("text"))
    assert got.columns == [*odd.columns, "secrets"] and got.count() == odd.count()
    assert all(r.secrets == [] for r in got.collect())
    assert got.where("doc_id < 0").count() == 0
