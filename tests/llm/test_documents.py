"""Corpus operators on documents against plain Python versions, and on odd rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.llm import language_id, line_dedup, mixing, near_dedup, packing, queries, sharding, token_counts, word_splits
from tests.llm import brute


@pytest.fixture(scope="module")
def odd(spark):
    return brute.odd_documents(spark).cache()


def read(root, name="documents"):
    return pd.read_parquet(f"{root}/{name}.parquet")


def text_of(value):
    return value if isinstance(value, str) else None


def varied_texts(seed=1):
    """Made-up texts: families of copies with ever more words changed, exact copies and loose texts."""
    rng, texts = random.Random(seed), []
    for family in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([4, 30, 120, 400]))]
        for copy in range(12):
            words = list(base)
            for _ in range(copy * len(base) // 300):
                words[rng.randrange(len(words))] = f"x{rng.randrange(9999)}"
            texts.append(" ".join(words).upper() if copy == 3 else "\n".join(words))
    rng.shuffle(texts)
    return dict(enumerate(texts + [None, "", " "]))


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, percent):
    texts = varied_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, percent).toPandas().set_index("doc_id")
    want = brute.near_duplicates(texts, percent)
    assert got.component_id.to_dict() == want
    assert got.n_shingles.to_dict() == {k: len(brute.shingles(t)) for k, t in texts.items()}
    assert got.kept.to_dict() == {k: k == v for k, v in want.items()}


def test_near_duplicates_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 3)
    texts = varied_texts(2)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, 80).toPandas().set_index("doc_id")
    assert got.component_id.to_dict() == brute.near_duplicates(texts, 80)


def test_near_duplicates_on_tables(spark, root):
    table = read(root).drop_duplicates("doc_id").dropna(subset=["doc_id"])
    texts = {int(k): text_of(t) for k, t in zip(table.doc_id, table.text)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, 85).toPandas().set_index("doc_id").component_id.to_dict()
    assert got == brute.near_duplicates(texts, 85)


def test_one_of_each_group_stays(spark, odd):
    left = near_dedup.without_near_duplicates(odd).toPandas()
    assert sorted(left.doc_id.dropna()) == [0, 1, 2, 3, 4, 6, 7, 9, 10]
    assert left.doc_id.isna().sum() == 2 and list(left.columns) == odd.columns


def test_texts_that_share_a_doc_id_are_documents_of_their_own(spark):
    one, other = "a b c d e f", "u v w x y z"
    docs = spark.createDataFrame([(1, one), (1, other), (2, one), (2, one), (3, None), (3, None)], "doc_id long, text string")
    left = Counter(r.text for r in near_dedup.without_near_duplicates(docs).collect())
    assert left == {one: 1, other: 1, None: 1}


def test_mix_is_systematic_sampling(spark):
    rng = random.Random(9)
    # Every size once, so that the order of documents is known.
    rows = [(k, f"s{k % 3}", size) for k, size in enumerate(rng.sample(range(1, 9000), 600))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long").withColumn("text", F.lit(""))
    weights = spark.createDataFrame([("s0", 1), ("s1", 2), ("s2", 4)], "source string, weight long")
    got = mixing.mix(docs, weights, F.col("words")).toPandas().sort_values("size")
    for _, mine in got.groupby("source"):
        rate = mine.target.iloc[0] / mine.source_size.iloc[0]
        # One offset from 0 to 1 explains how many copies the first n documents get, for each n.
        ahead = [c - rate * n for n, c in enumerate(mine["copies"].cumsum(), 1)]
        assert max(0, *ahead) < min(1, *[a + 1 for a in ahead]) + 1e-9
        assert abs((mine["copies"] * mine["size"]).sum() - mine.target.iloc[0]) <= mine["size"].max()


def test_mix_reaches_targets(spark, root):
    got = queries.source_mix(spark, root).toPandas()
    table = read(root)
    assert Counter(got["size"]) == Counter(len(brute.words(text_of(t))) for t in table.text)
    assert (got.taken <= 3 * got["size"]).all()
    largest = got.groupby("source", dropna=False)["size"].max()
    sources = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), own=("source_size", "first"))
    assert ((sources.taken - sources.target).abs() <= largest).all()
    assert sources.target.sum() == pytest.approx(got["size"].sum())
    # Below their limit all sources have the same target per unit of weight.
    names = sorted(sources.index, key=lambda s: (not isinstance(s, str), s if isinstance(s, str) else ""))
    level = {round(sources.target[s] / (1 + k % 3), 3) for k, s in enumerate(names) if sources.target[s] < 3 * sources.own[s]}
    assert len(level) == 1


def test_small_sources_come_near_their_targets(spark):
    # Made up: 40 documents a source, each source with three long ones.
    rng = random.Random(8)
    rows = [(k, f"s{k % 4}", 3000 if k < 12 else rng.randint(20, 400)) for k in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long").withColumn("text", F.lit(""))
    weights = spark.createDataFrame([(f"s{k}", k + 1) for k in range(4)], "source string, weight long")
    got = mixing.mix(docs, weights, F.col("words")).toPandas()
    taken = (got["copies"] * got["size"]).groupby(got.source).sum()
    # Documents are taken whole and with equal chances: a source can be off by its longest one, not more.
    assert ((taken - got.groupby("source").target.first()).abs() < 3000).all()


def test_mix_does_not_depend_on_partitions(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    a, b = (mixing.mix(d).select("doc_id", "text", "copies").toPandas() for d in (docs, docs.repartition(13)))
    assert Counter(map(str, a.itertuples(index=False))) == Counter(map(str, b.itertuples(index=False)))


def test_mixed_documents_repeat_rows(spark, odd):
    weights = spark.createDataFrame([("s0", 1.0), ("s1", 2.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mixed_documents(odd, weights=weights)
    assert mixed.columns == odd.columns
    assert "s2" not in {r.source for r in mixed.select("source").collect()}


def test_shards_are_even_and_keep_copies_together(spark, root):
    got = queries.byte_shards(spark, root).toPandas()
    table = read(root)
    raw = [(text_of(t) or "").encode() for t in table.text]
    assert Counter(zip(got["size"], got.text_crc32)) == Counter((len(t) + 8, zlib.crc32(t)) for t in raw)
    for _, rows in got.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))
    share, bytes_of = got["size"].sum() / 24, got.groupby("shard")["size"].sum()
    assert (bytes_of - share).abs().max() <= 0.02 * share + 2 * got["size"].max()


def test_shards_split_a_heavy_group_only(spark):
    # Made up: one text makes up half of the rows.
    rows = [(k, "the same text again" if k % 2 else f"text {k % 500} number") for k in range(6000)]
    got = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string"), 6).toPandas()
    bytes_of = got.text.str.len().add(8).groupby(got.shard).sum()
    assert bytes_of.max() / bytes_of.min() < 1.05
    assert (got[got.doc_id % 2 == 0].groupby("text").shard.nunique() > 1).sum() <= 5


def test_shared_lines_go_but_for_the_first(spark):
    # Made up: "menu" is on 12 sites, "near" on 9, "own" twice on one.
    rows = [(k, f"site{k}", f"own\nown\n Menu \nbody {k}\n\n" + ("near" if k < 9 else "far")) for k in range(12)]
    docs = spark.createDataFrame([*rows, (99, "site1", None), (98, None, "")], "doc_id long, source string, text string")
    got = line_dedup.without_shared_lines(docs, min_sites=10).toPandas().set_index("doc_id")
    assert got.text[0] == rows[0][2].replace("own\nown", "own")
    assert got.text[5] == "body 5\n\nnear"
    assert got.lines_removed[0] == 1 and got.lines_removed[5] == 3
    assert got.text[99] is None and got.text[98] == ""


def without_shared_plainly(rows, min_sites):
    """Texts by doc_id, less the lines on ``min_sites`` sources or more; the first occurrence of each stays."""
    sites, seen, left = defaultdict(set), set(), {}
    for _, source, text in rows:
        for line in (text or "").split("\n"):
            sites[line.strip().lower()].add(source)
    for doc_id, _, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            bare = line.strip().lower()
            if not bare or len(sites[bare]) < min_sites or bare not in seen:
                kept.append(line)
            seen.add(bare)
        left[doc_id] = None if text is None else "\n".join(kept)
    return left


def test_shared_lines_equal_plain_version(spark, root):
    table = read(root).dropna(subset=["doc_id"]).drop_duplicates("doc_id")
    rows = [(int(k), text_of(s), text_of(t)) for k, s, t in zip(table.doc_id, table.source, table.text)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_shared_lines(docs, 4).collect()}
    want = without_shared_plainly(rows, 4)
    assert got == want and want != {k: t for k, _, t in rows}


def test_blank_lines_stay_whatever_white_space_they_hold(spark):
    # Made up: sites with Windows line ends and tabs between paragraphs.
    rows = [(k, f"site{k}", f"text {k}\r\n\r\n\t\n\u3000\nMenu\r\nend {k}") for k in range(12)]
    got = line_dedup.without_shared_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")).toPandas()
    assert got.set_index("doc_id").text.to_dict() == {k: t if k == 0 else t.replace("Menu\r\n", "") for k, _, t in rows}


def test_long_chunks_are_not_kept():
    memo = word_splits.Memo(len)
    assert memo["x" * 500] == 500 and memo["x" * 5] == 5
    assert list(memo) == ["xxxxx"]


def greedy_pieces(vocabulary: set[str], word: str) -> int:
    count = at = 0
    while at < len(word):
        fit = next((n for n in range(len(word), at, -1) if word[at:n] in vocabulary), None)
        count += 1 if fit else len(word[at].encode())
        at = fit or at + 1
    return count


def test_piece_counts_equal_greedy_search():
    rng = random.Random(3)
    draw = lambda most, letters: "".join(rng.choice(letters) for _ in range(rng.randint(1, most)))
    for _ in range(500):
        vocabulary = {draw(6, "abcé") for _ in range(rng.randint(0, 25))}
        count = token_counts.PieceCounter(vocabulary)
        for word in [draw(14, "abcdé") for _ in range(10)] + [""]:
            assert count(word) == greedy_pieces(vocabulary, word), (vocabulary, word)


def test_word_piece_counts_of_texts(spark, root):
    import os

    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = {model.id_to_piece(k) for k in range(model.get_piece_size())
                  if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))}
    got = queries.word_piece_counts(spark, root).toPandas().drop_duplicates("doc_id").set_index("doc_id")
    for doc_id, text in list(read(root)[["doc_id", "text"]].drop_duplicates("doc_id").itertuples(index=False))[:40]:
        words = brute.words(text_of(text))
        assert got.n_words[doc_id] == len(words)
        assert got.n_tokens[doc_id] == sum(greedy_pieces(vocabulary, "▁" + w) for w in words)


def test_packing_holds_every_token_once(spark, root):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet").dropDuplicates(["doc_id"])
    got = packing.pack(packing.token_pieces(docs, path).cache()).toPandas()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    tokenizer = Tokenizer.from_file(path)
    for doc_id, pieces in got.sort_values("start").groupby("doc_id", dropna=False):
        text = texts[None if pd.isna(doc_id) else doc_id]
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert b"".join(pieces.ids) == b"".join(k.to_bytes(4, "little") for k in ids)
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert list(rows.offset) == [0, *rows.length.cumsum()][:-1] and rows.length.sum() <= 4096
    assert sorted(set(got.sequence_id)) == list(range(got.sequence_id.nunique()))


def test_shortest_pack_is_filled_first():
    assert sorted(packing.pack_lengths({6: 1, 5: 1, 3: 2, 1: 1}, 10)) == [((5, 3, 1), 1), ((6, 3), 1)]
    rng = random.Random(5)
    histogram = Counter(rng.randint(1, 100) for _ in range(20_000))
    patterns = packing.pack_lengths(histogram, 100)
    placed = Counter()
    for pattern, count in patterns:
        assert sum(pattern) <= 100
        for length in pattern:
            placed[length] += count
    assert placed == histogram
    assert sum(c for _, c in patterns) * 100 < 1.02 * sum(k * v for k, v in histogram.items())


def test_languages_of_held_out_documents(spark, root):
    got = queries.document_languages(spark, root).toPandas()
    held = [zlib.crc32(b"" if pd.isna(k) else str(int(k)).encode()) % 5 == 0 for k in got.doc_id]
    assert list(got.held_out) == held
    known = got[got.held_out].merge(read(root)[["doc_id", "lang", "text"]].drop_duplicates("doc_id").dropna(), on="doc_id")
    known = known[known.lang_pred != "und"]
    assert (known.lang == known.lang_pred).mean() >= 0.95
    assert got.score.between(0, 1).all()


def test_odd_rows_pass_through(spark, odd):
    net = language_id.fit_languages(odd)
    made = [mixing.mix(odd), sharding.shard(odd, 3), line_dedup.without_shared_lines(odd, 2),
            language_id.with_language(odd, net),
            token_counts.with_token_counts(odd, queries._tokenizer("piece_bpe_32k.model", None))]
    for got in made:
        assert got.count() == odd.count()
        assert len(set(got.columns)) == len(got.columns) and {"doc_id", "source", "key"} <= set(got.columns)
    none = {r.doc_id: r.lang_pred for r in made[3].where(F.col("doc_id") < 3).collect()}
    assert none == {0: "und", 1: "und", 2: "und"}


def test_empty_tables(spark, odd):
    empty = odd.where("doc_id < 0")
    assert language_id.fit_languages(empty) is None
    for got in (mixing.mix(empty), sharding.shard(empty), line_dedup.without_shared_lines(empty),
                near_dedup.near_duplicates(empty), language_id.with_language(empty, None),
                packing.pack(packing.token_pieces(empty, queries._tokenizer("word_bpe_49k.json", None)))):
        assert got.count() == 0
