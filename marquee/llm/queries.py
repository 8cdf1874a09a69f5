"""The corpus jobs: each applies one operator to a whole table.

``root`` is the folder that holds the tables as ``<name>.parquet``. Tokenizer files are
found in ``tokenizers``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import (chat_format, hard_negatives, language_id, line_dedup, mixing, near_dedup, packing, secrets,
                         sharding, token_counts, vector_dedup, vector_search, whitening)
from marquee.llm.common import word_count
from marquee.llm.vectors import usable
from marquee.session import materialize


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _whole(vector: str) -> Column:
    """The components in steps of 1/256 as whole numbers; null for vectors that are not usable."""
    return F.when(usable(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix takes from each document when sources weigh 1, 2, 3, repeating, by name."""
    docs = materialize(_table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size")))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = docs.select("source").distinct().withColumn("weight", 1 + (F.row_number().over(by_name) - 1) % 3)
    return (mixing.mix(docs, weights, F.col("size"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"))


def word_piece_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Words and word pieces of every document, for token budgets."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "lang", "text")
    return token_counts.with_token_counts(docs, _tokenizer("piece_bpe_32k.model", tokenizers))


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that ten sources or more share."""
    return line_dedup.without_shared_lines(_table(spark, root, "documents"))


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, with their place in the shard."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"))
    placed = sharding.shard(materialize(docs), 24, F.col("size"), F.col("text_hash"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations, reads the result back, and returns digests of what was found."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = chat_format.parse(text)
                learned = "".join(chat_format.unescape(text[s["start"]:s["end"]]) for s in spans)
                read = "".join(f"{role}\n{said}\n" for role, said, _, _ in turns)
                rows.append((len(turns), sha256(read.encode()).hexdigest(), len(learned),
                             sha256(learned.encode()).hexdigest(), len(text)))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array([r[k] for r in rows], kind) for k, kind in
                                              enumerate([pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]))],
                                             ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return chat_format.format_conversations(conversations).mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose shingle sets are at least 85 percent alike."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), percent=85)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document with its place in sequences of 4096 tokens."""
    pieces = packing.token_pieces(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json", tokenizers))
    digests = materialize(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return packing.pack(digests)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 highest inner products of every 50th vector with all others, in whole numbers."""
    vectors = _table(spark, root, "embeddings").select("vec_id", _whole("embedding").alias("weights"))
    return vector_search.nearest(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    net = language_id.fit_languages(docs.where(~held_out))
    return language_id.with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), net).drop("text")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return vector_dedup.near_duplicate_vectors(_table(spark, root, "embeddings"), cosine=0.9)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: how many of each plain kind, a digest of these, and all spans."""
    found = _table(spark, root, "documents").select("doc_id", secrets.secret_spans("text").alias("secrets"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", *[s[k].cast("string") for k in ("kind", "start", "end")])), ",")
    plain = F.filter("secrets", lambda s: s["kind"].isin(*secrets.PLAIN))
    return found.select("doc_id", *[count(kind) for kind in secrets.PLAIN], F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the 4 directions of largest variance, each scaled to variance 1.

    ``deviation`` is null where it would not fit 64 bits.
    """
    vectors = _table(spark, root, "embeddings").select("vec_id", _whole("embedding").alias("x"))
    rows = whitening.whitened_vectors(vectors, components=4)
    return (rows.select("*", F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
                    F.col("value").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every 100th vector, with five positives each."""
    vectors = embeddings.select("vec_id", "label", _whole("embedding").alias("weights"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
