"""From raw documents to packed training sequences.

``STAGES`` names the stages in order. Each takes the documents that its predecessor kept
and returns them in the same columns, written as Parquet and read again in between; the
last returns the pieces of the packed sequences with their token ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import language_id, line_dedup, mixing, near_dedup, packing
from marquee.session import checkpoint_dir, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` to the language found in the text; documents in no language go.

    Without a labelled document nothing can be learned, and all stay as they are.
    """
    net = language_id.fit_languages(docs)
    if net is None:
        return docs
    found = language_id.with_language(docs, net)
    return (found.where(F.col("lang_pred") != language_id.UNKNOWN).withColumn("lang", F.col("lang_pred"))
            .select(*docs.columns))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines out that many sources share; documents that held nothing else go."""
    left = line_dedup.without_shared_lines(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and thins out documents so that small sources weigh more."""
    return mixing.mixed_documents(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the token ids of all documents into pieces and packs these into sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(materialize(packing.token_pieces(docs, tokenizer)))


STAGES = [
    ("language", identify_language),
    ("lines", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``sf_dir``; stages are written to the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
