"""Exact top-k search by inner product, one term at a time.

Each vector is a sparse row of integer weights, a term being a component. Queries are cut
into slices of bounded size. One slice at a time is broadcast, and the candidates stay
where they are: a task turns a batch of them into postings by term, and each term of a
query adds its weight times the posting weights into an array with a score for every
candidate. The best k are selected per batch, merged within the task and then by query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.vectors import matrix
from marquee.session import materialize

SLICE_BYTES = 64 << 20  # of the queries that are broadcast together
TASK_ROWS = 8192  # candidates of one task
_AT_ONCE = 32  # queries scored together
_RESULT = "query_id long, vec_id long, score long"


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest scores of each row; of equal ones, the first columns."""
    n = scores.shape[1]
    least = np.partition(scores, n - k, axis=1)[:, n - k:n - k + 1] if k < n else scores.min(axis=1, keepdims=True)
    row, column = np.nonzero(scores >= least)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, np.arange(len(scores)))
    keep = np.arange(len(row)) - first[row] < k
    return row[keep], column[keep]


def _scored(asked: np.ndarray, wanted: np.ndarray, ids: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Query id, candidate id and score, as rows, of each query's best ``k`` among the candidates."""
    order = np.argsort(ids, kind="stable")
    ids, terms = ids[order], np.ascontiguousarray(weights[order].T)
    postings = [np.flatnonzero(t) for t in terms]
    found = []
    for start in range(0, len(asked), _AT_ONCE):
        mine, queries = asked[start:start + _AT_ONCE], wanted[start:start + _AT_ONCE]
        scores = np.zeros((len(mine), len(ids)), np.int64)
        for term, posting in enumerate(postings[:queries.shape[1]]):
            wanting = np.flatnonzero(queries[:, term])
            if not len(posting) or not len(wanting):
                continue
            weight = queries[wanting, term, None]
            # A posting that covers most candidates is added as a whole row.
            if 4 * len(posting) > len(ids) and len(wanting) == len(mine):
                scores += weight * terms[term]
            elif 4 * len(posting) > len(ids):
                scores[wanting] += weight * terms[term]
            else:
                scores[np.ix_(wanting, posting)] += weight * terms[term, posting]
        own = mine[:, None] == ids
        scores[own] = np.iinfo(np.int64).min
        row, column = _best(scores, min(k + int(own.sum(axis=1).max()), len(ids)))
        other = ~own[row, column]
        row, column = row[other], column[other]
        found.append(np.stack([mine[row], ids[column], scores[row, column]]))
    return np.concatenate(found, axis=1)


def _search(queries, k: int):
    """Each task's best ``k`` candidates for every query of a broadcast slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, wanted = queries.value
        best = np.empty((3, 0), np.int64)
        for batch in batches:
            if batch.num_rows:
                lists = batch.column("weights")
                weights = matrix(lists, int(lists.value_lengths().to_numpy().max()), "i8")
                rows = np.concatenate([best, _scored(asked, wanted, batch.column("vec_id").to_numpy(), weights, k)], axis=1)
                rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
                best = rows[:, np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0]) < k]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each query its ``k`` best other rows: query_id, rank from 1, vec_id and score.

    ``vectors`` has ``vec_id`` and ``weights`` (array<long>); a term that a shorter row lacks
    weighs 0. Equal scores rank by vec_id. Scores must fit 64 bits. Rows without vec_id or
    weights take no part; a query with fewer than ``k`` other rows gets all of them. Where
    queries share a vec_id, the one with the smallest weights asks, and none of them answers.
    An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), "weights", is_query.alias("is_query")).where(
        "vec_id IS NOT NULL AND weights IS NOT NULL")
    queries = materialize(rows.where("is_query").groupBy("vec_id").agg(F.min("weights").alias("weights")))
    asked, width = queries.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("weights")), F.lit(0))).first()
    slices = -(-asked * 8 * (width + 1) // SLICE_BYTES)
    candidates = rows.select("vec_id", "weights")
    if asked:
        candidates = candidates.repartition(-(-rows.count() // TASK_ROWS))
    if slices > 1:
        candidates = materialize(candidates)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for at in range(slices):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == at).toArrow()
        if not part.num_rows:
            continue
        sent = spark.sparkContext.broadcast((part.column("vec_id").to_numpy(), matrix(part.column("weights"), width, "i8")))
        found = (candidates.mapInArrow(_search(sent, k), _RESULT).withColumn("rank", F.row_number().over(best))
                 .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
        if slices > 1:
            found = materialize(found)
            sent.destroy()
        answers = answers.unionByName(found)
    return answers
