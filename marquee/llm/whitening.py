"""Whitening vectors of whole numbers with an exact covariance.

The covariance is taken over the distinct vectors, so that copies do not tilt it. Its
cross-products are counted in bits: the rows of a batch are shifted to start at 0, each
dimension is cut into bit planes, and a plane's bits of 64 rows are packed into one word.
The cross-product of two dimensions is then the sum over all pairs of their planes of
the number of bits that both have set, times the planes' weights. Shifts are taken out
again, and batches add up, in whole numbers; so does the centring. Only the centred
matrix becomes floating point, for its eigenvectors.

The Spark driver receives one number for each pair of dimensions, however many rows
there are. Rows are whitened where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.vectors import matrix
from marquee.session import materialize

NUMBERS = 1 << 20  # numbers packed at a time
_PAIRS = "i int, j int, total decimal(38,0)"


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, int]:
    """The bits of whole numbers from 0 (rows x dimensions) as words of 64 rows: dimension, plane, word."""
    planes = max(int(values.max(initial=0)).bit_length(), 1)
    width = -(-len(values) // 64) * 64
    bits = np.zeros((values.shape[1], planes, width), np.uint8)
    for plane in range(planes):
        bits[:, plane, :len(values)] = ((values >> plane) & 1).T
    return np.packbits(bits, axis=2).view(np.uint64), planes


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns, as Python integers."""
    n, dims = values.shape
    least = values.min(axis=0, initial=np.iinfo(np.int64).max)
    # Without a sign, also when the span of a column takes all 64 bits.
    shifted = values.view(np.uint64) - least.view(np.uint64)
    words, planes = bit_planes(shifted)
    flat = words.reshape(dims * planes, -1)
    # Python's own integers take over where 64 bits could overflow.
    kind = np.int64 if 2 * planes + n.bit_length() < 62 else object
    weights = np.array([1 << p for p in range(planes)], kind)
    products = np.zeros((dims, dims), kind)
    for i in range(dims):
        for p in range(planes):
            common = np.bitwise_count(flat[i * planes + p] & flat[i * planes:]).sum(axis=1, dtype=np.int64)
            products[i, i:] += common.reshape(dims - i, planes).astype(kind) @ weights * weights[p]
    products = (np.triu(products) + np.triu(products, 1).T).astype(object)
    low, sums = least.astype(object), shifted.astype(kind).sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _pair_sums(dims: int):
    """Cross-products of a task's rows; a column of ones adds the sums and the number of rows."""
    above = np.triu_indices(dims + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((dims + 1, dims + 1), object), max(NUMBERS // (dims + 1), 64)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = matrix(batch.column("x").slice(at, rows), dims, "i8")
                total = total + cross_products(np.hstack([part, np.ones((len(part), 1), np.int64)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(above[0].astype(np.int32)), pa.array(above[1].astype(np.int32)),
             pa.array([Decimal(int(v)) for v in total[above]], pa.decimal128(38, 0))], ["i", "j", "total"])
    return run


@dataclass
class Whitening:
    """What turns a vector into its whitened components.

    ``n`` distinct vectors have the ``sums``. ``components`` holds a unit eigenvector of their
    covariance per row, by falling eigenvalue, and ``explained`` each one's share of the variance.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, components: int) -> tuple[Whitening, DataFrame]:
    """The whitening of ``x`` (array<long>) over its distinct values, and these values.

    Shorter vectors are filled up with zeros. Directions without variance get eigenvalue 0.
    """
    dims = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("x")))
    distinct = materialize(vectors.where("x IS NOT NULL").select(filled.alias("x")).distinct())
    pairs = distinct.mapInArrow(_pair_sums(dims), _PAIRS).groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    products = np.zeros((dims + 1, dims + 1), object)
    for i, j, total in pairs:
        products[i, j] = products[j, i] = int(total)
    n, sums = int(products[dims, dims]), products[dims, :dims]
    centred = n * products[:dims, :dims] - np.outer(sums, sums)
    covariance = np.array([[v / (n * n) for v in row] for row in centred], float).reshape(dims, dims)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions.T[::-1][:components]
    spread = float(np.trace(covariance))
    values = np.where(values > spread * dims * np.finfo(float).eps, values, 0.0)
    return Whitening(n, [int(s) for s in sums], directions, values, values / spread if spread else values), distinct


def _whiten(fit: Whitening, with_deviation: bool):
    sums, dims = np.array(fit.sums, object), len(fit.sums)
    scale = np.divide(1, np.sqrt(fit.eigenvalues), out=np.full(len(fit.eigenvalues), np.nan), where=fit.eigenvalues > 0)
    largest = max(map(abs, fit.sums), default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), dims, "i8")
            reach = fit.n * int(np.abs(x).max(initial=0)) + largest
            whole = x if reach * reach * max(dims, 1) < 2 ** 63 else x.astype(object)
            moved = fit.n * whole - sums.astype(whole.dtype)
            white = (moved.astype(float) / max(fit.n, 1)) @ fit.components.T * scale
            flat = pa.array(white.ravel(), from_pandas=True)  # NaN, without variance, becomes null
            out = [pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(scale), flat)]
            if with_deviation:
                out = [batch.column("row"), pa.array([Decimal(int(v)) for v in (moved * moved).sum(axis=1)], pa.decimal128(38, 0)), *out]
            yield pa.RecordBatch.from_arrays(out, ["row", "deviation", "whitened"] if with_deviation else ["whitened"])
    return run


def whitened_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """The rows with ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``vectors`` has ``x`` (array<long>). ``whitened`` is the centred vector along each component,
    divided by the standard deviation there; ``explained`` is each component's share of the
    variance. ``deviation`` is the squared distance to the mean times ``n`` squared, exactly, up
    to 38 digits. ``identity_error`` is the largest entry by which the covariance of ``whitened``
    over the distinct vectors, measured anew, departs from the identity.

    Defined results: rows without ``x`` go; vectors with fewer dimensions than ``components``
    have as many as dimensions; along a direction without variance ``whitened`` is null, and
    it does not count in ``identity_error``; repeated rows are whitened each but count once in
    the fit; an empty table gives no rows. Further columns stay, unless named like a result.
    """
    rows = vectors.select(F.struct("*").alias("row"), "x").where("x IS NOT NULL")
    fit, distinct = fit_whitening(vectors, components)
    spread = [k for k, value in enumerate(fit.eigenvalues) if value > 0]
    covariances = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - F.lit(float(i == j)))
                   for i in spread for j in spread if i <= j]
    error = None
    if covariances:
        error = max(distinct.mapInArrow(_whiten(fit, False), "whitened array<double>").agg(*covariances).first())
    found = rows.mapInArrow(_whiten(fit, True), rows.select("row").schema.add("deviation", T.DecimalType(38, 0)).add("whitened", T.ArrayType(T.DoubleType())))
    outputs = {"n": F.lit(fit.n).cast("long"), "deviation": F.col("deviation"), "whitened": F.col("whitened"),
               "explained": F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>"),
               "identity_error": F.lit(error).cast("double")}
    names = [name for name in vectors.columns if name.lower() not in outputs]
    return found.select(*[F.col("row").getField(name).alias(name) for name in names], *[c.alias(k) for k, c in outputs.items()])
