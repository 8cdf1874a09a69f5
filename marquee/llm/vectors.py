"""What the vector operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that are neither null nor hold null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))),
                      F.lit(False))


def matrix(lists: pa.Array | pa.ChunkedArray, width: int, dtype: str = "f8") -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter lists are filled up with zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width).astype(dtype)
    out = np.zeros((len(lists), width), dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out
