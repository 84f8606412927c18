"""Checks and conversions of vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_vector(vector: Column) -> Column:
    """The vector itself; null if it is empty or has a component that is null, NaN or infinite."""
    def odd(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.when((F.size(vector) > 0) & ~F.exists(vector, odd), vector)


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one common length as the rows of an array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
