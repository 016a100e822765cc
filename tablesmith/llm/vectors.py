"""Vectors of a table as numpy matrices, and which of them can be used."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """True for arrays of doubles without null, NaN or infinite components; false for null."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(sound, F.lit(False))


def usual_width(rows: DataFrame, column: str) -> int:
    """The most common length of the arrays in ``column``, the longer one of equally common ones; 0 without rows."""
    widths = rows.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    first = widths.first()
    return first["width"] if first else 0


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each list of ``width`` numbers."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    values = [c.flatten().to_numpy(zero_copy_only=False) for c in chunks]
    return (np.concatenate(values) if values else np.zeros(0)).reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    flat = pa.array(np.ascontiguousarray(matrix).ravel())
    ends = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1])
    return pa.ListArray.from_arrays(ends, flat)
