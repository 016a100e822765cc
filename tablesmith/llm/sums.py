"""Sums of arrays that partitions computed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PART = "part int, sums array<double>"


def split_rows(matrix: np.ndarray) -> pa.RecordBatch:
    """Rows of a matrix as (part, sums), ready to be added up."""
    lists = pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(matrix, np.float64).ravel()), matrix.shape[1])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(matrix), dtype=np.int32)), lists.cast(pa.list_(pa.float64()))], ["part", "sums"])


def add_rows(parts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The sum of all matrices in ``parts``; each row is added up in a task of its own."""

    def added(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        width = len(table["sums"][0])
        total = np.zeros(width)
        for chunk in table["sums"].chunks:
            total += chunk.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).sum(axis=0)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "sums": pa.array([total], pa.list_(pa.float64()))})

    out = np.zeros(shape)
    for part, sums in parts.groupBy("part").applyInArrow(added, PART).collect():
        out[part] = sums
    return out
