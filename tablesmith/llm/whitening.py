"""Whitening of integer vectors with exact covariances from bit slices.

Vectors are shifted so that no entry is negative, and each bit of each
dimension becomes a plane: one bit for every row, 64 rows to a word. The sum
of products of two dimensions is then a weighted sum over their planes of how
many rows have both bits set, which is an AND and a bit count. All sums are
integers, so the covariances are exact until they are divided once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.sums import PART, add_rows, split_rows
from tablesmith.llm.vectors import as_lists, as_matrix, usual_width
from tablesmith.session import materialize

#: Bits of weight that one summed number covers; it stays exact for 2^33 rows.
LIMB_BITS = 16
#: Eigenvalues below this share of the largest one are rounding errors.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: ``axes`` has a column for each component,
    already divided by its standard deviation."""

    width: int
    n: int
    shift: int
    sums: tuple[int, ...]  # of the shifted entries, by dimension
    axes: np.ndarray
    explained: tuple[float, ...]
    identity_error: float


def bit_planes(shifted: np.ndarray, bits: int) -> np.ndarray:
    """A row of 64-bit words for every dimension and bit, lowest bit first."""
    rows, width = shifted.shape
    planes = np.zeros((width, bits, -(-rows // 64) * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits(((shifted >> b) & 1).astype(np.uint8), axis=0)
        planes[:, b, :len(packed)] = packed.T
    return planes.reshape(width * bits, -1).view(np.uint64)


def cross_products(shifted: np.ndarray, bits: int) -> np.ndarray:
    """Sums of products of all pairs of dimensions, cut into limbs by weight: (limb, dimension, dimension)."""
    width = shifted.shape[1]
    planes = bit_planes(shifted, bits)
    both = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        both[i, i:] = both[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1)
    both = both.reshape(width, bits, width, bits)
    weight = np.add.outer(np.arange(bits), np.arange(bits))
    limbs = (2 * bits - 2) // LIMB_BITS + 1
    return np.stack([np.einsum("ibjc,bc->ij", both, np.where(weight // LIMB_BITS == k, 1 << weight % LIMB_BITS, 0)) for k in range(limbs)])


def fit_whitening(vectors: DataFrame, components: int = 16, vector_col: str = "x") -> Whitening | None:
    """The leading principal components of the distinct vectors in
    ``vector_col`` (an array of whole numbers), most variance first.

    Null vectors and those of an unusual length are left out. Directions
    without variance are no components, so there may be fewer than asked for.
    None without vectors."""
    rows = vectors.select(F.col(vector_col).cast("array<bigint>").alias("x")).filter(F.col("x").isNotNull())
    fit = materialize(rows.distinct(), "distinct-vectors")
    width = usual_width(fit, "x")
    if not width:
        return None
    fit = fit.filter(F.size("x") == width)
    shift, most = fit.agg(F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    bits = max((most - shift).bit_length(), 1)
    limbs = (2 * bits - 2) // LIMB_BITS + 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A further dimension that is always 1 gives the sums and the number of rows.
        total = np.zeros((limbs, width + 1, width + 1), np.int64)
        for batch in batches:
            shifted = as_matrix(batch.column(0), width) - shift
            total += cross_products(np.column_stack([shifted, np.ones(len(shifted), np.int64)]), bits)
        yield split_rows(total.reshape(-1, width + 1))

    added = add_rows(fit.mapInArrow(products, PART), (limbs * (width + 1), width + 1)).reshape(limbs, width + 1, width + 1)
    exact = [[sum(int(added[k, i, j]) << LIMB_BITS * k for k in range(limbs)) for j in range(width + 1)] for i in range(width + 1)]
    n, sums = exact[width][width], exact[width][:width]
    covariance = np.array([[(n * exact[i][j] - sums[i] * sums[j]) / (n * n) for j in range(width)] for i in range(width)])
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    kept = [i for i in range(min(components, width)) if values[i] > max(values[0] * LEAST_SHARE, 0)]
    model = Whitening(width, n, shift, tuple(sums), directions[:, kept] / np.sqrt(values[kept]),
                      tuple(float(values[i] / np.trace(covariance)) for i in kept), 0.0)
    return Whitening(**{**vars(model), "identity_error": _identity_error(fit, model)})


def _centred(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Differences from the mean; the integer part is exact while it fits 64 bits."""
    y, sums = x - model.shift, np.array(model.sums, object)
    if model.n * max(int(y.max(initial=0)), 1) < 2**62:
        return (y * model.n - sums.astype(np.int64)) / model.n
    return ((y.astype(object) * model.n - sums) / model.n).astype(float)


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``fit`` vectors is from the identity, at most."""
    k = model.axes.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            white = _centred(as_matrix(batch.column(0), model.width), model) @ model.axes
            white = np.column_stack([white, np.ones(len(white))])
            total += white.T @ white
        yield split_rows(total)

    moments = add_rows(fit.mapInArrow(products, PART), (k + 1, k + 1)) / model.n
    return float(np.abs(moments[:k, :k] - np.outer(moments[k, :k], moments[k, :k]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """``id_col``, ``whitened`` (a number for each component) and ``deviation``:
    the squared distance from the mean, times the square of the number of
    fitted vectors, which makes it a whole number.

    Null vectors and those of another length than the model's are left out;
    null and repeated ids are kept as they are."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("x"))
    rows = rows.filter(F.col("x").isNotNull() & (F.size("x") == model.width))
    n, squared = model.n, sum(s * s for s in model.sums)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column(1), model.width)
            y, sums = x - model.shift, np.array(model.sums, object)
            most = max(int(np.abs(y).max(initial=0)), 1)
            small = most * max(*map(abs, model.sums), most) * model.width < 2**62
            y, sums = (y, sums.astype(np.int64)) if small else (y.astype(object), sums)
            far = [Decimal(n * n * int(a) - 2 * n * int(b) + squared) for a, b in zip((y * y).sum(axis=1), (y * sums).sum(axis=1), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), as_lists(_centred(x, model) @ model.axes), pa.array(far, pa.decimal128(38, 0))], ["id", "whitened", "deviation"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(apply, f"id {id_type}, whitened array<double>, deviation decimal(38,0)").withColumnRenamed("id", id_col)
