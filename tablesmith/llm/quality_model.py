"""Quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel, so ridge regression on
them needs only sums over partitions (the normal equations). Scores of folds
left out in turn are calibrated by isotonic regression.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.sums import PART, add_rows, split_rows
from tablesmith.session import materialize

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
MARKS = np.frombuffer(b"!\"'()+,-./:;=?@[]^_`{}~\\", np.uint8)
FEATURES = 192
FOLDS = 4
#: Bins in which left-out scores are counted for the calibration.
BINS = 1000


def describe(text: bytes) -> list[float]:
    """Statistics of one text that do not depend on its subject or language."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    n, size = max(len(words), 1), max(len(text), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) if text else np.zeros(256)
    seen = Counter(words)
    bigrams = len(set(zip(words, words[1:], strict=False)))
    return [
        np.log1p(len(words)), np.log(size / n), np.sqrt(counts[SYMBOLS].sum() / n), np.sqrt(counts[MARKS].sum() / n),
        np.sqrt(counts[65:91].sum() / size), np.sqrt(counts[48:58].sum() / size), counts[128:].sum() / size,
        len(seen) / n, bigrams / max(n - 1, 1), max(seen.values(), default=0) / n,
        len(set(lines)) / max(len(lines), 1), np.log1p(n / max(len(lines), 1)),
    ]


STATISTICS = len(describe(b""))


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``stats`` of every text; a null text counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = pa.array([describe(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), stats], ["id", "stats"])

    return rows.mapInArrow(described, f"id {rows.schema['id'].dataType.simpleString()}, stats array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random features, ridge weights and calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(7)
        frequencies = draw.normal(0, 0.35, (STATISTICS, FEATURES))
        shifts = draw.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((stats - self.mean) / self.scale, -6, 6) @ frequencies + shifts
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(z), np.ones((len(z), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1."""
        return np.interp(self.features(stats) @ self.weights, *self.curve)


def isotonic(values: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step means of ``hits / counts`` over ``values``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for v, h, n in zip(values, hits, counts, strict=True):
        pools.append([v * n, h, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    x, h, n = np.array(pools).T
    return x / n, h / n


def fit_quality(stats: DataFrame, labels: DataFrame, ridge: float = 0.01) -> QualityModel:
    """Fit on all rows of ``stats`` (id, stats) whose id has a row in
    ``labels`` (id, label 0 or 1). Null labels are left out. Without any
    label every text scores 0.5."""
    rows = materialize(stats.join(labels.filter("label is not null"), "id").select(
        "stats", F.col("label").cast("double").alias("label"), F.pmod(F.xxhash64("id"), F.lit(FOLDS)).alias("fold")), "labelled")
    one = [F.struct(F.avg(F.col("stats")[i]), F.stddev_pop(F.col("stats")[i])) for i in range(STATISTICS)]
    moments = np.array([tuple(x) for x in rows.agg(*one).first()], float)
    if np.isnan(moments).any():
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), (np.zeros(1), np.full(1, 0.5)))
    mean, scale = moments[:, 0], np.maximum(moments[:, 1], 1e-6)
    blank = QualityModel(mean, scale, np.zeros(FEATURES + 1), (np.zeros(1), np.zeros(1)))
    size = FEATURES + 1

    def columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)
        return blank.features(flat), batch.column(1).to_numpy(), batch.column(2).to_numpy()

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            z, y, fold = columns(batch)
            for k in range(FOLDS):
                own = z[fold == k]
                total[k] += own.T @ np.column_stack([own, y[fold == k]])
        yield split_rows(total.reshape(FOLDS * size, size + 1))

    sums = add_rows(rows.mapInArrow(equations, PART), (FOLDS * size, size + 1)).reshape(FOLDS, size, size + 1)

    def solve(total: np.ndarray) -> np.ndarray:
        return np.linalg.solve(total[:, :-1] + ridge * np.eye(size), total[:, -1])

    whole = sums.sum(axis=0)
    left_out = np.array([solve(whole - sums[k]) for k in range(FOLDS)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, BINS))
        for batch in batches:
            z, y, fold = columns(batch)
            raw = np.einsum("ij,ij->i", z, left_out[fold])
            at = np.clip((raw + 0.5) * BINS / 2, 0, BINS - 1).astype(int)
            total += [np.bincount(at, w, BINS) for w in (raw, y, np.ones(len(y)))]
        yield split_rows(total)

    raw, hits, n = add_rows(rows.mapInArrow(counted, PART), (3, BINS))
    full = n > 0
    return QualityModel(mean, scale, solve(whole), isotonic(raw[full] / n[full], hits[full], n[full]))


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher: label 1 likelier) of every row of ``stats``."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.clip(model.score(flat), 0, 1))], ["id", "score"])

    return stats.mapInArrow(scored, f"id {stats.schema['id'].dataType.simpleString()}, score double")
