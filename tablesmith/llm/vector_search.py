"""Exact top-k search by inner product with a pivot-distance index.

One more component lifts all vectors to the same length, so the largest
inner product is the smallest distance. Each vector is keyed by its nearest
pivot and the distance to it; sorted by that key, the table falls into blocks
that are rings around pivots. A query first searches its own ring, which
bounds its k-th distance, and then only rings that the triangle inequality
cannot rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesmith.session import materialize

PIVOTS = 64
BLOCK_ROWS = 4096
#: Rings are few enough to be sent to every task; above this many, blocks grow.
MOST_BLOCKS = 65_536
QUERIES_AT_ONCE = 4096
VECTOR = "row bigint, id bigint, v array<double>, query boolean"


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.zeros(0), *(c.flatten().to_numpy(zero_copy_only=False) for c in chunks)]).reshape(-1, width)


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k best scores of each row, ties to smaller ids."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k, None]
    else:
        least = np.full((len(scores), 1), -np.inf)
    return scores >= least


def nearest_pivots(v: np.ndarray, rest: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances from lifted vectors (``v`` and their last component ``rest``) to all pivots."""
    lifted = np.column_stack([v, rest])
    squared = (lifted**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * lifted @ pivots.T
    far = np.sqrt(np.maximum(squared, 0))
    return far, far.argmin(axis=1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where
    ``is_query`` holds, itself left out, ties to the smaller id: ``query_id``,
    ``rank`` from 1, ``id_col`` and ``score``. Repeated rows and ids are rows
    of their own, as queries and as matches.

    Vectors that are null, or hold a null or non-finite component, take no
    part, nor do null ids. All vectors must have one length. Scores are exact
    while they are whole numbers below 2^53. A query without other rows gives
    no row.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = v.isNotNull() & F.col(id_col).isNotNull() & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.filter(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("id"), v.alias("v"), is_query.alias("query"))
    rows = materialize(rows, "vectors")
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    n, longest, width = rows.agg(F.count("*"), F.max(norm), F.max(F.size("v"))).first()
    out_type = f"query_id bigint, rank int, {id_col} bigint, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], out_type)
    picked = rows.orderBy(F.xxhash64("row"), "row").limit(PIVOTS).select("v").collect()
    pivots = np.array([r.v for r in picked])
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest - (pivots**2).sum(axis=1), 0))])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = _matrix(batch.column(2), width)
            far, near = nearest_pivots(m, np.sqrt(np.maximum(longest - (m**2).sum(axis=1), 0)), pivots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near.astype(np.int32)), pa.array(far.min(axis=1))], ["row", "id", "v", "query", "pivot", "far"])

    blocks = min(-(-n // BLOCK_ROWS), MOST_BLOCKS)
    index = rows.mapInArrow(keyed, f"{VECTOR}, pivot int, far double").repartitionByRange(blocks, "pivot", "far", "row")
    index = materialize(index.withColumn("block", F.spark_partition_id()), "vector-index")
    # At most MOST_BLOCKS rings and one more for each pivot.
    rings = np.array(index.groupBy("block", "pivot").agg(F.min("far"), F.max("far")).collect(), float).reshape(-1, 4)
    ring_block, ring_pivot = rings[:, 0].astype(int), rings[:, 1].astype(int)

    def search(queries: pa.Table, data: pa.Table) -> pa.Table:
        """The best rows of one block for the queries that visit it."""
        q, m = _matrix(queries["v"], width), _matrix(data["v"], width)
        asked, floor = queries["row"].to_numpy(), queries["floor"].to_numpy()
        rows_, ids = data["row"].to_numpy(), data["id"].to_numpy()
        found = []
        for at in range(0, len(q), 1024):
            scores = q[at:at + 1024] @ m.T
            scores[asked[at:at + 1024, None] == rows_] = -np.inf
            r, c = np.nonzero(_top(scores, ids, k) & (scores >= floor[at:at + 1024, None]) & (scores > -np.inf))
            s = scores[r, c]
            order = np.lexsort((ids[c], -s, r))
            r, c, s = r[order], c[order], s[order]
            start = np.flatnonzero(np.diff(r, prepend=-1))
            best = np.arange(len(r)) - np.repeat(start, np.diff(start, append=len(r))) < k
            found.append((asked[at:at + 1024][r[best]], ids[c[best]], s[best]))
        parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0)] * 3
        return pa.table({"row": pa.array(parts[0].astype(np.int64)), "id": pa.array(parts[1].astype(np.int64)), "score": pa.array(parts[2].astype(float))})

    def visit(queries: DataFrame) -> DataFrame:
        """``queries``: row, v, block, floor. They come in slices, so that no task gets all queries of a block."""
        slices = -(-n_queries // QUERIES_AT_ONCE)
        cut = queries.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int"))
        data = index.select("block", "row", "id", "v", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
        return cut.groupBy("block", "slice").cogroup(data.groupBy("block", "slice")).applyInArrow(
            search, "row bigint, id bigint, score double")

    queries = index.filter("query").select("row", "v", "block")
    n_queries = max(queries.count(), 1)
    first = materialize(visit(queries.withColumn("floor", F.lit(float("-inf")))), "first-ring")
    kth = first.groupBy("row").agg(F.min("score").alias("floor"), F.count("*").alias("n")).filter(F.col("n") >= k)
    open_ = queries.join(kth.select("row", "floor"), "row", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(float("-inf"))))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each query and ring that may hold something better."""
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                m, own, floor = _matrix(batch.column(1), width), batch.column(2).to_numpy(), batch.column(3).to_numpy()
                far, _ = nearest_pivots(m, np.zeros(len(m)), pivots)
                reach = np.sqrt(np.maximum((m**2).sum(axis=1) + longest - 2 * floor, 0)) * (1 + 1e-9) + 1e-6
                to_ring = far[:, ring_pivot]
                least = np.maximum(np.maximum(to_ring - rings[:, 3], rings[:, 2] - to_ring), 0)
                r, c = np.nonzero((least <= reach[:, None]) & (ring_block != own[:, None]))
                pairs = np.unique(np.column_stack([r, ring_block[c]]), axis=0)
                row = pa.array(pairs[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(pairs[:, 1].astype(np.int32)), batch.column(3).take(row)],
                    ["row", "v", "block", "floor"])

    more = visit(open_.select("row", "v", "block", "floor").mapInArrow(routed, "row bigint, v array<double>, block int, floor double"))
    best = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    ranked = first.union(more).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    asked = index.filter("query").select("row", F.col("id").alias("query_id"))
    return ranked.join(asked, "row").select("query_id", "rank", F.col("id").alias(id_col), "score")
