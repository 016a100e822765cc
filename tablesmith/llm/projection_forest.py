"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Every tree halves the vectors again and again along random directions. A
query walks all trees through one priority queue that always opens the leaf
nearest to it, whichever tree that is in, until it has seen enough rows; the
rows of the opened leaves are then compared exactly. How many rows are enough
is measured: the true neighbours of some queries are found by comparing them
with all rows, and the search goes as far as most of those neighbours need.

Equal vectors are one entry of the index, so a vector with very many copies
costs no more than a rare one.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesmith.llm.vectors import all_finite, as_lists, as_matrix, usual_width
from tablesmith.session import materialize

TREES = 4
LEAF_ROWS = 1024
#: Deeper trees would no longer be small enough to send to every task; leaves grow instead.
MOST_LEVELS = 16
#: The splits are medians of about so many vectors; all vectors are indexed.
FIT_ROWS = 65_536
#: So many queries are compared with all rows to see how far a search must go ...
TRIAL_QUERIES = 256
#: ... to find this share of the true neighbours.
TARGET_RECALL = 0.96
#: Leaves are compared in parts of about so many rows and queries.
PART_ROWS = 4096
PART_QUERIES = 4096
SEED = 11

Forest = tuple[np.ndarray, np.ndarray]


def unit_rows(m: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the first step avoids overflow."""
    m = m / np.abs(m).max(axis=1, keepdims=True)
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def split_points(projected: np.ndarray) -> np.ndarray:
    """Medians that halve the rows level by level; node ``i`` has the children ``2i`` and ``2i + 1``."""
    levels = projected.shape[1]
    points, node = np.zeros(2**levels), np.ones(len(projected), np.int64)
    for level in range(levels):
        at = projected[:, level]
        order = np.lexsort((at, node))
        found, first, rows = np.unique(node[order], return_index=True, return_counts=True)
        points[found] = at[order[first + rows // 2]]
        node = 2 * node + (at >= points[node])
    return points


def leaves_of(units: np.ndarray, forest: Forest) -> np.ndarray:
    """The leaf of each row in each tree."""
    directions, points = forest
    out = np.ones((len(units), len(points)), np.int64)
    for t in range(len(points)):
        projected = units @ directions[t]
        for level in range(projected.shape[1]):
            out[:, t] = 2 * out[:, t] + (projected[:, level] >= points[t, out[:, t]])
    return out - points.shape[1]


def nearest_leaves(unit: np.ndarray, forest: Forest, sizes: np.ndarray, enough: float) -> list[tuple[int, int]]:
    """(tree, leaf), nearest first, until they hold ``enough`` rows. The distance
    to a leaf adds up the squares of how far the query is on the other side of its splits."""
    directions, points = forest
    trees, leaves = sizes.shape
    projected = np.einsum("d,tdl->tl", unit, directions).tolist()
    queue = [(0.0, t, 1) for t in range(trees)]
    found, rows = [], 0
    while queue and rows < enough:
        far, t, node = heapq.heappop(queue)
        while node < leaves:
            gap = float(projected[t][node.bit_length() - 1] - points[t, node])
            heapq.heappush(queue, (far + gap * gap, t, 2 * node + (gap < 0)))
            node = 2 * node + (gap >= 0)
        if sizes[t, node - leaves]:
            found.append((t, node - leaves))
            rows += sizes[t, node - leaves]
    return found


def _rows_needed(unit: np.ndarray, leaves: np.ndarray, forest: Forest, sizes: np.ndarray) -> np.ndarray:
    """How many rows a query sees until it reaches each of its neighbours, given by their ``leaves``."""
    directions, points = forest
    levels = directions.shape[2]
    far = np.zeros((len(points), 1))
    projected = np.einsum("d,tdl->tl", unit, directions)
    for level in range(levels):
        gap = projected[:, level, None] - points[:, 2**level:2 ** (level + 1)]
        below, above = np.where(gap >= 0, gap * gap, 0), np.where(gap >= 0, 0, gap * gap)
        far = np.stack([far + below, far + above], axis=2).reshape(len(points), -1)
    reached = far[np.arange(len(points)), leaves].min(axis=1)
    return np.array([sizes[far <= r].sum() for r in reached])


def _best(score: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` best scores of each row, ties to the smaller ``first``."""
    least = np.partition(score, -k, axis=1)[:, -k, None] if score.shape[1] > k else np.full((len(score), 1), -np.inf)
    r, c = np.nonzero(score >= least)
    order = np.lexsort((first[c], -score[r, c], r))
    r, c = r[order], c[order]
    start = np.searchsorted(r, r)
    kept = np.arange(len(r)) - start < k
    return r[kept], c[kept]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest cosine found for each row where ``is_query``
    holds, itself left out, ties to the smaller id: ``query_id``, ``rank``
    from 1, ``id_col`` and ``score``.

    Vectors that are null, zero, of an unusual length, or hold a null or
    non-finite component take no part, nor do null ids. Repeated rows are rows
    of their own, as queries and as matches. A query without other rows gives
    no row.
    """
    spark = vectors.sparkSession
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.filter(F.col(id_col).isNotNull() & all_finite(v) & F.exists(v, lambda x: x != 0))
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), v.alias("v"), is_query.alias("query"))
    width = usual_width(rows, "v")
    if not width:
        return spark.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    rows = rows.filter(F.size("v") == width).withColumn("digest", F.xxhash64("v"))
    # One more than k, as a query is among its own copies.
    smallest = Window.partitionBy("digest", "v").orderBy("id")
    entries = (rows.withColumn("at", F.row_number().over(smallest)).filter(F.col("at") <= k + 1)
               .groupBy("digest", "v").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    entries = materialize(entries.withColumn("entry", F.monotonically_increasing_id()), "vector-entries")
    asked = rows.filter("query").select("digest", "v", F.col("id").alias("query_id"))
    asked = materialize(asked.join(entries.select("digest", "v", "entry"), ["digest", "v"]).select("query_id", "entry"), "vector-queries")
    queries = entries.select("entry", "v").join(asked.select("entry").distinct(), "entry", "left_semi")

    n = entries.count()
    levels = min(max(math.ceil(math.log2(n / LEAF_ROWS)), 0), MOST_LEVELS)
    directions = np.random.default_rng(SEED).normal(size=(TREES, width, levels))
    forest = directions, _fit(entries, n, directions)
    sizes = np.zeros((TREES, 2**levels), np.int64)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each entry once for every tree, with its leaf."""
        for batch in batches:
            leaves = leaves_of(unit_rows(as_matrix(batch["v"], width)), forest)
            for t in range(TREES):
                tree = pa.array(np.full(len(batch), t, np.int32))
                yield pa.RecordBatch.from_arrays([tree, pa.array(leaves[:, t].astype(np.int32)), *batch.columns], ["tree", "leaf", *batch.schema.names])

    # At most TREES * 2^MOST_LEVELS counts.
    leaf_sizes = entries.select("entry", "v").mapInArrow(placed, "tree int, leaf int, entry bigint, v array<double>").groupBy("tree", "leaf").count()
    for tree, leaf, count in leaf_sizes.collect():
        sizes[tree, leaf] = count
    enough = _rows_to_see(entries, queries, forest, sizes, width, k)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every leaf that it opens."""
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                opened = [nearest_leaves(u, forest, sizes, enough) for u in unit_rows(as_matrix(batch["v"], width))]
                row = pa.array(np.repeat(np.arange(len(batch)), [len(o) for o in opened]))
                where = np.array([x for o in opened for x in o], np.int32).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(where[:, 0]), pa.array(where[:, 1]), batch["entry"].take(row), batch["v"].take(row)], ["tree", "leaf", "entry", "v"])

    visits = materialize(queries.mapInArrow(routed, "tree int, leaf int, entry bigint, v array<double>"), "leaf-visits")
    parts = np.maximum(-(-sizes // PART_ROWS), 1)
    slices = np.zeros_like(sizes)
    for tree, leaf, count in visits.groupBy("tree", "leaf").count().collect():
        slices[tree, leaf] = -(-count // PART_QUERIES)

    def dealt(own: np.ndarray, other: np.ndarray, names: tuple[str, str]):
        """Rows go to one part of their side, and meet every part of the other side."""
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                where = batch["tree"].to_numpy(), batch["leaf"].to_numpy()
                copies = other[where]
                row = np.repeat(np.arange(len(batch)), copies)
                mine = (batch["entry"].to_numpy() % np.maximum(own[where], 1))[row].astype(np.int32)
                theirs = (np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)).astype(np.int32)
                out = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(mine), pa.array(theirs)], [*out.schema.names, *names])
        return deal

    def compare(asked_: pa.Table, held: pa.Table) -> pa.Table:
        """The best entries of one part of a leaf for the queries that opened it."""
        q, m = unit_rows(as_matrix(asked_["v"], width)), unit_rows(as_matrix(held["v"], width))
        first, ids = held["first"].to_numpy(), held["ids"].combine_chunks()
        found = []
        for at in range(0, len(q) if len(m) else 0, 1024):
            r, c = _best(q[at:at + 1024] @ m.T, first, k + 1)
            found.append((r + at, c))
        r, c = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))
        # Summed in one order, so that an entry has one score, whichever leaf it was found in.
        score = (q[r] * m[c]).sum(axis=1)
        return pa.table({"entry": asked_["entry"].combine_chunks().take(pa.array(r)), "found": held["entry"].combine_chunks().take(pa.array(c)),
                         "score": pa.array(score), "ids": ids.take(pa.array(c))})

    placed_schema = "tree int, leaf int, entry bigint, v array<double>"
    key = ["tree", "leaf", "part", "slice"]
    left = visits.mapInArrow(dealt(slices, parts, ("slice", "part")), f"{placed_schema}, slice int, part int")
    right = (entries.select("entry", "v", F.col("ids")[0].alias("first"), "ids")
             .mapInArrow(placed, f"{placed_schema}, first bigint, ids array<bigint>")
             .mapInArrow(dealt(parts, slices, ("part", "slice")), f"{placed_schema}, first bigint, ids array<bigint>, part int, slice int"))
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "entry bigint, found bigint, score double, ids array<bigint>")

    # An entry may turn up in several trees. The k + 1 best entries hold the k + 1 best rows.
    once = found.groupBy("entry", "found").agg(F.first("score").alias("score"), F.first("ids").alias("ids"))
    best = Window.partitionBy("entry").orderBy(F.desc("score"), F.col("ids")[0], "found")
    once = once.withColumn("at", F.row_number().over(best)).filter(F.col("at") <= k + 1)
    row = F.struct((-F.col("score")).alias("far"), F.col("id"))
    matches = once.select("entry", "score", F.explode("ids").alias("id")).groupBy("entry").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    # The query's own row goes, if it is among them at all; otherwise k rows come before it.
    own = F.array_position(F.transform("rows", lambda x: x["id"]), F.col("query_id"))
    others = F.slice(F.filter("rows", lambda _, i: i + 1 != own), 1, k)
    ranked = asked.join(matches, "entry").select("query_id", F.posexplode(others).alias("at", "row"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("row.id").alias(id_col), (-F.col("row.far")).alias("score"))


def _fit(entries: DataFrame, n: int, directions: np.ndarray) -> np.ndarray:
    """Split points of every tree, each fitted in a task of its own."""
    trees, width, levels = directions.shape
    if not levels:
        return np.zeros((trees, 1))
    sample = entries.select("v") if n <= FIT_ROWS else entries.select("v").sample(FIT_ROWS / n, SEED)
    sample = sample.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))

    def fit(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        points = split_points(unit_rows(as_matrix(table["v"], width)) @ directions[key[0].as_py()])
        return pa.table({"tree": pa.array([key[0].as_py()], pa.int32()), "points": as_lists(points[None])})

    out = np.zeros((trees, 2**levels))
    for tree, points in sample.groupBy("tree").applyInArrow(fit, "tree int, points array<double>").collect():
        out[tree] = points
    return out


def _rows_to_see(entries: DataFrame, queries: DataFrame, forest: Forest, sizes: np.ndarray, width: int, k: int) -> float:
    """How many rows a search must see to find TARGET_RECALL of the true neighbours."""
    trial = queries.orderBy(F.xxhash64("entry")).limit(TRIAL_QUERIES).collect()
    if not trial:
        return 0
    number, units = np.array([r["entry"] for r in trial]), unit_rows(np.array([r["v"] for r in trial]))

    def true_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m, entry = unit_rows(as_matrix(batch["v"], width)), batch["entry"].to_numpy()
            score = units @ m.T
            score[number[:, None] == entry] = -np.inf
            r, c = _best(score, entry, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(r.astype(np.int32)), pa.array(score[r, c]), as_lists(leaves_of(m[c], forest))], ["query", "score", "leaves"])

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    nearest_ = (entries.select("entry", "v").mapInArrow(true_neighbours, "query int, score double, leaves array<bigint>")
                .withColumn("at", F.row_number().over(best)).filter((F.col("at") <= k) & (F.col("score") > float("-inf"))))
    leaves: dict[int, list[list[int]]] = {}
    for query, found in nearest_.select("query", "leaves").collect():
        leaves.setdefault(query, []).append(found)
    needed = [_rows_needed(units[i], np.array(found), forest, sizes) for i, found in leaves.items()]
    return float(np.quantile(np.concatenate(needed), TARGET_RECALL, method="higher")) if needed else 1
