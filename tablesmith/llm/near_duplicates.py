"""Near-duplicate texts by DartMinHash signatures and banded joining.

Every element of a text throws darts at random ranks, each at one coordinate
of the signature; how many land early grows with the element's weight. A
coordinate keeps its earliest dart, so two texts agree there with a
probability equal to their (weighted) Jaccard similarity. Few darts are
thrown for a text of any length. Texts that agree on a whole band are
compared with a leader of the band: first by signature, which rules out most
chance meetings, then exactly. The links form groups. In bands that still hold
several groups, every text is compared with those of all other groups, again
by signature first, so that few shingle sets have to travel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import intermediate_tables, materialize

SHINGLE = 5
BANDS, ROWS = 30, 5
#: Standard errors by which the share of equal coordinates may fall short of
#: the wanted similarity; fewer than one similar pair in a million does.
MARGIN = 5.0
TEXTS_AT_ONCE = 500
#: Texts, and bytes of their shingle sets, in a block of a band whose texts are all compared.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 8_000_000
#: Shingles that are compared at once.
SHINGLES_AT_ONCE = 2048


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct five-word windows of a text and how often each
    comes. A shorter text is one window; one without words has none."""
    words = text.split()
    h = mix(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)))
    n = max(len(h) - SHINGLE + 1, min(len(h), 1))
    out = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(h))):
        out = mix(out + h[k:k + n] + np.uint64(k))
    return np.unique(out, return_counts=True)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, coordinates: int) -> np.ndarray:
    """Signatures of weighted sets, one row of earliest ranks per set.

    ``elements`` holds the sets one after another, ``sizes`` how many
    elements each has (at least one). Every unit of weight is a strip in
    which darts arrive at exponential distances; a last, partial strip keeps
    the darts that fall inside it.
    """
    strips = np.ceil(weights).astype(np.int64)
    level = (np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)).astype(np.uint64)
    seeds = mix(np.repeat(elements, strips) + level * np.uint64(0x9E3779B97F4A7C15))
    room = np.repeat(weights, strips) - level
    owner = np.repeat(np.repeat(np.arange(len(sizes)), sizes), strips)
    mass = np.bincount(owner, np.minimum(room, 1), len(sizes))
    until = coordinates * (np.log(coordinates) + 4) / mass
    ranks = np.full(len(sizes) * coordinates, np.inf)
    unit = np.float64(2.0**-53)
    todo = np.ones(len(sizes), bool)
    while todo.any():
        at = np.flatnonzero(todo[owner])
        seed, rank, who, inside = seeds[at], np.zeros(len(at)), owner[at], room[at]
        while len(seed):
            seed = mix(seed + np.uint64(0xD1B54A32D192ED03))
            rank = rank - np.log(((seed >> np.uint64(11)) + np.uint64(1)) * unit)
            early = rank < until[who]
            seed, rank, who, inside = seed[early], rank[early], who[early], inside[early]
            throw = mix(seed)
            hit = (throw >> np.uint64(32)) * 2.0**-32 < inside
            place = (throw & np.uint64(0xFFFFFFFF)) % np.uint64(coordinates)
            np.minimum.at(ranks, who[hit] * coordinates + place[hit].astype(np.int64), rank[hit])
        # Where a coordinate got no dart, that text waits twice as long.
        todo = np.isinf(ranks.reshape(len(sizes), coordinates)).any(axis=1)
        until[todo] *= 2
    return ranks.reshape(len(sizes), coordinates)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of each signature."""
    parts = signatures.view(np.uint64).reshape(len(signatures), bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(rows):
        keys = mix(keys * np.uint64(31) + parts[:, :, k])
    return keys.view(np.int64)


def text_bands(docs: DataFrame, weighted: bool, bands: int, rows: int) -> DataFrame:
    """``id``, ``digest`` of the text, its band ``keys`` and ``marks``, a byte
    for each coordinate; none for texts without words. ``size`` counts its
    distinct shingles."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                sets = [shingles(t.as_py()) for t in batch.column(2)]
                sizes = np.array([len(e) for e, _ in sets])
                keys, marks = np.zeros((0, bands), np.int64), iter(())
                if sizes.any():
                    weights = np.concatenate([n for _, n in sets]).astype(float)
                    signatures = dart_signatures(np.concatenate([e for e, _ in sets]), weights if weighted else np.ones(
                        len(weights)), sizes[sizes > 0], bands * rows)
                    keys = band_keys(signatures, bands, rows)
                    marks = iter((mix(signatures.view(np.uint64)) & np.uint64(255)).astype(np.uint8))
                offsets = np.concatenate([[0], np.cumsum((sizes > 0) * bands)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))
                bytes_ = pa.array([next(marks).tobytes() if n else b"" for n in sizes], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists, bytes_, pa.array(sizes)], ["id", "digest", "keys", "marks", "size"])

    kind = docs.schema["id"].dataType.simpleString()
    rows_ = docs.select("id", F.unhex(F.sha2("text", 256)).alias("digest"), "text")
    return rows_.mapInArrow(signed, f"id {kind}, digest binary, keys array<bigint>, marks binary, size bigint")


def shared_bands(signed: DataFrame) -> DataFrame:
    """``id`` and ``key`` of the bands that several texts have. Most bands belong to one text alone."""
    bands = signed.select("id", F.explode("keys").alias("key"))
    return bands.join(bands.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "key", "left_semi").select("id", "key")


def candidate_pairs(bands: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids that share a band with its leader.

    ``bands`` has ``id`` and ``key``. The leader is the member with the
    smallest hash of its id, so a group of n texts gives fewer than n pairs a
    band, most of them the same in every band."""
    leaders = bands.groupBy("key").agg(F.min(F.struct(F.xxhash64("id").alias("h"), "id"))["id"].alias("lead"))
    pairs = bands.join(leaders, "key").filter("id != lead")
    return pairs.select(F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b")).distinct()


def least_agreement(similarity: float, coordinates: int) -> float:
    """The share of coordinates in which similar texts agree at least."""
    return similarity - MARGIN * np.sqrt(similarity * (1 - similarity) / coordinates)


def likely_pairs(pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose ``marks`` agree about as often as those of similar texts, and whose sizes allow it."""
    kind = signed.schema["id"].dataType.simpleString()

    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(len(batch), -1) for k in (2, 3))
            near = (x == y).mean(axis=1) >= least_agreement(similarity, x.shape[1])
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(near))

    for end, marks in (("a", "x"), ("b", "y")):
        pairs = pairs.join(signed.select(F.col("id").alias(end), F.col("marks").alias(marks), F.col("size").alias(f"{marks}_size")), end)
    alike = F.least("x_size", "y_size") >= similarity * F.greatest("x_size", "y_size") - 1e-9
    return pairs.filter(alike).select("a", "b", "x", "y").mapInArrow(agreeing, f"a {kind}, b {kind}")


def mixed_bands(bands: DataFrame, groups: DataFrame) -> DataFrame:
    """``id``, ``key`` and ``group`` of the bands in which texts of different groups were not compared yet.

    ``bands`` has ``id`` and ``key``, ``groups`` has ``id`` and ``group`` of the ids linked so far. Of two
    texts in a band, one was its leader."""
    grouped = bands.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
    return grouped.join(mixed.filter("low != high and n > 2").select("key"), "key", "left_semi").select("id", "key", "group")


def band_blocks(mixed: DataFrame, signed: DataFrame) -> DataFrame:
    """``mixed`` with ``x`` and ``y``, two blocks of the band that are compared, once for each such pair with the text.

    Large bands are cut into blocks, so that each pair of blocks fits one task. Every two texts of different
    groups meet in a pair; blocks of one large group are not compared with each other."""
    room = signed.select("id", F.greatest(F.lit(1 / BLOCK_TEXTS), F.col("size") * 8 / BLOCK_BYTES).alias("room"))
    rooms = mixed.join(room, "id").groupBy("key", "group").agg(F.sum("room").alias("room"))
    small = rooms.filter("room <= 1").groupBy("key").agg(F.ceil(F.sum("room") - 1e-6).alias("parts"))
    large = rooms.filter("room > 1").select("key", "group", F.ceil("room").alias("own_parts"))
    placed = mixed.join(small, "key", "left").join(large, ["key", "group"], "left").withColumn("block", F.when(
        F.col("own_parts").isNull(), F.struct(F.lit(0).cast("bigint").alias("home"), F.pmod(F.xxhash64("group"), "parts").alias("part"))).otherwise(
        F.struct(F.xxhash64("group").alias("home"), F.pmod(F.xxhash64("id"), "own_parts").alias("part"))))
    blocks = placed.groupBy("key").agg(F.collect_set("block").alias("blocks"))
    block = F.col("block")
    others = F.filter("blocks", lambda b: (b["home"] != block["home"]) | ((b["home"] == 0) & (b["part"] != block["part"])))
    met = placed.join(blocks, "key").withColumn("other", F.explode(F.when(F.size("blocks") == 1, F.col("blocks")).otherwise(others)))
    return met.select("id", "key", "group", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))


def likely_members(blocks: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``blocks`` whose text may be similar to one of another group there, by ``marks`` and ``size``."""

    def likely(block: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(block["marks"].to_pylist()), np.uint8).reshape(len(block), -1)
        sizes, groups = block["size"].to_numpy(), block["group"].dictionary_encode().combine_chunks().indices.to_numpy()
        agree = np.zeros((len(block), len(block)), np.uint16)
        for mark in np.ascontiguousarray(marks.T):
            agree += mark[:, None] == mark
        near = agree >= least_agreement(similarity, marks.shape[1]) * marks.shape[1]
        near &= sizes[:, None] >= similarity * sizes - 1e-9
        near &= groups[:, None] != groups
        return block.select(["id", "key", "x", "y"]).filter(pa.array(near.any(axis=0) | near.any(axis=1)))

    rows = blocks.join(signed.select("id", "marks", "size"), "id")
    return rows.groupBy("key", "x", "y").applyInArrow(likely, blocks.select("id", "key", "x", "y").schema)


def packed(elements: np.ndarray) -> bytes:
    """Sorted integers byte by byte, highest first: these repeat and compress well."""
    return elements.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(elements: pa.BinaryScalar) -> np.ndarray:
    """The integers that :func:`packed` stored."""
    planes = np.frombuffer(elements.as_buffer(), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64)


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the ``sets`` share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # What one text alone holds is left out.
    common = held > 1
    keep = common[place]
    owner, place = owner[keep], (np.cumsum(common) - 1)[place[keep]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(common.sum()), SHINGLES_AT_ONCE):
        lo, hi = np.searchsorted(place, [at, at + SHINGLES_AT_ONCE])
        has = np.zeros((len(sets), min(SHINGLES_AT_ONCE, int(common.sum()) - at)), np.float32)
        has[owner[lo:hi], place[lo:hi] - at] = 1
        shared += has @ has.T
    np.fill_diagonal(shared, [len(x) for x in sets])
    return shared


def missed_links(blocks: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all similar texts in each pair of blocks.

    ``sets`` has ``id`` and ``own``, the shingle set. A text gets at most one link for each pair of blocks."""
    kind = sets.schema["id"].dataType.simpleString()

    def linked(block: pa.Table) -> pa.Table:
        shared = shared_shingles([unpacked(v) for v in block["own"]])
        sizes = shared.diagonal().astype(float)
        near = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9
        left, first, then = np.ones(len(sizes), bool), [], []
        for start in range(len(sizes)):
            new = np.array([start]) if left[start] else np.array([], int)
            left[new] = False
            while len(new):
                new = np.flatnonzero(near[new].any(axis=0) & left)
                left[new] = False
                first += [start] * len(new)
                then += new.tolist()
        ends = [block["id"].take(pa.array(x, pa.int64())) for x in (first, then)]
        return pa.table(ends, ["a", "b"])

    return blocks.join(sets, "id").groupBy("key", "x", "y").applyInArrow(linked, f"a {kind}, b {kind}").distinct()


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after joining those that ``links`` (a, b) connect."""
    for end in ("a", "b"):
        links = links.join(groups.select(F.col("id").alias(end), F.col("group").alias(f"{end}_group")), end, "left")
    moved = materialize(connected_groups(links.select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b"))), "moved-groups")
    kept = groups.join(moved.select(F.col("id").alias("group"), F.col("group").alias("new")), "group", "left")
    return kept.select("id", F.coalesce("new", "group").alias("group")).union(moved.join(groups, "id", "left_anti"))


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``own``, the :func:`packed` hashes of its distinct shingles, of the texts in ``ids``."""
    kind = docs.schema["id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [packed(np.unique(shingles(t.as_py())[0] >> np.uint64(24))) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "own"])

    return materialize(docs.join(ids, "id", "left_semi").select("id", "text").mapInArrow(hashed, f"id {kind}, own binary"), "shingle-sets")


def similar_pairs(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose texts share at least ``similarity`` of their distinct shingles."""
    kind = docs.schema["id"].dataType.simpleString()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                both = np.concatenate([unpacked(x), unpacked(y)])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                near.append(shared >= similarity * (len(both) - shared) - 1e-9)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "linked-ids")
    sets = shingle_sets(docs, ids)
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("own").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("own").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(compared, f"a {kind}, b {kind}")


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (the smallest id reachable) of all ids in ``links`` (a, b).

    Each round hangs every neighbour of an id on the smallest of them, first
    the larger, then the smaller neighbours, until nothing moves; rounds grow
    with the logarithm of the longest chain."""
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        down = edges.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(down.select("e.*").filter("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("group")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("group"))).distinct()
        before = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                    weighted: bool = False, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``id_col``, ``class_id`` (the smallest id of its group) and
    ``class_size`` of every text.

    Texts are linked when they are equal or share at least ``similarity`` of
    their distinct five-word windows; ``weighted`` lets repeated windows
    count more in the search. Null texts and texts without words stand alone.
    Rows whose id is null are left out; repeated ids give one row.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).filter("id is not null")
    with intermediate_tables(docs.sparkSession):
        out = materialize(text_classes(texts, similarity, weighted, bands, rows), "text-classes", keep=True)
    sizes = out.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return out.join(sizes, "class_id").select(F.col("id").alias(id_col), "class_id", "class_size")


def text_classes(texts: DataFrame, similarity: float, weighted: bool, bands: int, rows: int) -> DataFrame:
    """``id`` and ``class_id``, the smallest id of its group, of all ``texts`` (``id``, ``text`` as bytes)."""
    signed = materialize(text_bands(texts, weighted, bands, rows), "text-bands")
    # Equal texts share one representative, which alone looks for near copies.
    copies = signed.filter(F.size("keys") > 0).groupBy("digest").agg(F.min("id").alias("rep"))
    members = materialize(signed.select("id", "digest").join(copies, "digest", "left").groupBy("id").agg(
        F.min(F.coalesce("rep", "id")).alias("rep")), "text-copies")
    own = signed.join(members.filter("id = rep").select("id"), "id", "left_semi").dropDuplicates(["id"])
    own = materialize(own.select("id", "keys", "marks", "size"), "text-signatures")

    shared = materialize(shared_bands(own), "shared-bands")
    # Repeated windows, if they count, are left to the exact check.
    pairs = candidate_pairs(shared) if weighted else likely_pairs(candidate_pairs(shared), own, similarity)
    groups = materialize(connected_groups(similar_pairs(materialize(pairs, "near-pairs"), texts, similarity)), "near-groups")
    blocks = band_blocks(materialize(mixed_bands(shared, groups), "mixed-bands"), own)
    if not weighted:
        blocks = likely_members(blocks, own, similarity)
    blocks = materialize(blocks, "compared-blocks")
    sets = shingle_sets(texts, blocks.select("id").distinct())
    found = materialize(missed_links(blocks, sets, similarity), "near-links")
    groups = materialize(merged_groups(groups, found), "near-groups")
    return members.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select("id", F.coalesce("group", "rep").alias("class_id"))
