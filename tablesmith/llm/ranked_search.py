"""Ranked search of a collection for many search texts at once.

The index is cut into blocks of documents, and within them by term. Terms
belong to a few owners, rarest terms first. The search texts travel in
bundles: for each block, a bundle carries the scores that documents have so
far through one owner after the other, and each adds what its terms
contribute. On the way a bundle drops documents that cannot reach the best
ones any more, whatever the remaining owners add; the result is exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesmith.llm.vectors import as_matrix
from tablesmith.session import materialize

#: Letters, digits and all characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
BLOCK_DOCUMENTS = 2048
#: A block of long documents ends once it holds so many different terms of documents.
BLOCK_ENTRIES = 1_000_000
BUNDLE_ITEMS = 256
#: An owner has the terms whose weight is at least its bound; the last one has the rest.
OWNER_WEIGHTS = (4000, 2000, 1000)
#: Times its weight, a term adds less than this to a score.
MOST_PER_WEIGHT = 1_000_000

INDEX = "block bigint, term binary, found int, docs array<int>, counts array<int>, ids array<bigint>, lengths array<bigint>"
BUNDLE = "block bigint, bundle int, ids array<bigint>, norms array<bigint>, items array<bigint>, docs array<int>, scores array<bigint>"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in their order; only A to Z are lower-cased."""
    return TERM.findall(text.lower()) if text else []


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def _index_block(block: int, ids: list[int], lengths: list[int], terms: list[bytes], counts: list[int], sizes: list[int]) -> pa.RecordBatch:
    """A row for each term of the block, and one without a term for its documents."""
    coded = pa.array(terms, pa.binary()).dictionary_encode()
    code = coded.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    found = np.bincount(code, minlength=len(coded.dictionary))
    ends = np.concatenate([[0], np.cumsum(found), [len(terms)]])
    docs = np.repeat(np.arange(len(ids)), sizes)[order]
    whole = np.append(np.zeros(len(found) + 1, np.int64), len(ids))
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(found) + 1, block)), pa.concat_arrays([coded.dictionary, pa.array([None], pa.binary())]),
        pa.array(np.append(found, 0), pa.int32()), _lists(docs, ends, pa.int32()), _lists(np.array(counts)[order], ends, pa.int32()),
        _lists(np.array(ids), whole, pa.int64()), _lists(np.array(lengths), whole, pa.int64()),
    ], ["block", "term", "found", "docs", "counts", "ids", "lengths"])


def index_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the documents of one partition, given as id and text."""
    block = TaskContext.get().partitionId() << 32
    ids, lengths, terms, counts, sizes = [], [], [], [], []
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            words = terms_of(text)
            if not words:
                continue
            own = Counter(words)
            ids.append(doc)
            lengths.append(len(words))
            terms.extend(own)
            counts.extend(own.values())
            sizes.append(len(own))
            if len(ids) == BLOCK_DOCUMENTS or len(terms) >= BLOCK_ENTRIES:
                yield _index_block(block, ids, lengths, terms, counts, sizes)
                block += 1
                ids, lengths, terms, counts, sizes = [], [], [], [], []
    if ids:
        yield _index_block(block, ids, lengths, terms, counts, sizes)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(item, term, n) for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True)
                 for term, n in Counter(terms_of(text)).items()]
        item, term, n = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(term, pa.binary()), pa.array(n, pa.int64())], ["item", "term", "times"])


def _asked_terms(items: DataFrame, index: DataFrame, n: int, bundles: int) -> DataFrame:
    """The terms of each bundle with their weight and owner, and the items that
    hold them: how often, and what an item's later owners can add at most."""
    held = items.select("item", "text").mapInArrow(_item_terms, "item bigint, term binary, times bigint")
    frequency = index.filter("term is not null").groupBy("term").agg(F.sum("found").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.when(F.col("weight") < least, 1).otherwise(0) for least in OWNER_WEIGHTS), F.lit(0))
    weighted = held.join(frequency, "term").withColumn("weight", weight).withColumn("owner", owner)
    later = Window.partitionBy("item").orderBy("owner").rangeBetween(1, Window.unboundedFollowing)
    most = F.col("weight") * F.col("times") * MOST_PER_WEIGHT
    weighted = weighted.withColumn("rest", F.coalesce(F.sum(most).over(later), F.lit(0)))
    return weighted.withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int")).groupBy("owner", "term", "weight", "bundle").agg(
        F.array_agg(F.struct("item", "times", "rest")).alias("by"))


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return as_matrix(column, 1)[:, 0]


def _scores(bundle: pa.Table, postings: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The items of a bundle, their scores by document after one owner, and which of them still matter."""
    norms, before = _flat(bundle["norms"]), _flat(bundle["items"])
    by = postings["by"].combine_chunks().flatten()
    asked, times, rest = (by.field(x).to_numpy() for x in ("item", "times", "rest"))
    items = np.union1d(before, asked)
    scores = np.zeros((len(items), len(norms)), np.int64)
    scores[np.searchsorted(items, before), _flat(bundle["docs"])] = _flat(bundle["scores"])
    # What later owners add at most; not known for items without a term here.
    open_ = np.full(len(items), np.iinfo(np.int64).max // 2)
    open_[np.searchsorted(items, asked)] = rest
    row = np.searchsorted(items, asked)
    docs, counts = _flat(postings["docs"]), _flat(postings["counts"]).astype(np.int64)
    part = 1_000_000_000 * counts // (1000 * counts + 12 * norms[docs])
    doc_end, item_end = (np.cumsum(postings[x].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)) if len(postings) else [] for x in ("docs", "by"))
    doc_at = item_at = 0
    for weight, to, item_to in zip(postings["weight"].to_pylist(), doc_end, item_end, strict=True):
        scores[np.ix_(row[item_at:item_to], docs[doc_at:to])] += np.outer(times[item_at:item_to], weight * part[doc_at:to])
        doc_at, item_at = to, item_to
    kept = scores > 0
    if scores.shape[1] > k:
        kept &= scores + open_[:, None] >= np.partition(scores, -k, axis=1)[:, -k, None]
    return items, scores, kept, _flat(bundle["ids"])


def search(documents: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each search text: ``item_col``, ``rank``
    from 1, ``id_col`` and ``score``, equal scores by ascending id.

    A score adds up, over the terms of the search text with repeats, the
    term's weight (the rarer, the more) times how often the document holds it,
    damped and set against the document's length. Documents without a shared
    term that weighs anything are not returned.

    Null and empty texts have no terms: such documents count nowhere, such
    search texts get no row. Documents with a null id are left out. Repeated
    documents and search texts are rows of their own.
    """
    spark = documents.sparkSession
    texts = documents.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    index = materialize(texts.mapInArrow(index_documents, INDEX), "term-index")
    total = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)
    n, length = index.filter("term is null").agg(F.sum(F.size("ids")), F.sum(total)).first()
    numbered = materialize(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("asked"), F.col(item_text_col).alias("text")), "search-texts")
    item_type = numbered.schema["asked"].dataType.simpleString()
    if not n:
        return spark.createDataFrame([], f"`{item_col}` {item_type}, rank int, `{id_col}` bigint, score bigint")
    bundles = max(-(-numbered.count() // BUNDLE_ITEMS), 1)
    asked = materialize(_asked_terms(numbered, index, n, bundles), "asked-terms")

    def carry(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        items_, scores, kept, _ = _scores(bundle, postings, k)
        r, c = np.nonzero(kept)
        ends = np.array([0, len(r)])
        return pa.table([*(bundle[x] for x in ("block", "bundle", "ids", "norms")), _lists(items_[r], ends, pa.int64()),
                         _lists(c, ends, pa.int32()), _lists(scores[r, c], ends, pa.int64())],
                        ["block", "bundle", "ids", "norms", "items", "docs", "scores"])

    def finish(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        items_, scores, kept, ids = _scores(bundle, postings, k)
        r, c = np.nonzero(kept)
        order = np.lexsort((ids[c], -scores[r, c], r))
        r, c = r[order], c[order]
        best = np.arange(len(r)) - np.searchsorted(r, r) < k
        r, c = r[best], c[best]
        return pa.table({"item": pa.array(items_[r], pa.int64()), "id": pa.array(ids[c], pa.int64()), "score": pa.array(scores[r, c], pa.int64())})

    norm = F.expr(f"transform(lengths, x -> 75 + (25 * cast(x as decimal(19, 0)) * {n}) div {length})")
    none = F.array()
    carried = index.filter("term is null").select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"), "ids", norm.alias("norms"),
        none.cast("array<bigint>").alias("items"), none.cast("array<int>").alias("docs"), none.cast("array<bigint>").alias("scores"))
    for owner in range(len(OWNER_WEIGHTS) + 1):
        postings = index.join(asked.filter(F.col("owner") == owner), "term").select(
            F.col("block").alias("block"), "bundle", "weight", "docs", "counts", "by")
        last = owner == len(OWNER_WEIGHTS)
        met = carried.groupBy("block", "bundle").cogroup(postings.groupBy("block", "bundle"))
        carried = met.applyInArrow(finish, "item bigint, id bigint, score bigint") if last else met.applyInArrow(carry, BUNDLE)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = carried.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.join(numbered.select("item", "asked"), "item").select(F.col("asked").alias(item_col), "rank", F.col("id").alias(id_col), "score")
