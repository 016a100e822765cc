"""Whitening, approximate neighbours and ranked search against plain numpy and Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tablesmith.llm import jobs, projection_forest, ranked_search, whitening

VECTORS = "vec_id long, embedding array<float>, id string, v int, entry int"


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def odd_vectors():
    """Made-up vectors with copies, ties, and rows that cannot take part."""
    draw = np.random.default_rng(3)
    rows = {i: draw.normal(size=8).astype(np.float32).tolist() for i in range(0, 400)}
    rows |= {i: rows[50] for i in range(400, 440)} | {440: [2 * x for x in rows[7]]}
    broken = {500: None, 501: [0.1, None] + [0.0] * 6, 502: [float("nan")] * 8, 503: [float("inf")] + [0.0] * 7, 550: None}
    return rows, broken


def table(rows, broken):
    return [(i, v, "x", 1, None) for i, v in (rows | broken).items()]


def test_whitened_vectors(spark, tmp_path, odd_vectors):
    rows, broken = odd_vectors
    rows = rows | {600: [0.0] * 8}
    write(spark, tmp_path, "embeddings", table(rows, broken), VECTORS)
    found = jobs.whitened_vectors(spark, str(tmp_path)).toPandas()
    x = np.floor(np.array(list(rows.values())) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    white = ((x - sums / n) @ directions / np.sqrt(values))[:, ::-1]
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    assert set(found.vec_id) == set(rows) and set(found.component) == set(range(1, 9))
    by_row = found.pivot(index="vec_id", columns="component", values="whitened").loc[list(rows)].to_numpy()
    assert np.allclose(np.abs(by_row), np.abs(white), atol=1e-8)
    exact = {i: sum(int(d) ** 2 for d in n * row - sums) for i, row in zip(rows, x, strict=True)}
    assert dict(zip(found.vec_id, found.deviation, strict=True)) == exact
    assert np.allclose(found.groupby("component").explained.first(), values[::-1] / values.sum())


def test_whitening_of_wide_ranges_and_flat_directions(spark):
    big = 2**40
    vectors = [(1, [0, 5, big]), (2, [3, 5, -big]), (3, [9, 5, 7]), (3, [9, 5, 7]), (None, [1, 5, 0]), (4, None), (5, [1, 2])]
    df = spark.createDataFrame(vectors, "vec_id long, x array<long>")
    model = whitening.fit_whitening(df)
    x = np.array([[0, 5, big], [3, 5, -big], [9, 5, 7], [1, 5, 0]], object)
    assert (model.n, model.width, model.axes.shape[1]) == (4, 3, 1)  # the first direction is lost beside 2^40
    rows = {r.vec_id: int(r.deviation) for r in whitening.whiten(df, model).collect()}
    assert rows[1] == sum((4 * a - s) ** 2 for a, s in zip(x[0], x.sum(axis=0), strict=True))
    assert set(rows) == {1, 2, 3, None}
    assert whitening.fit_whitening(df.limit(0)) is None


def cosine_ranks(rows, query, k):
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in rows.items()}
    return sorted(((-round(float(unit[query] @ u), 12), i) for i, u in unit.items() if i != query))[:k]


def test_nearest_vectors_in_one_leaf_are_exact(spark, tmp_path, odd_vectors):
    rows, broken = odd_vectors
    write(spark, tmp_path, "embeddings", table(rows, broken | {600: [0.0] * 8, 601: [1.0]}), VECTORS)
    found = {}
    for r in jobs.nearest_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-round(r.score, 12), r.vec_id))
    assert found == {q: cosine_ranks(rows, q, 5) for q in rows if q % 50 == 0}


def test_nearest_vectors_of_a_deep_forest(spark, monkeypatch, odd_vectors):
    # Small leaves, parts and samples, so that rows and queries spread over many of them.
    for name, value in {"LEAF_ROWS": 16, "PART_ROWS": 8, "PART_QUERIES": 8, "FIT_ROWS": 200, "TRIAL_QUERIES": 20}.items():
        monkeypatch.setattr(projection_forest, name, value)
    rows, broken = odd_vectors
    df = spark.createDataFrame(table(rows, broken), VECTORS).repartition(3)
    found = {}
    for r in projection_forest.nearest(df, df.vec_id % 4 == 0, k=3).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-round(r.score, 12), r.vec_id))
    queries = [q for q in rows if q % 4 == 0]
    assert set(found) == set(queries) and all(len(f) == 3 for f in found.values())
    hits = sum(len(set(found[q]) & set(cosine_ranks(rows, q, 3))) for q in queries)
    assert hits >= 0.9 * 3 * len(queries)


def test_nearest_of_few_or_repeated_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    found = projection_forest.nearest(df, df.vec_id == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(0, 1, 0), (0, 1, 0), (0, 2, 1), (0, 2, 1)]
    assert projection_forest.nearest(df.filter("vec_id = 1"), df.vec_id == 1).count() == 0
    assert projection_forest.nearest(df.limit(0), df.vec_id == 1).count() == 0


def plain_ranking(documents, text, k):
    terms = {i: [t.decode() for t in ranked_search.terms_of(d.encode())] for i, d in enumerate(d or "" for _, d in documents)}
    terms = {i: t for i, t in terms.items() if t}
    n, total = len(terms), sum(map(len, terms.values()))
    held = {i: Counter(t) for i, t in terms.items()}
    scores = Counter()
    for term in ranked_search.terms_of((text or "").encode()):
        df = sum(term.decode() in h for h in held.values())
        weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
        for i, h in held.items():
            tf, norm = h[term.decode()], 75 + 25 * len(terms[i]) * n // total
            scores[i] += weight * (10**9 * tf // (1000 * tf + 12 * norm))
    return sorted((-s, documents[i][0]) for i, s in scores.items() if s > 0)[:k]


def test_terms_keep_rare_letters_and_split_at_signs():
    assert ranked_search.terms_of("The ÄPFEL_of A-1, 日本語\x00b".encode()) == [x.encode() for x in ["the", "Äpfel", "of", "a", "1", "日本語", "b"]]


@pytest.mark.parametrize("block", [2048, 7])
def test_best_documents_equal_plain_scores(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 4)
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["the", "of", "a"] * 30
    documents = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 60)))) for i in range(150)]
    documents += [(i, documents[i - 200][1]) for i in range(200, 240)] + [(300, None), (301, ""), (302, "--- !"), (303, "The " * 5000), (304, "Ünï w1")]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(10)] + [(10, None), (11, "unknown term"), (12, "The of a"), (13, "ünï Ünï")]
    write(spark, tmp_path, "documents", [(i, t, "x", 1) for i, t in documents], "doc_id long, text string, item string, score int")
    write(spark, tmp_path, "benchmark", items, "item_id long, text string")
    found = {}
    for r in jobs.best_documents(spark, str(tmp_path)).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((-r.score, r.doc_id))
    assert found == {i: best for i, text in items if (best := plain_ranking(documents, text, 20))}


def test_ranked_search_without_rows(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (2, "a"), (2, "a")], "item_id long, text string")
    assert ranked_search.search(documents.limit(0), items).count() == 0
    assert ranked_search.search(documents, items.limit(0)).count() == 0
    assert [(r.item_id, r.doc_id) for r in ranked_search.search(documents, items).orderBy("item_id").collect()] == [(None, 1), (2, 1), (2, 1)]
