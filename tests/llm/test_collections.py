"""Operators that learn from, search or reshape a whole collection."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablesmith.llm import hidden_markov, mixing, near_duplicates, quality_model, vector_search

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice("the of river hill town and walks slowly green old stone bridge over to with light".split()) + draw.choice(["", "", "s", "ed"]) for _ in range(n))


def texts_with_copies() -> dict[int, str | None]:
    draw = random.Random(5)
    texts: dict[int, str | None] = {i: prose(draw, 60) for i in range(0, 300, 3)}
    for i in range(1, 120, 3):
        words = (texts[i - 1] or "").split()
        words[draw.randrange(60)] = "changed"
        texts[i] = " ".join(words[:58] if i % 2 else words)
    for i in range(2, 90, 3):
        texts[i] = texts[0]
    return texts | {1000: None, 1001: "", 1002: "short text", 1003: "short text", 1004: "short", 1005: " \n"}


def test_near_duplicates_equal_all_comparisons(spark):
    texts = texts_with_copies()
    df = spark.createDataFrame([*texts.items(), (0, texts[0]), (None, "x")], "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.near_duplicates(df).collect()}
    groups = plain.near_groups(texts)
    sizes = Counter(groups.values())
    assert found == {i: (g, sizes[g]) for i, g in groups.items()}


def test_links_between_texts_that_lead_no_band(spark):
    # Variants of one template: many pairs are just below the threshold, some just above.
    draw = random.Random(9)
    template, texts = prose(draw, 200).split(), {}
    for i in range(150):
        words = list(template)
        for _ in range(2 + i % 2):
            words[draw.randrange(200)] = f"own{i}"
        texts[i] = " ".join(words)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(df).collect()} == plain.near_groups(texts)


@pytest.mark.parametrize("block", [1000, 100])
def test_similar_pairs_among_many_texts_with_one_passage(spark, monkeypatch, block):
    # Any two texts share 100 of 126 windows (0.794); pairs with one more common word share 101 of 125 (0.808).
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    passage = " ".join(f"word{k}" for k in range(104))
    texts = {i: " ".join([passage, f"pair{i // 2}" if i < 120 else f"own{i}", *(f"own{i}x{k}" for k in range(12))]) for i in range(1000)}
    # Near copies of one text form a group that is larger than a small block.
    texts |= {i: f"{texts[999]} copy{i}" for i in range(1000, 1150)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(df).collect()}
    assert found == {i: i - i % 2 if i < 120 else min(i, 999) for i in texts}


def test_dart_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(3)
    elements = draw.integers(0, 2**63, 300).astype(np.uint64)
    a, b = draw.uniform(0.1, 4, 300), draw.uniform(0.1, 4, 300)
    one, two = near_duplicates.dart_signatures(np.tile(elements, 2), np.concatenate([a, b]), np.array([300, 300]), 2000)
    assert abs((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_search_equals_all_comparisons(spark):
    draw = random.Random(2)
    rows = [(i, [float(draw.randrange(-9, 9)) for _ in range(6)]) for i in range(400)]
    rows += [(i, [1.0] * 6) for i in range(400, 460)] + [rows[20], rows[33]]
    odd = [(900, None), (920, [None] * 6), (940, [math.nan] * 6), (960, [math.inf] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    found = vector_search.top_k(df, F.col("vec_id") % 20 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == plain.best_matches(rows, lambda i: i % 20 == 0, 7)
    assert vector_search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_forward_recursion_sums_all_state_paths():
    states = hidden_markov.States.guess(3)
    classes = np.array([5, 9, 5, 100, 7, 7], np.int32)
    got = states.text_logs(classes, np.array([4, 2]))
    want = [plain.all_state_paths(states.start, states.moves, states.emits, x) for x in (classes[:4], classes[4:])]
    assert np.allclose(got, np.log(want))


def test_language_model_counts_and_held_out_gain(spark):
    draw = random.Random(4)
    # Two kinds of texts with words of their own, so that states can help.
    texts = [" ".join(draw.choice([f"w{'ab'[i % 2]}{k}" for k in range(40)]) for _ in range(80)) for i in range(300)] + [None, "", "NEW words", "x" * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in hidden_markov.score_texts(df, F.col("doc_id") % 5 != 0).collect()}
    tokens = {i: [w.translate(plain.UPPER) for w in plain.WORD.findall(t or "")] + [""] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert math.isclose(found[i].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), abs_tol=1e-6)
    held_out = range(0, 300, 5)
    assert sum(found[i].score for i in held_out) > sum(found[i].base_score for i in held_out)
    assert hidden_markov.score_texts(df.limit(0), F.lit(True)).count() == 0


def test_quality_model_on_held_out_texts(spark):
    draw = random.Random(6)
    texts = [(i, prose(draw, 50) if i % 3 else " ".join(draw.choice(["$$", "BUY", "###", "now", "9%"]) for _ in range(50))) for i in range(400)]
    df = spark.createDataFrame([*texts, (400, None), (401, ""), (402, "z" * 90000)], "doc_id long, text string")
    stats = quality_model.document_statistics(df)
    labels = df.filter("doc_id < 300").select(F.col("doc_id").alias("id"), F.when(F.col("doc_id") != 7, (F.col("doc_id") % 3 > 0).cast("int")).alias("label"))
    scores = {r.id: r.score for r in quality_model.score_quality(stats, quality_model.fit_quality(stats, labels)).collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(300, 400)) >= 98
    unlabelled = quality_model.fit_quality(stats, labels.limit(0))
    assert {r.score for r in quality_model.score_quality(stats, unlabelled).collect()} == {0.5}


def test_calibration_never_falls():
    values, hits = np.arange(6.0), np.array([0, 2, 1, 3, 2, 5.0])
    _, curve = quality_model.isotonic(values, hits, np.full(6, 5.0))
    assert (np.diff(curve) > 0).all() and curve[0] == 0 and curve[-1] == 1


def mixed(spark, **options):
    rows = [(i, "two words", "big") for i in range(9000)] + [(i, "two words", "small") for i in range(9000, 10000)]
    rows += [(10_000, None, "big"), (10_001, "two words", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df, Counter((r.source, r.doc_id) for r in mixing.mix(df, **options).collect())


def test_mix_repeats_small_sources_within_the_limit(spark):
    df, times = mixed(spark, max_repeats=2.0)
    assert {i for _, i in times} == set(range(10_002))
    assert {n for (s, _), n in times.items() if s == "big"} == {1}
    assert 1.0 <= sum(n for (s, _), n in times.items() if s == "small") / 1000 <= 2.05
    assert mixing.mix(df.limit(0)).count() == 0


def test_mix_reaches_entropy_and_budget(spark):
    _, times = mixed(spark, entropy=0.6, budget=8000)
    size = Counter()
    for (source, _), n in times.items():
        size[source] += 2 * n
    total = sum(size.values())
    assert abs(total - 8000) < 400
    assert -sum(n / total * math.log(n / total) for n in size.values()) > 0.57


def test_pipeline_stages(spark, tmp_path):
    draw = random.Random(8)
    texts = [prose(draw, 80) + "." for _ in range(60)]
    # The address is made up for the test.
    texts[3] += " Write to someone@example.com soon."
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i], None, None, None) for i in range(5)] + [rows[9], (None, texts[9], "en", "s1", 1), (200, None, None, None, None), (201, "### $$$", "en", "s0", 7)]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage-{i}"))
        docs = spark.read.parquet(str(tmp_path / f"stage-{i}"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if i < 3:
            assert docs.count() == [len(rows) - 2, 60, 60][i]
    assert docs.filter("text like '%[EMAIL]%'").count() >= 1 and docs.filter("text like '%@%'").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()
