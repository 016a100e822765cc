"""Ready-made jobs over a folder of tables, one for each operator.

Each takes the session and the folder that holds ``<table>.parquet`` and
returns a DataFrame. Tokenizer files come from ``tokenizer_dir`` or, without
it, from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import (
    hidden_markov,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    projection_forest,
    quality_model,
    quality_rules,
    ranked_search,
    sentencepiece_bpe,
    token_counts,
    vector_search,
    whitening,
)
from tablesmith.llm.vectors import all_finite
from tablesmith.session import materialize, read_table

#: Texts with more tokens do not fit one training sequence.
TOKEN_LIMIT = 512
#: Texts with at least this score count as good.
GOOD_SCORE = 0.3
#: Keeps whole steps of vector components positive.
WHITENING_OFFSET = 1_000_000
#: Larger components do not fit whole steps of 64 bits; vectors that hold one are left out.
LARGEST_COMPONENT = 2.0**54


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Content of a tokenizer file."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _id_remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents a training mix takes, in which pass and where: no
    source repeats more than twice as often as another."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, max_repeats=2.0).select("doc_id", "source", "mix.*")


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    model = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    counts = token_counts.count_tokens(read_table(spark, base_dir, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh is held out of the training."""
    held_out = _id_remainder(7) == 2
    scores = hidden_markov.score_texts(read_table(spark, base_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    stats = materialize(quality_model.document_statistics(read_table(spark, base_dir, "documents")), "document-statistics")
    held_out = _id_remainder(5) == 0
    labels = read_table(spark, base_dir, "labels").filter(~held_out).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scores = quality_model.score_quality(stats, quality_model.fit_quality(stats, labels)).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts per strict kind, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    base = F.col("personal.base")
    counts = [personal_data.count_kind(base, kind).alias(f"n_{kind}") for kind in personal_data.STRICT]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(base), 256).alias("base_sha256"),
                        personal_data.span_text(personal_data.all_spans(F.col("personal"))).alias("spans"))


def duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal and nearly equal documents that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most similar vectors for every twentieth one, by inner product of 1/64 steps."""
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(
        F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 64).cast("double")))
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", steps.alias("embedding"))
    best = vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)
    return best.withColumn("score", F.col("score").cast("bigint"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality facts of every document and whether the rules keep it."""
    judged = quality_rules.assess(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    facts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"facts.{f}" for f in facts], "verdict.base_failed", "verdict.kept")


def license_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan_licenses(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"), F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", "notice_labels")), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.col("containment")).alias("score"))


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    coded = sentencepiece_bpe.encode_decode(read_table(spark, base_dir, "documents"), model)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16 leading whitened components of every vector, counted in steps of 1/64."""
    c = F.col("embedding").cast("array<double>")
    fits = lambda x: F.abs(x) < LARGEST_COMPONENT
    steps = F.transform(c, lambda x: F.when(fits(x), F.floor(x * 64) + WHITENING_OFFSET))
    vectors = read_table(spark, base_dir, "embeddings").filter(all_finite(c) & F.forall(c, fits)).select("vec_id", steps.alias("x"))
    model = whitening.fit_whitening(vectors, components=16)
    out = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], out)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    white = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return white.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest vectors found for every fiftieth one, by cosine."""
    return projection_forest.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best documents for the text of every benchmark item."""
    return ranked_search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), k=20)
