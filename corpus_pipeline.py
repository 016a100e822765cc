"""From raw documents to encoded training data, stage by stage.

Each stage takes the documents its predecessor kept and returns documents
again, the last one token ids. Between stages the documents are stored, so a
lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import mixing, near_duplicates, personal_data, quality_rules, sentencepiece_bpe
from tablesmith.llm.jobs import tokenizer_file
from tablesmith.session import materialize, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.assess(docs).filter("verdict.kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal or nearly equal ones; documents without words stay.

    Groups are formed over rows, so repeated and missing ids do no harm."""
    numbered = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    copies = near_duplicates.near_duplicates(numbered, id_col="__row").filter("__row != class_id").select("__row")
    return numbered.join(copies, "__row", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind in brackets."""
    found = personal_data.find_personal_data(docs)
    found = found.withColumn("text", personal_data.redact(F.col("text"), personal_data.all_spans(F.col("personal"))))
    return found.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, none over twice as often as another."""
    return mixing.mix(docs, max_repeats=2.0).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return sentencepiece_bpe.encode_decode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
