"""Table and column generation.

``generate_table`` turns a resolved spec into a DataFrame: ``spark.range``
supplies the row keys split over as many partitions as the row count needs,
and one projection of hash-driven expressions fills the columns. There is no
shuffle: each partition produces its own rows independently, and a retried
task reproduces exactly the same rows.

Word kinds join the word bank by position. Spark broadcasts the bank or
shuffles, by its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.kinds import ColumnPlanner, KindPlan

# Rows generated per partition: small enough for a task to finish quickly,
# large enough to keep scheduling overhead negligible.
ROWS_PER_PARTITION = 2_000_000

# Seed used when the caller gives none.
DEFAULT_SEED = 42


@dataclass
class WordBank:
    """Word lists for the name and text kinds.

    ``words`` holds one row per (list_name, position) with its word;
    ``counts`` the number of rows of each list, which sets the draw ranges.
    """

    words: DataFrame
    counts: dict

    @classmethod
    def from_table(cls, wordbank: DataFrame) -> "WordBank":
        words = wordbank.select("list_name", F.col("position").cast("bigint").alias("position"), "word")
        # One small row per list: the sizes are scalars, not data.
        counts = {r["list_name"]: int(r["n"]) for r in wordbank.groupBy("list_name").agg(F.count("*").alias("n")).collect()}
        return cls(words, counts)


def project_columns(df: DataFrame, keep: list, plans: list[KindPlan], wordbank: WordBank | None) -> DataFrame:
    """``keep`` and one column for each plan, with the words they need looked up."""
    draws = [w for p in plans for w in p.words]
    if draws and wordbank is None:
        raise ValueError("names, emails and words need a word bank")
    out = df.select("*", *[F.expr(w.sql).alias(w.slot) for w in draws]) if draws else df
    for w in draws:
        words = wordbank.words.filter(F.col("list_name") == w.list_name).select(
            F.col("position").alias(w.slot), F.col("word").alias(w.slot + "_word"))
        out = out.join(words, w.slot, "left")
    return out.select(*keep, *[F.expr(p.sql).alias(p.name) for p in plans])


def generate_columns(df: DataFrame, key: str, table: str, columns: list, seed=DEFAULT_SEED,
                     wordbank: WordBank | None = None, parents: dict | None = None,
                     keep: list | None = None, draw: str = "md5") -> DataFrame:
    """Add one generated column per declared column, keyed on ``df[key]``.

    ``keep`` lists input columns to carry through (default: the key).
    ``draw`` is ``md5``, whose values any database can repeat, or
    ``xxhash64``, which is several times as fast."""
    planner = ColumnPlanner(seed, draw, wordbank.counts if wordbank else {})
    plans = [planner.plan(c, f"`{key}`", table, parents, f"{i}_") for i, c in enumerate(columns)]
    return project_columns(df, [F.col(f"`{c}`") for c in ([key] if keep is None else keep)], plans, wordbank)


def partitions_for(num_rows: int) -> int:
    return max(1, math.ceil(num_rows / ROWS_PER_PARTITION))


def generate_table(spark: SparkSession, columns: list, num_rows: int, table: str, seed=DEFAULT_SEED,
                   wordbank: WordBank | None = None, parents: dict | None = None,
                   partitions: int | None = None, draw: str = "md5") -> DataFrame:
    """Generate ``num_rows`` rows of a table with row keys 0..num_rows-1."""
    if num_rows < 0:
        raise ValueError("num_rows must be >= 0")
    keys = spark.range(0, num_rows, 1, partitions or partitions_for(num_rows)).withColumnRenamed("id", "__k")
    return generate_columns(keys, "__k", table, columns, seed, wordbank, parents, keep=[], draw=draw)


def parent_key(columns: list, num_rows: int, key_name: str, parent: dict | None = None) -> dict:
    """What references to a table draw from: its column ``key_name``. If that
    is itself a reference, ``parent`` is what it draws from."""
    key = next((c for c in columns if c["name"] == key_name), None)
    return {"rows": num_rows, "key": key, "parent": parent}


def key_sequence(columns: list, num_rows: int) -> dict:
    """What references to a table draw from when its key is not named: its
    first sequence without nulls. Without one, references are null."""
    keys = (c for c in columns if c.get("kind") == "sequence" and not c.get("null_fraction"))
    return {"rows": num_rows, "key": next(keys, None), "parent": None}
