"""Checks over generated tables: repeatability, column profiles and
referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_row_multisets(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Compare two tables keyed by ``key`` as multisets of rows.

    One row per key present in either table; ``same`` is true when each side
    holds exactly one row for the key and the two rows are equal (nulls
    compare equal). Both sides are aggregated on the key, so the full outer
    join reuses that partitioning.
    """
    cols = [c for c in a.columns]

    def side(df, tag):
        return df.groupBy(key).agg(F.count("*").alias(f"n_{tag}"),
                                   F.first(F.struct(*[F.col(c) for c in cols])).alias(f"r_{tag}"))

    j = side(a, "a").join(side(b, "b"), on=key, how="full_outer")
    same = ((F.coalesce(F.col("n_a"), F.lit(0)) == 1) & (F.coalesce(F.col("n_b"), F.lit(0)) == 1)
            & F.col("r_a").eqNullSafe(F.col("r_b")))
    return j.select(F.col(key), same.alias("same"), F.col("n_a"), F.col("n_b"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, distinct non-null values and the
    smallest and largest non-null value (compared in the column's own type,
    reported as text).

    Counts and bounds come from one aggregation over the wide rows; distinct
    counts from the long form (column, value as text; text is one-to-one
    with the value for every generated type), aggregated twice, so no row is
    replicated per column and a hot value never sits in one task."""
    aggs = [F.count("*").alias("__rows")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs += [F.count(col).alias(f"__n{i}"), F.min(col).cast("string").alias(f"__lo{i}"),
                 F.max(col).cast("string").alias(f"__hi{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.col("__rows").alias("rows"),
                     (F.col("__rows") - F.col(f"__n{i}")).alias("nulls"),
                     F.col(f"__lo{i}").alias("min_text"),
                     F.col(f"__hi{i}").alias("max_text"))
            for i, c in enumerate(df.columns)]
    bounds = wide.select(F.inline(F.array(*rows)))
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v"))
                                         for c in df.columns])).alias("x")).select("x.column_name", "x.v")
    distinct = (long.filter(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.lit(1).alias("__one"))
                .groupBy("column_name").agg(F.count("*").alias("distinct")))
    out = bounds.join(distinct, "column_name", "left")
    return out.select("column_name", "rows", "nulls", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
                      "min_text", "max_text")


def reference_orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: ``orphans`` counts non-null child values of ``column`` that are
    not keys of the parent, ``nulls`` counts null values. The child is joined
    to the parent's distinct keys, so no key set is collected anywhere."""
    keys = parent.select(F.col(parent_key).alias("__v")).distinct().withColumn("__hit", F.lit(True))
    j = child.select(F.col(column).alias("__v")).join(keys, "__v", "left")
    return j.agg(F.count_if(F.col("__v").isNotNull() & F.col("__hit").isNull()).alias("orphans"),
                 F.count_if(F.col("__v").isNull()).alias("nulls"))


def json_cells(df: DataFrame, keep: list) -> DataFrame:
    """``keep`` and a row for each field of the JSON objects in column
    ``value``: ``column_name`` and ``cell``, its text or null."""
    return df.select(*keep, F.explode(F.from_json("value", "map<string,string>")).alias("column_name", "cell"))


def count_orphans(cells: DataFrame, references: DataFrame, keys: DataFrame) -> DataFrame:
    """For each column of ``references`` (``dictionary``, ``table_key``,
    ``column_name``, ``parent``), how many of its ``cells`` are null, and how
    many are no value of the parent's column in ``keys``.

    Equal values are counted before they are compared, so a parent row that
    very many rows refer to is looked up once."""
    table = ["dictionary", "table_key", "column_name"]
    used = cells.join(references, table).groupBy(*table, "parent", "cell").agg(F.count("*").alias("n"))
    known = cells.join(keys, table).filter("cell IS NOT NULL").select(
        "dictionary", F.col("table_key").alias("parent"), "cell").distinct().withColumn("known", F.lit(True))
    found = used.join(known, ["dictionary", "parent", "cell"], "left").groupBy(*table).agg(
        F.sum(F.when(F.col("cell").isNotNull() & F.col("known").isNull(), F.col("n"))).alias("orphans"),
        F.sum(F.when(F.col("cell").isNull(), F.col("n"))).alias("nulls"))
    return references.join(found, table, "left").select(
        "dictionary", F.col("table_key").alias("table_name"), "column_name",
        F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"), F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"))
