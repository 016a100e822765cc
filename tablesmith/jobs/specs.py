"""Spec-file jobs: pickup, defaults, validation and inventories over the
stored spec files (``spec_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.kinds import KNOWN_KINDS
from tablesmith.operators import validate as V
from tablesmith.session import materialize, read_table, spread
from tablesmith.sources import specs as S


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "spec_files")


class SpecSet:
    """The stored spec files with their resolved keys, column checks and
    issues, computed once and shared by the reports built on them."""

    def __init__(self, files: DataFrame, duplicate_order: list | None = None, store: bool = True,
                 single_file: bool = False):
        self.files = files
        resolved = S.resolve_spec_defaults(spread(files, "path") if store else files)
        # The strict parse runs once: later stages read the stored result.
        self.resolved = materialize(resolved, "resolved-specs") if store else resolved
        self.columns = V.spec_column_validation(self.resolved, files, single_file)
        self.issues = V.spec_issues(files, self.resolved, self.columns, duplicate_order)
        self.pickup = S.spec_file_pickup(files)

    def picked(self) -> DataFrame:
        """Picked-up files with their directory and resolved keys."""
        return (self.files.select("file_id", F.col("path").alias("spec_path"), "modified_at")
                .join(self.pickup.filter("picked_up").select("file_id", "dir_path"), "file_id")
                .join(self.resolved, "spec_path"))

    def valid(self) -> DataFrame:
        """Picked-up files without any issue."""
        return self.picked().join(self.issues.select("spec_path").distinct(), "spec_path", "left_anti")


def spec_file_pickup(spark, base_dir):
    return S.spec_file_pickup(_files(spark, base_dir))


def resolve_spec_defaults(spark, base_dir):
    return S.resolve_spec_defaults(_files(spark, base_dir)).drop("spec", "unreadable")


def spec_columns_flat(spark, base_dir):
    return S.spec_columns_flat(S.resolve_spec_defaults(_files(spark, base_dir)))


def spec_column_validation(spark, base_dir):
    files = _files(spark, base_dir)
    return V.spec_column_validation(S.resolve_spec_defaults(files), files).drop("element")


def spec_validation(spark, base_dir):
    """Issues of every stored file, written to a quarantine table."""
    return materialize(SpecSet(_files(spark, base_dir)).issues, "spec-quarantine")


def unsafe_spec_names(spark, base_dir):
    r = S.resolve_spec_defaults(_files(spark, base_dir))
    n = F.col("name")
    segs = F.filter(F.split(n, r"[/\\\\]"), lambda s: (s != "") & (s != "."))
    steps = F.transform(segs, lambda s: F.when(s == "..", -1).otherwise(1))
    # Lowest running depth along the path: below zero means it leaves the run directory.
    low = F.aggregate(steps, F.struct(F.lit(0).alias("d"), F.lit(0).alias("m")),
                      lambda acc, x: F.struct((acc["d"] + x).alias("d"), F.least(acc["m"], acc["d"] + x).alias("m")),
                      lambda acc: acc["m"])
    unsafe = n.isNotNull() & (n.contains("/") | n.contains("\\") | n.isin(".", ".."))
    return r.filter(unsafe).select("spec_path", "name", (low < 0).alias("escapes"))


def spec_kind_usage(spark, base_dir):
    flat = S.spec_columns_flat(S.resolve_spec_defaults(_files(spark, base_dir)))
    return flat.groupBy("kind").agg(
        F.count("*").alias("columns"), F.count_distinct("spec_path").alias("specs"),
        F.count_distinct(S.dir_path(F.col("spec_path"))).alias("directories")).select(
        "kind", F.coalesce(F.col("kind").isin(*KNOWN_KINDS), F.lit(False)).alias("known"),
        "columns", "specs", "directories")


def spec_set_inventory(spark, base_dir):
    files = _files(spark, base_dir)
    ss = SpecSet(files)
    per_dir = ss.pickup.groupBy("dir_path").agg(
        F.count("*").alias("files"), F.count_if("picked_up").alias("picked_up"))
    valid = ss.valid().groupBy("dir_path").agg(
        F.count("*").alias("valid"), F.sum(F.col("num_rows").cast("decimal(38,0)")).alias("requested_rows"),
        F.array_sort(F.collect_set("file_format")).alias("formats"))
    j = per_dir.join(valid, "dir_path", "left")
    return j.select(
        "dir_path", "files", "picked_up", F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"),
        (F.col("picked_up") - F.coalesce("valid", F.lit(0))).cast("bigint").alias("invalid"),
        F.coalesce("requested_rows", F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("requested_rows"),
        F.coalesce("formats", F.array().cast("array<string>")).alias("formats"))


def identical_spec_bodies(spark, base_dir):
    """Files sharing a byte-identical body with another file.

    Group statistics are partial aggregations; joining them back is a join
    against one row per body, which adaptive execution splits when one body
    has very many copies."""
    f = _files(spark, base_dir).filter(F.col("body").isNotNull() & (F.col("body") != ""))
    f = f.select(F.col("path").alias("spec_path"), "body", S.dir_path(F.col("path")).alias("__dir"))
    g = f.groupBy("body").agg(F.count("*").alias("group_size"), F.min("spec_path").alias("first_path"),
                              (F.min("__dir") == F.max("__dir")).alias("same_directory")).filter(F.col("group_size") > 1)
    return f.join(g, "body").select("spec_path", "group_size", "first_path", "same_directory")


def requested_rows_by_team(spark, base_dir):
    ss = SpecSet(_files(spark, base_dir))
    team = F.try_element_at(F.split(F.col("spec_path"), "/"), F.lit(4))
    return ss.valid().groupBy(team.alias("team"), "file_format").agg(
        F.count("*").alias("specs"), F.sum(F.col("num_rows").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_rows"),
        F.max("num_rows").alias("max_rows"))


# --- the same results as SQL (DuckDB dialect), used by tests ----------------

SPEC_FILE_PICKUP_SQL = r"""
SELECT file_id,
       regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir_path,
       regexp_extract(path, '([^/]*)$', 1) AS file_name,
       (regexp_extract(path, '([^/]*)$', 1) LIKE '%.json' AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')) AS picked_up,
       CASE WHEN regexp_extract(path, '([^/]*)$', 1) LIKE '%.json' AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.') THEN NULL
            WHEN starts_with(regexp_extract(path, '([^/]*)$', 1), '.') THEN 'hidden'
            ELSE 'not_json_name' END AS reason
FROM spec_files
"""

IDENTICAL_SPEC_BODIES_SQL = r"""
WITH f AS (SELECT path, body, regexp_extract(path, '^(.*)/[^/]*$', 1) AS d FROM spec_files WHERE body IS NOT NULL AND body <> ''),
g AS (SELECT body, count(*) AS group_size, min(path) AS first_path, min(d) = max(d) AS same_directory FROM f GROUP BY body HAVING count(*) > 1)
SELECT f.path AS spec_path, group_size, first_path, same_directory FROM f JOIN g USING (body)
"""
