"""Dictionary jobs: current dictionaries, type families, validation, specs,
reference graphs and dictionary-driven generation over ``dictionary_entries``."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.jobs.specs import SpecSet
from tablesmith.operators import dictionary as D
from tablesmith.operators import graph as G
from tablesmith.operators.checks import count_orphans, json_cells
from tablesmith.operators.generate import DEFAULT_SEED, WordBank
from tablesmith.plans.write_tables import write_tables
from tablesmith.session import fresh_path, materialize, read_table
from tablesmith.sinks.files import write_text_files
from tablesmith.sinks.stores import AppendOnlyTable, VersionedTable

# Row count of each table generated from a dictionary, unless given.
DEFAULT_DICTIONARY_ROWS = 100

# Generator parameters for kinds whose dictionary entry carries none.
KIND_DEFAULTS = {
    "integer": {"min": 0, "max": 1_000_000},
    "decimal": {"min": 0, "max": 10_000, "scale": 2},
    "date": {"min": "2020-01-01", "max": "2024-12-31"},
    "timestamp": {"min": "2020-01-01T00:00:00", "max": "2024-12-31T23:59:59"},
    "words": {"count": 3},
    "sequence": {"start": 1, "step": 1},
}


def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dictionary_entries")


def merge_dictionary(spark: SparkSession, entries: DataFrame, root: str, batches: int = 2) -> DataFrame:
    """Merge entries into a fresh current-dictionary table in batches of
    revision time, and return the current dictionary."""
    current = VersionedTable(spark, root + "/current")
    seen = AppendOnlyTable(spark, root + "/entries", ["entry_id"])
    cuts = entries.agg(F.percentile_approx(F.unix_micros("revised_at"),
                                           [i / batches for i in range(1, batches)], 10000)).first()[0] if batches > 1 else []
    bounds = [None] + list(cuts or []) + [None]
    out = None
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        t = F.unix_micros("revised_at")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        if hi is not None:
            cond = cond & (t <= F.lit(hi))
        out = D.merge_revisions(current, seen, entries.filter(cond))
    return D.latest_view(out)


def dictionary_latest_entries(spark, base_dir):
    return merge_dictionary(spark, _entries(spark, base_dir), fresh_path(spark, "dictionary"))


def dictionary_type_mapping(spark, base_dir):
    return D.type_mapping(_entries(spark, base_dir))


def _latest(spark, base_dir) -> DataFrame:
    return materialize(D.latest_entries(_entries(spark, base_dir)), "dictionary-latest")


def dictionary_validation(spark, base_dir):
    """Problems that block generation, written to a quarantine table."""
    return materialize(D.dictionary_issues(_latest(spark, base_dir)), "dictionary-quarantine")


def _specs(spark, base_dir) -> DataFrame:
    latest = _latest(spark, base_dir)
    return materialize(D.dictionary_specs(latest, D.dictionary_issues(latest)), "dictionary-specs")


def dictionary_to_specs(spark, base_dir):
    return D.specs_view(_specs(spark, base_dir))


def dictionary_generation_order(spark, base_dir):
    return G.generation_order(_specs(spark, base_dir))


def dictionary_reference_cycles(spark, base_dir):
    return G.reference_cycles(_specs(spark, base_dir))


def dictionary_table_groups(spark, base_dir):
    return G.table_groups(_specs(spark, base_dir))


def dictionary_reference_closure(spark, base_dir):
    return G.reference_closure(_specs(spark, base_dir))


# --- dictionary-driven generation ----------------------------------------------------------

def spec_column(column: Column) -> Column:
    """The spec of one dictionary column: its kind with default parameters."""
    kind = column["kind"]

    def parameter(name: str) -> Column:
        defaults = [F.when(kind == k, F.lit(json.dumps(p[name]))) for k, p in KIND_DEFAULTS.items() if name in p]
        return F.parse_json(F.coalesce(*defaults)).alias(name)

    return F.struct(
        column["column_name"].alias("name"), kind.alias("kind"), F.nullif(column["null_fraction"], F.lit(0.0)).alias("null_fraction"),
        F.when(kind == "choice", column["allowed_values"]).alias("values"), F.when(kind == "reference", column["ref_table"]).alias("table"),
        *map(parameter, ("min", "max", "scale", "count", "start", "step")))


def _parent_keys(tables: DataFrame, num_rows: int) -> DataFrame:
    """What references to each table draw from, as JSON: its key column and,
    if that is a reference itself, what the key draws from in turn. Keys that
    refer to each other in a circle have no values."""
    key = F.get(F.filter("full_columns", lambda c: c["is_key"]), F.lit(0))
    own = F.concat(F.lit(f'{{"rows": {num_rows}, "key": '), F.to_json(spec_column(key)))
    keys = tables.select("dictionary", "table_key", F.when(key["kind"] == "reference", key["ref_table"]).alias("above"), own.alias("own"))
    keys = materialize(keys.filter("own IS NOT NULL"), "dictionary-keys")
    found = keys.filter("above IS NULL").select("dictionary", "table_key", F.concat("own", F.lit("}")).alias("parent"))
    latest = found = materialize(found, "parent-keys")
    while not latest.isEmpty():
        parents = latest.select("dictionary", F.col("table_key").alias("above"), "parent")
        latest = keys.join(parents, ["dictionary", "above"]).select(
            "dictionary", "table_key", F.concat("own", F.lit(', "parent": '), "parent", F.lit("}")).alias("parent"))
        latest = materialize(latest, "parent-keys")
        found = found.unionByName(latest)
    return found


def dictionary_plan(specs: DataFrame, num_rows: int = DEFAULT_DICTIONARY_ROWS) -> DataFrame:
    """Status of each dictionary table: it succeeds when it and every table
    it depends on (through any chain of references) are valid."""
    closure = G.reference_closure(specs)
    validity = specs.select("dictionary", F.col("table_key").alias("ancestor"), F.col("valid").alias("__av"))
    bad_anc = (closure.join(validity, ["dictionary", "ancestor"], "left")
               .filter(~F.coalesce("__av", F.lit(False)))
               .groupBy("dictionary", "table_key").agg(F.count("*").alias("__bad")))
    order = G.generation_order(specs).select("dictionary", "table_key", "level")
    x = specs.join(bad_anc, ["dictionary", "table_key"], "left").join(order, ["dictionary", "table_key"], "left")
    ok = F.col("valid") & F.col("__bad").isNull()
    error = (F.when(~F.col("valid"), "invalid dictionary table")
             .when(F.col("__bad").isNotNull(), "references an invalid table"))
    return x.select("dictionary", "table_key", "full_columns", "level",
                    F.when(ok, "succeeded").otherwise("failed").alias("status"),
                    F.when(ok, F.lit(num_rows)).otherwise(F.lit(0)).cast("bigint").alias("rows_written"),
                    F.when(~ok, error).alias("error"))


def _folder(name: str) -> Column:
    """Names as one part of a path, whatever characters they hold."""
    return F.replace(F.url_encode(name), F.lit("."), F.lit("%2E"))


def write_dictionary_tables(plan: DataFrame, root: str, wordbank: WordBank, num_rows: int = DEFAULT_DICTIONARY_ROWS,
                            seed=DEFAULT_SEED) -> DataFrame:
    """Write each table of ``plan`` that can be generated as JSON lines under
    ``<root>/<dictionary>/<table>.json``, parents before children and tables
    on reference cycles last. Returns the tables that failed, with their ``problem``."""
    ok = plan.filter("status = 'succeeded'")
    refers_to = F.array_distinct(F.transform(F.filter("full_columns", lambda c: c["kind"] == "reference"), lambda c: c["ref_table"]))
    wanted = ok.select("dictionary", F.col("table_key").alias("child"), F.explode(refers_to).alias("table_key"))
    parents = (wanted.join(_parent_keys(ok, num_rows), ["dictionary", "table_key"])
               .groupBy("dictionary", F.col("child").alias("table_key")).agg(F.array_agg(F.struct(F.col("table_key").alias("name"), "parent")).alias("parents")))
    path = F.concat(F.lit(root.rstrip("/") + "/"), _folder("dictionary"), F.lit("/"), _folder("table_key"), F.lit(".json"))
    tables = materialize(ok.join(parents, ["dictionary", "table_key"], "left").select(
        "dictionary", "table_key", F.coalesce("level", F.lit(-1)).alias("level"), path.alias("id"), path.alias("path"), F.col("table_key").alias("name"),
        F.lit(num_rows).cast("bigint").alias("num_rows"), F.lit("json").alias("file_format"), F.lit("unix").alias("line_ending"),
        F.to_json(F.transform("full_columns", spec_column)).alias("columns"), "parents"), "dictionary-tables")
    levels = sorted((r["level"] for r in tables.select("level").distinct().collect()), key=lambda n: (n < 0, n))
    failed = [write_tables(tables.filter(F.col("level") == n), root, wordbank, seed).filter("problem IS NOT NULL") for n in levels]
    out = tables.sparkSession.createDataFrame([], "id string, problem string")
    for part in failed:
        out = out.unionByName(part.select("id", "problem"))
    return tables.join(out, "id").select("dictionary", "table_key", "problem")


def _generated(spark: SparkSession, base_dir: str, root: str, num_rows: int, seed) -> DataFrame:
    """The plan of all dictionary tables after they were written; those that failed say why."""
    plan = materialize(dictionary_plan(_specs(spark, base_dir), num_rows), "dictionary-plan")
    wordbank = WordBank.from_table(read_table(spark, base_dir, "wordbank"))
    failed = write_dictionary_tables(plan, root, wordbank, num_rows, seed)
    ok = (F.col("status") == "succeeded") & F.col("problem").isNull()
    return materialize(plan.join(failed, ["dictionary", "table_key"], "left").select(
        "dictionary", "table_key", "full_columns", F.when(ok, "succeeded").otherwise("failed").alias("status"),
        F.when(ok, F.col("rows_written")).otherwise(F.lit(0)).cast("bigint").alias("rows_written"),
        F.when(~ok, F.coalesce("error", "problem")).alias("error")), "dictionary-manifest")


def generate_from_dictionary(spark: SparkSession, base_dir: str, num_rows: int = DEFAULT_DICTIONARY_ROWS,
                             output_root: str | None = None, seed=DEFAULT_SEED) -> DataFrame:
    """Every described table as a generated one; a manifest row for each."""
    return _generated(spark, base_dir, output_root or fresh_path(spark, "dictionary-tables"), num_rows, seed).drop("full_columns")


def dictionary_spec_files(spark: SparkSession, base_dir: str, num_rows: int = DEFAULT_DICTIONARY_ROWS,
                          folder: str | None = None) -> DataFrame:
    """Write a spec file for each table that can be generated, in one folder
    for each dictionary, and read the files back: a row for each column.

    The files are specs to edit and run. A table gets none if its spec would
    not be valid, nor do tables that refer to it."""
    plan = dictionary_plan(_specs(spark, base_dir), num_rows).filter("status = 'succeeded'")
    body = F.struct(F.col("table_key").alias("name"), F.lit(num_rows).alias("num_rows"), F.transform("full_columns", spec_column).alias("columns"))
    path = F.concat(_folder("dictionary"), F.lit("/"), F.regexp_replace(_folder("table_key"), "^_", "%5F"), F.lit(".json"))
    files = plan.select(F.xxhash64("dictionary", "table_key").alias("file_id"), path.alias("path"), F.to_json(body, {"pretty": "true"}).alias("body"),
                        F.lit(None).cast("timestamp").alias("modified_at"))
    files, bad = materialize(files, "dictionary-spec-files"), True
    while bad:
        # Without the invalid specs, those that refer to them are invalid in the next round.
        issues = materialize(SpecSet(files).issues.select(F.col("spec_path").alias("path")).distinct(), "invalid-specs")
        bad = not issues.isEmpty()
        files = files.join(issues, "path", "left_anti")
    folder = folder or fresh_path(spark, "dictionary-specs")
    write_text_files(files, folder)
    text = spark.read.text(f"{folder.rstrip('/')}/*/*.json", wholetext=True)
    spec = F.from_json("value", "name string, columns array<struct<name:string,kind:string,table:string,values:array<string>,null_fraction:double>>")
    # File names are given as in a URL, and the folders are encoded names.
    dictionary = F.url_decode(F.element_at(F.split(F.url_decode(F.col("_metadata.file_path")), "/"), -2))
    read = text.select(dictionary.alias("dictionary"), spec.alias("spec"))
    return read.select("dictionary", F.col("spec.name").alias("table_key"), F.posexplode("spec.columns").alias("at", "c")).select(
        "dictionary", "table_key", (F.col("at") + 1).alias("position"), F.col("c.name").alias("column_name"), "c.kind",
        F.col("c.table").alias("ref_table"), "c.values", F.coalesce("c.null_fraction", F.lit(0.0)).alias("null_fraction"))


def reference_integrity_check(spark: SparkSession, base_dir: str, num_rows: int = DEFAULT_DICTIONARY_ROWS,
                              output_root: str | None = None, seed=DEFAULT_SEED) -> DataFrame:
    """Orphan and null counts of every reference column between generated
    dictionary tables, read from the written files."""
    root = output_root or fresh_path(spark, "dictionary-tables")
    return written_references(_generated(spark, base_dir, root, num_rows, seed), root)


def written_references(manifest: DataFrame, root: str) -> DataFrame:
    """Check the tables under ``root`` that ``manifest`` lists as succeeded:
    for each reference column, how many values are null, and how many are no
    key of the parent table."""
    columns = manifest.filter("status = 'succeeded'").select("dictionary", "table_key", F.explode("full_columns").alias("c"))
    keys = columns.filter("c.is_key").groupBy("dictionary", "table_key").agg(F.first("c.column_name").alias("column_name"))
    references = columns.filter("c.kind = 'reference'").select("dictionary", "table_key", "c.column_name", F.col("c.ref_table").alias("parent"))
    references = references.join(keys.select("dictionary", F.col("table_key").alias("parent")), ["dictionary", "parent"], "left_semi")
    # File names are given as in a URL, and the folders are encoded names.
    parts = F.split(F.url_decode(F.col("_metadata.file_path")), "/")
    name = lambda at: F.url_decode(F.element_at(parts, at))
    rows = manifest.sparkSession.read.text(f"{root.rstrip('/')}/*/*.json").select(
        name(-3).alias("dictionary"), F.regexp_replace(name(-2), r"\.json$", "").alias("table_key"), "value")
    return count_orphans(json_cells(rows, ["dictionary", "table_key"]), references, keys)
