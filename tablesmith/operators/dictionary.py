"""Data dictionaries: from described columns to generator specs.

A dictionary describes tables column by column with free-text types. Entries
are revised over time, so the current dictionary is an upsert of revisions;
types are mapped to families, families to column kinds, and tables with
problems are quarantined before anything is generated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.session import materialize
from tablesmith.sinks.stores import AppendOnlyTable, VersionedTable

DICT_KEY = ["dictionary", "table_key", "column_name"]
ENTRY_COLUMNS = ["ordinal", "data_type", "required", "is_key", "allowed_values", "references_table"]

# Declared type (trimmed, lower-cased, cut before '(') -> type family.
TYPE_FAMILIES = {
    "integer": ["bigint", "int", "integer", "smallint", "serial", "int64", "number"],
    "decimal": ["decimal", "numeric", "money", "float", "double", "real"],
    "boolean": ["boolean", "bool", "yes/no"],
    "date": ["date"],
    "timestamp": ["timestamp", "datetime", "timestamp with time zone"],
    "uuid": ["uuid"],
    "email": ["email"],
    "string": ["varchar", "nvarchar", "char", "string", "text", "enum"],
}

# Type family -> generator kind, when no reference, key or value list decides.
FAMILY_KINDS = {
    "integer": "integer", "decimal": "decimal", "boolean": "boolean", "date": "date",
    "timestamp": "timestamp", "uuid": "uuid", "email": "email", "string": "words",
}


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def table_key(c: Column) -> Column:
    """Table names compared regardless of case and outer white space."""
    return F.lower(strip_ws(c))


def type_base(data_type: Column) -> Column:
    return strip_ws(F.substring_index(F.lower(strip_ws(data_type)), "(", 1))


def type_family(data_type: Column) -> Column:
    base = type_base(data_type)
    expr = F.lit(None).cast("string")
    for fam, names in reversed(list(TYPE_FAMILIES.items())):
        expr = F.when(base.isin(*names), F.lit(fam)).otherwise(expr)
    return F.when(data_type.isNotNull(), expr)


def type_mapping(entries: DataFrame) -> DataFrame:
    return entries.groupBy("data_type").agg(F.count("*").alias("entries")).select(
        "data_type", type_base(F.col("data_type")).alias("base"), type_family(F.col("data_type")).alias("family"),
        "entries")


# --- upsert of revisions ------------------------------------------------------------

def _entry_id(df: DataFrame) -> Column:
    """Identity of an exact entry row: a digest of all its fields, times in microseconds."""
    fields = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def _rank_struct() -> Column:
    """Orders revisions of one column: latest first, then a non-null type,
    then the smallest type, then the smallest ordinal (nulls last)."""
    return F.struct(
        (-F.unix_micros("revised_at")).alias("r"),
        F.col("data_type").isNull().alias("t_null"), F.coalesce("data_type", F.lit("")).alias("t"),
        F.col("ordinal").isNull().alias("o_null"), F.coalesce("ordinal", F.lit(0)).alias("o"),
        *[F.col(c) for c in ENTRY_COLUMNS])


def merge_revisions(current: VersionedTable, seen: AppendOnlyTable, batch: DataFrame) -> DataFrame:
    """Merge a batch of dictionary entries into the current dictionary.

    Exact repeated rows (within the batch or already merged) are skipped, so
    replaying a batch changes nothing; each key keeps its best revision and
    counts its distinct entries."""
    b = batch.withColumn("entry_id", _entry_id(batch)).dropDuplicates(["entry_id"])
    stored = seen.read()
    new = b if stored is None else b.join(stored, "entry_id", "left_anti")
    new = materialize(new.withColumn("table_key", table_key(F.col("table_name"))), "dictionary-batch")
    part = new.groupBy(*DICT_KEY).agg(F.min(_rank_struct()).alias("best"), F.count("*").alias("revisions"))
    cur = current.current()
    if cur is not None:
        part = part.unionByName(cur).groupBy(*DICT_KEY).agg(
            F.min("best").alias("best"), F.sum("revisions").alias("revisions"))
    out = current.commit(part)
    seen.append_new(new.select("entry_id"))
    return out


def latest_view(merged: DataFrame) -> DataFrame:
    return merged.select(*DICT_KEY, *[F.col("best")[c].alias(c) for c in ENTRY_COLUMNS],
                         F.col("revisions").cast("bigint").alias("revisions"))


def latest_entries(entries: DataFrame) -> DataFrame:
    """The current dictionary in one pass (no store): best revision per key."""
    d = entries.dropDuplicates().withColumn("table_key", table_key(F.col("table_name")))
    return latest_view(d.groupBy(*DICT_KEY).agg(F.min(_rank_struct()).alias("best"),
                                                F.count("*").alias("revisions")))


# --- validation ------------------------------------------------------------------------

def dictionary_issues(latest: DataFrame) -> DataFrame:
    """One row per (dictionary, table_key, column_name, issue); column_name
    is null for table issues."""
    x = latest.withColumn("family", type_family(F.col("data_type")))
    tables = x.select("dictionary", "table_key").distinct()
    ref = table_key(F.col("references_table"))
    parents = tables.select("dictionary", F.col("table_key").alias("__ref"), F.lit(True).alias("__has_parent"))
    ord_counts = (x.filter(F.col("ordinal").isNotNull()).groupBy("dictionary", "table_key", "ordinal")
                  .agg(F.count("*").alias("__n_ord")))
    x = (x.withColumn("__ref", ref).join(parents, ["dictionary", "__ref"], "left")
         .join(ord_counts, ["dictionary", "table_key", "ordinal"], "left"))
    av = F.col("allowed_values")
    bad_av = F.coalesce(
        F.exists(av, lambda e: e.isNull() | (e == ""))
        | (F.size(F.array_distinct(F.transform(av, lambda e: F.lower(e)))) < F.size(av)), F.lit(False))
    col_issues = F.array_compact(F.array(
        F.when(F.col("family").isNull(), "no_type"),
        F.when(F.col("ordinal").isNull(), "no_ordinal"),
        F.when(F.col("__n_ord") > 1, "repeated_ordinal"),
        F.when(F.col("references_table").isNotNull() & F.col("__has_parent").isNull(), "missing_parent"),
        F.when(av.isNotNull() & bad_av, "bad_allowed_values")))
    cols = x.select("dictionary", "table_key", "column_name", F.explode(col_issues).alias("issue"))
    keys = latest.groupBy("dictionary", "table_key").agg(F.count_if(F.col("is_key")).alias("__keys"))
    tab = keys.select("dictionary", "table_key", F.lit(None).cast("string").alias("column_name"),
                      F.when(F.col("__keys") == 0, "no_key").when(F.col("__keys") > 1, "many_keys").alias("issue")
                      ).filter(F.col("issue").isNotNull())
    return cols.unionByName(tab)


# --- specs ------------------------------------------------------------------------------------

def column_kind(family: Column) -> Column:
    kind = (F.when(F.col("references_table").isNotNull(), "reference")
            .when(F.coalesce(F.col("is_key"), F.lit(False)) & (family == "integer"), "sequence")
            .when(F.coalesce(F.size("allowed_values") > 0, F.lit(False)), "choice"))
    for fam, k in FAMILY_KINDS.items():
        kind = kind.when(family == fam, k)
    return kind


def dictionary_specs(latest: DataFrame, issues: DataFrame) -> DataFrame:
    """One spec per (dictionary, table_key): ordered columns with kinds."""
    x = latest.withColumn("family", type_family(F.col("data_type")))
    col = F.struct(
        F.col("ordinal").isNull().alias("__on"), F.col("ordinal").alias("__o"),
        F.col("column_name").isNull().alias("__cn"), F.col("column_name").alias("__c"),
        F.struct(F.col("column_name"), column_kind(F.col("family")).alias("kind"),
                 table_key(F.col("references_table")).alias("ref_table"),
                 F.when(F.coalesce(F.col("required"), F.lit(False)), F.lit(0.0)).otherwise(F.lit(0.1)).alias("null_fraction"),
                 F.col("allowed_values"), F.col("family"),
                 F.coalesce(F.col("is_key"), F.lit(False)).alias("is_key")).alias("spec"))
    g = x.groupBy("dictionary", "table_key").agg(F.array_sort(F.collect_list(col)).alias("__cols"))
    bad = issues.select("dictionary", "table_key").distinct().withColumn("__bad", F.lit(True))
    g = g.join(bad, ["dictionary", "table_key"], "left")
    cols = F.transform("__cols", lambda c: c["spec"])
    valid = F.col("__bad").isNull() & F.forall(cols, lambda c: c["kind"].isNotNull())
    return g.select("dictionary", "table_key", cols.alias("full_columns"), valid.alias("valid"))


def specs_view(specs: DataFrame) -> DataFrame:
    cols = F.transform("full_columns", lambda c: F.struct(
        c["column_name"].alias("column_name"), c["kind"].alias("kind"), c["ref_table"].alias("ref_table"),
        c["null_fraction"].alias("null_fraction")))
    return specs.select("dictionary", "table_key", cols.alias("columns"), "valid")
