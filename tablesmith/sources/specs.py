"""Spec scan and defaults.

A spec set is a directory of JSON files. A directory run picks up the files
directly inside it whose name ends in ``.json`` and does not start with a
dot; sub-folders are separate directories. Each body is read strictly
(:mod:`tablesmith.functions.jsontext`) into a variant, and the five spec keys
are resolved with their documented defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.jsontext import strict_json
from tablesmith.sinks.stores import hadoop_fs

# Defaults of absent or null spec keys.
DEFAULT_NAME = "data"
DEFAULT_NUM_ROWS = 1
DEFAULT_FORMAT = "csv"
DEFAULT_LINE_ENDING = "unix"

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def dir_path(path: Column) -> Column:
    """The path up to its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def read_spec_files(spark: SparkSession, path: str) -> DataFrame:
    """Spec files as ``file_id``, ``path``, ``modified_at`` and ``body``: ``path``
    itself, or the files directly inside it that a directory run picks up.

    A missing path, or a directory without spec files, raises. Bodies that are
    not UTF-8 are null."""
    fs, root = hadoop_fs(spark, path)
    if not fs.exists(root):
        raise FileNotFoundError(path)
    found = [root]
    if fs.getFileStatus(root).isDirectory():
        files = [s.getPath() for s in fs.listStatus(root) if s.isFile()]
        found = [f for f in files if f.getName().endswith(".json") and not f.getName().startswith(".")]
    if not found:
        raise FileNotFoundError(f"no spec files in {path}")
    # Spark's readers skip empty files and names that start with an underscore or a dot; those few are opened here.
    skipped = [f for f in found if f.getName()[0] in "_." or not fs.getFileStatus(f).getLen()]
    read = spark.createDataFrame([(f.toString(), fs.getFileStatus(f).getModificationTime(), _content(fs, f)) for f in skipped],
                                 "path string, modified long, content binary")
    read = read.select("path", F.timestamp_millis("modified").alias("modified_at"), "content")
    if len(skipped) < len(found):
        listed = [f.toString() for f in found if f not in skipped]
        read = read.union(spark.read.format("binaryFile").load(listed).select("path", "modificationTime", "content"))
    return read.select(F.xxhash64("path").alias("file_id"), "path", "modified_at", F.try_validate_utf8(F.col("content").cast("string")).alias("body"))


def _content(fs, path) -> bytes:
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def spec_file_pickup(files: DataFrame) -> DataFrame:
    """Whether a directory run picks up each stored file, and why not."""
    name = file_name(F.col("path"))
    hidden = name.startswith(".")
    picked = name.endswith(".json") & ~hidden
    return files.select(
        "file_id", dir_path(F.col("path")).alias("dir_path"), name.alias("file_name"),
        picked.alias("picked_up"),
        F.when(picked, F.lit(None)).when(hidden, "hidden").otherwise("not_json_name").alias("reason"))


# --- variant helpers ------------------------------------------------------------

def field(v: Column, key: str) -> Column:
    """Sub-variant of object key ``key``; SQL null when the key is absent."""
    return F.try_variant_get(v, "$" + _quote_key(key), "variant")


def _quote_key(key: str) -> str:
    return "['" + key.replace("'", "\\'") + "']"


def jtype(v: Column) -> Column:
    """JSON type of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    OBJECT<...>, ARRAY<...> or VOID (JSON null); null when absent."""
    return F.schema_of_variant(v)


def is_absent_or_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def is_string(v: Column) -> Column:
    return F.coalesce(jtype(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    t = jtype(v)
    return F.coalesce(t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(jtype(v).isin(*INTEGER_TYPES), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(jtype(v).startswith("OBJECT"), F.lit(False))


def as_string(v: Column) -> Column:
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _text_or_default(v: Column, default: str) -> Column:
    return F.when(is_absent_or_null(v), F.lit(default)).when(is_string(v), as_string(v))


def resolve_spec_defaults(files: DataFrame) -> DataFrame:
    """Parse each body and resolve the spec keys with their defaults.

    Output: ``spec_path, parsed, name, num_rows, file_format, line_ending,
    n_columns`` plus ``spec`` (the body as a variant) for later stages.
    """
    v = strict_json(F.col("body"))
    parsed = F.coalesce(is_object(v), F.lit(False))
    x = files.select(F.col("path").alias("spec_path"), "body", v.alias("spec"))
    spec = F.col("spec")
    parsed = F.coalesce(is_object(spec), F.lit(False))
    nr = field(spec, "num_rows")
    nr_text = as_string(nr)
    num_rows = (F.when(is_absent_or_null(nr), F.lit(DEFAULT_NUM_ROWS).cast("bigint"))
                .when(is_integer(nr), F.try_variant_get(nr, "$", "bigint"))
                .when(nr_text.rlike(r"^[0-9]+\z"), nr_text.try_cast("bigint")))
    num_rows = F.when(num_rows >= 0, num_rows)
    cols = field(spec, "columns")
    n_columns = (F.when(is_absent_or_null(cols), F.lit(0))
                 .otherwise(F.size(as_array(cols))))
    n_columns = F.when(is_absent_or_null(cols), F.lit(0)).when(as_array(cols).isNotNull(), F.size(as_array(cols)))

    def when_parsed(c: Column) -> Column:
        return F.when(parsed, c)

    return x.select(
        "spec_path", parsed.alias("parsed"),
        when_parsed(_text_or_default(field(spec, "name"), DEFAULT_NAME)).alias("name"),
        when_parsed(num_rows).alias("num_rows"),
        when_parsed(_text_or_default(field(spec, "file_format"), DEFAULT_FORMAT)).alias("file_format"),
        when_parsed(_text_or_default(field(spec, "line_ending"), DEFAULT_LINE_ENDING)).alias("line_ending"),
        when_parsed(n_columns).cast("int").alias("n_columns"),
        F.when(parsed, spec).alias("spec"),
        F.col("body").isNull().alias("unreadable"),
    )


def spec_columns(resolved: DataFrame) -> DataFrame:
    """One row per element of ``columns`` of each parsed spec (any JSON type),
    with its 1-based position and the element as a variant."""
    arr = as_array(field(F.col("spec"), "columns"))
    return (resolved.filter(F.col("parsed"))
            .select("spec_path", F.posexplode(arr).alias("__pos", "element"))
            .select("spec_path", (F.col("__pos") + 1).cast("int").alias("position"), "element"))


def spec_columns_flat(resolved: DataFrame) -> DataFrame:
    """Declared columns that are JSON objects: name, kind, null fraction and
    the number of other parameters."""
    el = F.col("element")
    nf = field(el, "null_fraction")
    keys = F.map_keys(F.try_variant_get(el, "$", "map<string,variant>"))
    n_params = F.size(F.filter(keys, lambda k: ~k.isin("name", "kind")))
    return (spec_columns(resolved).filter(is_object(el))
            .select("spec_path", "position",
                    as_string(field(el, "name")).alias("column_name"),
                    as_string(field(el, "kind")).alias("kind"),
                    F.when(is_absent_or_null(nf), F.lit(0.0)).when(is_number(nf), as_double(nf)).alias("null_fraction"),
                    n_params.cast("int").alias("n_params")))
