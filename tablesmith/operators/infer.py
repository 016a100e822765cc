"""Infer a spec from a sample table, so generated data resembles it.

One aggregation pass computes, for every column, its null share, distinct
count (HyperLogLog++), bounds and text shape; a second pass counts values of
the low-cardinality text columns, which become weighted choices. Only these
per-column summaries reach the driver, where they are turned into column
specs.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A text column with at most this many distinct values becomes a choice.
CHOICE_LIMIT = 50
EMAIL_RE = r"^[^@\s]+@[^@\s]+\.[A-Za-z]+$"
UUID_RE = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

SPEC_ROWS = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("params", T.StringType()), T.StructField("null_fraction", T.DoubleType()),
])


def _is_int(t) -> bool:
    return isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def infer_spec(df: DataFrame, table_name: str) -> DataFrame:
    fields = [f for f in df.schema.fields
              if isinstance(f.dataType, (T.NumericType, T.StringType, T.BooleanType, T.DateType,
                                         T.TimestampType, T.TimestampNTZType))]
    aggs = [F.count("*").alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"n{i}"), F.approx_count_distinct(c, 0.02).alias(f"d{i}")]
        if not isinstance(f.dataType, (T.StringType, T.BooleanType)):
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        if isinstance(f.dataType, T.BooleanType):
            aggs += [F.avg(c.cast("double")).alias(f"p{i}")]
        if isinstance(f.dataType, T.StringType):
            aggs += [F.avg((c.rlike(EMAIL_RE)).cast("double")).alias(f"em{i}"),
                     F.avg((c.rlike(UUID_RE)).cast("double")).alias(f"uu{i}"),
                     F.avg(F.size(F.split(F.trim(c), r"\s+")).cast("double")).alias(f"w{i}")]
        if isinstance(f.dataType, T.DecimalType) or isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            aggs += [F.max(F.length(F.regexp_extract(c.cast("string"), r"\.([0-9]*)$", 1))).alias(f"sc{i}")]
    s = df.agg(*aggs).first().asDict()
    rows = max(s["__rows"], 1)
    choice_cols = [f.name for i, f in enumerate(fields)
                   if isinstance(f.dataType, T.StringType) and 0 < (s[f"d{i}"] or 0) <= CHOICE_LIMIT]
    values: dict = {}
    if choice_cols:
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").cast("string").alias("v"))
                                              for c in choice_cols])).alias("x")).select("x.c", "x.v")
        for r in long.filter(F.col("v").isNotNull()).groupBy("c", "v").count().collect():
            values.setdefault(r["c"], []).append((r["v"], r["count"]))
    out = []
    for i, f in enumerate(fields):
        n, d = s[f"n{i}"], s[f"d{i}"] or 0
        nf = round(1 - n / rows, 4)
        t = f.dataType
        params: dict = {}
        if _is_int(t):
            lo, hi = s[f"lo{i}"], s[f"hi{i}"]
            if lo is not None and n == rows and d >= 0.98 * rows and hi - lo + 1 == rows:
                kind, params = "sequence", {"start": int(lo), "step": 1}
            else:
                kind, params = "integer", {"min": lo, "max": hi}
        elif isinstance(t, (T.DecimalType, T.FloatType, T.DoubleType)):
            kind = "decimal"
            params = {"min": float(s[f"lo{i}"] or 0), "max": float(s[f"hi{i}"] or 0),
                      "scale": min(int(s.get(f"sc{i}") or 2), 18)}
        elif isinstance(t, T.BooleanType):
            kind, params = "boolean", {"p": round(s[f"p{i}"] or 0.0, 4)}
        elif isinstance(t, T.DateType):
            kind, params = "date", {"min": str(s[f"lo{i}"]), "max": str(s[f"hi{i}"])}
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            lo, hi = s[f"lo{i}"], s[f"hi{i}"]
            kind = "timestamp"
            params = {"min": lo.strftime("%Y-%m-%dT%H:%M:%S") if lo else None,
                      "max": hi.strftime("%Y-%m-%dT%H:%M:%S") if hi else None}
        elif (s.get(f"em{i}") or 0) > 0.9:
            kind = "email"
        elif (s.get(f"uu{i}") or 0) > 0.9:
            kind = "uuid"
        elif f.name in values:
            vs = sorted(values[f.name])
            kind, params = "choice", {"values": [v for v, _ in vs], "weights": [c for _, c in vs]}
        else:
            kind, params = "words", {"count": max(1, round(s.get(f"w{i}") or 1))}
        out.append((table_name, i + 1, f.name, kind, json.dumps(params, default=str), float(nf)))
    return df.sparkSession.createDataFrame(out, SPEC_ROWS)
