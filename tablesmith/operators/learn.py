"""Small learned helpers, trained and applied with DataFrame aggregations.

``kind_classifier`` suggests a generator kind from a column name: a
multinomial naive Bayes over name tokens (plus the whole name as one token),
whose counts are one grouped aggregation. ``duration_model`` predicts request
seconds from requested rows and format: the median log(seconds) of each
(format, power-of-two row bucket), falling back to the format and then to
all rows; medians minimise the absolute log error and come from mergeable
quantile summaries, one grouped aggregation per level. Both train on all rows without sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.kinds import KNOWN_KINDS


def name_tokens(name: Column) -> Column:
    low = F.lower(name)
    parts = F.filter(F.split(low, r"[^\p{L}\p{N}]+"), lambda t: t != "")
    return F.array_distinct(F.concat(parts, F.array(F.concat(F.lit("="), low))))


def train_kind_model(labels: DataFrame) -> tuple:
    """``labels``: (column_name, kind). Returns (token counts, kind priors)."""
    tok = labels.select(F.explode(name_tokens(F.col("column_name"))).alias("token"), "kind")
    counts = tok.groupBy("token", "kind").agg(F.count("*").alias("c"))
    priors = labels.groupBy("kind").agg(F.count("*").alias("n"))
    return counts, priors


def predict_kinds(targets: DataFrame, id_cols: list, counts: DataFrame, priors: DataFrame) -> DataFrame:
    """Most likely kind for each target row's ``column_name``."""
    vocab = counts.select("token").distinct().count()
    per_kind_tokens = counts.groupBy("kind").agg(F.sum("c").alias("tk"))
    total = priors.agg(F.sum("n")).first()[0] or 1
    model = priors.join(per_kind_tokens, "kind", "left").select(
        "kind", F.log((F.col("n") + 1) / F.lit(total + len(KNOWN_KINDS))).alias("prior"),
        F.coalesce("tk", F.lit(0)).alias("tk"))
    kinds = F.array(*[F.lit(k) for k in KNOWN_KINDS])
    t = targets.select(*id_cols, F.explode(name_tokens(F.coalesce(F.col("column_name"), F.lit("")))).alias("token"))
    t = t.select(*id_cols, "token", F.explode(kinds).alias("kind"))
    scored = (t.join(counts, ["token", "kind"], "left").join(model, "kind", "left")
              .withColumn("__lp", F.log((F.coalesce("c", F.lit(0)) + 1) / (F.coalesce("tk", F.lit(0)) + F.lit(vocab + 1)))))
    per = scored.groupBy(*id_cols, "kind").agg((F.sum("__lp") + F.first(F.coalesce("prior", F.log(F.lit(1.0 / (total + len(KNOWN_KINDS))))))).alias("score"))
    best = per.groupBy(*id_cols).agg(F.max(F.struct("score", "kind")).alias("b"))
    fallback = priors.orderBy(F.desc("n"), "kind").first()
    out = targets.select(*id_cols).join(best, id_cols, "left")
    return out.select(*id_cols, F.coalesce(F.col("b.kind"), F.lit(fallback["kind"] if fallback else "words")).alias("predicted_kind"))


def held_out(key: Column, digits: str) -> Column:
    """Deterministic hold-out: the first hex digit of MD5(key) is in ``digits``."""
    return F.substring(F.md5(key), 1, 1).isin(*list(digits))


def _row_bucket() -> Column:
    return F.floor(F.log2(F.col("requested").cast("double") + 1)).cast("int")


def fit_duration_model(train: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median log(seconds) per (format, row bucket), per format (bucket
    null) and overall (both null), with row counts."""
    y = F.log(F.col("seconds").cast("double"))
    med = F.percentile_approx(y, 0.5, accuracy)
    t = train.withColumn("bucket", _row_bucket())
    fine = t.groupBy("file_format", "bucket").agg(med.alias("m"), F.count("*").alias("n"))
    fmt = t.groupBy("file_format").agg(med.alias("m"), F.count("*").alias("n")).withColumn("bucket", F.lit(None).cast("int"))
    glob = t.agg(med.alias("m"), F.count("*").alias("n")).select(
        F.lit(None).cast("string").alias("file_format"), F.lit(None).cast("int").alias("bucket"), "m", "n")
    return fine.unionByName(fmt).unionByName(glob)


def predict_durations(rows: DataFrame, model: DataFrame, prior_rows: float = 3.0) -> DataFrame:
    """Seconds from the median of format and size bucket, drawn towards the
    format's median as if that were seen in ``prior_rows`` more rows."""
    fine = model.filter(F.col("bucket").isNotNull()).select(
        "file_format", "bucket", F.col("m").alias("__mf"), F.col("n").alias("__n"))
    fmt = model.filter(F.col("bucket").isNull() & F.col("file_format").isNotNull()).select(
        "file_format", F.col("m").alias("__mm"))
    g = model.filter(F.col("file_format").isNull()).first()
    j = (rows.withColumn("bucket", _row_bucket()).join(fine, ["file_format", "bucket"], "left")
         .join(fmt, "file_format", "left"))
    shrunk = (F.col("__n") * F.col("__mf") + prior_rows * F.col("__mm")) / (F.col("__n") + prior_rows)
    m = F.coalesce(shrunk, F.col("__mm"), F.lit(g["m"] if g else 0.0))
    return j.withColumn("predicted_seconds", F.exp(m))
