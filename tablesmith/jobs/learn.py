"""Learned suggestions: generator kinds for dictionary columns and request
durations for capacity planning, plus spec inference from sample tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.kinds import KNOWN_KINDS
from tablesmith.operators import dictionary as D
from tablesmith.operators import learn as L
from tablesmith.operators import runlogs as R
from tablesmith.operators.infer import infer_spec
from tablesmith.session import intermediate_tables, materialize, read_table
from tablesmith.sources import specs as S
from tablesmith.sources.logs import parse_log_lines


def kind_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    flat = S.spec_columns_flat(S.resolve_spec_defaults(read_table(spark, base_dir, "spec_files")))
    lab = flat.filter(F.col("column_name").isNotNull() & F.col("kind").isin(*KNOWN_KINDS))
    return lab.withColumn("held_out", L.held_out(F.concat_ws("|", "spec_path", F.col("position").cast("string")), "ef"))


def kind_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = kind_labels(spark, base_dir)
    counts, priors = L.train_kind_model(lab.filter(~F.col("held_out")))
    targets = D.latest_entries(read_table(spark, base_dir, "dictionary_entries")).select(
        "dictionary", "table_key", "column_name")
    return L.predict_kinds(targets, ["dictionary", "table_key", "column_name"], counts, priors)


def kind_classifier_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of the kind classifier and of always predicting the
    most frequent training kind."""
    lab = kind_labels(spark, base_dir).withColumn("__id", F.monotonically_increasing_id())
    train = lab.filter(~F.col("held_out"))
    counts, priors = L.train_kind_model(train)
    test = lab.filter("held_out")
    pred = L.predict_kinds(test, ["__id", "column_name"], counts, priors).join(test.select("__id", "kind"), "__id")
    top = priors.orderBy(F.desc("n"), "kind").first()["kind"]
    return pred.agg(F.avg((F.col("predicted_kind") == F.col("kind")).cast("double")).alias("accuracy"),
                    F.avg((F.col("kind") == F.lit(top)).cast("double")).alias("baseline"), F.count("*").alias("held_out"))


def _durations(spark, base_dir) -> DataFrame:
    """The requests to learn from. They are stored, as the entries are before:
    fitting reads them several times, and conditions on them would otherwise
    search each line over and over."""
    with intermediate_tables(spark):
        lines = R.answered_lines(read_table(spark, base_dir, "run_log_lines"))
        parsed = materialize(parse_log_lines(lines), "log-entries")
        requests = materialize(R.request_durations(parsed), "request-durations", keep=True)
    d = requests.filter(F.col("requested").isNotNull() & (F.col("seconds") > 0))
    return d.withColumn("held_out", L.held_out(F.concat_ws("|", "host", "log_path", F.col("line_no").cast("string")), "f"))


def duration_model(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _durations(spark, base_dir)
    model = L.fit_duration_model(d.filter(~F.col("held_out")))
    return L.predict_durations(d.filter("held_out"), model).select("host", "log_path", "line_no", "predicted_seconds")


def duration_model_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute log error on held-out rows, against the training mean."""
    d = _durations(spark, base_dir)
    train = d.filter(~F.col("held_out"))
    mean_log = train.agg(F.avg(F.log(F.col("seconds").cast("double")))).first()[0]
    pred = L.predict_durations(d.filter("held_out"), L.fit_duration_model(train))
    y = F.log(F.col("seconds").cast("double"))
    return pred.agg(F.avg(F.abs(F.log("predicted_seconds") - y)).alias("model_mae"),
                    F.avg(F.abs(F.lit(mean_log) - y)).alias("baseline_mae"), F.count("*").alias("held_out"))


def spec_from_sample_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inferred spec columns for the customer and orders tables and for the
    archive's file metadata."""
    out = None
    for name, df in (("customer", read_table(spark, base_dir, "customer")),
                     ("orders", read_table(spark, base_dir, "orders")),
                     ("output_files", read_table(spark, base_dir, "output_files").drop("content"))):
        cols = infer_spec(df, name)
        out = cols if out is None else out.unionByName(cols)
    return out
