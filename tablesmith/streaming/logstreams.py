"""Streaming jobs over shipped run-log lines.

``run_status`` keeps the live status of every run log: Structured Streaming
drops repeated deliveries with key state and keeps per-file counts in an
update-mode aggregation; each micro-batch's changed rows are merged into a
versioned status table. Late lines are never dropped.

``failure_windows`` counts failures per hour of logged time behind a
watermark that trails the largest logged time already seen by two hours.
Each micro-batch applies the watermark row by row in arrival order (rows
that arrive together see the same watermark), appends the failures that made
it to a table, emits the windows the watermark has closed, and carries the
largest logged time to the next batch in a one-row state table. Restarting
from the query checkpoint resumes after the last committed batch; failure
ids already stored are skipped, so a replayed batch counts nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.operators.runlogs import is_failed, is_saved
from tablesmith.session import intermediate_tables, materialize
from tablesmith.sinks.stores import AppendOnlyTable, VersionedTable
from tablesmith.sources.logs import LINE_KEY, parse_entries, path_segment

STATUS_KEY = ["host", "log_path"]


def run_status(spark: SparkSession, lines_stream: DataFrame, root: str) -> DataFrame:
    """Run the status stream to completion over the available input; returns
    the status table (one row per log file)."""
    table = VersionedTable(spark, os.path.join(root, "status"))
    parsed = parse_entries(lines_stream.dropDuplicates(LINE_KEY))
    entry = F.col("logged_at").isNotNull()
    has_msg = entry & F.col("message").isNotNull()
    agg = parsed.groupBy(*STATUS_KEY).agg(
        F.count("*").alias("lines"),
        F.count_if(entry & is_saved()).alias("saved"),
        F.count_if(entry & is_failed()).alias("failed"),
        F.max(F.when(has_msg, F.struct(F.col("line_no"), F.col("message").startswith("Completed:").alias("done")))).alias("last"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("__batch", F.lit(batch_id))
        cur = table.current()
        if cur is not None:
            b = cur.join(b.select(*STATUS_KEY), STATUS_KEY, "left_anti").unionByName(b)
        table.commit(b)

    q = (agg.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    final = table.current()
    return final.select(*STATUS_KEY, path_segment(F.col("log_path"), 2).alias("run_id"), "lines", "saved", "failed",
                        F.when(F.coalesce(F.col("last.done"), F.lit(False)), "completed").otherwise("open").alias("status"))


def failure_windows(spark: SparkSession, lines_stream: DataFrame, root: str, delay_seconds: int = 7200,
                    window_seconds: int = 3600) -> DataFrame:
    """Run the failure-window stream over the available input; returns one
    row per window with at least one failure that arrived in time."""
    kept = AppendOnlyTable(spark, os.path.join(root, "kept"), LINE_KEY)
    high = VersionedTable(spark, os.path.join(root, "high_water"))
    closed = os.path.join(root, "closed_windows")
    w_us = window_seconds * 1_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        with intermediate_tables(spark):
            # Stored, since several steps need the entries and parsing takes longest.
            count(materialize(parse_entries(batch), "log-entries"), batch_id)

    def count(entries: DataFrame, batch_id: int) -> None:
        p = entries.filter(F.col("logged_at").isNotNull()).select(
            *LINE_KEY, "run_id", "logged_at", "ingested_at", "message")
        prev = high.current()
        prev_max = prev.first()["max_logged"] if prev is not None else None
        # Largest logged time of strictly earlier arrivals within the batch.
        per_t = p.groupBy("ingested_at").agg(F.max("logged_at").alias("__m"))
        w = Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
        per_t = per_t.withColumn("__before", F.max("__m").over(w))
        seen = F.col("__before") if prev_max is None else F.greatest(F.col("__before"), F.lit(prev_max))
        x = p.join(per_t.select("ingested_at", seen.alias("__seen")), "ingested_at")
        ok = F.col("__seen").isNull() | (F.unix_micros("logged_at") >= F.unix_micros("__seen") - delay_seconds * 1_000_000)
        fails = (x.filter(is_failed() & ok).select(*LINE_KEY, "run_id", "logged_at", "ingested_at")
                 .dropDuplicates(LINE_KEY))
        kept.append_new(fails)
        new_max = p.agg(F.max("logged_at").alias("m")).first()["m"]
        top = max([v for v in (prev_max, new_max) if v is not None], default=None)
        if top is not None:
            high.commit(spark.createDataFrame([(top,)], "max_logged timestamp"))
            # Windows that end at or before the new watermark are final.
            wm_us = int(top.timestamp() * 1_000_000) - delay_seconds * 1_000_000
            stored = kept.read()
            if stored is not None:
                start = F.floor(F.unix_micros("logged_at") / w_us) * w_us
                (stored.withColumn("__s", start).filter(F.col("__s") + w_us <= F.lit(wm_us))
                 .groupBy("__s").agg(F.count("*").alias("failures"), F.count_distinct("run_id").alias("runs"))
                 .withColumn("batch_id", F.lit(batch_id))
                 .write.mode("append").parquet(closed))

    q = (lines_stream.writeStream.foreachBatch(process)
         .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    stored = kept.read()
    if stored is None:
        return spark.createDataFrame([], "window_start timestamp, failures bigint, runs bigint")
    start = F.timestamp_micros(F.floor(F.unix_micros("logged_at") / w_us) * w_us)
    return stored.groupBy(start.alias("window_start")).agg(
        F.count("*").alias("failures"), F.count_distinct("run_id").alias("runs"))
