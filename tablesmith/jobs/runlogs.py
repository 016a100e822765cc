"""Run-log jobs: each reads ``run_log_lines`` from a folder of tables and
returns one report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators import runlogs as R
from tablesmith.sinks.stores import AppendOnlyTable, VersionedTable
from tablesmith.session import fresh_path, materialize, read_table
from tablesmith.sources.logs import LINE_KEY, dedup_lines, parse_log_lines as _parse


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_log_lines")


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parse(_raw(spark, base_dir))


def _parsed_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed lines stored once, for reports that read the parse several
    times (sessions read it for starts, file ends and line assignment): the
    stored table is scanned instead of parsing the raw lines again."""
    return materialize(_parsed(spark, base_dir), "parsed-lines")


def parse_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed run-log lines, written as a table."""
    return _parsed_stored(spark, base_dir)


def ingest_log_lines(spark: SparkSession, raw: DataFrame, store_root: str, batches: int = 2) -> DataFrame:
    """Ingest shipped lines into a clean append-only table, batch by batch in
    arrival order. A line already stored is skipped, so a repeated delivery in
    a later batch, or a rerun of a batch, adds no row."""
    store = AppendOnlyTable(spark, store_root, LINE_KEY)
    # Batch boundaries are arrival-time quantiles: a few scalars.
    cuts = raw.agg(F.percentile_approx(F.unix_micros("ingested_at"), [i / batches for i in range(1, batches)], 10000)).first()[0] if batches > 1 else []
    bounds = [None] + list(cuts or []) + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        t = F.unix_micros("ingested_at")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        if hi is not None:
            cond = cond & (t <= F.lit(hi))
        store.append_new(dedup_lines(raw.filter(cond)).select(*LINE_KEY, "line", "ingested_at"))
    return store.read()


def log_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_log_lines(spark, _raw(spark, base_dir), fresh_path(spark, "clean-log-lines"))


def run_outcomes_from_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(R.run_outcomes(_parsed(spark, base_dir)), "run-outcomes")


def request_durations(spark, base_dir):
    return R.request_durations(_parse(R.answered_lines(_raw(spark, base_dir))))


def duration_percentiles(spark, base_dir):
    return R.duration_percentiles(R.request_durations(_parse(R.answered_lines(_raw(spark, base_dir)))))


def slowest_requests_top10(spark, base_dir):
    return R.slowest_requests(R.request_durations(_parse(R.answered_lines(_raw(spark, base_dir)))), 10)


def failure_reasons(spark, base_dir):
    return R.failure_reasons(R.run_outcomes(_parsed(spark, base_dir)))


def http_status_daily(spark, base_dir):
    p = _parsed_stored(spark, base_dir)
    return R.http_status_daily(R.request_durations(p), R.run_outcomes(p))


def all_failed_sessions(spark, base_dir):
    return R.all_failed_sessions(_parsed(spark, base_dir))


def interrupted_sessions(spark, base_dir):
    return R.interrupted_sessions(_parsed_stored(spark, base_dir))


def session_wall_time(spark, base_dir):
    return R.session_wall_time(_parsed_stored(spark, base_dir))


def peak_concurrency(spark, base_dir):
    return R.peak_concurrency(_parsed_stored(spark, base_dir))


def run_summary(spark, base_dir):
    p = _parsed_stored(spark, base_dir)
    return R.run_summary(p, R.run_outcomes(p))


def host_failure_rates(spark, base_dir):
    return R.host_failure_rates(R.run_outcomes(_parsed(spark, base_dir)))


def run_directory_final_state(spark, base_dir):
    return R.run_directory_final_state(_parsed(spark, base_dir))


def reused_run_ids(spark, base_dir):
    p = _parsed_stored(spark, base_dir)
    return R.reused_run_ids(p, R.run_directory_final_state(p))


def run_id_shapes(spark, base_dir):
    return R.run_id_shapes(_parsed(spark, base_dir))


def log_level_counts(spark, base_dir):
    return R.log_level_counts(_parsed(spark, base_dir))


def frequent_spec_names(spark, base_dir):
    return R.frequent_spec_names(_parsed(spark, base_dir))


def late_log_lines(spark, base_dir):
    return R.late_log_lines(dedup_lines(_raw(spark, base_dir)))


def merge_run_history(spark: SparkSession, history: VersionedTable, seen: AppendOnlyTable,
                      outcomes: DataFrame) -> DataFrame:
    """Merge outcome rows into the run history keyed by (run_id, target).

    Outcome rows are identified by (host, log_path, line_no); rows already
    merged are skipped, so replaying a batch changes nothing. The new rows are
    aggregated and combined with the current history by an associative merge
    (attempts add up, the latest attempt wins, success is sticky)."""
    stored = seen.read()
    new = outcomes if stored is None else outcomes.join(stored.select(*LINE_KEY), LINE_KEY, "left_anti")
    new = materialize(new, "history-batch")
    latest = F.struct("logged_at", "host", "log_path", "line_no", "status", "error")
    part = new.groupBy("run_id", "target").agg(
        F.count("*").alias("attempts"), F.max(latest).alias("__latest"),
        F.bool_or(F.col("status") == "succeeded").alias("ever_succeeded"))
    cur = history.current()
    if cur is not None:
        part = part.unionByName(cur).groupBy("run_id", "target").agg(
            F.sum("attempts").alias("attempts"), F.max("__latest").alias("__latest"),
            F.bool_or("ever_succeeded").alias("ever_succeeded"))
    out = history.commit(part)
    seen.append_new(new.select(*LINE_KEY))
    return out


def history_view(history: DataFrame) -> DataFrame:
    l = F.col("__latest")
    return history.select("run_id", "target", "attempts", l["status"].alias("latest_status"),
                          l["error"].alias("latest_error"), l["logged_at"].alias("latest_at"), "ever_succeeded")


def run_history_upsert(spark: SparkSession, base_dir: str, batches: int = 2) -> DataFrame:
    """Merge all outcomes into a fresh history in hash-split batches."""
    outcomes = R.run_outcomes(_parsed(spark, base_dir))
    root = fresh_path(spark, "run-history")
    history = VersionedTable(spark, root + "/history")
    seen = AppendOnlyTable(spark, root + "/merged", LINE_KEY)
    cur = None
    for b in range(batches):
        batch = outcomes.filter(F.pmod(F.xxhash64(*LINE_KEY), F.lit(batches)) == b)
        cur = merge_run_history(spark, history, seen, batch)
    return history_view(cur)


# --- the same results as SQL (DuckDB dialect), used by tests ----------------

PARSED_SQL = r"""
WITH d AS (
  SELECT host, log_path, line_no, min(line) AS line, min(ingested_at) AS ingested_at
  FROM run_log_lines GROUP BY host, log_path, line_no),
p AS (
  SELECT *, regexp_matches(line, '^\[[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\] \[[A-Z]+\] ', 's') AS is_entry,
         try_strptime(substr(line, 2, 19), '%Y-%m-%dT%H:%M:%S') AS ts
  FROM d)
SELECT host, log_path, line_no,
       split_part(log_path, '/', len(string_split(log_path, '/')) - 1) AS run_id,
       CASE WHEN is_entry AND ts IS NOT NULL THEN timezone('UTC', ts) END AS logged_at,
       CASE WHEN is_entry AND ts IS NOT NULL THEN regexp_extract(line, '^\[[^\]]*\] \[([A-Z]+)\] ', 1) END AS level,
       CASE WHEN is_entry AND ts IS NOT NULL AND regexp_matches(regexp_extract(line, '^\[[^\]]*\] \[[A-Z]+\] (.*)$', 1, 's'), '^\[.*?\] ', 's')
            THEN regexp_extract(regexp_extract(line, '^\[[^\]]*\] \[[A-Z]+\] (.*)$', 1, 's'), '^\[(.*?)\] ', 1, 's') END AS name,
       CASE WHEN is_entry AND ts IS NOT NULL THEN regexp_extract(line, '^\[[^\]]*\] \[[A-Z]+\] (.*)$', 1, 's') END AS message,
       ingested_at
FROM p
"""

LOG_LEVEL_COUNTS_SQL = f"""
WITH parsed AS ({PARSED_SQL})
SELECT run_id, level, count(*) AS entries FROM parsed WHERE logged_at IS NOT NULL GROUP BY run_id, level
"""

ALL_FAILED_SESSIONS_SQL = f"""
WITH parsed AS ({PARSED_SQL})
SELECT host, log_path, line_no, run_id,
       CAST(regexp_extract(message, '^Completed: ([0-9]+) successful, ([0-9]+) failed$', 2) AS BIGINT) AS failed,
       logged_at
FROM parsed
WHERE regexp_matches(message, '^Completed: 0+ successful, [0-9]+ failed$')
  AND CAST(regexp_extract(message, '^Completed: ([0-9]+) successful, ([0-9]+) failed$', 2) AS BIGINT) > 0
"""

LOG_DEDUP_SQL = """
SELECT host, log_path, line_no, min(line) AS line, min(ingested_at) AS ingested_at
FROM run_log_lines GROUP BY host, log_path, line_no
"""
