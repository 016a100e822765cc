"""Run-log ingestion: de-duplicate shipped lines and parse them into entries.

A run log line reads ``[<time>] [<LEVEL>] <message>``; the tool that wrote it
appends to ``<output dir>/<run id>/run.log``. Lines are shipped to a collector
and can arrive late or more than once, so every reader first keeps one row
per (host, log_path, line_no) with its earliest arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_KEY = ["host", "log_path", "line_no"]

# ``[YYYY-MM-DDTHH:MM:SSZ] [LEVEL] message`` (message may be empty).
ENTRY_PATTERN = r"(?s)^\[([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)\] \[([A-Z]+)\] (.*)$"

# A leading ``[name] `` on a message.
NAME_PREFIX_PATTERN = r"(?s)^\[(.*?)\] (.*)$"


def path_segment(path: Column, from_end: int) -> Column:
    """The ``from_end``-th '/'-separated segment counted from the end (1 = last)."""
    return F.try_element_at(F.split(path, "/"), F.lit(-from_end))


def dedup_lines(raw: DataFrame) -> DataFrame:
    """One row per (host, log_path, line_no) with its earliest arrival.

    Copies of a line carry the same text, so any copy's text is the line.
    The aggregation is partial on the map side, so repeated deliveries are
    collapsed before the shuffle.
    """
    return (raw.groupBy(*LINE_KEY)
            .agg(F.min("line").alias("line"), F.min("ingested_at").alias("ingested_at")))


def parse_entries(lines: DataFrame) -> DataFrame:
    """Split de-duplicated lines into run id, logged time, level, name and message.

    Non-entries (banner lines, empty or cut-off lines) keep null entry fields.
    The time is read as UTC, as written.
    """
    ts_text = F.regexp_extract("line", ENTRY_PATTERN, 1)
    is_entry = F.col("line").rlike(ENTRY_PATTERN)
    logged_at = F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    entry = is_entry & logged_at.isNotNull()
    message = F.when(entry, F.regexp_extract("line", ENTRY_PATTERN, 3))
    has_name = message.rlike(NAME_PREFIX_PATTERN)
    return lines.select(
        "host", "log_path", "line_no",
        path_segment(F.col("log_path"), 2).alias("run_id"),
        F.when(entry, logged_at).alias("logged_at"),
        F.when(entry, F.regexp_extract("line", ENTRY_PATTERN, 2)).alias("level"),
        F.when(has_name, F.regexp_extract(message, NAME_PREFIX_PATTERN, 1)).alias("name"),
        message.alias("message"),
        "ingested_at",
    )


def parse_log_lines(raw: DataFrame) -> DataFrame:
    """De-duplicate and parse shipped run-log lines."""
    return parse_entries(dedup_lines(raw))


def message_body(message: Column | None = None) -> Column:
    """The message without a leading ``[name] `` prefix."""
    message = F.col("message") if message is None else message
    return F.when(message.rlike(NAME_PREFIX_PATTERN),
                  F.regexp_extract(message, NAME_PREFIX_PATTERN, 2)).otherwise(message)
