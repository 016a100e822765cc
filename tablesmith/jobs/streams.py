"""Streaming jobs, fed by replaying the stored tables in arrival order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablesmith.operators.generate import WordBank
from tablesmith.session import fresh_path, read_table
from tablesmith.streaming.spec_intake import spec_intake
from tablesmith.streaming.logstreams import failure_windows, run_status
from tablesmith.streaming.replay import arrivals, stage_arrivals


def _log_stream(spark: SparkSession, base_dir: str, root: str, slices: int) -> DataFrame:
    raw = read_table(spark, base_dir, "run_log_lines")
    stage_arrivals(raw, "ingested_at", os.path.join(root, "arrivals"), slices)
    return arrivals(spark, os.path.join(root, "arrivals"), raw.schema)


def stream_run_status(spark: SparkSession, base_dir: str, slices: int = 8) -> DataFrame:
    root = fresh_path(spark, "stream-run-status")
    return run_status(spark, _log_stream(spark, base_dir, root, slices), root)


def stream_failure_windows(spark: SparkSession, base_dir: str, slices: int = 8) -> DataFrame:
    root = fresh_path(spark, "stream-failure-windows")
    return failure_windows(spark, _log_stream(spark, base_dir, root, slices), root)


def stream_spec_intake(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """Spec files replayed in modification order, validated and generated as
    they land; returns the final manifest."""
    root = fresh_path(spark, "stream-spec-intake")
    files = read_table(spark, base_dir, "spec_files")
    stage_arrivals(files, "modified_at", os.path.join(root, "arrivals"), slices)
    stream = arrivals(spark, os.path.join(root, "arrivals"), files.schema)
    wb = WordBank.from_table(read_table(spark, base_dir, "wordbank"))
    return spec_intake(spark, stream, wb, root, os.path.join(root, "tables"))
