"""Request durations are taken from log lines that are parsed once."""

from tablesmith.jobs import learn


def test_durations_are_stored_before_they_are_learned_from(spark, tmp_path):
    # Log lines made up for the test.
    lines = [("h", "out/r/run.log", i, f"[2024-01-01T00:00:{i % 60:02d}Z] [INFO] [t{i}] POST http://x/api/t.csv?count={i} - HTTP 200 (OK) - {i}.50s", i)
             for i in range(1, 200)]
    table = spark.createDataFrame(lines, "host string, log_path string, line_no long, line string, at long")
    table.selectExpr("host", "log_path", "line_no", "line", "timestamp_seconds(at) AS ingested_at").write.parquet(f"{tmp_path}/run_log_lines.parquet")
    durations = learn._durations(spark, str(tmp_path))
    assert durations.count() == 199
    plan = durations._jdf.queryExecution().toString()
    assert "regexp" not in plan.lower() and "Aggregate" not in plan
    assert learn.duration_model(spark, str(tmp_path)).filter("predicted_seconds > 0").count() == durations.filter("held_out").count() > 0


def test_only_lines_with_requests_are_parsed(spark, tmp_path, monkeypatch):
    # Log lines made up for the test, each delivered twice.
    text = {1: "POST http://x/api/t.csv?count=5 - HTTP 200 (OK) - 1.50s", 2: "Saved to out/r/t.csv", 3: "POST http://x/api/t.csv?count=5 - HTTP 500 (no) - 1.50s"}
    lines = [("h", "out/r/run.log", i, f"[2024-01-01T00:00:00Z] [INFO] [t] {t}") for i, t in text.items()] * 2
    table = spark.createDataFrame(lines, "host string, log_path string, line_no long, line string")
    table.selectExpr("*", "timestamp_seconds(0) AS ingested_at").write.parquet(f"{tmp_path}/run_log_lines.parquet")
    parsed, parse = [], learn.parse_log_lines
    monkeypatch.setattr(learn, "parse_log_lines", lambda raw: (parsed.append(raw.count()), parse(raw))[1])
    assert [r["line_no"] for r in learn._durations(spark, str(tmp_path)).collect()] == [1] and parsed == [2]
