import datetime as dt

from pyspark.sql import functions as F

from tablesmith.operators import runlogs as R
from tablesmith.sources.logs import parse_log_lines

SCHEMA = "log_path string, host string, line_no bigint, line string, ingested_at timestamp"
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def lines(spark, texts, host="h1", path="/o/run-a/run.log", late=None):
    late = late or {}
    rows = [(path, host, i + 1, t, T0 + dt.timedelta(seconds=i + late.get(i + 1, 0))) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


# Made-up log lines for the tests.
SESSION = [
    "[2026-03-01T12:00:00Z] [INFO] ",
    "=" * 120,
    "",
    "[2026-03-01T12:00:00Z] [INFO] Run ID: run-a",
    "[2026-03-01T12:00:00Z] [INFO] Schema Count: 2",
    "[2026-03-01T12:00:00Z] [INFO] Concurrency: 5",
    "[2026-03-01T12:00:01Z] [INFO] [users] Calling POST https://g/api/generate.csv?count=5&line_ending=unix",
    "[2026-03-01T12:00:01Z] [INFO] [items] Calling POST https://g/api/generate.json?count=x",
    "[2026-03-01T12:00:02Z] [INFO] [users] POST https://g/api/generate.csv?count=5&line_ending=unix - HTTP 200 (OK) - 0.25s",
    "[2026-03-01T12:00:02Z] [INFO] [users] Saved to /o/run-a/users.csv",
    "[2026-03-01T12:00:03Z] [ERROR] Failed to process schema /s/items.json: 500 Server Error: X for url: https://g/api/generate.json?count=x",
    "[2026-03-01T12:00:04Z] [INFO] Completed: 1 successful, 1 failed",
    "[2026-02-30T12:00:04Z] [INFO] not a real date",
    "[2026-03-01T12:00:05Z] [INFO] Run ID: run-a",
    "[2026-03-01T12:00:05Z] [INFO] [users] Saved to /o/run-a/users.csv",
]


def test_parse_and_dedup(spark):
    raw = lines(spark, SESSION)
    raw = raw.unionByName(raw.filter(F.col("line_no") == 10).withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 HOUR")))
    p = {r["line_no"]: r for r in parse_log_lines(raw).collect()}
    assert len(p) == len(SESSION)
    assert p[1]["message"] == "" and p[1]["level"] == "INFO"
    assert p[2]["logged_at"] is None and p[3]["logged_at"] is None
    assert p[13]["logged_at"] is None
    assert p[10]["name"] == "users" and p[10]["run_id"] == "run-a"
    assert p[10]["ingested_at"] == T0 + dt.timedelta(seconds=9)


def test_outcomes_requests_and_sessions(spark):
    parsed = parse_log_lines(lines(spark, SESSION))
    out = {r["line_no"]: r for r in R.run_outcomes(parsed).collect()}
    assert out[10]["status"] == "succeeded" and out[10]["target"] == "/o/run-a/users.csv" and out[10]["name"] == "users"
    assert out[11]["status"] == "failed" and out[11]["target"] == "/s/items.json"
    assert out[11]["error"].startswith("500 Server Error")
    req = R.request_durations(parsed).collect()
    assert len(req) == 1 and req[0]["requested"] == 5 and req[0]["file_format"] == "csv" and str(req[0]["seconds"]) == "0.25"
    wall = R.session_wall_time(parsed).collect()
    assert [(r["start_line"], r["seconds"], r["schemas"], r["succeeded"], r["failed"]) for r in wall] == [(4, 4, 2, 1, 1)]
    intr = R.interrupted_sessions(parsed).collect()
    assert [(r["start_line"], r["last_line"], r["saved"]) for r in intr] == [(14, 15, 1)]
    peak = {r["start_line"]: (r["peak"], r["configured"]) for r in R.peak_concurrency(parsed).collect()}
    assert peak[4] == (2, 5)


def test_session_assignment_matches_brute_force(spark):
    import random

    random.seed(7)
    texts = []
    for i in range(3000):
        texts.append("[2026-03-01T12:00:00Z] [INFO] Run ID: r" if random.random() < 0.01 else "[2026-03-01T12:00:00Z] [INFO] x")
    parsed = parse_log_lines(lines(spark, texts))
    got = {r["line_no"]: r["start_line"] for r in R.assign_sessions(parsed).collect()}
    cur, want = None, {}
    for i, t in enumerate(texts, start=1):
        if t.endswith("Run ID: r"):
            cur = i
        if cur is not None:
            want[i] = cur
    assert got == want


def test_top_k_matches_brute_force(spark):
    import random

    random.seed(3)
    rows = [("hot" if random.random() < 0.6 else f"g{random.randint(0, 5)}", random.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = {(r["g"], r["rank"]): r["id"] for r in R.top_k_per_group(df, ["g"], [F.col("v").desc(), "id"], 10).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        top = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))[:10]
        for k, r in enumerate(top, start=1):
            want[(g, k)] = r[2]
    assert got == want


def test_late_lines_match_brute_force(spark):
    late = {5: 7200, 9: 3000, 12: 90000}
    raw = lines(spark, [f"[2026-03-01T12:00:00Z] [INFO] m{i}" for i in range(15)], late=late)
    got = {r["line_no"]: r["delay_seconds"] for r in R.late_log_lines(raw).collect()}
    arr = {i + 1: i + late.get(i + 1, 0) for i in range(15)}
    want = {}
    for n, a in arr.items():
        later = [arr[m] for m in arr if m > n]
        if later and a - min(later) > 3600:
            want[n] = a - min(later)
    assert got == want


def test_percentiles_match_exact_ranks(spark):
    import math
    import random

    random.seed(1)
    rows = [(g, round(random.random() * 10, 2)) for g, n in [("a", 1), ("b", 2), ("c", 7), ("d", 100), ("e", 3000)]
            for _ in range(n)]
    df = spark.createDataFrame(rows, "file_format string, seconds double").withColumn("seconds", F.col("seconds").cast("decimal(12,2)"))
    res = {r["file_format"]: r for r in R.duration_percentiles(df).collect()}
    for g, r in res.items():
        vals = sorted(float(v) for gg, v in rows if gg == g)
        n = len(vals)
        assert r["n"] == n
        for q, c in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - r[c]) < 1e-9]
            assert any(abs(k - math.ceil(q * n)) <= (0 if n <= 100 else 0.01 * n) for k in ranks)


def peaks(spark, texts):
    found = R.peak_concurrency(parse_log_lines(lines(spark, texts)))
    return [(r["peak"], r["configured"]) for r in found.collect()]


def test_peak_concurrency_ignores_ends_without_a_start(spark):
    # Made-up requests: an end comes before the first start, one answer is cut off.
    stamp, url = "[2026-03-01T12:00:01Z] [INFO] [users] ", "https://g/api/generate.csv?count=5"
    start, end = f"{stamp}Calling POST {url}", f"{stamp}POST {url} - HTTP 200 (OK) - 0.25s"
    assert peaks(spark, [*SESSION[3:6], end, start, end, start, end]) == [(1, 5)]
    assert peaks(spark, [*SESSION[3:6], start, end[:-12], start, end]) == [(1, 5)]
    assert peaks(spark, [*SESSION[3:6], start, start, end, start]) == [(2, 5)]


def test_peak_concurrency_of_a_session_over_many_bins(spark):
    stamp = "[2026-03-01T12:00:01Z] [INFO] [users] Calling POST https://g/api/generate.csv?count="
    filler = ["continued line"] * (R.SESSION_BIN + 10)
    assert peaks(spark, [*SESSION[3:6], stamp + "1", stamp + "2", *filler, stamp + "3"]) == [(3, 5)]


def test_counts_followed_by_a_carriage_return_are_no_summary(spark):
    done = "[2026-03-01T12:00:04Z] [INFO] Completed: 0 successful, 2 failed"
    parsed = parse_log_lines(lines(spark, [*SESSION[3:6], done + "\r", done]))
    assert parsed.filter(F.col("message").rlike(R.COMPLETED_PATTERN)).count() == 1
