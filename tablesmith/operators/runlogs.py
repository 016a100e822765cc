"""Run-log analytics: outcomes, requests, sessions and run reports.

Everything starts from parsed entries (:func:`tablesmith.sources.logs.parse_log_lines`).
A run session is the span of one log file from a ``Run ID:`` entry up to the
next one. Reused run ids make some log files long (a nightly run appends to
the same file every day), so lines are assigned to sessions with a binned
range join: each session is expanded to the fixed-size line-number bins it
covers and joined on (host, log_path, bin). No task ever holds a whole log
file, and every join probe meets only the few sessions overlapping its bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.sources.logs import LINE_KEY, message_body, path_segment

# Lines per bin of the session range join.
SESSION_BIN = 4096

SESSION_KEY = ["host", "log_path", "start_line"]

SAVED_PREFIX = "Saved to "
FAILED_PREFIX = "Failed to process schema "
CALLING_PREFIX = "Calling POST "
COMPLETED_PATTERN = r"^Completed: ([0-9]+) successful, ([0-9]+) failed\z"
# The start of a response line, which may be cut off later.
ANSWER_PATTERN = r"(?s)^POST (.*?) - HTTP"
RESPONSE_PATTERN = r"(?s)^POST (.*?) - HTTP ([0-9]+) \((.*)\) - ([0-9]+(?:\.[0-9]+)?)s\z"


def entries_only(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("logged_at").isNotNull())


def is_saved(msg: Column | None = None) -> Column:
    return message_body(msg).startswith(SAVED_PREFIX)


def is_failed(msg: Column | None = None) -> Column:
    return (F.col("message") if msg is None else msg).startswith(FAILED_PREFIX)


# --- outcomes ---------------------------------------------------------------

def run_outcomes(parsed: DataFrame) -> DataFrame:
    """Manifest rows from logs: every ``Saved to`` and every failed spec."""
    e = entries_only(parsed)
    body = message_body()
    saved = is_saved()
    failed = is_failed()
    fail_rest = F.substring(F.col("message"), len(FAILED_PREFIX) + 1, 1 << 30)
    sep = F.instr(fail_rest, ": ")
    fail_target = F.when(sep > 0, F.substring(fail_rest, F.lit(1), sep - 1)).otherwise(fail_rest)
    fail_error = F.when(sep > 0, F.substring(fail_rest, sep + 2, F.lit(1 << 30)))
    return (e.filter(saved | failed)
            .select(*LINE_KEY, "run_id",
                    F.when(failed, "failed").otherwise("succeeded").alias("status"),
                    F.when(failed, F.lit(None)).otherwise(F.col("name")).alias("name"),
                    F.when(failed, fail_target).otherwise(
                        F.substring(body, len(SAVED_PREFIX) + 1, 1 << 30)).alias("target"),
                    F.when(failed, fail_error).alias("error"),
                    "logged_at"))


def failure_reason(error: Column) -> Column:
    """Cause of a failed spec, from its error text."""
    return (F.when(error.rlike(r"^[0-9]{3} "), F.concat(F.lit("http_"), F.substring(error, 1, 3)))
            .when(F.lower(error).contains("timed out"), "timeout")
            .when(error.contains("object has no attribute"), "not_object")
            .when(error.contains(" column ") & error.contains("(char "), "bad_json")
            .otherwise("other"))


def failure_reasons(outcomes: DataFrame) -> DataFrame:
    f = outcomes.filter(F.col("status") == "failed").withColumn("reason", failure_reason(F.coalesce(F.col("error"), F.lit(""))))
    return f.groupBy("reason").agg(
        F.count("*").alias("failures"), F.count_distinct("run_id").alias("runs"),
        F.count_distinct("target").alias("specs"), F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"))


def host_failure_rates(outcomes: DataFrame) -> DataFrame:
    g = outcomes.groupBy("host").agg(
        F.count_if(F.col("status") == "succeeded").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_distinct("run_id").alias("runs"))
    return g.select("host", "succeeded", "failed",
                    (F.col("failed") / (F.col("succeeded") + F.col("failed"))).cast("double").alias("failure_share"),
                    "runs")


# --- requests ---------------------------------------------------------------

def url_param(url: Column, name: str) -> Column:
    """Value of query parameter ``name`` of a URL, null when absent."""
    pat = r"[?&]" + name + r"=([^&#]*)"
    return F.when(url.rlike(pat), F.regexp_extract(url, pat, 1))


def digits_to_long(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def url_format(url: Column) -> Column:
    base = F.substring_index(url, "?", 1)
    return F.when(base.contains("."), F.substring_index(base, ".", -1))


def request_durations(parsed: DataFrame) -> DataFrame:
    """Every successful generation request with format, rows, line ending and duration."""
    e = entries_only(parsed).withColumn("__b", message_body())
    ok = F.col("__b").rlike(RESPONSE_PATTERN) & (F.regexp_extract("__b", RESPONSE_PATTERN, 2) == "200")
    url = F.regexp_extract("__b", RESPONSE_PATTERN, 1)
    return (e.filter(ok)
            .select(*LINE_KEY, "run_id", "name",
                    url_format(url).alias("file_format"),
                    digits_to_long(url_param(url, "count")).alias("requested"),
                    url_param(url, "line_ending").alias("line_ending"),
                    F.regexp_extract("__b", RESPONSE_PATTERN, 4).cast("decimal(12,2)").alias("seconds"),
                    "logged_at"))


def answered_lines(raw: DataFrame) -> DataFrame:
    """The shipped lines that :func:`request_durations` can find a request in.
    Copies of a line are equal, so the others need not be parsed or compared."""
    return raw.filter(F.col("line").contains(" - HTTP 200 ("))


def duration_percentiles(durations: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile of request seconds per format.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries across partitions, so one hot format never needs its
    rows in one place; with this accuracy small groups are exact.
    """
    s = F.col("seconds").cast("double")
    return durations.groupBy("file_format").agg(
        F.count("*").alias("n"),
        F.percentile_approx(s, [0.5, 0.9, 0.99], accuracy).alias("__p")).select(
        "file_format", "n", F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p90"), F.col("__p")[2].alias("p99"))


def top_k_per_group(df: DataFrame, group: list, order: list, k: int, rank_col: str = "rank",
                    salt_buckets: int = 64) -> DataFrame:
    """Exact top-k rows per group, safe for a group holding most of the rows.

    Rows are first ranked within (group, salt) sub-groups and cut to k each,
    so the final per-group ranking sees at most ``k * salt_buckets`` rows.
    ``order`` must make the ranking total (end it with a unique key).
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    pre = df.withColumn("__salt", salt).withColumn("__r", F.row_number().over(w1)).filter(F.col("__r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k).drop("__salt", "__r")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def slowest_requests(durations: DataFrame, k: int = 10) -> DataFrame:
    d = durations.withColumn("day", utc_date(F.col("logged_at")))
    top = top_k_per_group(d, ["day"], [F.col("seconds").desc(), "host", "log_path", "line_no"], k)
    return top.select("day", F.col("rank").cast("int"), "host", "log_path", "line_no", "name", "seconds")


def http_status_daily(durations: DataFrame, outcomes: DataFrame) -> DataFrame:
    ok = durations.select(F.col("logged_at"), F.lit("200").alias("status"))
    reason = failure_reason(F.coalesce(F.col("error"), F.lit("")))
    bad = (outcomes.filter(F.col("status") == "failed")
           .select("logged_at", F.when(reason.startswith("http_"), F.substring(reason, 6, 3))
                   .when(reason == "timeout", "timeout").alias("status"))
           .filter(F.col("status").isNotNull()))
    return (ok.unionByName(bad).groupBy(utc_date(F.col("logged_at")).alias("day"), "status")
            .agg(F.count("*").alias("responses")))


# --- completion entries -------------------------------------------------------

def completed_counts(e: DataFrame) -> DataFrame:
    m = F.col("message")
    return e.filter(m.rlike(COMPLETED_PATTERN)).select(
        *LINE_KEY, "run_id", "logged_at",
        F.regexp_extract(m, COMPLETED_PATTERN, 1).cast("bigint").alias("succeeded"),
        F.regexp_extract(m, COMPLETED_PATTERN, 2).cast("bigint").alias("failed"))


def all_failed_sessions(parsed: DataFrame) -> DataFrame:
    c = completed_counts(entries_only(parsed))
    return c.filter((F.col("succeeded") == 0) & (F.col("failed") > 0)).select(
        *LINE_KEY, "run_id", "failed", "logged_at")


# --- sessions -----------------------------------------------------------------

def session_starts(parsed: DataFrame) -> DataFrame:
    """One row per session: its Run ID entry and the line where the next
    session of the same file starts (exclusive end; open for the last)."""
    starts = entries_only(parsed).filter(F.col("message").startswith("Run ID: ")).select(
        "host", "log_path", F.col("line_no").alias("start_line"), "run_id",
        F.col("logged_at").alias("start_at"))
    w = Window.partitionBy("host", "log_path").orderBy("start_line")
    ends = parsed.groupBy("host", "log_path").agg((F.max("line_no") + 1).alias("__file_end"))
    return (starts.withColumn("__next", F.lead("start_line").over(w))
            .join(ends, ["host", "log_path"])
            .withColumn("end_line", F.coalesce(F.col("__next"), F.col("__file_end")))
            .drop("__next", "__file_end"))


def assign_sessions(parsed: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Attach ``start_line`` (the session) to every line that belongs to one."""
    starts = session_starts(parsed) if starts is None else starts
    b = F.lit(SESSION_BIN)
    s = starts.select("host", "log_path", "start_line", "end_line",
                      F.explode(F.sequence(F.floor(F.col("start_line") / b),
                                           F.floor((F.col("end_line") - 1) / b))).alias("__bin"))
    lines = parsed.withColumn("__bin", F.floor(F.col("line_no") / b))
    j = lines.join(s, ["host", "log_path", "__bin"]).filter(
        (F.col("line_no") >= F.col("start_line")) & (F.col("line_no") < F.col("end_line")))
    return j.drop("__bin", "end_line")


def session_facts(parsed: DataFrame) -> DataFrame:
    """Per session: last line, saves, failures, first completion and first
    schema count."""
    starts = session_starts(parsed)
    lines = assign_sessions(parsed, starts)
    m = F.col("message")
    comp = m.rlike(COMPLETED_PATTERN)
    facts = lines.groupBy(*SESSION_KEY).agg(
        F.max("line_no").alias("last_line"),
        F.count_if(F.col("logged_at").isNotNull() & is_saved()).alias("saved"),
        F.count_if(F.col("logged_at").isNotNull() & is_failed()).alias("failed"),
        F.min(F.when(F.col("logged_at").isNotNull() & m.startswith("Completed: "),
                     F.struct("line_no", "logged_at", "message"))).alias("__completed"),
        F.min(F.when(F.col("logged_at").isNotNull() & comp,
                     F.struct("line_no", "logged_at", "message"))).alias("__completed_counts"),
        F.min(F.when(F.col("logged_at").isNotNull() & m.startswith("Schema Count: "),
                     F.struct("line_no", "message"))).alias("__schemas"))
    return starts.join(facts, SESSION_KEY)


def interrupted_sessions(parsed: DataFrame) -> DataFrame:
    f = session_facts(parsed)
    return f.filter(F.col("__completed").isNull()).select(*SESSION_KEY, "run_id", "last_line", "saved", "failed")


def session_wall_time(parsed: DataFrame) -> DataFrame:
    f = session_facts(parsed).filter(F.col("__completed").isNotNull())
    c = F.col("__completed")
    msg = c["message"]
    sch = F.regexp_extract(F.col("__schemas")["message"], r"^Schema Count: ([0-9]+)\z", 1)
    return f.select(
        *SESSION_KEY, "run_id",
        (F.unix_seconds(c["logged_at"]) - F.unix_seconds(F.col("start_at"))).alias("seconds"),
        F.when(sch != "", sch.cast("bigint")).alias("schemas"),
        F.when(msg.rlike(COMPLETED_PATTERN), F.regexp_extract(msg, COMPLETED_PATTERN, 1).cast("bigint")).alias("succeeded"),
        F.when(msg.rlike(COMPLETED_PATTERN), F.regexp_extract(msg, COMPLETED_PATTERN, 2).cast("bigint")).alias("failed"))


def url_path_query(url: Column) -> Column:
    """Path and query of an absolute URL (the URL itself when not absolute)."""
    pat = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(.*)$"
    return F.when(url.rlike(pat), F.regexp_extract(url, pat, 1)).otherwise(url)


def peak_concurrency(parsed: DataFrame) -> DataFrame:
    """Largest number of requests in flight per session.

    Starts and ends are matched first-in first-out per request URL; an end
    only closes a request when one of that URL is open. In-flight counts are
    running sums over bins of lines, joined by each bin's total, so a long
    session is split over many tasks.
    """
    starts = session_starts(parsed)
    lines = assign_sessions(entries_only(parsed), starts)
    body = message_body()
    m = F.col("message")
    resp_url = F.regexp_extract(body, ANSWER_PATTERN, 1)
    fail_for = F.regexp_extract(m, r"(?s)for url: (\S+)\z", 1)
    fail_with = F.regexp_extract(m, r"(?s)with url: (\S+)", 1)
    key = (F.when(body.startswith(CALLING_PREFIX), url_path_query(F.substring(body, len(CALLING_PREFIX) + 1, 1 << 30)))
           .when(body.rlike(ANSWER_PATTERN), url_path_query(resp_url))
           .when(is_failed() & (fail_for != ""), url_path_query(fail_for))
           .when(is_failed() & (fail_with != ""), fail_with))
    delta = F.when(body.startswith(CALLING_PREFIX), 1).otherwise(-1)
    ev = lines.select(*SESSION_KEY, "line_no", key.alias("url"), delta.alias("delta")).filter(F.col("url").isNotNull())
    per_url = Window.partitionBy(*SESSION_KEY, "url").orderBy("line_no")
    ev = ev.withColumn("__sum", F.sum("delta").over(per_url))
    # An end without an open request takes the sum below all earlier ones.
    lowest = F.coalesce(F.min("__sum").over(per_url.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ev = ev.withColumn("__eff", F.when(F.col("__sum") >= F.least(lowest, F.lit(0)), F.col("delta")).otherwise(0))
    ev = ev.withColumn("__bin", F.floor(F.col("line_no") / SESSION_BIN))
    inside = Window.partitionBy(*SESSION_KEY, "__bin").orderBy("line_no")
    bins = ev.withColumn("__open", F.sum("__eff").over(inside)).groupBy(*SESSION_KEY, "__bin").agg(
        F.max("__open").alias("__top"), F.sum("__eff").alias("__total"))
    before = Window.partitionBy(*SESSION_KEY).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("__total").over(before), F.lit(0))
    peaks = bins.withColumn("__peak", carried + F.col("__top")).groupBy(*SESSION_KEY).agg(F.max("__peak").alias("peak"))
    conc = (lines.filter(F.col("message").rlike(r"^Concurrency: [0-9]+\z"))
            .groupBy(*SESSION_KEY).agg(F.min_by(F.regexp_extract(m, r"^Concurrency: ([0-9]+)\z", 1), F.col("line_no")).alias("__c")))
    return (starts.select(*SESSION_KEY).join(peaks, SESSION_KEY, "left").join(conc, SESSION_KEY, "left")
            .select(*SESSION_KEY, F.coalesce(F.col("peak"), F.lit(0)).cast("int").alias("peak"),
                    F.col("__c").try_cast("int").alias("configured")))


# --- run-level reports ----------------------------------------------------------

def run_summary(parsed: DataFrame, outcomes: DataFrame) -> DataFrame:
    e = entries_only(parsed)
    ent = e.groupBy("run_id").agg(
        F.count_if(F.col("message").startswith("Completed:")).alias("completed_sessions"),
        F.count_distinct("host").alias("hosts"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))
    out = outcomes.groupBy("run_id").agg(
        F.count_if(F.col("status") == "succeeded").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"))
    return ent.join(out, "run_id", "left").select(
        "run_id", F.coalesce("succeeded", F.lit(0)).alias("succeeded"), F.coalesce("failed", F.lit(0)).alias("failed"),
        "completed_sessions", "hosts", "first_at", "last_at")


def run_directory_final_state(parsed: DataFrame) -> DataFrame:
    e = entries_only(parsed).filter(is_saved())
    path = F.substring(message_body(), len(SAVED_PREFIX) + 1, 1 << 30)
    return (e.select("host", "log_path", "line_no", "logged_at", path.alias("output_path"))
            .groupBy("host", "output_path").agg(
                F.count("*").alias("saves"), F.max("logged_at").alias("last_saved_at"))
            .select("host", "output_path", path_segment(F.col("output_path"), 2).alias("run_id"),
                    "saves", "last_saved_at"))


def reused_run_ids(parsed: DataFrame, final_state: DataFrame) -> DataFrame:
    starts = entries_only(parsed).filter(F.col("message").startswith("Run ID: "))
    s = starts.groupBy("run_id").agg(
        F.count("*").alias("sessions"), F.count_distinct("host").alias("hosts"),
        F.min("logged_at").alias("first_start"), F.max("logged_at").alias("last_start")).filter(F.col("sessions") >= 2)
    o = final_state.filter(F.col("saves") > 1).groupBy("run_id").agg(F.count("*").alias("overwritten"))
    return s.join(o, "run_id", "left").select(
        "run_id", "sessions", "hosts", F.coalesce("overwritten", F.lit(0)).alias("overwritten"),
        "first_start", "last_start")


GENERATED_RUN_ID = r"^([0-9]{8})-([0-9]{6})-[0-9a-f]{8}\z"


def run_id_shape(run_id: Column) -> Column:
    """'generated' for ``YYYYMMDD-HHMMSS-<8 hex>`` with a real date and time."""
    d = F.regexp_extract(run_id, GENERATED_RUN_ID, 1)
    t = F.regexp_extract(run_id, GENERATED_RUN_ID, 2)
    valid = F.try_to_timestamp(F.concat(d, t), F.lit("yyyyMMddHHmmss")).isNotNull()
    return F.when(run_id.rlike(GENERATED_RUN_ID) & valid, "generated").otherwise("custom")


def run_id_shapes(parsed: DataFrame) -> DataFrame:
    p = parsed.filter(F.col("run_id").isNotNull())
    runid_entry = F.col("logged_at").isNotNull() & F.col("message").startswith("Run ID: ")
    return p.groupBy("run_id").agg(
        F.count_if(runid_entry).alias("sessions"), F.count_distinct("host").alias("hosts"),
        F.count("*").alias("lines")).select("run_id", run_id_shape(F.col("run_id")).alias("shape"),
                                            "sessions", "hosts", "lines")


def log_level_counts(parsed: DataFrame) -> DataFrame:
    return entries_only(parsed).groupBy("run_id", "level").agg(F.count("*").alias("entries"))


def frequent_spec_names(parsed: DataFrame, support: float = 0.01) -> DataFrame:
    """Spec names with at least ``support`` of all ``Calling POST`` entries.

    Counts are exact partial aggregates per name; only the grand total (one
    number) is brought to the driver to set the threshold."""
    calls = entries_only(parsed).filter(message_body().startswith(CALLING_PREFIX))
    per = calls.groupBy("name").agg(F.count("*").alias("calls"))
    total = calls.count()
    return per.filter(F.col("calls") >= F.lit(support * total)).select(
        "name", F.col("calls").cast("double").alias("calls_estimate"))


def late_log_lines(lines: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Lines that arrived more than ``threshold_seconds`` after some line
    written after them in the same file.

    ``next_arrival`` is a suffix minimum over line numbers. It is computed in
    two levels so no task holds a whole file: within fixed-size line bins,
    and across the (few) bins of a file.
    """
    b = F.lit(SESSION_BIN)
    x = lines.select("host", "log_path", "line_no", "ingested_at", F.floor(F.col("line_no") / b).alias("__bin"))
    w_in = Window.partitionBy("host", "log_path", "__bin").orderBy("line_no").rowsBetween(1, Window.unboundedFollowing)
    x = x.withColumn("__after_in_bin", F.min("ingested_at").over(w_in))
    bins = x.groupBy("host", "log_path", "__bin").agg(F.min("ingested_at").alias("__bin_min"))
    w_bins = Window.partitionBy("host", "log_path").orderBy("__bin").rowsBetween(1, Window.unboundedFollowing)
    bins = bins.withColumn("__after_bins", F.min("__bin_min").over(w_bins)).drop("__bin_min")
    j = x.join(bins, ["host", "log_path", "__bin"])
    nxt = F.least(F.col("__after_in_bin"), F.col("__after_bins"))
    micros = F.unix_micros(F.col("ingested_at")) - F.unix_micros(nxt)
    return (j.withColumn("__d", micros).filter(F.col("__d") > threshold_seconds * 1_000_000)
            .select("host", "log_path", "line_no", F.floor(F.col("__d") / 1_000_000).cast("bigint").alias("delay_seconds")))
