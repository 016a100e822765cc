import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tablesmith.functions.draws import draw_text, hash_draw
from tablesmith.functions.kinds import _weighted_thresholds
from tablesmith.operators.checks import compare_row_multisets, profile_columns, reference_orphans
from tablesmith.operators.generate import WordBank, generate_columns, generate_table, key_sequence

USERS = [
    {"name": "user_id", "kind": "sequence"},
    {"name": "age", "kind": "integer", "min": 18, "max": 80},
    {"name": "plan", "kind": "choice", "values": ["free", "pro", "team"]},
]


def test_first_draw_matches_md5_prefix(spark):
    df = spark.range(1).select(hash_draw(draw_text(42, "users", "age", F.lit(0))).alias("h"))
    assert df.first()["h"] == 2097552298878603


def test_users_first_rows(spark):
    rows = generate_table(spark, USERS, 5, "users", 42).orderBy("user_id").collect()
    assert [tuple(r) for r in rows] == [(1, 18, "pro"), (2, 37, "free"), (3, 36, "free"), (4, 61, "free"), (5, 23, "team")]


def test_rows_do_not_depend_on_partitioning(spark):
    a = generate_table(spark, USERS, 1000, "users", 42, partitions=1)
    b = generate_table(spark, USERS, 1000, "users", 42, partitions=7)
    cmp = compare_row_multisets(a, b, "user_id")
    assert cmp.count() == 1000
    assert cmp.filter(~F.col("same")).count() == 0


def test_adding_a_column_keeps_the_others(spark):
    a = generate_table(spark, USERS, 200, "users", 42)
    b = generate_table(spark, USERS + [{"name": "x", "kind": "uuid"}], 200, "users", 42).drop("x")
    assert a.exceptAll(b).count() == 0


def test_kinds_respect_bounds_and_shapes(spark):
    cols = [
        {"name": "q", "kind": "integer", "min": -5, "max": 120},
        {"name": "amt", "kind": "decimal", "min": 1, "max": 500, "scale": 2},
        {"name": "d", "kind": "date", "min": "2024-01-01", "max": "2024-12-31"},
        {"name": "t", "kind": "timestamp", "min": "2025-01-01T00:00:00", "max": "2026-12-31T23:59:59"},
        {"name": "c", "kind": "pattern", "format": "??-####"},
        {"name": "u", "kind": "uuid"},
        {"name": "b", "kind": "boolean", "p": 0.85},
        {"name": "n", "kind": "pattern", "format": "#", "null_fraction": 0.7},
    ]
    df = generate_table(spark, cols, 3000, "t", 42)
    r = df.agg(F.min("q"), F.max("q"), F.min("amt"), F.max("amt"), F.min("d"), F.max("d"),
               F.min("t"), F.max("t"), F.avg(F.col("b").cast("double")), F.avg(F.col("n").isNull().cast("double"))).first()
    assert -5 <= r[0] and r[1] <= 120
    assert Decimal("1.00") <= r[2] and r[3] <= Decimal("500.00")
    assert r[4] >= dt.date(2024, 1, 1) and r[5] <= dt.date(2024, 12, 31)
    assert r[6] >= dt.datetime(2025, 1, 1) and r[7] <= dt.datetime(2026, 12, 31, 23, 59, 59)
    assert 0.8 < r[8] < 0.9
    assert 0.65 < r[9] < 0.75
    assert df.filter(~F.col("c").rlike(r"^[A-Z]{2}-[0-9]{4}$")).count() == 0
    assert df.filter(~F.col("u").rlike(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")).count() == 0


def test_weighted_thresholds_are_exact_rationals():
    t = _weighted_thresholds([8, 3, 1])
    assert t == [(8 << 52) // 12 + (1 if (8 << 52) % 12 else 0), (11 << 52) // 12 + (1 if (11 << 52) % 12 else 0), 1 << 52]


def test_word_kinds_use_the_word_bank(spark):
    # A made-up word bank for the test.
    wb = spark.createDataFrame(
        [("first_name", 1, "Ána"), ("first_name", 2, "Bo"), ("last_name", 1, "Cruz"), ("word", 1, "x"), ("word", 2, "y")],
        "list_name string, position int, word string")
    bank = WordBank.from_table(wb)
    keys = spark.range(50).withColumnRenamed("id", "k")
    out = generate_columns(keys, "k", "t", [{"name": "p", "kind": "person_name"}, {"name": "e", "kind": "email"},
                                            {"name": "w", "kind": "words", "count": 3}], 42, bank)
    rows = out.collect()
    assert len(rows) == 50
    assert all(r["p"] in ("Ána Cruz", "Bo Cruz") for r in rows)
    assert all(r["e"] in ("ána.cruz@example.com", "bo.cruz@example.com") for r in rows)
    assert all(set(r["w"].split(" ")) <= {"x", "y"} and len(r["w"].split(" ")) == 3 for r in rows)


def test_references_have_no_orphans(spark):
    parent_cols = [{"name": "id", "kind": "sequence", "start": 10, "step": 3}]
    parent = generate_table(spark, parent_cols, 40, "p", 42)
    child = generate_table(spark, [{"name": "pid", "kind": "reference", "table": "p", "null_fraction": 0.2}], 500, "c", 42,
                           parents={"p": key_sequence(parent_cols, 40)})
    r = reference_orphans(child, "pid", parent, "id").first()
    assert r["orphans"] == 0 and 0 < r["nulls"] < 500


def test_profile_columns(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "a")], "x int, y string")
    p = {r["column_name"]: r for r in profile_columns(df).collect()}
    assert (p["x"]["rows"], p["x"]["nulls"], p["x"]["distinct"], p["x"]["min_text"], p["x"]["max_text"]) == (3, 0, 3, "1", "3")
    assert (p["y"]["nulls"], p["y"]["distinct"]) == (1, 1)
