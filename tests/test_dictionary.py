import datetime as dt

from tablesmith.operators import dictionary as D
from tablesmith.operators import graph as G
from tablesmith.sinks.stores import AppendOnlyTable, VersionedTable

SCHEMA = ("dictionary string, table_name string, ordinal int, column_name string, data_type string, required boolean, "
          "is_key boolean, allowed_values array<string>, references_table string, description string, revised_at timestamp")
T1, T2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


def entries(spark):
    # A made-up dictionary: a -> b -> c -> b (cycle), d -> a, e alone, f -> missing.
    rows = []
    for t, ref in [("a", None), ("b", "C"), ("c", "b"), ("d", "a"), ("e", None), ("f", "missing")]:
        rows.append(("x", t, 1, "id", "bigint", True, True, None, None, None, T1))
        if ref:
            rows.append(("x", t, 2, "p", "int", False, False, None, ref, None, T1))
    rows.append(("x", " A ", 2, "b_ref", "bigint", True, False, None, "b", None, T1))
    rows.append(("x", "a", 3, "kind", "VARCHAR(20)", True, False, ["x", "X"], None, None, T1))
    rows.append(("x", "a", 3, "kind", "geometry", True, False, None, None, None, T2))
    rows.append(("x", "a", 3, "kind", "geometry", True, False, None, None, None, T2))
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_and_validation(spark):
    latest = D.latest_entries(entries(spark))
    k = {(r["table_key"], r["column_name"]): r for r in latest.collect()}
    assert k[("a", "kind")]["data_type"] == "geometry" and k[("a", "kind")]["revisions"] == 2
    issues = {(r["table_key"], r["column_name"], r["issue"]) for r in D.dictionary_issues(latest).collect()}
    assert ("a", "kind", "no_type") in issues
    assert ("f", "p", "missing_parent") in issues


def test_graphs(spark):
    latest = D.latest_entries(entries(spark))
    specs = D.dictionary_specs(latest, D.dictionary_issues(latest))
    order = {r["table_key"]: (r["parents"], r["level"]) for r in G.generation_order(specs).collect()}
    assert order["e"] == (0, 0) and order["b"][1] is None and order["c"][1] is None
    assert order["a"][1] is None and order["d"][1] is None and order["f"][1] is None
    cyc = {r["table_key"]: (r["cycle_id"], r["size"]) for r in G.reference_cycles(specs).collect()}
    assert cyc == {"b": ("b", 2), "c": ("b", 2)}
    groups = {r["table_key"]: (r["group_id"], r["group_size"]) for r in G.table_groups(specs).collect()}
    assert groups["d"] == ("a", 4) and groups["e"] == ("e", 1)
    clo = {(r["table_key"], r["ancestor"]): r["distance"] for r in G.reference_closure(specs).collect()}
    assert clo[("d", "c")] == 3 and clo[("b", "b")] == 2 and ("f", "missing") not in clo


def test_type_families(spark):
    df = spark.createDataFrame([(" Decimal(10,2) ",), ("DateTime",), ("yes/no",), (None,), ("geometry",)], "data_type string")
    fam = {r["data_type"]: r["family"] for r in D.type_mapping(df).collect()}
    assert fam == {" Decimal(10,2) ": "decimal", "DateTime": "timestamp", "yes/no": "boolean", None: None, "geometry": None}


def test_revisions_a_microsecond_apart_are_distinct(spark, tmp_path):
    row = ("x", "t", 1, "id", "int", True, True, None, None, None)
    times = [T1, T1 + dt.timedelta(microseconds=1), T1]
    batch = spark.createDataFrame([(*row, t) for t in times], SCHEMA)
    current, seen = VersionedTable(spark, str(tmp_path / "current")), AppendOnlyTable(spark, str(tmp_path / "seen"), ["entry_id"])
    D.merge_revisions(current, seen, batch)
    assert [r["revisions"] for r in D.latest_view(D.merge_revisions(current, seen, batch)).collect()] == [2]
