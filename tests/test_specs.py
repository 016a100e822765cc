from pyspark.sql import functions as F

from tablesmith.functions.jsontext import canonical_json_text
from tablesmith.jobs.specs import SpecSet
from tablesmith.sources.specs import resolve_spec_defaults, spec_columns_flat, spec_file_pickup

SCHEMA = "file_id bigint, path string, size_bytes bigint, modified_at timestamp, body string"


def files(spark, rows):
    import datetime as dt

    return spark.createDataFrame([(i, p, 0, dt.datetime(2026, 1, 1), b) for i, (p, b) in enumerate(rows)], SCHEMA)


def test_strict_json():
    assert canonical_json_text('{"a": 1, "a": 2}') == '{"a":2}'
    assert canonical_json_text("﻿{}") is None
    assert canonical_json_text('{"a": NaN}') is None
    assert canonical_json_text('  {"n": 1.50, "m": 1e3}\n') == '{"n":1.50,"m":1e3}'
    assert canonical_json_text("[1,2]") == "[1,2]"
    assert canonical_json_text('{"a": 1} x') is None
    assert canonical_json_text(None) is None


def test_pickup_rules(spark):
    f = files(spark, [("/d/a.json", "{}"), ("/d/.h.json", "{}"), ("/d/B.JSON", "{}"), ("/d/n.txt", "x"),
                      ("/d/sub/c.json", "{}"), ("/d/_u.json", "")])
    r = {x["file_name"]: (x["dir_path"], x["picked_up"], x["reason"]) for x in spec_file_pickup(f).collect()}
    assert r["a.json"] == ("/d", True, None)
    assert r[".h.json"] == ("/d", False, "hidden")
    assert r["B.JSON"] == ("/d", False, "not_json_name")
    assert r["c.json"] == ("/d/sub", True, None)
    assert r["_u.json"] == ("/d", True, None)


def test_defaults_and_odd_values(spark):
    # Made-up spec bodies with odd values.
    f = files(spark, [
        ("/d/a.json", '{"columns": [{"name": "x", "kind": "sequence"}]}'),
        ("/d/b.json", '{"name": null, "num_rows": "0007", "file_format": "CSV", "columns": null}'),
        ("/d/c.json", '{"name": 5, "num_rows": 7.0, "columns": {}}'),
        ("/d/d.json", '{"num_rows": -3}'),
        ("/d/e.json", '[{"name": "x"}]'),
        ("/d/f.json", None),
        ("/d/g.json", '{"num_rows": 99999999999999999999}'),
    ])
    r = {x["spec_path"]: x for x in resolve_spec_defaults(f).collect()}
    a = r["/d/a.json"]
    assert (a["parsed"], a["name"], a["num_rows"], a["file_format"], a["line_ending"], a["n_columns"]) == (True, "data", 1, "csv", "unix", 1)
    b = r["/d/b.json"]
    assert (b["name"], b["num_rows"], b["file_format"], b["n_columns"]) == ("data", 7, "CSV", 0)
    c = r["/d/c.json"]
    assert (c["name"], c["num_rows"], c["n_columns"]) == (None, None, None)
    assert r["/d/d.json"]["num_rows"] is None
    assert r["/d/e.json"]["parsed"] is False and r["/d/e.json"]["name"] is None
    assert r["/d/f.json"]["parsed"] is False
    assert r["/d/g.json"]["num_rows"] is None


def test_specs_of_one_file_are_parsed_by_several_tasks(spark):
    stored = files(spark, [(f"/d/{i}.json", "{}") for i in range(100)]).coalesce(1)
    tasks = SpecSet(stored).resolved.select(F.input_file_name()).distinct().count()
    assert tasks == spark.sparkContext.defaultParallelism
