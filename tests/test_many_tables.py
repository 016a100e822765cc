"""Many tables generated together, their references, and what happens to those that fail."""

import csv
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tablesmith.jobs import dictionary as jobs
from tablesmith.operators import dictionary as D
from tablesmith.operators.generate import WordBank, generate_columns, generate_table, parent_key

KEY = {"name": "id", "kind": "sequence"}
MANIFEST = ["name", "status", "rows_written"]


def write_specs(folder, specs):
    folder.mkdir(exist_ok=True)
    for i, spec in enumerate(specs):
        (folder / f"{i:03d}.json").write_text(json.dumps(spec))


def read_csv(path):
    rows = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(path / name, newline="") as f:
                rows += list(csv.DictReader(f))
    return rows


@pytest.mark.parametrize("share", [0.1, 0.5, 0.97, 1])
def test_references_skip_parent_rows_without_a_key(spark, share):
    for kind in ({"kind": "sequence", "start": 5}, {"kind": "uuid"}):
        columns = [{"name": "id", "null_fraction": share, **kind}]
        keys = {r["id"] for r in generate_table(spark, columns, 60, "p").collect()} - {None}
        child = [{"name": "p", "kind": "reference", "table": "p"}]
        used = {r["p"] for r in generate_table(spark, child, 300, "c", parents={"p": parent_key(columns, 60, "id")}).collect()}
        assert used <= keys if keys else used == {None}


def test_word_banks_of_any_size(spark):
    bank = WordBank.from_table(spark.range(30_000).select(F.lit("word").alias("list_name"), (F.col("id") + 1).alias("position"), F.concat(F.lit("w"), "id").alias("word")))
    out = generate_columns(spark.range(2000), "id", "t", [{"name": "w", "kind": "words", "count": 2}], wordbank=bank)
    words = [w for r in out.collect() for w in r["w"].split()]
    assert len(words) == 4000 and max(int(w[1:]) for w in words) > 29_000


def test_fast_draw_is_repeatable_and_even(spark):
    columns = [{"name": "n", "kind": "integer", "min": 1, "max": 4}, {"name": "m", "kind": "integer", "min": 1, "max": 4}, {"name": "u", "kind": "uuid"}]
    one, many = (generate_table(spark, columns, 20_000, "t", partitions=p, draw="xxhash64") for p in (1, 5))
    assert one.exceptAll(many).isEmpty() and one.select("u").distinct().count() == 20_000
    counts = [r["count"] for r in one.groupBy("n", "m").count().collect()]
    assert len(counts) == 16 and all(abs(c - 1250) < 7 * 1250**0.5 for c in counts)
    assert not one.exceptAll(generate_table(spark, columns, 20_000, "t", seed=1, draw="xxhash64")).isEmpty()


def test_written_dictionary_tables_have_no_orphans_and_planted_ones_are_counted(spark, tmp_path):
    # A made-up dictionary: keys that may be null, a key that is a reference, and two keys that refer to each other.
    schema = ("dictionary string, table_name string, ordinal int, column_name string, data_type string, required boolean, "
              "is_key boolean, allowed_values array<string>, references_table string, description string, revised_at timestamp")
    when = dt.datetime(2026, 1, 1)
    tables = [("teams", "bigint", None), ("people", "uuid", None), ("leads", "bigint", "teams"), ("ring a", "int", "ring.b"), ("ring.b", "int", "ring a")]
    rows = [("d/1", t, 1, "key", kind, False, True, None, parent, None, when) for t, kind, parent in tables]
    rows += [("d/1", "notes", 1, "key", "int", True, True, None, None, None, when)]
    rows += [("d/1", "notes", i, f"of {t}", kind, True, False, None, t, None, when) for i, (t, kind, _) in enumerate(tables, 2)]
    latest = D.latest_entries(spark.createDataFrame(rows, schema))
    plan = jobs.dictionary_plan(D.dictionary_specs(latest, D.dictionary_issues(latest)), 200)
    root = str(tmp_path / "out")
    assert jobs.write_dictionary_tables(plan, root, WordBank({}, {}), 200).isEmpty()
    found = {(r["table_name"], r["column_name"]): (r["orphans"], r["nulls"]) for r in jobs.written_references(plan, root).collect()}
    assert {k: v for k, v in found.items() if k[0] == "notes"} == {
        ("notes", "of teams"): (0, 0), ("notes", "of people"): (0, 0), ("notes", "of leads"): (0, 0), ("notes", "of ring a"): (0, 200), ("notes", "of ring.b"): (0, 200)}
    assert found["leads", "key"][0] == 0 and 0 < found["leads", "key"][1] < 60
    [folder] = (tmp_path / "out").glob("*/notes.json")
    (folder / "part-planted.json").write_text('{"key": 900, "of teams": 1000000, "of people": null}\n{"key": 901, "of teams": 1000000, "of people": "x"}\n')
    found = {r["column_name"]: (r["orphans"], r["nulls"]) for r in jobs.written_references(plan, root).filter("table_name = 'notes'").collect()}
    assert found["of teams"] == (2, 0) and found["of people"] == (1, 1) and found["of leads"] == (0, 0)
