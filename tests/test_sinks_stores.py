import glob
import os
import tempfile
from xml.etree import ElementTree

import pytest
from tablesmith.sinks.stores import AppendOnlyTable, VersionedTable

AWKWARD = [(0, "  padded  "), (1, 'say "hi", ok'), (2, None), (3, ""), (4, "first\nsecond")]


def xml_records(file: str) -> list[str]:
    with open(file, "rb") as f:
        data = f.read()
    assert data.startswith(b"<dataset>\r\n") and data.endswith(b"\r\n</dataset>\r\n")
    return [r.findtext("id") for r in ElementTree.fromstring(data)]


def test_append_only_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="ap-")
    t = AppendOnlyTable(spark, os.path.join(root, "t"), ["k"])
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert t.append_new(batch) == 2
    assert t.append_new(batch) == 0
    assert t.read().count() == 2


def test_versioned_table(spark):
    root = tempfile.mkdtemp(prefix="vt-")
    t = VersionedTable(spark, os.path.join(root, "t"))
    assert t.current() is None
    t.commit(spark.createDataFrame([(1,)], "x int"))
    t.commit(spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(r["x"] for r in t.current().collect()) == [2, 3]


def test_half_written_versions_do_not_count(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(3))
    (tmp_path / "v00002").mkdir()
    assert table.current().count() == 3
    assert table.commit(spark.range(5)).count() == 5
    (tmp_path / "v00003").rename(tmp_path / "v100000")
    table.commit(spark.range(7))
    assert table.versions() == [1, 100000, 100001] and table.current().count() == 7
