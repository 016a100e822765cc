"""Stored intermediate tables."""

from __future__ import annotations

import os

import pytest

from tablesmith.session import intermediate_tables, materialize


def folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_intermediate_tables_go_and_kept_ones_stay(spark):
    before = materialize(spark.range(3), "before")
    with intermediate_tables(spark):
        step = materialize(before.filter("id > 0"), "step")
        gone = folder(step)
        result = materialize(step.selectExpr("id * 2 AS id"), "result", keep=True)
    assert not os.path.exists(gone)
    assert sorted(r.id for r in result.collect()) == [2, 4]
    assert before.count() == 3


def test_intermediate_tables_go_after_an_error(spark):
    with pytest.raises(ZeroDivisionError), intermediate_tables(spark):
        gone = folder(materialize(spark.range(3), "step"))
        1 / 0
    assert not os.path.exists(gone)
    assert os.path.exists(folder(materialize(spark.range(3), "after")))
