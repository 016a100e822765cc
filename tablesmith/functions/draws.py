"""Deterministic per-row random draws.

Every generated value is a pure function of (seed, table, column, row key),
so a table comes out identical however Spark splits it into partitions and
however often a task is retried. The draw text is ``seed|table|column|key``
(optionally followed by ``|tag`` for extra draws of the same cell); its MD5
digest is cut to the first 13 hex digits, giving an integer ``h`` in
``[0, 2^52)`` and a uniform ``u = h / 2^52`` in ``[0, 1)``.

All of this stays inside Spark's built-in expressions (``md5``, ``conv``),
so it runs in whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^52: the range of a 13-hex-digit draw.
DRAW_RANGE = 1 << 52


def _text(v) -> Column:
    return v if isinstance(v, Column) else F.lit(str(v))


def draw_text(seed, table, column, key: Column, *tags) -> Column:
    """The text hashed for one draw: ``seed|table|column|key[|tag...]``.

    ``table`` and ``column`` are names, or columns holding them when one job
    draws values for many tables at once."""
    parts = [_text(seed), _text(table), _text(column), key.cast("string")]
    parts += [t if isinstance(t, Column) else F.lit(str(t)) for t in tags]
    return F.concat_ws("|", *parts)


def hash_draw(text: Column) -> Column:
    """Integer draw ``h`` in [0, 2^52): the first 13 hex digits of MD5(text)."""
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def uniform_draw(text: Column) -> Column:
    """Uniform draw ``u = h / 2^52`` in [0, 1), exact in a double."""
    return hash_draw(text).cast("double") / F.lit(float(DRAW_RANGE))


def md5_hex(text: Column) -> Column:
    return F.md5(text)
