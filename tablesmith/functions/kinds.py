"""Column kinds: map one declared column to Spark SQL.

A column is a dict such as ``{"name": "age", "kind": "integer", "min": 18,
"max": 80}``. Each kind turns the row key into a value by hashing, so every
row costs a few built-in function calls. Parameters are written into the SQL,
or kept as data, so that one query generates many tables of the same shape.

The kinds that pick words (``person_name``, ``email``, ``words``) compute a
1-based word position here; :mod:`tablesmith.operators.generate` looks the
words up in the word bank.

Numbers whose bounds have more decimals than the column are null.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import types as T

from tablesmith.functions.draws import DRAW_RANGE

# The thirteen column kinds a spec may declare.
KNOWN_KINDS = (
    "sequence", "integer", "decimal", "boolean", "choice", "date", "timestamp",
    "pattern", "uuid", "person_name", "email", "words", "reference",
)

# Letters a '?' placeholder of a pattern draws from.
PATTERN_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Word-bank list names used by the word kinds.
FIRST_NAMES, LAST_NAMES, WORDS = "first_name", "last_name", "word"


@dataclass(frozen=True)
class WordDraw:
    """A word to look up: column ``slot`` holds its 1-based position in
    ``list_name``, computed by ``sql``; column ``<slot>_word`` gets the word."""

    slot: str
    list_name: str
    sql: str


@dataclass(frozen=True)
class KindPlan:
    """The SQL of one output column, and the words it needs looked up first."""

    name: str
    sql: str
    words: tuple[WordDraw, ...]


def _str(v) -> str:
    """A SQL string literal for any text (hex-encoded, so no quoting issues)."""
    return f"decode(unhex('{str(v).encode('utf-8').hex()}'), 'UTF-8')" if str(v) else "''"


class Literals:
    """Writes the constants of a column into its SQL."""

    def text(self, v: str) -> str:
        return _str(v)

    def number(self, v: int) -> str:
        return f"CAST({v} AS BIGINT)"

    def share(self, v: float) -> str:
        return f"{v!r}D"

    def texts(self, values: list) -> str:
        return f"array({', '.join(map(_str, values))})"

    def numbers(self, values: list) -> str:
        return f"array({', '.join(map(self.number, values))})"


class Parameters(Literals):
    """Keeps the constants of a table aside, as data, and refers to them by
    their place. Tables that differ in constants only then have the same SQL."""

    def __init__(self) -> None:
        self.values: dict[str, list] = {"p_text": [], "p_number": [], "p_share": [], "p_texts": [], "p_numbers": []}

    def _keep(self, column: str, v) -> str:
        self.values[column].append(v)
        return f"{column}[{len(self.values[column]) - 1}]"

    def text(self, v: str) -> str:
        return self._keep("p_text", str(v))

    def number(self, v: int) -> str:
        if not -(1 << 63) <= v < 1 << 63:
            raise OverflowError(f"{v} does not fit 64 bits")
        return self._keep("p_number", int(v))

    def share(self, v: float) -> str:
        return self._keep("p_share", float(v))

    def texts(self, values: list) -> str:
        return self._keep("p_texts", [str(v) for v in values])

    def numbers(self, values: list) -> str:
        return self._keep("p_numbers", [int(v) for v in values])


def md5_draw(prefix: str, key: str, *tags) -> str:
    """``h`` in [0, 2^52) from the text ``prefix|key[|tag...]``; any database with MD5 can repeat it."""
    tail = "".join(f", '{t}'" for t in tags)
    return f"CAST(conv(substring(md5(concat_ws('|', {prefix}, CAST({key} AS STRING){tail})), 1, 13), 16, 10) AS BIGINT)"


def xxhash_draw(prefix: str, key: str, *tags) -> str:
    """``h`` in [0, 2^52) from Spark's 64-bit hash; several times as fast, with other values."""
    return f"(xxhash64({prefix}, CAST({key} AS BIGINT), '{'|'.join(map(str, tags))}') & {DRAW_RANGE - 1}L)"


#: How a cell's random number is drawn, by the name that callers choose it by.
DRAWS = {"md5": md5_draw, "xxhash64": xxhash_draw}


def _num(x) -> Decimal:
    return Decimal(str(x))


def _get(col: dict, key: str, default):
    return default if col.get(key) is None else col[key]


def decimal_type_for(col: dict) -> T.DecimalType:
    scale = int(_get(col, "scale", 2))
    hi = max(abs(_num(col["min"])), abs(_num(col["max"])))
    digits = len(str(int(hi))) if hi >= 1 else 1
    return T.DecimalType(min(38, max(digits + scale, 10)), scale)


def _whole_units(col: dict, scale: int) -> tuple[int, int] | None:
    """The bounds in units of the last decimal, or None if a bound has more decimals than that."""
    bounds = [_num(col[b]).scaleb(scale) for b in ("min", "max")]
    return None if any(b != b.to_integral_value() for b in bounds) else (int(bounds[0]), int(bounds[1]))


def _weighted_thresholds(weights) -> list:
    """Integer thresholds t_i such that ``u < cum_i / total`` iff ``h < t_i``.

    Weights are read as exact decimals, so shares compare as rationals."""
    fr = [Fraction(str(w)) for w in weights]
    total = sum(fr)
    out, acc = [], Fraction(0)
    for w in fr:
        acc += w
        out.append(math.ceil(acc * DRAW_RANGE / total))
    return out


#: A reference gives up looking for a parent row with a key only if it is this unlikely that there is one.
LEAST_CHANCE = 1e-18


class ColumnPlanner:
    """Builds the SQL of columns. ``seed`` and ``draw`` choose the random
    numbers, ``counts`` maps word lists to their sizes, and ``constants``
    decides whether parameters are written out or kept as data."""

    def __init__(self, seed, draw: str = "md5", counts: dict | None = None, constants: Literals | None = None):
        self.seed, self.draw, self.counts = seed, DRAWS[draw], counts or {}
        self.constants = constants or Literals()

    def plan(self, col: dict, key: str, table: str, parents: dict | None = None, slot_prefix: str = "") -> KindPlan:
        """``key`` is the SQL of the row key. ``parents`` maps table names to
        what :func:`tablesmith.operators.generate.parent_key` returns."""
        words: list[WordDraw] = []
        return KindPlan(col["name"], self._value(col, key, table, parents or {}, words, slot_prefix), tuple(words))

    def _prefix(self, table: str, col: dict) -> str:
        return self.constants.text(f"{self.seed}|{table}|{col['name']}")

    def _is_null(self, col: dict, key: str, prefix: str) -> str | None:
        share = float(_get(col, "null_fraction", 0))
        if share <= 0:
            return None
        return f"{self.draw(prefix, key, 'null')} < {self.constants.number(math.ceil(Fraction(share) * DRAW_RANGE))}"

    def _value(self, col: dict, key: str, table: str, parents: dict, words: list, slots: str) -> str:
        prefix = self._prefix(table, col)
        value = self._kind(col, key, prefix, parents, words, slots)
        null = self._is_null(col, key, prefix)
        return f"CASE WHEN {null} THEN NULL ELSE {value} END" if null else value

    def _word(self, list_name: str, h: str, words: list, slots: str) -> str:
        n = self.counts.get(list_name, 0)
        slot = f"__w_{slots}{len(words)}"
        words.append(WordDraw(slot, list_name, f"1 + {h} % {n}" if n else "CAST(NULL AS BIGINT)"))
        return f"`{slot}_word`"

    def _kind(self, col: dict, key: str, prefix: str, parents: dict, words: list, slots: str) -> str:
        c, kind, h = self.constants, col["kind"], self.draw(prefix, key)
        if kind == "sequence":
            return f"({c.number(int(_get(col, 'start', 1)))} + CAST({key} AS BIGINT) * {c.number(int(_get(col, 'step', 1)))})"
        if kind == "integer":
            units = _whole_units(col, 0)
            return f"({c.number(units[0])} + {h} % {c.number(units[1] - units[0] + 1)})" if units else "CAST(NULL AS BIGINT)"
        if kind == "decimal":
            dtype = decimal_type_for(col)
            units = _whole_units(col, dtype.scale)
            if units is None:
                return f"CAST(NULL AS DECIMAL({dtype.precision}, {dtype.scale}))"
            least, steps = units[0], units[1] - units[0] + 1
            if max(abs(least), steps) < 1 << 62:
                drawn = f"CAST({c.number(least)} + {h} % {c.number(steps)} AS DECIMAL(20, 0))"
            else:
                drawn = f"(CAST({c.text(str(least))} AS DECIMAL(38, 0)) + {h} % CAST({c.text(str(steps))} AS DECIMAL(38, 0)))"
            return f"CAST({drawn} * CAST('1E-{dtype.scale}' AS DECIMAL({dtype.scale + 1}, {dtype.scale})) AS DECIMAL({dtype.precision}, {dtype.scale}))"
        if kind == "boolean":
            return f"({h} < {c.number(math.ceil(Fraction(float(_get(col, 'p', 0.5))) * DRAW_RANGE))})"
        if kind == "choice":
            values = c.texts(col["values"])
            if not col.get("weights"):
                return f"element_at({values}, CAST({h} % {c.number(len(col['values']))} + 1 AS INT))"
            below = c.numbers(_weighted_thresholds(col["weights"]))
            last = len(col["values"]) - 1
            whens = " ".join(f"WHEN {h} < {below}[{i}] THEN {values}[{i}]" for i in range(last))
            return f"(CASE {whens} ELSE {values}[{last}] END)" if whens else f"{values}[0]"
        if kind == "date":
            lo, hi = (dt.date.fromisoformat(str(col[b])) for b in ("min", "max"))
            return f"date_add(DATE'1970-01-01', CAST({c.number((lo - dt.date(1970, 1, 1)).days)} + {h} % {c.number((hi - lo).days + 1)} AS INT))"
        if kind == "timestamp":
            lo, hi = (dt.datetime.fromisoformat(str(col[b])) for b in ("min", "max"))
            first = (lo - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1)
            return f"timestampadd(SECOND, {c.number(first)} + {h} % {c.number(int((hi - lo).total_seconds()) + 1)}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"
        if kind == "pattern":
            pieces = []
            for j, ch in enumerate(str(col["format"])):
                if ch == "#":
                    pieces.append(f"CAST({self.draw(prefix, key, j)} % 10 AS STRING)")
                elif ch == "?":
                    pieces.append(f"substring('{PATTERN_LETTERS}', CAST({self.draw(prefix, key, j)} % 26 + 1 AS INT), 1)")
                else:
                    pieces.append(_str(ch))
            return f"concat({', '.join(pieces)})" if pieces else "''"
        if kind == "uuid":
            if self.draw is md5_draw:
                m = f"md5(concat_ws('|', {prefix}, CAST({key} AS STRING)))"
            else:
                m = f"concat({', '.join(f"lpad(lower(hex({self.draw(prefix, key, part)})), 13, '0')" for part in 'abc')})"
            return f"concat_ws('-', substring({m}, 1, 8), substring({m}, 9, 4), substring({m}, 13, 4), substring({m}, 17, 4), substring({m}, 21, 12))"
        if kind in ("person_name", "email"):
            first = self._word(FIRST_NAMES, h, words, slots)
            last = self._word(LAST_NAMES, self.draw(prefix, key, "last"), words, slots)
            return f"concat({first}, ' ', {last})" if kind == "person_name" else f"concat(lower({first}), '.', lower({last}), '@example.com')"
        if kind == "words":
            drawn = [self._word(WORDS, self.draw(prefix, key, i), words, slots) for i in range(1, int(_get(col, "count", 1)) + 1)]
            return f"concat_ws(' ', {', '.join(drawn)})"
        if kind == "reference":
            return self._reference(h, parents.get(col["table"]), col["table"], words, slots)
        raise ValueError(f"unknown column kind: {kind!r}")

    def _reference(self, h: str, parent: dict | None, table: str, words: list, slots: str) -> str:
        """The key of a drawn parent row, by the formula of the parent's key
        column. Where that row has no key, the next row that has one is taken."""
        if parent is None or not parent["rows"] or parent.get("key") is None:
            return "CAST(NULL AS BIGINT)"
        key, share = parent["key"], float(_get(parent["key"], "null_fraction", 0))
        if share >= 1:
            return "CAST(NULL AS BIGINT)"
        rows = self.constants.number(parent["rows"])
        row = f"({h} % {rows})"
        if share > 0:
            tries = min(parent["rows"], math.ceil(math.log(LEAST_CHANCE) / math.log(share)))
            null = self._is_null(key, "a.row", self._prefix(table, key))
            row = (f"aggregate(sequence(1, {tries}), named_struct('row', {row}, 'open', true), "
                   f"(a, i) -> CASE WHEN NOT a.open THEN a WHEN {null} THEN named_struct('row', (a.row + 1) % {rows}, 'open', true) "
                   f"ELSE named_struct('row', a.row, 'open', false) END, a -> CASE WHEN NOT a.open THEN a.row END)")
        there = {**key, "null_fraction": 0}
        above = {key["table"]: parent.get("parent")} if key["kind"] == "reference" else {}
        value = self._value(there, row, table, above, words, slots)
        return f"CASE WHEN {row} IS NOT NULL THEN {value} END" if share > 0 else value


def column_type(col: dict) -> str:
    """The SQL type of a column; references are taken to refer to a sequence."""
    if col["kind"] == "decimal":
        return decimal_type_for(col).simpleString()
    whole = dict.fromkeys(("sequence", "integer", "reference"), "bigint")
    return (whole | {"boolean": "boolean", "date": "date", "timestamp": "timestamp_ntz"}).get(col["kind"], "string")
