"""Strict JSON reading of spec bodies.

Spec files are hand-written and dirty. A body counts as JSON only when it is
exactly one RFC 8259 value (surrounding white space allowed, a byte-order
mark not); a repeated key keeps its last value. Spark's lenient parsers
accept more than that, so a small vectorized helper checks each body with
Python's standard parser and re-emits it in a canonical form: keys made
unique and numbers kept exactly as written. Everything else (defaults,
types, validation) is done on the canonical text with Spark's variant
functions.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's code with the function itself, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Number(str):
    """A JSON number kept as its original text."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)


def _dump(v) -> str:
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k) + ":" + _dump(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_dump(x) for x in v) + "]"
    if isinstance(v, _Number):
        return str.__str__(v)
    return json.dumps(v)


def canonical_json_text(body, decoder: json.JSONDecoder | None = None):
    """Canonical text of a strict JSON document, or None when it is not one."""
    if body is None:
        return None
    try:
        value = (decoder or _decoder()).decode(body)
    except (ValueError, RecursionError):
        return None
    return _dump(value)


@F.pandas_udf(T.StringType())
def canonical_json(bodies: pd.Series) -> pd.Series:
    decoder = _decoder()
    return bodies.map(lambda b: canonical_json_text(b, decoder))


def strict_json(body: Column) -> Column:
    """Variant of a strictly valid JSON body, else null."""
    return F.try_parse_json(canonical_json(body))
