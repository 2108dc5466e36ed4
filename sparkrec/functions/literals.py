"""Decoding of Python-literal list cells (cast, crew, keywords, genres).

The catalog exports store lists of dicts as Python literals: single or double
quotes, bare ``None``/``True``, ``\\x``/``\\u`` escapes.  Plain cells, lists of
flat dicts with single-quoted texts and whole numbers, mean the same to
``from_json`` and stay in the JVM.  On the others it would null a whole cell,
silently, so these alone are parsed exactly with ``ast.literal_eval`` inside an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY = T.StructType([T.StructField("name", T.StringType()), T.StructField("job", T.StringType())])
DECODED = T.StructType([
    T.StructField("entries", T.ArrayType(ENTRY)),
    T.StructField("ok", T.BooleanType()),
])

# Possessive repeats keep the match linear and its stack flat on cells of any length.
_STRING = r"""'[^'"\\\x00-\x1F]*+'"""
_PAIR = rf"{_STRING}: (?:{_STRING}|0|[1-9][0-9]{{0,17}}+)"
_DICT = rf"\{{{_PAIR}(?:, {_PAIR})*+\}}"
PLAIN_CELL = rf"\A\[(?:{_DICT}(?:, {_DICT})*+)?+\]\z"


def _text(value):
    if value is None:
        return None
    # Escapes can spell UTF-16 halves: pairs become one character, lone halves a replacement mark.
    return str(value).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def decode_cell(cell):
    """(entries, ok) for one cell; entries are the dict items as (name, job)."""
    if cell is None or cell == "":
        return [], True
    try:
        parsed = ast.literal_eval(cell)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return [], False
    if not isinstance(parsed, list):
        return [], True
    entries = [
        {"name": _text(item.get("name")), "job": _text(item.get("job"))}
        for item in parsed
        if isinstance(item, dict)
    ]
    return entries, True


@F.pandas_udf(DECODED)
def _decode_udf(cells: pd.Series) -> pd.DataFrame:
    decoded = [decode_cell(None if c is None or (isinstance(c, float) and c != c) else c) for c in cells]
    return pd.DataFrame({"entries": [d[0] for d in decoded], "ok": [d[1] for d in decoded]})


def is_plain(col: Column) -> Column:
    """Whether a literal cell can be read as JSON with single quotes."""
    return F.coalesce(col.rlike(PLAIN_CELL), F.lit(False))


def decode_entries(col: Column) -> Column:
    """struct<entries: array<struct<name, job>>, ok: boolean> for a literal cell."""
    native = F.struct(F.from_json(col, T.ArrayType(ENTRY)).alias("entries"), F.lit(True).alias("ok"))
    # Python sees a null in place of every plain cell.
    return F.when(is_plain(col), native).otherwise(_decode_udf(F.when(~is_plain(col), col)))


def names_of(entries: Column) -> Column:
    """The non-null ``name`` values of decoded entries, in order."""
    return F.filter(F.transform(entries, lambda e: e["name"]), lambda n: n.isNotNull())


def first_director(entries: Column) -> Column:
    """Name of the first entry whose job is exactly 'Director', else ''."""
    directors = F.filter(entries, lambda e: e["job"] == F.lit("Director"))
    return F.coalesce(F.try_element_at(directors, F.lit(1))["name"], F.lit(""))
