"""White-space, case and token rules as native column expressions.

Python's ``str.isspace`` is the white-space rule of the source data; in Java
regular expressions it is ``\\p{IsWhite_Space}`` plus the four separator
controls U+001C..U+001F.  Spark's ``trim`` only removes ASCII spaces, so every
strip here goes through this class instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
NON_WS_RUN = r"[^\p{IsWhite_Space}\x{1C}-\x{1F}]+"
# Word tokens of the content index: runs of two or more letters, digits or underscores.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+$", "")


def title_key(col: Column) -> Column:
    """Lower-cased title with outer white space removed; inner characters stay."""
    return strip_ws(F.lower(col))


def name_token(col: Column) -> Column:
    """A name lower-cased with every white-space character removed."""
    return F.regexp_replace(F.lower(col), f"{WS}+", "")


def token_list(arr: Column) -> Column:
    """Name tokens of every element of an array of names."""
    return F.transform(arr, name_token)


def joined_tokens(arr: Column) -> Column:
    """Name tokens of an array joined by single spaces ('' for an empty array)."""
    return F.array_join(token_list(arr), " ")


def word_count(col: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.coalesce(F.regexp_count(col, F.lit(NON_WS_RUN)), F.lit(0)).cast("long")


def ws_tokens(col: Column) -> Column:
    """The text split on white space, without empty pieces."""
    return F.regexp_extract_all(col, F.lit(f"({NON_WS_RUN})"), 1)
