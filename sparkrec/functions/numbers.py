"""Lenient number parsing for text exports.

ANSI casts reject ``'12.0'`` as a long, and Java's double parser accepts
``'1d'`` and ``'NaN'``; a decimal pattern check followed by ``try_cast`` keeps
exactly the plain finite decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Dates as the catalog accepts them: yyyy-mm-dd, yyyy-m-d or a bare year.
DATE_TEXT = r"^[0-9]{4}(-[0-9]{1,2}-[0-9]{1,2})?$"


def finite_number(col: Column) -> Column:
    """The value as a double when the text is a finite decimal number, else null.

    The pattern admits only plain decimals, so the cast cannot yield NaN; an
    exponent too large for a double (infinity) is the one remaining case.
    """
    text = strip_ws(col)
    value = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def integer_part(col: Column) -> Column:
    """Integer part (towards zero) of a finite decimal text, else null."""
    value = finite_number(col)
    return F.when(F.abs(value) < F.lit(9.2e18), value.cast("long"))


def number_or_zero(col: Column) -> Column:
    """A finite decimal as double, else 0.0."""
    return F.coalesce(finite_number(col), F.lit(0.0))


def release_year(col: Column) -> Column:
    """Year of a yyyy-mm-dd, yyyy-m-d or yyyy text that is a real date, else 0."""
    text = strip_ws(col)
    as_date = F.when(text.rlike(DATE_TEXT), text.try_cast("date"))
    return F.coalesce(F.year(as_date), F.lit(0)).cast("int")
