"""Lenient number parsing and the two rounding conventions of the reports.

Spark's ``cast`` throws on bad input under ANSI mode and ``try_cast`` accepts
forms such as ``1d`` or ``NaN``, so text is first checked against a plain
decimal pattern and only then converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
BRACKETED_NOTE = r"\([^\n]*?\)"  # shortest "(...)" span on one line
SURROUNDING_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space of any kind, not only the space character."""
    return F.regexp_replace(col, SURROUNDING_SPACE, "")


def clean_numeric(text: Column, missing_marker: str = "N/a") -> Column:
    """Parse a messy number: NULL when it holds ``missing_marker`` or is not a plain decimal.

    Bracketed notes such as ``(2025)`` and thousands separators are removed
    first, then surrounding white space.
    """
    body = strip_space(F.regexp_replace(F.regexp_replace(text, BRACKETED_NOTE, ""), ",", ""))
    parsed = F.when(body.rlike(PLAIN_DECIMAL), body.try_cast("double"))
    return F.when(text.isNull() | text.contains(missing_marker), F.lit(None).cast("double")).otherwise(parsed)


def round_half_even(x: Column, digits: int = 2) -> Column:
    """``rint(x * 10^d) / 10^d`` in double precision: halves go to the even neighbour."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_away(x: Column, digits: int = 2) -> Column:
    """SQL ``ROUND(x, d)``: halves go away from zero."""
    return F.round(x, digits)
