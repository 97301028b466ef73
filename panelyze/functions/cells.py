"""Parsing and casting of measure cells and other text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelyze.schemas import TIER_ORDER, VALUE_TYPE

# A plain decimal number: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell_value(raw: Column | str) -> Column:
    """Exact DECIMAL(38,4) value of a text cell, rounded half up; null when the
    trimmed text is not a plain decimal number (empty, '..', 'NA', other text)."""
    text = F.trim(_col(raw))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(VALUE_TYPE))


def is_unparsable(raw: Column | str) -> Column:
    """True for a non-null cell that holds no value."""
    return _col(raw).isNotNull() & cell_value(raw).isNull()


def compat_float(value: Column | str) -> Column:
    """The value rounded to the nearest 32-bit float, ties to even.

    The decimal goes through its text form so that the float is rounded once,
    from the exact value, as a text-to-float parse does.
    """
    return _col(value).cast("string").try_cast("float")


def compat_measure(value: Column | str, scale: int) -> Column:
    """Reproduce the lossy cast through a 32-bit float into DECIMAL(16, scale).

    The float is rounded half up to ``scale`` places; values that do not fit
    sixteen digits become null rather than raising, whatever the ANSI setting.
    """
    return compat_float(value).try_cast(f"decimal(16,{scale})")


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous * 100 as a double; null when previous is
    null or zero. A negative base keeps its sign."""
    cur, prev = _col(current), _col(previous)
    return F.when(prev != 0, (cur - prev).cast("double") / prev.cast("double") * F.lit(100.0))


def tier_rank(tier: Column | str) -> Column:
    """Position of an income tier from lowest (1) to highest (4); 5 for others and null."""
    expr = F.lit(len(TIER_ORDER) + 1)
    for position, label in reversed(list(enumerate(TIER_ORDER, start=1))):
        expr = F.when(_col(tier) == label, F.lit(position)).otherwise(expr)
    return expr


def strip_white(text: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")
