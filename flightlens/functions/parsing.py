"""Text-to-type conversion with strict, explicit validity rules.

A field is valid when it is null (empty) or converts to its type. The patterns
make the rules independent of the cast's own leniency: ``'1O.00'``, ``'NA'``,
``'12..0'`` or a date written with slashes are rejected, ``'-6.00'`` and
``'2400'`` are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns for the typed fields.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


# The white-space characters trimmed around values: space, tab, LF, VT, FF, CR.
WHITESPACE = " \t\n\u000b\f\r"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (space, tab, LF, VT, FF, CR)."""
    return F.btrim(c, F.lit(WHITESPACE))


def nullif_empty(c: Column) -> Column:
    """Empty text is null."""
    return F.when(c != "", c)


def typed_value(text: Column, kind: str) -> Column:
    """Convert a text field to its type; null when empty or not convertible."""
    if kind == "int":
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
    if kind == "decimal":
        value = text.try_cast("double")  # infinite when too large for a double
        return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
    if kind == "date":
        return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    if kind == "text":
        return text
    raise ValueError(f"unknown field kind {kind!r}")


def is_text_valid(text: Column, kind: str) -> Column:
    """True when the text is null or converts to ``kind``."""
    if kind == "text":
        return F.lit(True)
    return text.isNull() | typed_value(text, kind).isNotNull()
