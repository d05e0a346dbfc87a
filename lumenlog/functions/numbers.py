"""Strict number parsing for delimited text fields.

Spark's own casts accept more than the record formats allow (surrounding
whitespace, ``+`` signs, exponents, ``NaN``), and in ANSI mode they abort the
job on bad text.  These helpers first check the text against the accepted
format and then use ``try_cast``, so a bad field becomes null (and the caller
rejects the line) and an out-of-range number never wraps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# optional minus sign, then ASCII digits only
_INTEGER = r"^-?[0-9]+\z"
# optional sign, digits with an optional fraction, or a bare fraction
_DECIMAL = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_int(col: Column | str) -> Column:
    """32-bit integer from text that is exactly ``-?[0-9]+``; else null."""
    c = _c(col)
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def strict_long(col: Column | str) -> Column:
    """64-bit integer from text that is exactly ``-?[0-9]+``; else null."""
    c = _c(col)
    return F.when(c.rlike(_INTEGER), c.try_cast("long"))


def _strip_spaces(c: Column) -> Column:
    # Spark's one-argument trim removes only U+0020 spaces
    return F.trim(c)


def trimmed_int(col: Column | str) -> Column:
    """32-bit integer, ignoring surrounding ASCII spaces."""
    return strict_int(_strip_spaces(_c(col)))


def trimmed_long(col: Column | str) -> Column:
    """64-bit integer, ignoring surrounding ASCII spaces."""
    return strict_long(_strip_spaces(_c(col)))


def decimal_number(col: Column | str) -> Column:
    """Decimal text (surrounding ASCII spaces ignored) as a double; else null."""
    c = _strip_spaces(_c(col))
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))
