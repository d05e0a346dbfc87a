"""Line splitting with the semantics of a JVM ``String.split``.

Text inputs are split on one delimiter character.  Leading and inner empty
fields are kept, trailing empty fields are dropped, an empty string gives a
single empty field and a string made only of delimiters gives no fields.
Spark SQL's ``split`` keeps trailing empty fields, so the trailing delimiters
are trimmed first and the two edge cases are handled explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_REGEX_SPECIAL = ".$|()[{^?*+\\"


def _literal_regex(sep: str) -> str:
    """The delimiter as a regex: one character, backslash-escaped when special.

    This form keeps the JVM's single-character fast path for splitting.
    """
    if len(sep) != 1:
        raise ValueError("the delimiter must be a single character")
    return "\\" + sep if sep in _REGEX_SPECIAL else sep


def split_fields(col: Column | str, sep: str) -> Column:
    """Split ``col`` on the single character ``sep``, dropping trailing empties.

    ``"a  b"`` on a space gives ``["a", "", "b"]``, ``" a"`` gives
    ``["", "a"]``, ``"a b  "`` gives ``["a", "b"]``, ``""`` gives ``[""]`` and
    ``"   "`` gives ``[]``.  Null stays null.

    The trailing delimiters are trimmed and the rest split once; the only
    case that needs fixing afterwards is a non-empty text made of delimiters
    only, which trims to ``""`` and would split to ``[""]``.  The split
    appears in the first test of the ``CASE``, so Spark evaluates it once.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(F.rtrim(c, F.lit(sep)), _literal_regex(sep), -1)
    only_delimiters = (F.size(parts) == F.lit(1)) & (c != F.lit("")) & (F.get(parts, 0) == F.lit(""))
    return F.when(only_delimiters, F.array().cast("array<string>")).otherwise(parts)


def field(arr: Column, position: int) -> Column:
    """One-based field of a split array; null when the array is shorter."""
    return F.get(arr, position - 1)


def last_field(arr: Column) -> Column:
    """Last element of an array; null for an empty array."""
    return F.try_element_at(arr, F.lit(-1))
