"""Dotted IP text to a number.

The address is split on ``.`` with trailing empty fields dropped.  When at
least one field remains and every field is made of ASCII digits, the number is
the left fold ``n = (n << 8) | field`` in 64-bit arithmetic with no range
check, so ``1.2.3`` is 66051 and ``1.1.1.256`` is 16843008.  Anything else
(empty fields, spaces, IPv6, ``-``) gives null.  A field too long for a 64-bit
integer also gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# digits, then any number of ".digits" groups, then only trailing dots
_DOTTED_DIGITS = r"^[0-9]+(\.[0-9]+)*\.*\z"


def ip_to_number(ip: Column | str) -> Column:
    c = F.col(ip) if isinstance(ip, str) else ip
    parts = F.split(F.rtrim(c, F.lit(".")), r"\.", -1)
    folded = F.aggregate(
        parts,
        F.lit(0).cast("long"),
        lambda acc, x: F.shiftleft(acc, 8).bitwiseOR(x.try_cast("long")),
    )
    return F.when(c.rlike(_DOTTED_DIGITS), folded)
