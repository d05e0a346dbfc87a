"""Column expressions that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but these characters: space, tab, line feed,
#: vertical tab, form feed and carriage return.
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")


def row_key(df: DataFrame, id_col: str, text_col: str) -> Column:
    """A key that tells rows apart by id and whole text.

    Ids may repeat.  Rows that agree in both are interchangeable, so sharing a
    key does them no harm as long as results are functions of id and text.
    """
    return F.xxhash64(df[id_col], df[text_col], F.lit(17))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Catalyst may otherwise inline an expensive expression into a lambda that
    runs for every array element.
    """
    return F.transform(F.array(value), body)[0]


def likely_rows(rows: DataFrame, keys: DataFrame, key: str, bits: int = 1 << 22) -> DataFrame:
    """Rows whose ``key`` is probably in ``keys``; none that is gets lost.

    Keeps long texts out of the shuffle of a join that follows.  The bitmap
    that is broadcast has ``bits`` bits, whatever the number of keys.
    """
    place = F.pmod(F.col(key), F.lit(bits))
    spot = keys.select(place.alias("_place"))
    maps = spot.groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_map")
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_map", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, (bit % 8).cast("int")).bitwiseAND(F.lit(1)) == 1
    joined = rows.join(F.broadcast(maps), F.bitmap_bucket_number(place) == F.col("_bucket"))
    return joined.where(is_set).select(*rows.columns)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
