"""Typed records from delimited text under a declared schema.

A line is split on one delimiter (trailing empty fields dropped) and field i
of the line feeds field i of the schema.  String fields are taken verbatim
(quotes are ordinary characters, an empty field stays empty); numeric fields
must match their format exactly, optionally ignoring surrounding spaces.  A
line parses when it has at least as many fields as the schema and every
numeric field converts; extra fields are ignored.  Rejected lines keep the
first reason: ``short`` or ``bad_<field>``.
"""

from __future__ import annotations

import dataclasses
import typing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlog.functions.fields import field, split_fields
from lumenlog.functions.numbers import decimal_number, strict_int, strict_long, trimmed_int, trimmed_long

_PY_TYPES = {int: T.IntegerType(), float: T.DoubleType(), str: T.StringType()}


def schema_of(record_type: type, overrides: dict[str, T.DataType] | None = None) -> T.StructType:
    """A StructType from a dataclass, fields in declaration order.

    ``int`` maps to INT, ``float`` to DOUBLE and ``str`` to STRING; use
    ``overrides`` for BIGINT fields.  The order is the declared one, never
    alphabetical, and no type is widened by looking at data.
    """
    hints = typing.get_type_hints(record_type)
    fields = []
    for f in dataclasses.fields(record_type):
        dtype = (overrides or {}).get(f.name) or _PY_TYPES[hints[f.name]]
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def _convert(text: Column, dtype: T.DataType, trim: bool) -> Column | None:
    if isinstance(dtype, T.StringType):
        return None
    if isinstance(dtype, T.LongType):
        return trimmed_long(text) if trim else strict_long(text)
    if isinstance(dtype, T.IntegerType):
        return trimmed_int(text) if trim else strict_int(text)
    if isinstance(dtype, T.DoubleType):
        return decimal_number(text)
    raise TypeError(f"unsupported field type {dtype}")


def parse_delimited(lines: DataFrame, sep: str, schema: T.StructType, text: str = "line", trim_numbers: bool = True, keep_line: bool = False) -> DataFrame:
    """Parse ``text`` into the schema's columns plus a ``reason`` (null when parsed)."""
    extra = [text] if keep_line else []
    # split once in its own projection; every field below reads the array
    lines = lines.select(*extra, split_fields(F.col(text), sep).alias("_parts"))
    parts = F.col("_parts")
    cols = []
    checks = []
    for i, f in enumerate(schema.fields, start=1):
        raw = field(parts, i)
        conv = _convert(raw, f.dataType, trim_numbers)
        if conv is None:
            cols.append(raw.alias(f.name))
        else:
            cols.append(conv.alias(f.name))
            checks.append(f.name)
    parsed = lines.select(*extra, F.size(parts).alias("_n"), *cols)
    reason = F.when(F.col("_n") < F.lit(len(schema.fields)), F.lit("short"))
    for name in checks:
        reason = reason.when(F.col(name).isNull(), F.lit(f"bad_{name}"))
    return parsed.withColumn("reason", reason).drop("_n")


def rows_where(parsed: DataFrame, condition: Column, *cols: str) -> DataFrame:
    """``cols`` of the rows that meet a condition on parsed columns.

    A plain filter would be pushed below the split and split each line again.
    """
    return parsed.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def parsed_rows(lines: DataFrame, sep: str, schema: T.StructType, trim_numbers: bool = True) -> DataFrame:
    """Only the lines that parse, with the schema's columns."""
    parsed = parse_delimited(lines, sep, schema, trim_numbers=trim_numbers)
    return rows_where(parsed, F.col("reason").isNull(), *schema.fieldNames())


def rejected_lines(lines: DataFrame, sep: str, schema: T.StructType, text: str = "line", trim_numbers: bool = True) -> DataFrame:
    """The lines that don't parse, with their ``reason``."""
    parsed = parse_delimited(lines, sep, schema, text, trim_numbers, keep_line=True)
    return rows_where(parsed, F.col("reason").isNotNull(), text, "reason")
