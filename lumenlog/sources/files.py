"""Text-line and partitioned-folder outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line (column ``value``).

    Lines are separated by ``\n`` only, so a carriage return inside a line
    stays part of it.
    """
    return spark.read.option("lineSep", "\n").text(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row of ``column`` into the folder ``path``.

    The frame is written as it is ordered: for a frame from ``orderBy`` the
    part files are numbered in order and each holds a sorted range, so reading
    the parts in name order gives the lines in order.  Earlier output at
    ``path`` is replaced.
    """
    df.select(column).write.mode("overwrite").text(path)


def folder_name(value: Column) -> Column:
    """``value``, or its beginning and a hash where it is too long for a folder name."""
    short = F.concat(F.substring(value, 1, 16), F.lit("-"), F.sha2(value, 256))
    # escaping may make three characters of every byte
    return F.when(F.octet_length(value) > 76, short).otherwise(value)


def write_partitioned(df: DataFrame, key: str, path: str, dir_column: str | None = None) -> None:
    """Write ``df`` with one directory per distinct value of ``key``.

    Rows are rebalanced by the key first, so that a key lies in few files and
    a large one is still written by several tasks.  Spark escapes characters that
    are unsafe in paths and reads them back unchanged.  When ``dir_column`` is
    given, the directories are named by that copy of the key while ``key``
    itself stays inside the data files, so values a path cannot carry (such
    as the empty string) still read back exactly.  Earlier output is replaced.
    """
    part_col = dir_column or key
    frame = df if dir_column is None else df.withColumn(dir_column, folder_name(df[key]))
    frame.hint("rebalance", part_col).write.mode("overwrite").partitionBy(part_col).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned folder with a declared schema (no type inference on keys)."""
    return spark.read.schema(schema).parquet(path)
