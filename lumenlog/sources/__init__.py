"""Readers and writers.

* ``tables`` - parquet tables by name inside a data folder.
* ``files`` - text lines and partitioned folders, written and read back.
* ``jdbc`` - parallel id-range reads and appends through Spark's JDBC source.
"""

from lumenlog.sources.files import read_lines, read_partitioned, write_lines, write_partitioned
from lumenlog.sources.tables import read_table as read_parquet_table

__all__ = [
    "read_lines",
    "read_parquet_table",
    "read_partitioned",
    "write_lines",
    "write_partitioned",
]
