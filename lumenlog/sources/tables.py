"""Source tables by name: Parquet files of one folder, or separate paths to Parquet or plain text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Where tables lie: a folder with ``<name>.parquet`` for each, or each table's own path.
Sources = str | Mapping[str, str]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sources: Sources, name: str) -> DataFrame:
    """Read one named table; Catalyst prunes columns and pushes filters.

    With a mapping, a path that ends in ``.parquet`` is a Parquet table and any
    other one holds plain text files.
    """
    path = table_path(sources, name) if isinstance(sources, str) else sources[name]
    return spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else read_text_table(spark, path, name)


def read_text_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Lines of text files with the columns of table ``name``.

    Lines end at LF, CR LF or CR.  Files hold no ids or times: each line is a
    record of its own, numbered by its place in the files, and times are null.
    """
    place = F.monotonically_increasing_id()
    columns = {
        "visit_log": [place.alias("visit_id"), *(F.lit(None).cast("timestamp").alias(c) for c in ("visited_at", "received_at")), F.col("value").alias("url")],
        "access_lines": [place.alias("seq_no"), F.lit(None).cast("timestamp").alias("received_at"), F.col("value").alias("line")],
        "note_lines": [F.xxhash64("_metadata.file_path").alias("file_id"), place.alias("line_no"), F.col("value").alias("line")],
    }
    return spark.read.text(path).select(*columns.get(name, [F.col("value").alias("line")]))


# Declared schemas of the raw tables, used where a reader cannot infer them
# (streaming sources) and as documentation of the inputs.
VISIT_LOG_SCHEMA = "visit_id BIGINT, visited_at TIMESTAMP, received_at TIMESTAMP, url STRING"
ACCESS_LINES_SCHEMA = "seq_no BIGINT, received_at TIMESTAMP, line STRING"
IP_RULES_SCHEMA = "line STRING"
NOTE_LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, line STRING"
TEACHER_LINES_SCHEMA = "line STRING"
SCORE_LINES_SCHEMA = "line STRING"
ACCESS_RESULTS_SCHEMA = "seq_no BIGINT, received_at TIMESTAMP, status INT, sent_bytes BIGINT"
USER_ROWS_SCHEMA = "id BIGINT, name STRING, age INT, city STRING, created_at TIMESTAMP"
