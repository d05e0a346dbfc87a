"""Daily-batch count tables that stay correct when batches are merged again.

The raw tables are cut into batches by the UTC day each row was received.
The first load takes all days in one pass.  Later the batch rows are written
once, partitioned by that day, so each merge reads only its own day.  Either
way the ``MergedCounts`` table never counts an id twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.timeutil import utc_day
from lumenlog.operators.upsert import MergedCounts
from lumenlog.plans.access import located_lines
from lumenlog.operators.visits import parse_visits
from lumenlog.session import scratch_path
from lumenlog.sources.tables import read_table


def merge_daily(spark: SparkSession, rows: DataFrame, table: MergedCounts, staging: str) -> DataFrame:
    """Merge ``rows`` (with a ``batch`` day column) day by day and return the table.

    An empty table is loaded in one pass instead.
    """
    if not table.batches():
        table.load(rows, "batch")
        return table.current()
    rows.hint("rebalance", "batch").write.mode("overwrite").partitionBy("batch").parquet(staging)
    staged = spark.read.schema(rows.schema).parquet(staging)
    # the day list is one row per day of the span, read from the folder names
    days = [r[0] for r in staged.select("batch").distinct().orderBy("batch").collect()]
    for day in days:
        table.merge(str(day), staged.where(F.col("batch") == F.lit(day)).drop("batch"))
    return table.current()


def province_daily_counts_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """(province, event day) hit counts merged from daily batches of received lines."""
    base = root or scratch_path(spark, "province-daily")
    lines = located_lines(read_table(spark, data_dir, "access_lines"), read_table(spark, data_dir, "ip_rules"), "event_time", "received_at")
    rows = lines.where(F.col("event_time").isNotNull()).select(
        "seq_no", "province", utc_day("event_time").alias("day"), utc_day("received_at").cast("string").alias("batch")
    )
    table = MergedCounts(spark, f"{base}/merged", ["province", "day"], "seq_no", count_col="hits")
    return merge_daily(spark, rows, table, f"{base}/staging").select("province", "day", "hits")


def subject_teacher_counts_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """(subject, teacher) visit counts merged from daily batches of received visits."""
    base = root or scratch_path(spark, "subject-teacher-merge")
    parsed = parse_visits(read_table(spark, data_dir, "visit_log"), "received_at").where(F.col("ok"))
    rows = parsed.select("visit_id", "subject", "teacher", utc_day("received_at").cast("string").alias("batch"))
    table = MergedCounts(spark, f"{base}/merged", ["subject", "teacher"], "visit_id")
    return merge_daily(spark, rows, table, f"{base}/staging").select("subject", "teacher", "cnt")
