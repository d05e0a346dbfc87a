"""Streaming jobs over the visit log.

Input: a folder of parquet files with the ``visit_log`` columns, read as a
stream.  ``work_dir`` holds the checkpoints and outputs of one job; reuse it
to resume where the job stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.timeutil import utc_hour
from lumenlog.operators.ranking import top_n_per_group
from lumenlog.operators.visits import parse_visits
from lumenlog.sources.tables import VISIT_LOG_SCHEMA
from lumenlog.streaming.common import RunningTable, keep_running, run_until_done, stream_table

LATE_AFTER_SECONDS = 2 * 3600


def _visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_visits(stream_table(spark, source_dir, VISIT_LOG_SCHEMA), "visited_at", "received_at")


# ---------------------------------------------------------------- ingest


def run_visit_ingest(spark: SparkSession, source_dir: str, work_dir: str) -> None:
    """Append each distinct well-formed visit to the clean table once; malformed rows to quarantine."""
    visits = _visits(spark, source_dir)
    clean = (
        visits.where(F.col("ok"))
        .dropDuplicates(["visit_id"])
        .select("visit_id", "visited_at", "received_at", "subject", "teacher")
    )
    raw = stream_table(spark, source_dir, VISIT_LOG_SCHEMA)
    bad = parse_visits(raw, "url", "received_at").where(~F.col("ok")).select("visit_id", "url", "received_at")
    q1 = (
        clean.writeStream.format("parquet")
        .option("checkpointLocation", f"{work_dir}/checkpoints/clean")
        .trigger(availableNow=True)
        .start(f"{work_dir}/clean")
    )
    q2 = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{work_dir}/checkpoints/quarantine")
        .trigger(availableNow=True)
        .start(f"{work_dir}/quarantine")
    )
    run_until_done(q1, q2)


def read_visit_ingest(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema("visit_id BIGINT, visited_at TIMESTAMP, received_at TIMESTAMP, subject STRING, teacher STRING").parquet(
        f"{work_dir}/clean"
    )


# ---------------------------------------------------------------- running counts


def count_table(work_dir: str) -> RunningTable:
    return RunningTable(f"{work_dir}/counts", "subject STRING, teacher STRING, cnt BIGINT", ["subject", "teacher"])


def run_subject_teacher_counts(spark: SparkSession, source_dir: str, work_dir: str) -> None:
    """Running visits per (subject, teacher); replays never count twice."""
    visits = _visits(spark, source_dir).where(F.col("ok")).dropDuplicates(["visit_id"])
    counts = visits.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("cnt"))
    keep_running(counts, count_table(work_dir), f"{work_dir}/checkpoints/counts")


def read_subject_teacher_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    return count_table(work_dir).current(spark)


# ---------------------------------------------------------------- hourly top three


def hourly_table(work_dir: str) -> RunningTable:
    """Visits per hour, subject and teacher; late ones in one row without these."""
    schema = "late BOOLEAN, hour TIMESTAMP, subject STRING, teacher STRING, cnt BIGINT"
    return RunningTable(f"{work_dir}/hourly", schema, ["late", "hour", "subject", "teacher"])


def run_hourly_top3_per_subject(spark: SparkSession, source_dir: str, work_dir: str) -> None:
    """Hourly visits per subject and teacher; late visits are counted apart.

    A visit is late when it has no visit time or was received more than two
    hours after it happened.  The cut-off is a property of each row, so the
    result does not depend on how rows are grouped into micro-batches.
    """
    visits = _visits(spark, source_dir).where(F.col("ok")).dropDuplicates(["visit_id"])
    lag = F.unix_micros("received_at") - F.unix_micros("visited_at")
    late = F.col("visited_at").isNull() | (lag > F.lit(LATE_AFTER_SECONDS * 1_000_000))
    keyed = visits.select(
        late.alias("late"),
        F.when(~late, utc_hour("visited_at")).alias("hour"),
        F.when(~late, F.col("subject")).alias("subject"),
        F.when(~late, F.col("teacher")).alias("teacher"),
    )
    counts = keyed.groupBy("late", "hour", "subject", "teacher").agg(F.count(F.lit(1)).alias("cnt"))
    keep_running(counts, hourly_table(work_dir), f"{work_dir}/checkpoints/hourly")


def read_hourly_top3_per_subject(spark: SparkSession, work_dir: str) -> DataFrame:
    """The three most visited teachers of every hour and subject so far."""
    on_time = hourly_table(work_dir).current(spark).where(~F.col("late"))
    ranked = top_n_per_group(on_time, ["hour", "subject"], [F.desc("cnt"), F.asc("teacher")], 3)
    return ranked.select("hour", "subject", "teacher", "cnt", "pos")


def read_late_visits(spark: SparkSession, work_dir: str) -> DataFrame:
    """Side output: how many distinct visits were excluded as late."""
    return hourly_table(work_dir).current(spark).where(F.col("late")).select(F.col("cnt").alias("late_visits"))
