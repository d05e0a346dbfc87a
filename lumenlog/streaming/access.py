"""Streaming jobs over the access log, located against static IP rules.

The rules are a static table: they are validated once when a job starts and
joined to the stream with the bucketed range lookup.  Input lines arrive as
parquet files with the ``access_lines`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.timeutil import utc_day, utc_hour
from lumenlog.operators.access import parse_access
from lumenlog.operators.ranges import lookup, valid_rules
from lumenlog.operators.sessions import sessionize
from lumenlog.plans.access import CURATED_COLUMNS, CURATED_SCHEMA
from lumenlog.sources.tables import ACCESS_LINES_SCHEMA
from lumenlog.streaming.common import RunningTable, keep_running, run_until_done, stream_table

LATE_AFTER_SECONDS = 2 * 3600


def _parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_access(stream_table(spark, source_dir, ACCESS_LINES_SCHEMA), "received_at", "line")


def _located(spark: SparkSession, source_dir: str, ip_rules: DataFrame) -> DataFrame:
    rules, plan = valid_rules(ip_rules)
    accepted = _parsed(spark, source_dir).where(F.col("reason").isNull()).dropDuplicates(["seq_no"])
    return lookup(accepted, rules, plan)


def _late(col_time: str = "event_time") -> F.Column:
    lag = F.unix_micros("received_at") - F.unix_micros(col_time)
    return lag > F.lit(LATE_AFTER_SECONDS * 1_000_000)


# ---------------------------------------------------------------- province counts


def province_table(work_dir: str) -> RunningTable:
    return RunningTable(f"{work_dir}/provinces", "province STRING, cnt BIGINT", ["province"])


def run_province_counts(spark: SparkSession, source_dir: str, ip_rules: DataFrame, work_dir: str) -> None:
    """Running hits per province, each distinct line counted once."""
    counts = _located(spark, source_dir, ip_rules).groupBy("province").agg(F.count(F.lit(1)).alias("cnt"))
    keep_running(counts, province_table(work_dir), f"{work_dir}/checkpoints/provinces")


def read_province_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    return province_table(work_dir).current(spark)


# ---------------------------------------------------------------- hourly hits


def hourly_table(work_dir: str) -> RunningTable:
    """Hits per province and hour; late ones in one row without these."""
    schema = "late BOOLEAN, province STRING, hour TIMESTAMP, hits BIGINT"
    return RunningTable(f"{work_dir}/hourly", schema, ["late", "province", "hour"])


def run_province_hourly_hits(spark: SparkSession, source_dir: str, ip_rules: DataFrame, work_dir: str) -> None:
    """Hits per province and hour of event time; lines received over two hours late are counted apart."""
    lines = _located(spark, source_dir, ip_rules).where(F.col("event_time").isNotNull())
    late = _late()
    keyed = lines.select(
        late.alias("late"),
        F.when(~late, F.col("province")).alias("province"),
        F.when(~late, utc_hour("event_time")).alias("hour"),
    )
    counts = keyed.groupBy("late", "province", "hour").agg(F.count(F.lit(1)).alias("hits"))
    keep_running(counts, hourly_table(work_dir), f"{work_dir}/checkpoints/hourly")


def read_province_hourly_hits(spark: SparkSession, work_dir: str) -> DataFrame:
    return hourly_table(work_dir).current(spark).where(~F.col("late")).select("province", "hour", "hits")


def read_late_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """Side output: how many distinct lines were excluded as late."""
    return hourly_table(work_dir).current(spark).where(F.col("late")).select(F.col("hits").alias("late_lines"))


# ---------------------------------------------------------------- curated table


def run_access_curate(spark: SparkSession, source_dir: str, ip_rules: DataFrame, work_dir: str) -> None:
    """Curated, day-partitioned table and a quarantine, each line written exactly once."""
    parsed = _parsed(spark, source_dir)
    reason = F.coalesce(F.col("reason"), F.when(F.col("event_time").isNull(), F.lit("no_time")))
    parsed = parsed.withColumn("reason", reason)
    rules, plan = valid_rules(ip_rules)
    good = parsed.where(F.col("reason").isNull()).dropDuplicates(["seq_no"])
    curated = lookup(good, rules, plan).withColumn("day", utc_day("event_time")).select(*CURATED_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).dropDuplicates(["seq_no"]).select("seq_no", "line", "reason")
    q1 = (
        curated.writeStream.format("parquet")
        .partitionBy("day")
        .option("checkpointLocation", f"{work_dir}/checkpoints/table")
        .trigger(availableNow=True)
        .start(f"{work_dir}/table")
    )
    q2 = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{work_dir}/checkpoints/quarantine")
        .trigger(availableNow=True)
        .start(f"{work_dir}/quarantine")
    )
    run_until_done(q1, q2)


def read_access_curate(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema(CURATED_SCHEMA).parquet(f"{work_dir}/table").select(*CURATED_COLUMNS)


# ---------------------------------------------------------------- sessions


def run_ip_sessions(spark: SparkSession, source_dir: str, work_dir: str) -> None:
    """Keep the on-time accepted events (address, event time), each line once.

    Lines without an event time or received more than two hours after it
    are left out.  Sessions are then read from the kept events, so an event
    arriving late within the two hours still joins or splits its session.
    """
    lines = _parsed(spark, source_dir).where(F.col("reason").isNull() & F.col("event_time").isNotNull())
    kept = lines.where(~_late()).dropDuplicates(["seq_no"]).select("seq_no", "ip_num", "event_time")
    q = (
        kept.writeStream.format("parquet")
        .option("checkpointLocation", f"{work_dir}/checkpoints/events")
        .trigger(availableNow=True)
        .start(f"{work_dir}/events")
    )
    run_until_done(q)


def read_ip_sessions(spark: SparkSession, work_dir: str, gap_seconds: int = 1800) -> DataFrame:
    events = spark.read.schema("seq_no BIGINT, ip_num BIGINT, event_time TIMESTAMP").parquet(f"{work_dir}/events")
    return sessionize(events, "ip_num", "event_time", gap_seconds)
