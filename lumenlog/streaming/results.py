"""Requests and the server's results, joined as both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.operators.access import parse_access
from lumenlog.sources.tables import ACCESS_LINES_SCHEMA, ACCESS_RESULTS_SCHEMA
from lumenlog.streaming.common import run_until_done, stream_table

PAIR_SECONDS = 2 * 3600
PAIRS_SCHEMA = "seq_no BIGINT, host STRING, path STRING, status INT, sent_bytes BIGINT"


def run_access_results(spark: SparkSession, lines_dir: str, results_dir: str, work_dir: str) -> None:
    """Appends each pair of a request and its result once, whichever came first.

    They pair when they were received at most two hours apart.  No watermark
    drops anything, so files may arrive in any order; the state holds every
    line and result seen, for which a RocksDB state store is advisable.
    """
    lines = parse_access(stream_table(spark, lines_dir, ACCESS_LINES_SCHEMA), "received_at").dropDuplicates(["seq_no"])
    lines = lines.select("seq_no", "host", "path", F.unix_micros("received_at").alias("asked"))
    results = stream_table(spark, results_dir, ACCESS_RESULTS_SCHEMA).select(
        F.col("seq_no").alias("answers"), "status", "sent_bytes", F.unix_micros("received_at").alias("answered")
    )
    near = F.abs(F.col("asked") - F.col("answered")) <= PAIR_SECONDS * 1_000_000
    pairs = lines.join(results, (F.col("seq_no") == F.col("answers")) & near)
    query = (
        pairs.select("seq_no", "host", "path", "status", "sent_bytes")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{work_dir}/checkpoints/results")
        .trigger(availableNow=True)
        .start(f"{work_dir}/results")
    )
    run_until_done(query)


def read_access_results(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema(PAIRS_SCHEMA).parquet(f"{work_dir}/results")
