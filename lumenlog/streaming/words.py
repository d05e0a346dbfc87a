"""Running word counts over a stream of note lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.operators.words import words_only
from lumenlog.sources.tables import NOTE_LINES_SCHEMA
from lumenlog.streaming.common import RunningTable, keep_running, stream_table


def word_table(work_dir: str) -> RunningTable:
    return RunningTable(f"{work_dir}/words", "word STRING, counts BIGINT", ["word"])


def run_word_count(spark: SparkSession, source_dir: str, work_dir: str) -> None:
    """Running occurrences per word; every line counts, repeated lines too."""
    counts = words_only(stream_table(spark, source_dir, NOTE_LINES_SCHEMA)).groupBy("word").agg(
        F.count(F.lit(1)).alias("counts")
    )
    keep_running(counts, word_table(work_dir), f"{work_dir}/checkpoints/words")


def read_word_count(spark: SparkSession, work_dir: str) -> DataFrame:
    return word_table(work_dir).current(spark)
