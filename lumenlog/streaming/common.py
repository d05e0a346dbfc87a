"""Shared streaming plumbing: sources, running tables and running to completion."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lumenlog.operators.upsert import committed_subfolders


def stream_table(spark: SparkSession, source_dir: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files as a stream of appended rows.

    A micro-batch takes all files that have arrived, or at most
    ``files_per_trigger``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


class RunningTable:
    """Result rows of a running aggregate by key, written as they change.

    A micro-batch in update mode holds only the keys that it touched, with their
    new values.  It goes to ``<path>/changes/epoch=<id>``, so a batch costs what
    it changes, not what the table holds.  Every ``compact_every`` batches the
    whole table is written to ``<path>/table/epoch=<id>``; readers take the
    newest such copy and the changes after it.  A batch that runs again
    replaces what it wrote.
    """

    def __init__(self, path: str, schema: str, keys: Sequence[str], compact_every: int = 50):
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        """A ``foreachBatch`` function for a stream in update mode."""
        name = f"epoch={epoch_id:012d}"
        batch.write.mode("overwrite").parquet(f"{self.path}/changes/{name}")
        if (epoch_id + 1) % self.compact_every == 0:
            whole = self._upto(batch.sparkSession, epoch_id, before=epoch_id)
            whole.write.mode("overwrite").parquet(f"{self.path}/table/{name}")

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest value of every key; empty before the first batch."""
        return self._upto(spark, sys.maxsize, before=sys.maxsize)

    def _upto(self, spark: SparkSession, last: int, before: int) -> DataFrame:
        """The table after batch ``last``, from a whole copy older than ``before``."""
        copies = [e for e in committed_subfolders(spark, f"{self.path}/table", "epoch") if int(e) < before]
        base = copies[-1] if copies else ""
        changes = [e for e in committed_subfolders(spark, f"{self.path}/changes", "epoch") if base < e and int(e) <= last]
        folders = [f"{self.path}/table/epoch={base}"] if base else []
        folders += [f"{self.path}/changes/epoch={e}" for e in changes]
        if not folders:
            return spark.createDataFrame([], self.schema)
        fields = spark.createDataFrame([], self.schema).schema
        epoch = F.regexp_extract(F.col("_metadata.file_path"), r"epoch=(\d+)/[^/]*$", 1)
        rows = spark.read.schema(fields).parquet(*folders).withColumn("_epoch", epoch)
        values = [c for c in fields.names if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_epoch").alias("_newest"))
        return newest.select(*(F.col(c) if c in self.keys else F.col("_newest")[c].alias(c) for c in fields.names))


def keep_running(counts: DataFrame, table: RunningTable, checkpoint: str) -> None:
    """Bring ``table`` up to date with all input that has arrived."""
    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(table.write)
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(q)


def run_until_done(*queries: StreamingQuery) -> None:
    """Wait until every query (started with ``availableNow``) has drained its input."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
