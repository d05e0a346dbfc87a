"""A keyed count table kept current by idempotent batch merges.

Plain parquet has no MERGE, so the table is kept merge-on-read:

* ``<root>/seen/batch=<b>/`` holds all ids of batch b, with their keys.
* ``<root>/table/version=<b>/`` is a compacted copy of the whole keyed table
  after batch b, written every ``compact_every`` merges.

Merging batch b only replaces its own ids.  An id that several batches hold
counts once, in the first of them; if that batch is merged again without the
id, the next one counts it.  So batches may come late, again or changed.  The
current table is the newest valid compacted version plus the ids that only
later batches hold.  A version is valid as long as no batch up to it was
written after it.  Batch ids must sort (ISO dates do).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def committed_subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Values of committed ``prefix=<value>`` sub-folders of ``path`` (empty when absent)."""
    return sorted(commit_times(spark, path, prefix))


def commit_times(spark: SparkSession, path: str, prefix: str) -> dict[str, int]:
    """When each committed ``prefix=<value>`` sub-folder of ``path`` was written."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return {}
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    marker = prefix + "="
    done = [n[len(marker):] for n in names if n.startswith(marker)]
    # a folder counts only once its write committed
    commits = {v: jvm.org.apache.hadoop.fs.Path(f"{path}/{marker}{v}/_SUCCESS") for v in done}
    return {v: fs.getFileStatus(p).getModificationTime() for v, p in commits.items() if fs.exists(p)}


class MergedCounts:
    """Counts per ``keys`` over distinct ``id_col`` values, merged batch by batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        id_col: str,
        count_col: str = "cnt",
        compact_every: int = 7,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.id_col = id_col
        self.count_col = count_col
        self.compact_every = compact_every

    @property
    def _seen(self) -> str:
        return f"{self.root}/seen"

    @property
    def _table(self) -> str:
        return f"{self.root}/table"

    def batches(self) -> list[str]:
        """Ids of the merged batches, in merge order."""
        return committed_subfolders(self.spark, self._seen, "batch")

    def _seen_of(self, batches: list[str]) -> DataFrame:
        """Ids and keys of some batches, with ``batch``."""
        paths = [f"{self._seen}/batch={b}" for b in batches]
        return self.spark.read.option("basePath", self._seen).parquet(*paths)

    def merge(self, batch: str, rows: DataFrame) -> None:
        """Merge ``rows`` (``id_col`` and ``keys``) as batch ``batch``."""
        ids = rows.select(self.id_col, *self.keys).dropDuplicates([self.id_col])
        ids.write.mode("overwrite").parquet(f"{self._seen}/batch={batch}")
        merged = self.batches()
        if len(merged) % self.compact_every == 0:
            self._table_upto(merged).write.mode("overwrite").parquet(f"{self._table}/version={merged[-1]}")

    def load(self, rows: DataFrame, batch_col: str) -> None:
        """First load: merges the batches of ``rows`` into an empty table in one pass."""
        ids = rows.select(self.id_col, *self.keys, F.col(batch_col).alias("batch")).dropDuplicates(["batch", self.id_col])
        ids.hint("rebalance", "batch").write.mode("overwrite").partitionBy("batch").parquet(self._seen)
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self._seen)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.listStatus(folder):
            if status.isDirectory():
                fs.create(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")).close()

    def _table_upto(self, merged: list[str]) -> DataFrame:
        """The keyed table after the batches ``merged`` (sorted, all merged)."""
        written = commit_times(self.spark, self._seen, "batch")
        versions = commit_times(self.spark, self._table, "version")
        valid = [v for v, at in versions.items() if v <= merged[-1] and all(t < at for b, t in written.items() if b <= v)]
        base = max(valid, default=None)
        later = [b for b in merged if base is None or b > base]
        parts = []
        if later:
            first = F.min(F.struct("batch", *self.keys)).alias("_first")
            ids = self._seen_of(later).groupBy(self.id_col).agg(first)
            earlier = [b for b in merged if b not in later]
            if earlier:
                ids = ids.join(self._seen_of(earlier).select(self.id_col), self.id_col, "left_anti")
            keyed = ids.select(*(F.col("_first")[k].alias(k) for k in self.keys))
            parts.append(keyed.groupBy(*self.keys).agg(F.count(F.lit(1)).alias(self.count_col)))
        if base is not None:
            parts.append(self.spark.read.parquet(f"{self._table}/version={base}").select(*self.keys, self.count_col))
        table = parts[0]
        for extra in parts[1:]:
            table = table.unionByName(extra)
        return table.groupBy(*self.keys).agg(F.sum(self.count_col).cast("long").alias(self.count_col))

    def current(self) -> DataFrame:
        """The table after the latest merged batch."""
        merged = self.batches()
        if not merged:
            raise ValueError("no batch has been merged yet")
        return self._table_upto(merged)
