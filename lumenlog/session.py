"""Session helpers: durable scratch space and lineage cutting.

Jobs that need to cut lineage or stage intermediate tables write them under
the checkpoint directory the cluster configures (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``).  That folder must be shared storage on a
cluster, so a lost executor never takes a needed intermediate with it.  Only
when no directory is configured and Spark runs in local mode do we create a
private temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs"
            )
        configured = tempfile.mkdtemp(prefix="lumenlog-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lumenlog-{name}-{uuid.uuid4().hex[:12]}"


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage and cut its lineage.

    Used where a plan would otherwise be recomputed by several actions and
    recomputation could differ (sampling-based range bounds, shuffle order),
    and to keep iterative plans short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
