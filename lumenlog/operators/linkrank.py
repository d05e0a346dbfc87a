"""PageRank over a directed edge table, as iterated DataFrame joins.

Each iteration joins the current ranks to the out-degree-annotated edges on
the source node, sums contributions per destination (combined on the map side)
and adds the teleport share plus the rank of nodes without out-edges spread
evenly.  The dangling mass is a single number per iteration; it is computed as
a one-row aggregate and brought to the driver as a scalar; that action also
materialises the persisted ranks of the iteration.  Every few iterations the
ranks are checkpointed to reliable storage, which keeps the plan short and
bounds what a lost executor forces Spark to recompute.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlog.session import durable


def _dangling_mass(ranks: DataFrame) -> float:
    return float(ranks.where(~F.col("_has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0])


def pagerank(edges: DataFrame, iterations: int = 20, damping: float = 0.85, checkpoint_every: int = 5) -> DataFrame:
    """Ranks for ``edges(src, dst)`` (distinct, no self links): ``node, rank``."""
    edges = durable(edges)  # read by every step below
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = durable(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    # links are dealt evenly, so a host with many of them is no task of its own;
    # each iteration's join shuffles them, and adaptive execution can split it
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = edges.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("_w"))
    weighted = durable(weighted.repartition(parts))
    sources = outdeg.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    ranks = nodes.join(sources, "node", "left").select(
        "node", F.coalesce("_has_out", F.lit(False)).alias("_has_out"), F.lit(1.0 / n).alias("rank")
    )
    ranks = durable(ranks.repartition(parts, "node"))
    dangling = _dangling_mass(ranks)
    for step in range(iterations):
        contrib = (
            weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("_w")).alias("_in"))
            .repartition(parts, "dst")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = ranks.join(contrib, ranks["node"] == contrib["dst"], "left").select(
            "node", "_has_out", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")
        )
        nxt = durable(nxt) if (step + 1) % checkpoint_every == 0 else nxt.persist(StorageLevel.MEMORY_AND_DISK)
        # this action fills the new cache before the previous ranks are released
        dangling = _dangling_mass(nxt)
        ranks.unpersist()
        ranks = nxt
    return ranks.select("node", "rank")
