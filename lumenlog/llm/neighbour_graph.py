"""Approximate nearest neighbours through a neighbour graph.

NN-descent rests on one idea: a neighbour of a neighbour is likely a neighbour.
Buckets of random hyperplanes give a first graph; then, again and again, the
nodes around every node are compared with each other, and each keeps the best
it has met.  A query starts at one node and walks greedily: it looks at the
neighbours of the best nodes found so far until those have no news.

Equal vectors are one node, however many rows hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lumenlog.llm.windows import whole_groups
from lumenlog.session import durable

#: Neighbours kept per node, and as many taken of those that point to it.
NEIGHBOURS = 16
#: Random groupings for the first graph, and nodes compared at once in each.
GROUPINGS = 12
BUCKET = 1500
#: Directions along which each grouping halves buckets that are too large.
DIRECTIONS = 8
DESCENTS = 2
#: Nodes that a query keeps in view.
BEAM = 48


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with a finite vector that isn't zero, as ``vec_id``, ``vector``."""
    v = F.col(vector_col).cast("array<double>")
    sound = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    return rows.where(F.col(id_col).isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col(id_col).cast("long").alias("vec_id"), v.alias("vector")
    )


def matrix(column: pd.Series, kind: type = np.float32) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(kind)


def best_pairs(nodes: np.ndarray, vectors: np.ndarray, many: int) -> pd.DataFrame:
    """The ``many`` nearest others for each node of a small set."""
    many = min(many, len(nodes) - 1)
    if many < 1:
        return pd.DataFrame({"node": [], "other": [], "score": []})
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argpartition(-scores, many - 1, axis=1)[:, :many]
    return pd.DataFrame(
        {"node": np.repeat(nodes, many), "other": nodes[near].ravel(), "score": np.take_along_axis(scores, near, 1).ravel()}
    )


def nearest(pairs: DataFrame, many: int) -> DataFrame:
    """The ``many`` best distinct pairs per node."""
    best = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    distinct = pairs.groupBy("node", "other").agg(F.max("score").alias("score"))
    return distinct.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= many).drop("_n")


def fitting(dealt: DataFrame) -> DataFrame:
    """``bucket`` and ``node``, where no bucket holds more than twice ``BUCKET``.

    Larger ones are halved at their median ``along`` one direction after the
    other, which also parts clusters that lie on one side of every hyperplane.
    """
    turn = 0
    while True:
        dealt = durable(dealt)
        large = dealt.groupBy("bucket").count().where(F.col("count") > 2 * BUCKET)
        if large.isEmpty():
            return dealt.select("bucket", "node")
        at = F.col("along")[turn % DIRECTIONS]
        middles = dealt.join(large, "bucket", "left_semi").groupBy("bucket").agg(F.percentile_approx(at, 0.5, 1000).alias("middle"))
        # Nodes right at the median go either way, so that equal ones are parted too.
        upper = (at > F.col("middle")) | ((at == F.col("middle")) & (F.xxhash64("node", "bucket") > 0))
        half = F.when(F.col("middle").isNull(), F.col("bucket")).otherwise(F.xxhash64("bucket", upper))
        dealt = dealt.join(middles, "bucket", "left").select(half.alias("bucket"), "node", "along")
        turn += 1


def first_graph(nodes: DataFrame, count: int) -> DataFrame:
    """Nearest nodes within buckets that random hyperplanes cut.

    Every grouping has hyperplanes and directions of its own, so nodes that one
    grouping parts can meet in another.
    """
    bits = max(0, int(np.ceil(np.log2(max(count, 1) / BUCKET))))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = matrix(batch["vector"])
            for g in range(GROUPINGS if bits else 1):
                random = np.random.default_rng(g)
                planes = random.normal(size=(vectors.shape[1], bits)).astype(np.float32)
                side = (vectors @ planes > 0) @ (1 << np.arange(bits)) if bits else np.zeros(len(batch), np.int64)
                along = vectors @ random.normal(size=(vectors.shape[1], DIRECTIONS))
                yield pd.DataFrame({"bucket": g * (1 << bits) + side, "node": batch["node"], "along": list(along)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "bucket", BUCKET):
            for _, bucket in group.groupby("bucket"):
                yield best_pairs(bucket["node"].to_numpy(), matrix(bucket["vector"]), NEIGHBOURS // 2 + 2 if bits else NEIGHBOURS)

    dealt = fitting(nodes.select("node", "vector").mapInPandas(keys, "bucket long, node long, along array<double>"))
    return (
        dealt.join(nodes, "node")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(compare, "node long, other long, score float")
    )


def around(graph: DataFrame) -> DataFrame:
    """For every node, its neighbours and a like number of those that point to it."""
    some = Window.partitionBy("node").orderBy(F.xxhash64("node", "other"))
    back = graph.select(F.col("other").alias("node"), F.col("node").alias("other"))
    back = back.withColumn("_n", F.row_number().over(some)).where(F.col("_n") <= NEIGHBOURS).drop("_n")
    return graph.select("node", "other").union(back).distinct()


def descend(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round: nodes that share a neighbour are compared with each other."""
    worst = graph.groupBy("node").agg(F.min("score").alias("least"))
    members = nodes.join(worst, "node").select(F.col("node").alias("other"), "vector", "least")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "node", 4000):
            vectors, others = matrix(group["vector"]), group["other"].to_numpy()
            least, out = group["least"].to_numpy(), []
            cuts = np.flatnonzero(np.r_[True, np.diff(group["node"].to_numpy()) != 0, True])
            for a, b in zip(cuts, cuts[1:]):
                scores = vectors[a:b] @ vectors[a:b].T
                np.fill_diagonal(scores, -np.inf)
                i, j = np.nonzero(scores > least[a:b, None])
                out.append((others[a + i], others[a + j], scores[i, j]))
            node, other, score = (np.concatenate(x) for x in zip(*out))
            yield pd.DataFrame({"node": node, "other": other, "score": score}).drop_duplicates(["node", "other"])

    met = around(graph).join(members, "other").select("node", "other", "vector", "least")
    found = met.repartition("node").sortWithinPartitions("node").mapInPandas(compare, "node long, other long, score float")
    return nearest(graph.union(found), NEIGHBOURS)


def build_graph(nodes: DataFrame) -> DataFrame:
    """Neighbour graph (``node``, ``other``, ``score``) over ``node``, ``vector``."""
    graph = durable(nearest(first_graph(nodes, nodes.count()), NEIGHBOURS))
    for _ in range(DESCENTS):
        graph = durable(descend(graph, nodes))
    return graph


def chance_links(nodes: DataFrame, parts: int) -> DataFrame:
    """One arbitrary link per node, so that no cluster is cut off."""
    order = Window.partitionBy(F.pmod(F.xxhash64("node"), F.lit(parts))).orderBy(F.xxhash64("node", F.lit(1)))
    links = nodes.select("node", F.lead("node").over(order).alias("other")).where("other IS NOT NULL")
    return links.union(links.select("other", "node"))


@F.pandas_udf(DoubleType())
def inner_product(a: pd.Series, b: pd.Series) -> pd.Series:
    """In double precision, summed in one fixed order."""
    return pd.Series([float(np.dot(x.astype(np.float64), y.astype(np.float64))) for x, y in zip(a, b)], dtype="float64")


def greedy_search(starts: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Best nodes found for each start node: ``node``, ``other``, ``score``.

    In every step the nodes in view that are new show their own neighbours.
    The walk ends when nothing new comes into view.
    """
    aims = nodes.join(starts, "node").select("node", F.col("vector").alias("aim"))
    view = durable(aims.select("node", F.col("node").alias("other"), inner_product("aim", "aim").alias("score"), F.lit(False).alias("seen")))
    best = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    while True:
        ahead = view.where(~F.col("seen")).select("node", F.col("other").alias("via"))
        shown = ahead.join(links.select(F.col("node").alias("via"), "other"), "via").select("node", "other").distinct()
        fresh = shown.join(view.select("node", "other"), ["node", "other"], "left_anti")
        scored = (
            fresh.join(nodes.select(F.col("node").alias("other"), "vector"), "other")
            .join(aims, "node")
            .select("node", "other", inner_product("aim", "vector").alias("score"), F.lit(False).alias("seen"))
        )
        known = view.withColumn("seen", F.lit(True)).union(scored)
        view = durable(known.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= BEAM).drop("_n"))
        if view.where(~F.col("seen")).isEmpty():
            return view.select("node", "other", "score")


def search_neighbours(
    rows: DataFrame, queries_every: int, top: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``top`` nearest rows for every row whose id ``queries_every`` divides.

    Gives ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product; ties go to smaller ids.  Rows whose vector is null, zero or not
    finite take no part.  Rows with equal vectors are found together; repeated
    ids count once each.  Other columns are ignored.
    """
    spark = rows.sparkSession
    usable = usable_vectors(rows, id_col, vector_col)
    same = usable.groupBy("vector").agg(F.min("vec_id").alias("node"))
    nodes = durable(same.select("node", F.col("vector").cast("array<float>").alias("vector")))
    holders = durable(usable.join(same, "vector").select("node", "vec_id"))
    graph = build_graph(nodes)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = durable(around(graph).union(chance_links(nodes, parts)).distinct())
    asked = holders.where(F.col("vec_id") % queries_every == 0)
    found = greedy_search(asked.select("node").distinct(), nodes, links)

    # Of equal vectors only the smallest ids can be among the nearest.
    by_node = Window.partitionBy("node").orderBy("vec_id")
    first = holders.withColumn("_n", F.row_number().over(by_node)).where(F.col("_n") <= top + 1).drop("_n")
    exact = same.select("node", "vector")
    pairs = (
        found.select("node", "other")
        .join(exact, "node")
        .join(exact.select(F.col("node").alias("other"), F.col("vector").alias("there")), "other")
        .select("node", "other", inner_product("vector", "there").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    candidates = (
        pairs.join(first.select(F.col("node").alias("other"), "vec_id"), "other")
        .withColumn("_n", F.row_number().over(near))
        .where(F.col("_n") <= top + 1)
    )
    return (
        asked.select("node", F.col("vec_id").alias("query_id"))
        .join(candidates.select("node", "vec_id", "score"), "node")
        .where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors for a twentieth of the ``embeddings`` table."""
    return search_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 20, 20)
