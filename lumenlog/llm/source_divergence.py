"""How the sources of each language differ in the words that they use.

A source that writes unlike the others of its language, or far more often
about one thing, deserves a look before it enters a corpus.  Per language,
every two sources are compared by the sum of the differences between their
smoothed word shares, and every source lists the words that it uses more than
its language does.

The counts of a source over the terms of its language form a segment tree:
the leaves are counts, each node joins two neighbours.  Equal subtrees are one
node, whatever source or place they come from; most of them hold only zeros.
Two trees are walked at the same time from their roots, and each pair of nodes
is priced once, however often it is met.  Terms are dealt to shards by hash, so
that a tree is spread over many tasks, whose sums add up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlog.session import durable

#: ASCII letters and everything beyond ASCII, in UTF-8 with A-Z lower-cased.
TERM = re.compile(rb"[a-z\x80-\xff]+")
MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Added to each count.
SMOOTHING = 5
#: Shares are whole billionths, and at least one.
SCALE = 1_000_000_000
#: Terms in one shard, about, and sources that one task compares with as many others.
SHARD_TERMS, BLOCK_SOURCES = 512, 32
#: Distinct terms that a task counts before it passes them on.
COUNTED_TERMS = 300_000


def count_terms(docs: DataFrame) -> DataFrame:
    """Partial counts ``lang, source, term, n, docs``.

    Each (lang, source) also has a row with an empty term, so that groups
    without any term are known.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pd.DataFrame]:
            for (lang, source), (n, documents) in groups.items():
                yield pd.DataFrame(
                    {
                        "lang": lang,
                        "source": source,
                        "term": [b"", *n],
                        "n": [0, *n.values()],
                        "docs": [0, *map(documents.__getitem__, n)],
                    }
                )
            groups.clear()

        held = 0
        for batch in batches:
            for lang, source, text in batch.itertuples(index=False):
                n, documents = groups.setdefault((lang, source), (Counter(), Counter()))
                held -= len(n)
                words = TERM.findall(text.encode().lower())
                n.update(words)
                documents.update(set(words))
                held += len(n)
                if held > COUNTED_TERMS:
                    yield from counted()
                    held = 0
        yield from counted()

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = texts.mapInPandas(rows, "lang string, source string, term binary, n long, docs long")
    return found.withColumn("term", F.col("term").cast("string"))


def kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Per language and term: total count ``n`` and ``sources`` with their counts.

    Holds terms of at least ``min_documents`` documents, and the empty term
    with all sources of the language.
    """
    # One shuffle serves both groupings.
    sums = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = sums.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    return terms.where((F.col("docs") >= min_documents) | (F.col("term") == "")).drop("docs")


def share(count: Column, total: Column) -> Column:
    """Smoothed share of a term in whole billionths, exactly; ``total`` includes the smoothing."""
    scaled = (count.cast("decimal(20,0)") + SMOOTHING) * F.lit(SCALE)
    return 1 + F.call_function("div", scaled, total.cast("decimal(20,0)"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays; long division keeps every step within 64 bits."""
    rest, out = counts + SMOOTHING, np.zeros(len(counts), np.int64)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // totals
        rest %= totals
    return out + 1


class CountTrees:
    """Segment trees over the rows of a matrix of counts, which share equal nodes."""

    def __init__(self, counts: np.ndarray):
        #: Per level from the leaves up: the children of each distinct node.
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        nodes, many = nodes.reshape(counts.shape), len(self.leaves)
        while nodes.shape[1] > 1:
            pairs, joined = np.unique(nodes[:, ::2] * many + nodes[:, 1::2], return_inverse=True)
            self.children.append((pairs // many, pairs % many))
            nodes, many = joined.reshape(len(nodes), -1), len(pairs)
        self.roots = nodes[:, 0]

    def distances(self, a: np.ndarray, b: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Summed differences between the shares of the rows ``a`` and ``b``."""
        trees, left, right = np.arange(len(a)), self.roots[a], self.roots[b]
        seen = []
        for first, second in reversed(self.children):
            many = int(max(first.max(), second.max())) + 1
            below = (np.r_[trees, trees] * many + np.r_[first[left], second[left]]) * many + np.r_[first[right], second[right]]
            pairs, place = np.unique(below, return_inverse=True)
            seen.append(place)
            trees, left, right = pairs // (many * many), pairs // many % many, pairs % many
        price = np.abs(shares(self.leaves[left], totals[a[trees]]) - shares(self.leaves[right], totals[b[trees]]))
        for place in reversed(seen):
            half = len(place) // 2
            price = price[place[:half]] + price[place[half:]]
        return price


def compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Distances between the sources of two blocks over one shard of terms."""
    # Every shard has to name the sources of a pair in the same order.
    rows = rows.sort_values("source", ignore_index=True)
    width = 1 << (max((int(p.max()) for p in rows["places"] if len(p)), default=0)).bit_length()
    # A count that cancels the smoothing has the same share everywhere: it fills up the tree.
    counts = np.full((len(rows), max(width, 1)), -SMOOTHING, np.int64)
    counts[:, : int(rows["terms"].iloc[0])] = 0
    for row, (places, n) in enumerate(zip(rows["places"], rows["counts"])):
        counts[row, places] = n
    block, names = rows["block"].to_numpy(), rows["source"].to_numpy()
    a, b = np.nonzero((block[:, None] == rows["low"].iloc[0]) & (block[None] == rows["high"].iloc[0]))
    # Within one block each pair would be met twice.
    once = (block[a] != block[b]) | (a < b)
    a, b = a[once], b[once]
    value = CountTrees(counts).distances(a, b, rows["total"].to_numpy()) if len(a) else np.zeros(0, np.int64)
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[a], "item": names[b], "value": value})


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language, in both directions.

    ``groups`` has ``lang, source, total`` and, per language, its numbers of
    ``terms`` and ``sources``.
    """
    # One number for all languages: terms find their shard without a join by language.
    shards = -(-(groups.agg(F.max("terms")).first()[0] or 1) // SHARD_TERMS)
    blocks = F.ceil(F.col("sources") / BLOCK_SOURCES)
    in_shard = Window.partitionBy("lang", "shard")
    placed = (
        terms.where("term <> ''")
        .withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
        .withColumn("place", F.row_number().over(in_shard.orderBy("term")) - 1)
        .withColumn("size", F.count("*").over(in_shard))
    )
    cells = (
        placed.select("lang", "shard", "place", F.explode("sources").alias("s"))
        .groupBy("lang", "shard", F.col("s.source").alias("source"))
        .agg(F.collect_list(F.struct("place", "s.n")).alias("cells"))
    )
    empty = F.array().cast("array<long>")
    rows = (
        groups.select("lang", "source", "total", blocks.alias("blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
        .join(cells, ["lang", "shard", "source"], "left")
        .join(placed.groupBy("lang", "shard").agg(F.first("size").alias("terms")), ["lang", "shard"], "left")
        .withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "lang",
            "shard",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            "source",
            "total",
            F.coalesce("terms", F.lit(0)).alias("terms"),
            F.coalesce(F.transform("cells", lambda c: c["place"].cast("long")), empty).alias("places"),
            F.coalesce(F.transform("cells", lambda c: c["n"]), empty).alias("counts"),
        )
    )
    parts = rows.groupBy("lang", "shard", "low", "high").applyInPandas(
        compare_block, "lang string, source string, item string, value long"
    )
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ways = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return sums.select("lang", F.explode(ways).alias("way"), "value").select("lang", "way.source", "way.item", "value")


def overused_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of which a source has a larger share than its language, with the difference."""
    used = terms.where("term <> ''").select("lang", "term", F.col("n").alias("all"), F.explode("sources").alias("s"))
    value = share(F.col("s.n"), F.col("total")) - share(F.col("all"), F.col("lang_total"))
    found = (
        used.where("s.n > 0")
        .select("*", F.col("s.source").alias("source"))
        .join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), value.alias("value"))
        .where("value > 0")
    )
    return ranked(found).where(F.col("rank") <= top)


def ranked(rows: DataFrame) -> DataFrame:
    """Adds ``rank`` within each source: largest value first, ties by item."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language of ``docs``.

    Rows with part ``pair`` hold a source's distance to each other source of
    its language, rows with part ``term`` the terms that it uses most beyond
    the language's share.  Null ``lang``, ``source`` and ``text`` count as
    empty, repeated rows as documents of their own; other columns are ignored.
    An empty table gives no rows, and a language whose terms are all rare gives
    distances of 0.  Ties rank by item.
    """
    terms = durable(kept_terms(docs, min_documents))
    sizes = terms.groupBy("lang").agg(
        F.count_if(F.col("term") != "").alias("terms"),
        F.max(F.when(F.col("term") == "", F.size("sources"))).alias("sources"),
        F.sum("n").alias("lang_total"),
    )
    smoothing = SMOOTHING * F.col("terms")
    groups = durable(
        terms.select("lang", F.explode("sources").alias("s"))
        .groupBy("lang", F.col("s.source").alias("source"))
        .agg(F.sum("s.n").alias("total"))
        .join(sizes, "lang")
        .withColumns({"total": F.greatest(F.col("total") + smoothing, F.lit(1)), "lang_total": F.col("lang_total") + smoothing})
    )
    pairs = ranked(source_distances(terms, groups)).withColumn("part", F.lit("pair"))
    return (
        pairs.unionByName(overused_terms(terms, groups, top_terms).withColumn("part", F.lit("term")))
        .select("lang", "source", "part", "item", "value", "rank")
    )


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the ``documents`` table."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))


#: What ``document_sources`` returns, as DuckDB SQL.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
words AS (
  SELECT id, lang, source,
         translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30),
groups AS (SELECT DISTINCT lang, source FROM d),
langs AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang),
cells AS (
  SELECT g.lang, g.source, k.term, k.n AS lang_n, count(w.id) AS n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN words w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term
  GROUP BY ALL),
p AS (
  SELECT c.lang, c.source, c.term, c.n,
         1 + (1000000000::hugeint * (c.n + 5)) // (sum(c.n) OVER (PARTITION BY c.lang, c.source) + 5 * l.v) AS p,
         1 + (1000000000::hugeint * (c.lang_n + 5)) // (l.n + 5 * l.v) AS q
  FROM cells c JOIN langs l USING (lang)),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum(abs(x.p - y.p)) FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0)::bigint AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, (p - q)::bigint AS value FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::int AS rank
FROM (FROM pairs UNION ALL FROM terms)
QUALIFY part = 'pair' OR rank <= 50
"""
