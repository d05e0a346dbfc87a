"""Groups of documents whose word shingles overlap almost entirely.

Two documents link when the Jaccard similarity of their sets of shingles, runs
of a few words, is high enough; by default 0.85 for runs of 4 words.  Finding all partners of a document is a
T-occurrence problem: which documents stand in at least T of the inverted
lists of its shingles?  Short lists are merged; the few longest ones are only
probed, by binary search, for documents that can still reach T.

Documents meet in a task when they share a shingle among the smallest few of
both, which every linked pair does.  There
only sketches of the sets are compared, which give a bound on the overlap.
Sets that may link, directly or through others, then share one inverted index,
and T-occurrence search over their full sets decides.
"""

from __future__ import annotations

import heapq
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from lumenlog.llm.columns import free_name, likely_rows, row_key
from lumenlog.llm.windows import CASELESS_HASHES, distinct, keyed, mixed, sliced, whole_groups, word_hashes
from lumenlog.session import durable

#: Words in a shingle, unless told otherwise.
SHINGLE = 4
#: Least similarity, in percent, unless told otherwise.
PERCENT = 85
#: Sets in one task's index, at most.
INDEX = 4000
#: Bits of the parity sketch that bounds how far two sets differ.
SKETCH_BITS = 1024
#: One-byte counters that bound it for sets that fill the parity sketch.
COUNTERS = 256


@cache
def places(words: int) -> np.ndarray:
    """Odd factors that tell the places of a word in a shingle apart."""
    return mixed(np.arange(101, 101 + words, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, words: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; shorter texts are one shingle."""
    h = word_hashes(text or "", CASELESS_HASHES)
    if not len(h):
        return h
    size = min(words, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        out += h[k : len(h) - size + 1 + k] * places(words)[k]
    return distinct(mixed(out))


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit hash for a whole set."""
    total = mixed(shingles + np.uint64(0x51ED27)).sum(dtype=np.uint64) ^ np.uint64(len(shingles))
    return int(mixed(np.array([total]))[0].astype(np.int64))


def least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares at least with any set it links to."""
    return -(-percent * n // 100)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are similar enough."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def candidates(lists: list[array], least: int, indexed: int, wanted: Callable[[int], bool]) -> Iterator[int]:
    """Members that stand in at least ``least`` of the ascending lists.

    ``wanted`` is asked right before a member would be probed for.
    """
    lists.sort(key=len)
    # DivideSkip: the more lists are set aside, the more members need probing.
    aside = min(least - 1, int(least / (0.01 * log2(indexed + 2) + 1)))
    short, long_ = lists[: len(lists) - aside], lists[len(lists) - aside :]
    if sum(map(len, short)) < 2000:
        counts = ((m, sum(1 for _ in same)) for m, same in groupby(heapq.merge(*short)))
    else:
        merged = np.bincount(np.concatenate([np.frombuffer(x, np.int32) for x in short]))
        counts = ((int(m), int(merged[m])) for m in np.flatnonzero(merged >= least - aside))
    reachable = sorted((-count, member) for member, count in counts if count >= least - aside)
    for count, member in reachable:
        if not wanted(member):
            continue
        count = -count
        for left, held in zip(range(len(long_), 0, -1), reversed(long_)):
            if count + left < least or count >= least:
                break
            at = bisect_left(held, member)
            count += at < len(held) and held[at] == member
        if count >= least:
            yield member


def group_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the number of the first set in its linked group."""
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    # Lists hold places in this order, so that they ascend.
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    index: dict[int, array] = {}
    for place, i in enumerate(order):
        shingles = sets[i].tolist()
        least = least_overlap(len(shingles), percent)
        lists = [index[s] for s in shingles if s in index]
        if len(lists) >= least:
            for at in candidates(lists, least, len(sets), lambda at: root(i) != root(order[at])):
                if linked(sets[i], sets[order[at]], percent):
                    a, b = sorted((root(i), root(order[at])))
                    parent[b] = a
        for s in shingles:
            index.setdefault(s, array("i")).append(place)
    return [root(i) for i in range(len(sets))]


def sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """Parity of the number of shingles per bit.

    Each shingle that only one of two sets has flips one bit, so two sets
    differ in at least as many shingles as their sketches differ in bits.
    """
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def wide_sketch(shingles: np.ndarray) -> bytes:
    """A sketch with four bits or more per shingle."""
    return sketch(shingles, max(SKETCH_BITS, 1 << (4 * len(shingles)).bit_length()))


def counters(shingles: np.ndarray) -> bytes:
    """Number of shingles per counter, modulo 256.

    Two sets differ in at least as many shingles as their counters differ in
    total.  Unlike parities, this still tells sets of 10,000 shingles apart.
    """
    return np.bincount((shingles & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS).astype(np.uint8).tobytes()


def counters_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """By how much each row of counters in ``a`` differs from ``b``."""
    return np.abs((a - b).view(np.int8).astype(np.int16)).sum(-1, dtype=np.int64)


def may_link(a: bytes, b: bytes, n: int, percent: int) -> bool:
    """Whether sets with these wide sketches and ``n`` shingles together may link."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    # Halves of a longer sketch add up to a shorter one.
    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)))
    return int(np.bitwise_count(x ^ y).sum(dtype=np.int64)) * (100 + percent) <= (100 - percent) * n


def set_rows(docs: DataFrame, words: int) -> DataFrame:
    """``row_key``, ``doc_id``, ``set``, ``n`` and sketches for every document."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            yield batch[["row_key", "doc_id"]].assign(
                set=[set_hash(s) for s in sets],
                n=[len(s) for s in sets],
                sketch=[sketch(s) for s in sets],
                wide=[wide_sketch(s) if len(s) >= SKETCH_BITS else None for s in sets],
                counters=[counters(s) if len(s) >= 2 * SKETCH_BITS else None for s in sets],
            )

    columns = docs.select("row_key", F.col("doc_id").cast("string").alias("doc_id"), "text")
    return columns.mapInPandas(rows, "row_key long, doc_id string, set long, n long, sketch binary, wide binary, counters binary")


def smallest_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The shingles of each set of which any linked set has at least one too, with the set's size.

    A linked set that is as large or larger even has one of the ``inner`` ones.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches, 2000):
            sets = {set_hash(s): s for t in batch["text"] if len(s := shingle_set(t, words))}
            firsts = [s[: len(s) - least_overlap(len(s), percent) + 1] for s in sets.values()]
            if sets:
                many = [len(f) for f in firsts]
                # Of two linked sets the smaller shares this share of its shingles at least.
                inner = [len(x) - -(-2 * percent * len(x) // (100 + percent)) + 1 for x in sets.values()]
                yield pd.DataFrame(
                    {
                        "shingle": np.concatenate(firsts).view(np.int64),
                        "set": np.repeat(list(sets), many),
                        "n": np.repeat([len(s) for s in sets.values()], many),
                        "inner": np.concatenate([np.arange(m) < i for m, i in zip(many, inner)]),
                    }
                )

    return docs.select("text").mapInPandas(rows, "shingle long, set long, n int, inner boolean")


def meeting_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``shingle`` and ``set`` where a set that may link has the shingle too.

    Sets link only if their sizes are close, and then share one of the inner
    shingles of the smaller set.  Most sets that share a shingle by chance are
    told apart this way, before anything else moves.
    """
    rows = smallest_shingles(docs, words, percent).repartition("shingle").dropDuplicates(["shingle", "set"])
    by_size = Window.partitionBy("shingle").orderBy("n")
    smaller = F.last(F.when(F.col("inner"), F.col("n")), ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    met = rows.select("*", smaller.alias("smaller"), F.lead("n").over(by_size).alias("larger"))
    close = (F.col("smaller") * 100 >= F.col("n") * percent) | (F.col("inner") & (F.col("n") * 100 >= F.col("larger") * percent))
    return met.where(close).select("shingle", "set")


def first_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``set`` and ``root``: groups among the sets with equal ``key``."""
    def grouped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in whole_groups(sliced(batches, 1000), "key", 1000):
            names = groups["set"].to_numpy()
            roots = names.copy()
            for at in groups.groupby("key").indices.values():
                if len(at) > 1:
                    found = group_sets([np.frombuffer(x, np.uint64) for x in groups["shingles"].iloc[at]], percent)
                    roots[at] = names[at[found]]
            yield pd.DataFrame({"set": names, "root": roots})

    return sets.select("key", "set", "shingles").repartition("key").sortWithinPartitions("key").mapInPandas(grouped, "set long, root long")


def close_pairs(tied: DataFrame, sets: DataFrame, percent: int, sparing: bool) -> DataFrame:
    """Pairs of sets (``s``, ``t``) of different roots (``a``, ``b``) that may link.

    ``tied`` has ``shingle``, ``set`` and ``root`` for the sets that meet.

    With ``sparing``, a task passes over pairs between groups that earlier
    pairs would already join, so the pairs still connect whatever may link.
    """
    across = tied.groupBy("shingle").agg(
        F.min("root").alias("x"), F.max("root").alias("y"), F.ceil(F.count("*") / INDEX).cast("int").alias("cuts")
    )
    rows = tied.join(across.where("x < y"), "shingle").withColumn("own", F.pmod(F.xxhash64("set"), F.col("cuts")).cast("int"))
    # Every two parts of a frequent shingle's sets meet in a task of their own.
    meet = rows.select("shingle", "set", "root", "own", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other"))
    keyed_ = meet.select(F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "set", "root")
    sketched = keyed_.join(sets.select("set", "n", "sketch", "counters"), "set")

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups_ in whole_groups(batches, "key", 2000):
            bits = np.frombuffer(b"".join(groups_["sketch"]), np.uint64).reshape(len(groups_), -1)
            full = groups_["counters"].notna().to_numpy()
            counts = np.frombuffer(b"".join(c or bytes(COUNTERS) for c in groups_["counters"]), np.uint8).reshape(-1, COUNTERS)
            n, root, name = (groups_[c].to_numpy() for c in ("n", "root", "set"))
            out = []
            for at in groups_.groupby("key").indices.values():
                joined = root[at].copy()
                for k, i in enumerate(at[:-1]):
                    rest = np.flatnonzero(joined[k + 1 :] != joined[k]) + k + 1
                    low, high = np.minimum(n[i], n[at[rest]]), np.maximum(n[i], n[at[rest]])
                    rest = rest[100 * low >= percent * high]
                    if not len(rest):
                        continue
                    apart = np.bitwise_count(bits[at[rest]] ^ bits[i]).sum(1, dtype=np.int64)
                    rest = rest[apart * (100 + percent) <= (100 - percent) * (n[i] + n[at[rest]])]
                    if full[i]:
                        apart = np.where(full[at[rest]], counters_apart(counts[at[rest]], counts[i]), 0)
                        rest = rest[apart * (100 + percent) <= (100 - percent) * (n[i] + n[at[rest]])]
                    for j in rest:
                        if joined[j] != joined[k]:
                            out.append((name[i], name[at[j]], root[i], root[at[j]]))
                            # The sketches of large sets are too full to be trusted.
                            if sparing and n[i] < SKETCH_BITS:
                                joined[joined == joined[j]] = joined[k]
            yield pd.DataFrame(out, columns=["s", "t", "a", "b"], dtype="int64")

    pairs = sketched.repartition("key").sortWithinPartitions("key").mapInPandas(close, "s long, t long, a long, b long")

    @F.pandas_udf(BooleanType())
    def near(x: pd.Series, y: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([a is None or b is None or may_link(a, b, k, percent) for a, b, k in zip(x, y, n)], dtype=bool)

    x, y = (sets.select(F.col("set").alias(c), F.col("wide").alias(f"w{c}"), F.col("n").alias(f"n{c}")) for c in "st")
    both = pairs.distinct().join(x, "s").join(y, "t")
    return both.where(near("ws", "wt", F.col("ns") + F.col("nt"))).select("s", "t", "a", "b")


def linked_roots(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The roots (``a``, ``b``) of those pairs whose full sets do link."""

    @F.pandas_udf(BooleanType())
    def similar(x: pd.Series, y: pd.Series) -> pd.Series:
        sets = ((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(x, y))
        return pd.Series([linked(a, b, percent) for a, b in sets], dtype=bool)

    x, y = (full.select(F.col("set").alias(c), F.col("shingles").alias(f"x{c}")) for c in "st")
    return pairs.join(x, "s").join(y, "t").where(similar("xs", "xt")).select("a", "b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``root`` and ``label``, the smallest root reachable, for roots with edges."""
    both = durable(edges.union(edges.select("b", "a")).toDF("root", "next").distinct())
    if both.isEmpty():
        return both.toDF("root", "label")
    labels = durable(both.groupBy("root").agg(F.least(F.min("next"), F.col("root")).alias("label")))
    while True:
        near = both.join(labels.withColumnRenamed("root", "next"), "next").groupBy("root").agg(F.min("label").alias("near"))
        jump = labels.select(F.col("root").alias("label"), F.col("label").alias("far"))
        moved = (
            labels.join(near, "root")
            .join(jump, "label", "left")
            .select("root", F.least("label", "near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("moved"))
        )
        moved = durable(moved)
        labels = moved.select("root", "label")
        if moved.where("moved").isEmpty():
            return labels


def similar_groups(docs: DataFrame, words: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, ``component_id``.

    Texts link when their sets of shingles of ``words`` words have a Jaccard
    similarity of at least ``percent`` percent.
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts
    that are null or have no word link with nothing, not even each other.
    Rows without an id take part and come last as representatives.  Equal
    texts are one set, however many rows hold them; other columns are ignored.
    """
    rows = keyed(docs)
    members = durable(set_rows(rows, words))
    shared = durable(meeting_sets(rows, words, percent))

    one = members.groupBy("set").agg(F.min(F.struct("row_key", "n", "sketch", "wide", "counters")).alias("one")).select("set", "one.*")
    sets = durable(one.where("n > 0").join(shared.select("set").distinct(), "set", "left_semi"))
    near = close_pairs(shared.withColumn("root", F.col("set")), sets, percent, sparing=True).select("a", "b")
    # Whatever links is now under one label; each label's sets share an index.
    labels = connected(near).toDF("set", "label")
    sizes = labels.groupBy("label").agg(F.ceil(F.count("*") / INDEX).alias("cuts"))
    key = F.xxhash64("label", F.pmod(F.xxhash64("set"), "cuts"))
    wanted = durable(labels.join(sizes, "label").select("set", key.alias("key"), "cuts").join(sets.select("set", "row_key"), "set"))

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["set", "key"]].assign(shingles=[shingle_set(t, words).tobytes() for t in batch["text"]])

    texts = likely_rows(rows.select("row_key", "text"), wanted, "row_key").join(wanted, "row_key").select("set", "key", "text")
    # Rows repeated with id and text give a set twice, which changes no result.
    full = durable(texts.mapInPandas(shingled, "set long, key long, shingles binary"))
    final = durable(first_groups(full, percent).distinct())
    cut = wanted.where("cuts > 1").select("set")
    if not cut.isEmpty():
        # Labels too large for one index: links between its parts, pair by pair.
        parts = final.join(cut, "set", "left_semi")
        joined = connected(linked_roots(close_pairs(shared.join(parts, "set"), sets, percent, sparing=False), full, percent))
        final = final.join(joined, "root", "left").select("set", F.coalesce("label", "root").alias("root"))
    placed = members.join(final, "set", "left").withColumn("root", F.coalesce("root", "set"))
    placed = placed.withColumn("root", F.when(F.col("n") > 0, F.col("root")))
    first = placed.where("n > 0").groupBy("root").agg(F.min(F.col("doc_id").cast("long")).alias("first"))
    return placed.join(first, "root", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.coalesce("first", F.col("doc_id").cast("long")).alias("component_id"),
        "row_key",
        F.col("root").alias("group_key"),
    )


def one_per_group(docs: DataFrame, words: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with all its columns and one row of each group of similar texts.

    The row with the smallest ``doc_id`` stays.  Texts without words are in no
    group and stay, except that a row repeated with id and text counts once.
    """
    key = free_name(docs, "row_key")
    groups = similar_groups(docs, words, percent).select("doc_id", "row_key", "group_key")
    alone = groups.where("group_key IS NULL").select("row_key")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key"))
    firsts = groups.where("group_key IS NOT NULL").groupBy("group_key").agg(F.min_by("row_key", order).alias("row_key"))
    kept = firsts.select("row_key").union(alone).distinct().withColumnRenamed("row_key", key)
    marked = docs.withColumn(key, row_key(docs, "doc_id", "text"))
    return marked.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents in the whole ``documents`` table."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("row_key", "group_key")
