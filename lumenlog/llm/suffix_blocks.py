"""Removal of byte strings that occur anywhere else in the corpus.

Suffixes are ordered by a radix sort that starts at the most significant digit
and stops at the threshold length.  Suffixes that are alone with their digits
so far retire after each pass; those still together after the last pass are
exactly the repeated strings.  The first two digits are hashes that Spark
groups by: the phrase a suffix is filed under, then the whole block around it.
Blocks that occur unchanged elsewhere are settled there; only the suffixes at
the edges of repeated regions go through the passes over their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.windows import (
    BYTE_HASHES,
    DIGESTS,
    apply_spans,
    block_texts,
    keyed,
    recurring_blocks,
    whole_groups,
    window_digests,
)
from lumenlog.session import durable

LENGTH = 200
#: Bytes of the phrase under which a suffix is filed.
PHRASE = 70
#: Blocks sorted together, about.
SHARD = 4000
#: A phrase with more distinct surroundings than this is grouped by Spark,
#: suffix by suffix, instead of inside one task.
MANY = 4000

RUNS = "phrase long, block long, runs array<struct<start:int,stop:int>>"


def byte_hashes(text: str) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(text.encode(), np.uint8)]


def cut_bytes(text: str, first: list[int], end: list[int]) -> list[bytes]:
    data = text.encode()
    return [data[a:b] for a, b in zip(first, end)]


def byte_windows(content: bytes) -> list[bytes]:
    return [content[k : k + LENGTH] for k in range(len(content) - LENGTH + 1)]


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, weights: np.ndarray, depth: int) -> np.ndarray:
    """Numbers of the suffixes whose first ``depth`` bytes occur more than once.

    ``groups`` is ascending and keeps suffixes apart from the start;
    ``weights`` says how often each suffix occurs.
    """
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    digits = np.zeros(len(data), np.uint64)
    for k in range(8):
        digits |= padded[k : k + len(data)] << np.uint64(56 - 8 * k)
    order, group = np.arange(len(starts)), groups
    for done in range(0, depth, 8):
        digit = digits[starts[order] + done]
        if depth - done < 8:
            digit = digit >> np.uint64(8 * (8 - depth + done))
        # Only groups that the digit takes apart need sorting.
        apart = (group[1:] == group[:-1]) & (digit[1:] != digit[:-1])
        if apart.any():
            split = np.zeros(int(group[-1]) + 1, bool)
            split[group[1:][apart]] = True
            at = np.flatnonzero(split[group])
            by = at[np.lexsort((digit[at], group[at]))]
            order[at], digit[at] = order[by], digit[by]
        fresh = np.r_[True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])][: len(order)]
        group = np.cumsum(fresh) - 1
        together = np.bincount(group, weights[order])[group] > 1 if len(order) else np.zeros(0, bool)
        order, group = order[together], group[together]
        if not len(order):
            break
    return order


def sort_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated windows for each block of whole phrase groups."""
    contents = shard["content"].tolist()
    lengths = np.array([len(c) for c in contents])
    windows = lengths - LENGTH + 1
    begin = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(contents)), windows)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    phrase = shard["phrase"].to_numpy()
    group = np.cumsum(np.r_[0, phrase[1:] != phrase[:-1]])
    weight = np.minimum(shard["weight"].to_numpy(), 2)
    found = repeated_suffixes(
        np.frombuffer(b"".join(contents), np.uint8), begin[owner] + inner, group[owner], weight[owner], LENGTH
    )
    marked = np.zeros(len(owner) + 1, bool)
    marked[found] = True
    here = np.flatnonzero(marked)
    first = here[np.r_[True, (np.diff(here) > 1) | (owner[here[1:]] != owner[here[:-1]])][: len(here)]]
    last = here[np.r_[(np.diff(here) > 1) | (owner[here[1:]] != owner[here[:-1]]), True][: len(here)]]
    runs: list[list[tuple[int, int]]] = [[] for _ in contents]
    for block, a, b in zip(owner[first].tolist(), inner[first].tolist(), inner[last].tolist()):
        runs[block].append((a, b + 1))
    return pd.DataFrame({"phrase": phrase, "block": shard["block"].array, "runs": runs})


def repeated_runs(blocks: DataFrame, docs: DataFrame) -> DataFrame:
    """Per distinct block: runs of windows that occur more than once."""
    distinct = blocks.groupBy("phrase", "block").agg(
        F.count("*").alias("weight"), F.min(F.struct("row_key", "place")).alias("one")
    )
    # A phrase whose blocks all recur unchanged has nothing left to sort.
    variants = distinct.groupBy("phrase").agg(F.count("*").alias("variants"), F.min("weight").alias("rarest"))
    joined = durable(distinct.join(variants, "phrase"))
    whole = joined.where("weight > 1").select(
        "phrase",
        "block",
        F.array(F.struct(F.lit(0).alias("start"), (F.shiftright("one.place", 1) % 256).cast("int").alias("stop"))).alias("runs"),
    )
    open_ = joined.where("rarest = 1")
    texts = durable(
        block_texts(open_.select("phrase", "block", "one.*"), docs, cut_bytes, LENGTH)
        .join(open_.select("phrase", "block", "weight", "variants"), ["phrase", "block"])
        .select("phrase", "block", "weight", "content", "variants")
    )

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(sort_shard, whole_groups(batches, "phrase", SHARD))

    local = texts.where(F.col("variants") <= MANY).drop("variants")
    sorted_ = local.repartition("phrase").sortWithinPartitions("phrase").mapInPandas(shards, RUNS)

    crowded = texts.where(F.col("variants") > MANY).drop("variants")
    windows = crowded.mapInPandas(lambda b: window_digests(b, byte_windows), DIGESTS)
    again = windows.groupBy("digest").agg(F.sum("weight").alias("n")).where("n > 1").select("digest")
    spread = (
        windows.join(again, "digest")
        .groupBy("phrase", "block")
        .agg(F.collect_list(F.struct(F.col("at").alias("start"), (F.col("at") + 1).alias("stop"))).alias("runs"))
    )
    return whole.unionByName(sorted_).unionByName(spread)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans (``row_key``, ``start``, ``stop``) that occur anywhere else."""
    blocks = recurring_blocks(docs, byte_hashes, LENGTH, PHRASE, across=False)
    return (
        blocks.join(repeated_runs(blocks, docs), ["phrase", "block"])
        .select("row_key", F.shiftright("place", 9).alias("first"), F.explode("runs").alias("run"))
        .select(
            "row_key",
            (F.col("first") + F.col("run.start")).alias("start"),
            (F.col("first") + F.col("run.stop") + LENGTH - 1).alias("stop"),
        )
    )


def remove_bytes(text: str, spans: list[tuple[int, int]]) -> tuple[int, int, int, bytes]:
    """Number of bytes, number removed, number of spans, and the bytes left."""
    data, kept, at = text.encode(), [], 0
    for start, stop in spans:
        kept.append(data[at:start])
        at = stop
    left = b"".join([*kept, data[at:]])
    return len(data), len(data) - len(left), len(spans), left


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    Every byte goes that a repeated string of 200 bytes covers, in all places
    where the string occurs, within one document too.  Null texts are empty.
    Repeated rows are copies of each other like any other two documents.
    Ids may be null; other columns are ignored.
    """
    rows = keyed(docs)
    schema = "n_bytes long, n_removed long, n_spans long, kept binary"
    return apply_spans(rows, repeated_spans(rows), remove_bytes, schema).select("doc_id", "changed.*")


def document_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and a digest of what is left of every document."""
    rows = keyed(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def digest(text: str, spans: list[tuple[int, int]]) -> tuple[int, int, int, str]:
        *counts, kept = remove_bytes(text, spans)
        return *counts, hashlib.sha256(kept).hexdigest()

    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return apply_spans(rows, repeated_spans(rows), digest, schema).select("doc_id", "changed.*")
