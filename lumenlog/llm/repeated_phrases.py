"""Removal of passages that an earlier document already has.

Passages of 50 words that recur are confirmed first.  They are compiled into
Aho-Corasick automata, one for each shard of phrases, and the stretches of all
documents that hold one of the shard's phrases are streamed through it, which
locates every occurrence.  A document loses the words of a passage that also
starts in a document with a smaller id.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.columns import row_key
from lumenlog.llm.windows import (
    DIGESTS,
    apply_spans,
    block_texts,
    keyed,
    mixed,
    recurring_blocks,
    sliced,
    whole_groups,
    window_digests,
    word_hashes,
)
from lumenlog.session import durable

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WINDOW = 50
#: Words of the phrase under which a window is filed.
PHRASE = 20
#: Blocks per automaton, about.
SHARD = 1000
#: A phrase with more distinct surroundings than this is confirmed by Spark,
#: window by window, instead of inside one shard.
MANY = 2000

#: Odd factors that tell the places of a word in a window apart.
FACTORS = mixed(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)

RUNS = "phrase long, block long, runs array<struct<start:int,stop:int,doc:long>>"


def cut_words(text: str, first: list[int], end: list[int]) -> list[bytes]:
    words = WORD.findall(text)
    return [" ".join(words[a:b]).encode() for a, b in zip(first, end)]


def word_windows(content: bytes) -> list[bytes]:
    words = content.split(b" ")
    return [b" ".join(words[k : k + WINDOW]) for k in range(len(words) - WINDOW + 1)]


def runs_of(docs: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of equal values as (start, stop, value)."""
    cuts = [0, *(np.flatnonzero(docs[1:] != docs[:-1]) + 1).tolist(), len(docs)]
    return [(a, b, int(docs[a])) for a, b in zip(cuts, cuts[1:])]


def recurring(texts: list[np.ndarray], docs: list[int]) -> list[np.ndarray]:
    """Marks the windows of each text that probably occur under several documents."""
    hashes = [np.lib.stride_tricks.sliding_window_view(mixed(t.astype(np.uint64)), WINDOW) @ FACTORS for t in texts]
    sizes = [len(h) for h in hashes]
    _, window = np.unique(np.concatenate(hashes), return_inverse=True)
    owner = np.repeat(np.array(docs, np.int64), sizes)
    low, high = np.full(len(owner), np.iinfo(np.int64).max), np.full(len(owner), np.iinfo(np.int64).min)
    np.minimum.at(low, window, owner)
    np.maximum.at(high, window, owner)
    return np.split((low < high)[window], np.cumsum(sizes)[:-1])


def locate_passages(shard: pd.DataFrame) -> pd.DataFrame:
    """For every window of the shard's blocks, the first document that has it.

    Each row is a distinct block with its first document.  Windows that recur
    in blocks of other documents are compiled into an automaton, each with the
    first document that brings it, and all blocks are streamed through it.
    """
    shard = shard.sort_values("weight")
    numbers: dict[bytes, int] = {}
    texts = [np.array([numbers.setdefault(w, len(numbers)) for w in c.split(b" ")], np.int64) for c in shard["content"]]
    docs = shard["weight"].tolist()
    confirmed = recurring(texts, docs)
    passages = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for ids, doc, again in zip(texts, docs, confirmed):
        for k in np.flatnonzero(again).tolist():
            passage = tuple(ids[k : k + WINDOW].tolist())
            if not passages.exists(passage):
                passages.add_word(passage, doc)
    passages.make_automaton()
    runs = []
    for ids, doc, again in zip(texts, docs, confirmed):
        firsts = np.full(len(again), doc)
        if again.any():
            for end, first in passages.iter(tuple(ids.tolist())):
                firsts[end + 1 - WINDOW] = first
        runs.append(runs_of(firsts))
    return pd.DataFrame({"phrase": shard["phrase"].array, "block": shard["block"].array, "runs": runs})


def first_documents(blocks: DataFrame, docs: DataFrame) -> DataFrame:
    """Per distinct block: runs of windows with the first document of each."""
    distinct = blocks.groupBy("phrase", "block").agg(
        F.min("doc").alias("weight"), F.min(F.struct("row_key", "place")).alias("one")
    )
    variants = distinct.groupBy("phrase").agg(F.count("*").alias("variants"))
    wanted = distinct.select("phrase", "block", "one.*")
    texts = (
        block_texts(wanted, docs, cut_words, WINDOW)
        .join(distinct.select("phrase", "block", "weight"), ["phrase", "block"])
        .join(variants, "phrase")
        .select("phrase", "block", "weight", "content", "variants")
    )
    texts = durable(texts)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(locate_passages, whole_groups(sliced(batches, SHARD), "phrase", SHARD))

    local = texts.where(F.col("variants") <= MANY).drop("variants")
    located = local.repartition("phrase").sortWithinPartitions("phrase").mapInPandas(shards, RUNS)

    crowded = texts.where(F.col("variants") > MANY).drop("variants")
    windows = crowded.mapInPandas(lambda b: window_digests(b, word_windows), DIGESTS)
    firsts = windows.groupBy("digest").agg(F.min("weight").alias("doc"))
    spread = (
        windows.join(firsts, "digest")
        .groupBy("phrase", "block")
        .agg(F.collect_list(F.struct(F.col("at").alias("start"), (F.col("at") + 1).alias("stop"), "doc")).alias("runs"))
    )
    return located.unionByName(spread)


def remove_words(text: str, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    """Number of words, number removed, and the words left, joined by spaces."""
    words, kept, at = WORD.findall(text), [], 0
    for start, stop in spans:
        kept += words[at:start]
        at = stop
    kept += words[at:]
    return len(words), len(words) - len(kept), " ".join(kept)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Word spans (``row_key``, ``start``, ``stop``) that an earlier document has."""
    blocks = recurring_blocks(docs, word_hashes, WINDOW, PHRASE, across=True)
    found = blocks.join(first_documents(blocks, docs), ["phrase", "block"]).select(
        "row_key", "doc", F.shiftright("place", 9).alias("first"), F.explode("runs").alias("run")
    )
    return found.where(F.col("run.doc") < F.col("doc")).select(
        "row_key",
        (F.col("first") + F.col("run.start")).alias("start"),
        (F.col("first") + F.col("run.stop") + WINDOW - 1).alias("stop"),
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``.

    Words are judged on the input, so what is removed from one document does
    not save another.  Null texts have no words.  Documents without an id come
    last: they lose what any other has and take nothing from anyone.  Rows
    that share an id don't affect each other.  Other columns are ignored.
    """
    rows = keyed(docs)
    schema = "n_words long, n_removed long, kept_text string"
    return apply_spans(rows, repeated_spans(rows), remove_words, schema).select("doc_id", "changed.*")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and repeated passages cut from ``text``.

    Texts that lose nothing stay as they are, null ones too; in the others the
    words left are joined by single spaces.
    """
    rows = keyed(docs)
    # The caller's columns travel in one of their own, so that none can clash.
    marked = docs.select(F.struct("*").alias("columns"), "text", row_key(docs, "doc_id", "text").alias("row_key"))
    cut = apply_spans(marked, repeated_spans(rows), remove_words, "n_words long, n_removed long, kept_text string")
    text = F.when(F.col("changed.n_removed") > 0, F.col("changed.kept_text")).otherwise(F.col("text"))
    return cut.select(*(text.alias(c) if c == "text" else F.col("columns")[c].alias(c) for c in docs.columns))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document."""
    rows = keyed(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def digest(text: str, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
        n, removed, kept = remove_words(text, spans)
        return n, removed, hashlib.sha256(kept.encode()).hexdigest()

    return apply_spans(rows, repeated_spans(rows), digest, "n_words long, n_removed long, kept_sha256 string").select(
        "doc_id", "changed.*"
    )
