"""Finding windows that recur across a corpus, without moving every window.

A window is ``size`` consecutive units (words or bytes) of one document.  Each
window is filed under one short phrase inside it: the one with the smallest
hash.  Equal windows have equal phrases, so only windows whose phrase occurs
again can recur.  Neighbouring windows mostly share their phrase; such a run
is a block, and blocks, some hundredth of all windows, are what gets shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlog.llm.columns import likely_rows, row_key
from lumenlog.session import durable

#: Units worked on at once; longer documents are taken in overlapping parts.
PART = 1 << 18
#: Longest run of windows in one block.
RUN = 255
ODD = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)


_UP, _DOWN = _powers(ODD, PART), _powers(pow(ODD, -1, 1 << 64), PART)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BREAK = np.zeros(256, bool)
BREAK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64))
#: The same with A-Z hashed as a-z.
CASELESS_HASHES = BYTE_HASHES.copy()
CASELESS_HASHES[65:91] = BYTE_HASHES[97:123]


def word_hashes(text: str, byte_hashes: np.ndarray = BYTE_HASHES) -> np.ndarray:
    """64-bit hash of every word of a text, in order."""
    data = np.frombuffer(text.encode(), np.uint8)
    # Word edges: where a break follows a word or a word follows a break.
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(BREAK[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, stop = edges[::2], edges[1::2]
    if len(data) <= PART:
        return _hashed(data, start, stop, byte_hashes, _UP, _DOWN)
    out, at = [np.zeros(0, np.uint64)], 0
    while at < len(start):
        # As many words as fit the prepared powers; a longer word gets its own.
        end = max(at + 1, int(np.searchsorted(stop, start[at] + PART, "right")))
        first, size = start[at], int(stop[end - 1] - start[at])
        up, down = (_UP, _DOWN) if size <= PART else (_powers(ODD, size), _powers(pow(ODD, -1, 1 << 64), size))
        part = data[first : first + size]
        out.append(_hashed(part, start[at:end] - first, stop[at:end] - first, byte_hashes, up, down))
        at = end
    return np.concatenate(out)


def _hashed(data, start, stop, byte_hashes, up, down) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_hashes[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[stop] - sums[start]) * down[start])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    ordered = np.sort(values)
    fresh = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
    return ordered[fresh]


def blocks_of(units: np.ndarray, size: int, phrase: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of a document given the 64-bit hashes of its units.

    Yields arrays: phrase hash, hash of all units that the block's windows
    cover, first window, number of windows, and whether the phrase occurs in
    the block more than once.
    """
    width = size - phrase + 1
    for at in range(0, len(units) - size + 1, PART - size + 1):
        part = units[at : at + PART]
        n = len(part)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(part * _UP[:n], out=sums[1:])
        phrases = mixed((sums[phrase:] - sums[:-phrase]) * _DOWN[: n - phrase + 1])
        # The leftmost smallest phrase: its position sits in the low bits.
        low = np.uint64((1 << 18) - 1)
        least = (phrases & ~low) | np.arange(len(phrases), dtype=np.uint64)
        step = 1
        while step * 2 <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if step < width:
            least = np.minimum(least[: len(least) - (width - step)], least[width - step :])
        place = (least & low).astype(np.int64)
        value = phrases[place]
        first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
        count = np.diff(np.r_[first, len(value)])
        if count.max() > RUN:
            parts = -(-count // RUN)
            inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            left = np.repeat(count, parts) - inner * RUN
            first, count = np.repeat(first, parts) + inner * RUN, np.minimum(left, RUN)
        end = first + count - 1
        content = mixed((sums[end + size] - sums[first]) * _DOWN[first]) + count.astype(np.uint64)
        yield value[first], content, first + at, count, place[end] != place[first]


def block_rows(docs: DataFrame, units: Callable[[str], np.ndarray], size: int, phrase: int) -> DataFrame:
    """One row per block of every document (``row_key``, ``text``, ``doc``)."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, keys, held = [], [], 0
            for key, doc, text in zip(batch["row_key"], batch["doc"], batch["text"]):
                for part in blocks_of(units(text or ""), size, phrase):
                    found.append(part)
                    keys.append((key, doc, len(part[0])))
                    held += len(part[0])
                if held > 200_000:
                    yield gathered(found, keys)
                    found, keys, held = [], [], 0
            if found:
                yield gathered(found, keys)

    def gathered(found: list, keys: list) -> pd.DataFrame:
        value, content, first, count, again = (np.concatenate(x) for x in zip(*found))
        key, doc, many = (np.array(x, np.int64) for x in zip(*keys))
        return pd.DataFrame(
            {
                "phrase": value.view(np.int64),
                "block": content.view(np.int64),
                "row_key": np.repeat(key, many),
                "doc": np.repeat(doc, many),
                "place": (first << 9) | (count << 1) | again,
            }
        )

    schema = "phrase long, block long, row_key long, doc long, place long"
    return docs.select("row_key", "doc", "text").mapInPandas(rows, schema)


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with ``row_key`` and ``doc``, the id by which they are ordered.

    Documents without an id come after all others.
    """
    last = F.lit((1 << 63) - 1)
    return docs.select(
        "doc_id", "text", row_key(docs, "doc_id", "text").alias("row_key"), F.coalesce(F.col("doc_id").cast("long"), last).alias("doc")
    )


def recurring_blocks(docs: DataFrame, units: Callable, size: int, phrase: int, across: bool) -> DataFrame:
    """Blocks whose phrase occurs again; with ``across``, in another document.

    The result is written to shared storage, since several steps read it.
    """
    rows = block_rows(docs, units, size, phrase)
    if across:
        again = rows.groupBy("phrase").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b")
    else:
        again = rows.groupBy("phrase").agg(F.sum(1 + F.col("place") % 2).alias("n")).where("n > 1")
    return durable(rows.join(again.select("phrase"), "phrase", "left_semi"))


def block_texts(blocks: DataFrame, docs: DataFrame, cut: Callable[[str, list[int], list[int]], list[bytes]], size: int) -> DataFrame:
    """Adds ``content``: what the windows of each block cover, cut from the text.

    ``blocks`` has one representative per row (``row_key``, ``place``).
    """
    places = blocks.groupBy("row_key").agg(F.collect_list(F.struct("phrase", "block", "place")).alias("wanted"))
    texts = likely_rows(docs.select("row_key", "text"), blocks, "row_key").join(places, "row_key")

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                first = [w["place"] >> 9 for w in wanted]
                end = [f + ((w["place"] >> 1) & 255) - 1 + size for f, w in zip(first, wanted)]
                out += [(w["phrase"], w["block"], c) for w, c in zip(wanted, cut(text, first, end))]
            yield pd.DataFrame(out, columns=["phrase", "block", "content"])

    return texts.select("text", "wanted").mapInPandas(contents, "phrase long, block long, content binary").dropDuplicates(["phrase", "block"])


def sliced(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in batches of at most ``rows``."""
    return (batch.iloc[at : at + rows] for batch in batches for at in range(0, len(batch), rows))


def whole_groups(batches: Iterator[pd.DataFrame], key: str, least: int) -> Iterator[pd.DataFrame]:
    """Regroups sorted batches so that rows of one key stay together."""
    held: list[pd.DataFrame] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= least:
            joined = pd.concat(held, ignore_index=True)
            keys = joined[key].to_numpy()
            end = int(np.flatnonzero(keys == keys[-1])[0])
            if end:
                yield joined.iloc[:end]
            held, rows = [joined.iloc[end:].reset_index(drop=True)], len(joined) - end
    if rows:
        yield pd.concat(held, ignore_index=True)


def window_digests(batches: Iterator[pd.DataFrame], windows: Callable[[bytes], list[bytes]]) -> Iterator[pd.DataFrame]:
    """One row per window of each block (``phrase``, ``block``, ``weight``, ``content``)."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            out = []
            for phrase, block, weight, content in batch.iloc[at : at + 500].itertuples(index=False):
                out += [
                    (phrase, block, weight, k, blake2b(w, digest_size=16).digest()) for k, w in enumerate(windows(content))
                ]
            yield pd.DataFrame(out, columns=["phrase", "block", "weight", "at", "digest"])


DIGESTS = "phrase long, block long, weight long, at int, digest binary"


def apply_spans(docs: DataFrame, spans: DataFrame, change: Callable, schema: str) -> DataFrame:
    """``docs`` with the columns that ``change(text, spans)`` gives in ``changed``.

    ``spans`` has ``row_key``, ``start`` and ``stop`` in units of the document.
    A document has at most as many spans as blocks.
    """
    pairs = F.array_sort(F.collect_set(F.struct("start", "stop")))
    flat = F.flatten(F.transform(pairs, lambda s: F.array(s["start"], s["stop"])))
    joined = docs.join(spans.groupBy("row_key").agg(flat.alias("_spans")), "row_key", "left")

    @F.pandas_udf(schema)
    def changed(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, flat in zip(texts, found):
            pairs = np.reshape(flat, (-1, 2)).tolist() if flat is not None else []
            out.append(change(text or "", united(pairs)))
        return pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

    return joined.withColumn("changed", changed("text", "_spans")).drop("_spans")


def united(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; those that touch become one."""
    out: list[tuple[int, int]] = []
    for start, stop in pairs:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out
