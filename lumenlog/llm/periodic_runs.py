"""Stretches of a text that repeat themselves with a fixed period.

Generated or broken pages often go round in circles: the same words again and
again.  A run is a stretch of words in which words ``q`` apart are equal, that
is at least three periods long and cannot be extended.

Runs are found by internal pattern matching.  Prefix doubling names every
stretch of 8, 16, 32, ... words, which gives a suffix array on the way.  Take
a run whose period lies between ``b`` and ``2b``: one of the blocks of ``b``
words that start at multiples of ``b`` lies in its first period and occurs
again one period later.  So each block asks where it occurs next within ``2b``
words: a range successor query of a wavelet tree over the suffix array.  Where
a block is itself periodic, its occurrences form arithmetic progressions, and
only the ends of these are compared.  Each distance found is a candidate
period, which is then extended to both sides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlog.llm.columns import free_name
from lumenlog.llm.windows import ODD, mixed

SHORTEST = 24
PERIODS = 3
#: Words of many documents that are searched together.
TOGETHER = 200_000
RUNS = "array<struct<start: long, length: long, period: long>>"


class Stretches:
    """Names of all stretches of ``2**k`` symbols, and the sorted suffixes.

    The name of a stretch is the place in suffix order where those that begin
    with it start.  The first and last symbol must occur nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        n, key = len(symbols), symbols
        self.names: list[np.ndarray] = []
        while True:
            self.order = np.argsort(key, kind="stable")
            ordered = key[self.order]
            first = np.r_[True, ordered[1:] != ordered[:-1]]
            name = np.empty(n, np.int64)
            name[self.order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
            if first.all():
                self.last = name
                return
            size = 1 << len(self.names)
            self.names.append(name.astype(np.int32))
            key = name * (n + 1)
            key[:-size] += name[size:] + 1

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols from the different places ``a`` and ``b`` on."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            step = (self.names[k][a] == self.names[k][b]) * (1 << k)
            a, b, total = a + step, b + step, total + step
        return total

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols before the places ``a`` and ``b``, where ``a < b``."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            size = 1 << k
            same = (a >= size) & (self.names[k][np.maximum(a - size, 0)] == self.names[k][np.maximum(b - size, 0)])
            a, b, total = a - same * size, b - same * size, total + same * size
        return total


class WaveletTree:
    """Answers which value of a range comes next, for many queries at once."""

    def __init__(self, values: np.ndarray):
        self.bits = int(len(values)).bit_length()
        self.zeros = []
        for bit in reversed(range(self.bits)):
            low = (values >> bit) & 1 == 0
            self.zeros.append(np.r_[0, np.cumsum(low)])
            values = np.r_[values[low], values[~low]]

    def successor(self, lo: np.ndarray, hi: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Smallest value that is at least ``least`` among those from ``lo`` to ``hi``; -1 without one."""
        below, a, b = np.zeros(len(lo), np.int64), lo, hi
        for zeros, bit in zip(self.zeros, reversed(range(self.bits))):
            left_a, left_b = zeros[a], zeros[b]
            one = (least >> bit) & 1 == 1
            below += np.where(one, left_b - left_a, 0)
            a, b = np.where(one, zeros[-1] + a - left_a, left_a), np.where(one, zeros[-1] + b - left_b, left_b)
        there = below < hi - lo
        rank, value, a, b = below, np.zeros(len(lo), np.int64), lo, hi
        for zeros, bit in zip(self.zeros, reversed(range(self.bits))):
            left_a, left_b = zeros[a], zeros[b]
            one = rank >= left_b - left_a
            rank = np.where(one, rank - (left_b - left_a), rank)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - left_a, left_a), np.where(one, zeros[-1] + b - left_b, left_b)
            b = np.where(there, b, a)
        return np.where(there, value, -1)


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, in this order.

    No run holds a symbol that occurs only once.
    """
    text = np.r_[-1, symbols, -2]
    stretches = Stretches(text)
    if len(stretches.names) < 4:
        return np.zeros((0, 3), np.int64)
    tree = WaveletTree(stretches.order)
    found = []
    for k in range(3, len(stretches.names)):
        for place, period in candidates(stretches, tree, k):
            left = stretches.common_before(place, place + period)
            length = left + period + stretches.common(place, place + period)
            long = length >= np.maximum(SHORTEST, PERIODS * period)
            found.append(np.stack([place - left - 1, length, period], 1)[long])
    rows = np.unique(np.concatenate(found), axis=0)
    # A run is also periodic in multiples of its period; the smallest one counts.
    first = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(1)] if len(rows) else np.zeros(0, bool)
    return rows[first]


def candidates(stretches: Stretches, tree: WaveletTree, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of blocks of ``2**k`` symbols, and distances at which they may recur periodically."""
    size, names, half = 1 << k, stretches.names[k], stretches.names[k - 1]
    many, many_halves = np.bincount(names), np.bincount(half)
    place = np.arange(0, len(names), size)
    place = place[many[names[place]] > 1]

    def following(place: np.ndarray, at: np.ndarray) -> np.ndarray:
        lo = names[place].astype(np.int64)
        return tree.successor(lo, lo + many[lo], at)

    def near(found: np.ndarray, place: np.ndarray) -> np.ndarray:
        return (found >= 0) & (found < place + 2 * size)

    place = place[near(following(place, place + 1), place)]
    # A block with a period of at most half its length shows it where its first half recurs.
    lo = half[place].astype(np.int64)
    own = tree.successor(lo, lo + many_halves[lo], place + 1) - place
    periodic = (own > 0) & (own <= size // 2)
    periodic[periodic] = stretches.common(place[periodic], (place + own)[periodic]) >= (size - own)[periodic]

    single, at = place[~periodic], place[~periodic]
    while len(single):
        at = following(single, at + 1)
        kept = near(at, single)
        single, at = single[kept], at[kept]
        yield single, at - single

    def ends(at: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the progression that holds the block at ``at`` starts and stops being periodic."""
        return at - stretches.common_before(at, at + own), at + own + stretches.common(at, at + own)

    place, own = place[periodic], own[periodic]
    yield place, own
    start, stop = ends(place, own)
    last = stop
    while len(place):
        at = following(place, last - size + 1)
        kept = near(at, place)
        place, own, start, stop, at = place[kept], own[kept], start[kept], stop[kept], at[kept]
        other, last = ends(at, own)
        for distance in (other - start, last - stop):
            fits = (distance > 0) & (distance < 2 * size)
            # A distance of progression ends may lead past the text; such a period has no run.
            fits[fits] = place[fits] + distance[fits] < len(names)
            yield place[fits], distance[fits]


def runs_of_documents(documents: list[np.ndarray]) -> dict[int, np.ndarray]:
    """Runs of those documents that have any, given the numbers of their words."""
    sizes = np.array([len(d) + 1 for d in documents])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(documents)), sizes)
    text = np.concatenate([np.r_[d, 0] for d in documents])
    text[ends - 1] = -3 - np.arange(len(documents))
    # A run holds eight words twice; documents that don't are left out.
    value, width = mixed(text.astype(np.uint64)), 1
    while width < 8 and len(value) > width:
        value = mixed(value[:-width] * np.uint64(ODD) + value[width:])
        width *= 2
    order = np.argsort(value, kind="stable")
    again = (value[order[1:]] == value[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    chosen = np.unique(owner[order[1:][again]])
    if not len(chosen):
        return {}
    rows = find_runs(text[np.isin(owner, chosen)])
    starts = np.r_[0, np.cumsum(sizes[chosen])]
    which = np.searchsorted(starts, rows[:, 0], "right") - 1
    rows[:, 0] -= starts[which]
    return {int(chosen[i]): rows[which == i] for i in np.unique(which)}


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, with only the first period of every run."""
    out, at = [], 0
    for first, stop in sorted((s + q, s + n) for s, n, q in runs.tolist()):
        out += words[at:first]
        at = max(at, stop)
    return b" ".join(out + words[at:])


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``runs``, by start and period, and ``collapsed_text`` to the documents.

    ``collapsed_text`` has the words of the text, joined by single spaces, less
    those that a run repeats.  A null or empty text has no runs and an empty
    ``collapsed_text``.  Rows are handled one by one, so repeated rows and ids
    don't matter.  Columns of the same names are replaced.
    """

    @F.pandas_udf(f"runs {RUNS}, collapsed_text binary")
    def search(texts: pd.Series) -> pd.DataFrame:
        out: list[tuple] = []
        held: list[list[bytes]] = []
        numbers: list[np.ndarray] = []
        total = 0
        ids: defaultdict[bytes, int] = defaultdict(count().__next__)

        def finish() -> None:
            found = runs_of_documents(numbers) if numbers else {}
            for i, words in enumerate(held):
                runs = found.get(i)
                if runs is None:
                    out.append(([], b" ".join(words)))
                else:
                    named = [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()]
                    out.append((named, collapsed(words, runs)))

        for value in texts:
            words = (value or "").encode().split()
            held.append(words)
            numbers.append(np.fromiter(map(ids.__getitem__, words), np.int64, len(words)))
            total += len(words)
            if total >= TOGETHER:
                finish()
                held, numbers, total = [], [], 0
                ids.clear()
        finish()
        return pd.DataFrame(out, columns=["runs", "collapsed_text"])

    found = free_name(docs, "found")
    return (
        docs.withColumn(found, search(F.col(text)))
        .withColumns({"runs": F.col(found)["runs"], "collapsed_text": F.col(found)["collapsed_text"].cast("string")})
        .drop(found)
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with most repetitions, and digests of runs and kept words.

    Of runs with equal repetitions the first counts, then the one with the shortest period.
    """
    # Two runs compare by length / period, without division: a.length * b.period.
    best = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        periodic_runs(docs)
        .withColumn("_best", best)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "_best.start",
            "_best.length",
            "_best.period",
            F.floor(1000 * F.col("_best.length") / F.col("_best.period")).alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
        )
    )
