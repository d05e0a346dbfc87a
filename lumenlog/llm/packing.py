"""Packing of tokenised documents into sequences of fixed capacity.

The plan is made over lengths, not over documents.  A histogram says how many
pieces have each length; best-fit decreasing runs over those counts and fills
whole groups of equal sequences at once.  Its size depends on the capacity
only.  Each piece then finds its place by its rank among the pieces of its
length, so the plan costs the same for a thousand documents as for a trillion.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlog.llm.vocabulary import SPLIT_PATTERN, read_ranks, vocabulary_path
from lumenlog.session import durable

CAPACITY = 2048
END_OF_DOCUMENT = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass
class Plan:
    """Slots sorted by length and first rank; parallel arrays.

    The piece of ``length`` with rank ``first + k`` goes to sequence
    ``sequence + k`` at ``offset``.
    """

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Best-fit decreasing over counts of lengths (1 to ``capacity``)."""
    open_room: list[int] = []  # sorted room sizes that some sequence has left
    groups: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, how many)
    slots: list[tuple[int, int, int, int]] = []
    sequences = 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in groups:
                groups[room] = []
                bisect.insort(open_room, room)
            groups[room].append((first, many))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(open_room, length)
            if at == len(open_room):
                # No room anywhere: start sequences and fill each with this length.
                each = capacity // length
                for held, many in ((each, left // each), (left % each, 1)):
                    if held and many:
                        for k in range(held):
                            slots.append((length, rank, sequences, k * length))
                            rank += many
                        leave(capacity - held * length, sequences, many)
                        sequences += many
                break
            room = open_room[at]
            first, many = groups[room].pop()
            if not groups[room]:
                del groups[room]
                open_room.pop(at)
            used = min(many, left)
            slots.append((length, rank, first, capacity - room))
            leave(room, first + used, many - used)
            leave(room - length, first, used)
            rank += used
            left -= used
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    return Plan(*table.T, sequences)


def tokenized_pieces(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY) -> DataFrame:
    """Cuts every document's ids, closed by the end-of-document id, into pieces.

    Only documents longer than ``capacity`` are cut: into full pieces after a
    first one that takes the remainder.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={}
        )
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = np.array([*encoding.encode_ordinary(text or ""), END_OF_DOCUMENT], dtype="<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECES)


def with_rank(pieces: DataFrame, by: str, unique: str, shares: int) -> DataFrame:
    """Adds ``rank``, from 0, among rows of equal ``by``.

    Each value's rows are dealt into ``shares`` parts that are numbered apart
    and shifted by the sizes of the parts before, so that a frequent value
    never meets in one task.
    """
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64(unique), F.lit(shares)))
    before = Window.partitionBy(by).orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(by, "_share")
        .count()
        .select(by, "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    )
    own = Window.partitionBy(by, "_share").orderBy(unique)
    return (
        dealt.withColumn("_own", F.row_number().over(own) - 1)
        .join(shifts, [by, "_share"])
        .withColumn("rank", F.col("_own") + F.col("_shift"))
        .drop("_share", "_own", "_shift")
    )


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every row of ``docs`` (``doc_id``, ``text``).

    Gives ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  A null or empty text is the
    end-of-document id alone.  Repeated rows are packed once each; a null id
    stays null.  Other columns are ignored; no documents give no rows.
    """
    spark = docs.sparkSession
    # Written once: tokenising is the costly part, and ranks need fixed rows.
    pieces = durable(tokenized_pieces(docs, ranks, capacity).withColumn("_row", F.monotonically_increasing_id()))
    # At most one row per length comes back.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        p = plan.value
        wide = np.int64(1) << 48
        at = np.searchsorted(p.length * wide + p.first, length.to_numpy() * wide + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": p.sequence[at] + rank.to_numpy() - p.first[at], "offset": p.offset[at]})

    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = with_rank(pieces, "length", "_row", shares)
    return ranked.withColumn("_place", place("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, read_ranks(vocabulary_path("byte_bpe_50k.tiktoken")))
