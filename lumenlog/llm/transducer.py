"""Byte-level BPE as a finite-state transducer, and streaming decoding.

BPE merges look global, but they obey a local law: a row of tokens is what BPE
gives for its bytes exactly if every two neighbours are what BPE gives for
theirs.  So bytes can be read from left to right by an automaton whose
hypotheses are "this token was last, and these bytes are under way".  Tokens
that all hypotheses agree on are written at once; a hypothesis lives no longer
than the longest token, which bounds the lookahead.  Sets of hypotheses are
the states of the deterministic machine.  They are built when first met.
"""

from __future__ import annotations

import codecs
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.vocabulary import SPLIT_PATTERN, read_ranks, vocabulary_path

NEVER = 1 << 60


class Transducer:
    """Encodes byte strings by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 200_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.max_states = max_states
        self.forget()

    def forget(self) -> None:
        """Back to the start state alone."""
        start = ((-1, b"", ()),)
        self.numbers = {start: 0}
        self.states = [start]
        self.steps: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]

    def split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for single bytes.

        A token that merging never makes is its own left half.
        """
        if token not in self.halves:
            parts = [bytes([b]) for b in self.tokens[token]]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank >= token:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            whole = len(parts) <= 2
            self.halves[token] = (
                None if len(parts) == 1 else (self.ranks[parts[0]], self.ranks[parts[1]]) if whole else (token, token)
            )
        return self.halves[token]

    def made(self, token: int) -> bool:
        """Whether merging ever makes this token."""
        halves = self.split(token)
        return halves is None or halves[0] != token

    def neighbours(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` next to ``right``.

        Undoes the merges of both, latest first, and looks at the two tokens
        that then meet at the seam.  If they would merge before the next merge
        on either side uses one of them up, the seam would not have held.
        Equal ranks merge from left to right.
        """
        pair = (left, right)
        known = self.pairs.get(pair)
        if known is None:
            known, left_used, right_used = True, NEVER, NEVER
            while True:
                seam = self.ranks.get(self.tokens[left] + self.tokens[right], NEVER)
                if seam < left_used and seam <= right_used and seam != NEVER:
                    known = False
                    break
                left_halves, right_halves = self.split(left), self.split(right)
                if left_halves is None and right_halves is None:
                    break
                if right_halves is None or left_halves is not None and left > right:
                    left_used, left = left, left_halves[1]
                else:
                    right_used, right = right, right_halves[0]
            self.pairs[pair] = known
        return known

    def step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Next state and tokens written, worked out once for each state and byte."""
        following = []
        for last, under_way, pending in self.states[state]:
            under_way += bytes([byte])
            token = self.ranks.get(under_way)
            if token is not None and self.made(token) and (last < 0 or self.neighbours(last, token)):
                following.append((token, b"", (*pending, token)))
            if under_way in self.beginnings:
                following.append((last, under_way, pending))
        agreed = os.path.commonprefix([pending for _, _, pending in following])
        key = tuple((last, under_way, pending[len(agreed) :]) for last, under_way, pending in following)
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        found = self.steps[state][byte] = (number, tuple(agreed))
        return found

    def encode(self, data: bytes) -> list[int]:
        """Token ranks of one stretch of bytes."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        if len(self.states) > self.max_states:
            self.forget()
        out: list[int] = []
        state, steps = 0, self.steps
        for byte in data:
            state, written = steps[state].get(byte) or self.step(state, byte)
            if written:
                out += written
        out += next((pending for _, under_way, pending in self.states[state] if not under_way), ())
        return out


class TextEncoder:
    """Encodes texts piece by piece and remembers pieces it has met."""

    def __init__(self, transducer: Transducer, pattern: str = SPLIT_PATTERN, limit: int = 600_000):
        self.transducer, self.pieces, self.limit = transducer, regex.compile(pattern).findall, limit
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        known, out = self.known, []
        if len(known) > self.limit:
            known.clear()
        for piece in self.pieces(text):
            ids = known.get(piece)
            if ids is None:
                ids = b"".join(i.to_bytes(4, "little") for i in self.transducer.encode(piece.encode()))
                if len(piece) < 64:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)


#: Encoders by vocabulary.  A Python worker serves many tasks; what one has
#: worked out helps the next.
ENCODERS: dict[str, TextEncoder] = {}


def encoder_for(name: str, ranks: Broadcast) -> TextEncoder:
    """This process's encoder for the vocabulary with digest ``name``."""
    if name not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[name] = TextEncoder(Transducer(ranks.value))
    return ENCODERS[name]


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes], chunk: int = 8192) -> Iterator[str]:
    """Text of a stream of ids, as it comes.

    A character whose bytes lie in several tokens waits until it is complete.
    Bytes that are no UTF-8 become replacement characters.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    held: list[bytes] = []
    for i in ids:
        held.append(tokens[i])
        if len(held) == chunk:
            yield decoder.decode(b"".join(held))
            held.clear()
    yield decoder.decode(b"".join(held), final=True)


def encode_round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): token count and digests.

    ``ids_sha256`` is over the ids, ``decoded_sha256`` over the bytes of the
    text decoded from them.  A null text counts as empty.  Repeated rows and
    null ids are kept; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    name = hashlib.sha256(b"".join(b"%d %b\n" % (rank, token) for token, rank in ranks.items())).hexdigest()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(name, vocabulary)
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode(text or "")
                decoded = hashlib.sha256()
                for part in decode_stream(array("I", ids), encoder.transducer.tokens):
                    decoded.update(part.encode())
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("_d")).select("doc_id", "_d.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_round_trip(docs, read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken")))
