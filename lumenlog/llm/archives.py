"""Conversion of legacy ARC web archives to WARC.

An ARC file opens with a version block whose last line names the fields of all
later header lines; version 1 has five fields, version 2 ten.  Each record is a
header line and as many bytes as it declares.  The converter synthesises what
ARC lacks and WARC asks for: record ids, ISO timestamps, record types and
digests.  Payloads that were stored several times are kept once, the others
become revisit records that refer to it.

Archives are read and written by Spark, one gzip file per task, and parsed as
streams.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.session import durable

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


class ArcRecord(NamedTuple):
    """Header fields by lower-case name, and the declared bytes."""

    fields: dict[str, str]
    block: bytes


def open_archive(content: bytes) -> BinaryIO:
    """A stream over an archive that may be compressed."""
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Records of an ARC stream, the version block first.

    Header lines are split from the right, since only the URL, the first
    field, may hold spaces.  A record cut short ends the archive.
    """
    names = ["url", "ip-address", "archive-date", "content-type", "archive-length"]
    while line := stream.readline():
        text = line.strip().decode("utf-8", "replace")
        if not text:
            continue
        opening = text.startswith("filedesc://")
        values = text.rsplit(" ", 4 if opening else len(names) - 1)
        if not values[-1].isdigit():
            raise ValueError(f"no length in ARC header line: {text[:200]}")
        block = stream.read(int(values[-1]))
        if len(block) < int(values[-1]):
            return
        if opening:
            # "<version> <reserved> <origin>", then the names of the fields.
            names = block.split(b"\n")[1].decode().lower().split()
            yield ArcRecord({"url": values[0], "archive-date": values[2]}, block)
        else:
            yield ArcRecord(dict(zip(names, values)), block)


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its closing blank line, and payload; no header gives b''."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(END)
    return (block, b"") if end < 0 else (block[: end + 4], block[end + 4 :])


def http_number(header: bytes, name: str) -> int | None:
    """A whole number from an HTTP header line."""
    for line in header.decode("utf-8", "replace").split("\r\n")[1:]:
        key, _, value = line.partition(":")
        if key.strip().lower() == name.lower() and value.strip().lstrip("-").isdigit():
            return int(value)
    return None


def digest_of(data: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_date(stamp: str) -> str:
    """ISO timestamp from the 12 or 14 digits of an ARC date."""
    for form, size in (("%Y%m%d%H%M%S", 14), ("%Y%m%d%H%M", 12)):
        if len(stamp) >= size and stamp.isdigit():
            try:
                return datetime.strptime(stamp[:size], form).strftime("%Y-%m-%dT%H:%M:%SZ")
            except ValueError:
                break
    return "1970-01-01T00:00:00Z"


def record_id(path: str, number: int) -> str:
    """A record id that converting the same archive again gives again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{number}')}>"


def warc_record(arc: ArcRecord, name: str, original: str | None) -> bytes:
    """One WARC record, without the blank lines that end it."""
    header, payload = http_parts(arc.block)
    url = arc.fields["url"]
    kind, media = "resource", arc.fields.get("content-type", "application/octet-stream")
    if url.startswith("filedesc://"):
        kind, media = "warcinfo", "application/warc-fields"
    elif header:
        kind, media = "revisit" if original else "response", "application/http; msgtype=response"
    block = header if kind == "revisit" else arc.block
    lines = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Date": warc_date(arc.fields["archive-date"])}
    if kind == "warcinfo":
        block = b"software: ARC conversion\r\nformat: WARC File Format 1.1\r\n"
        lines["WARC-Filename"] = url.removeprefix("filedesc://")
    else:
        lines |= {
            "WARC-Target-URI": url,
            "WARC-IP-Address": arc.fields.get("ip-address", "0.0.0.0"),
            "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
            "WARC-Payload-Length": str(len(payload)),
        }
    if kind == "revisit":
        lines |= {"WARC-Refers-To": original or "", "WARC-Profile": REVISIT_PROFILE}
    lines |= {"WARC-Block-Digest": f"sha1:{digest_of(block)}", "Content-Type": media, "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n").encode() + block


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields by lower-case name, and block, of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Archives of a folder as rows of ``path`` and ``content``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")


def convert_archives(
    spark: SparkSession, source: str, target: str, order_header: str, least_revisit_bytes: int = 0
) -> None:
    """Converts all ARC archives of folder ``source`` into WARC files in ``target``.

    Of equal payloads of at least ``least_revisit_bytes`` the one with the
    smallest number in the HTTP header ``order_header`` stays; without that
    header a record comes last, and ties go by archive and position.
    """

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for number, arc in enumerate(read_arc(open_archive(content))):
                    header, payload = http_parts(arc.block)
                    if header and len(payload) >= least_revisit_bytes:
                        order = http_number(header, order_header)
                        rows.append((path, number, digest_of(payload), order is None, order or 0))
                yield pd.DataFrame(rows, columns=["path", "number", "digest", "last", "rank"])

    archives = archive_files(spark, source)
    schema = "path string, number int, digest string, last boolean, rank long"
    seen = durable(archives.mapInPandas(summaries, schema))
    place = F.struct("last", "rank", "path", "number")
    firsts = seen.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    revisits = (
        seen.join(firsts, "digest")
        .where(place != F.col("first"))
        .groupBy("path")
        .agg(F.collect_list(F.struct("number", F.col("first.path").alias("path"), F.col("first.number").alias("of"))).alias("revisits"))
    )

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content, found in zip(batch["path"], batch["content"], batch["revisits"]):
                originals = {r["number"]: record_id(r["path"], r["of"]) for r in (found if found is not None else ())}
                out, held = [], 0
                for number, arc in enumerate(read_arc(open_archive(content))):
                    out.append(warc_record(arc, record_id(path, number), originals.get(number)))
                    held += len(out[-1])
                    if held > 1 << 23:
                        yield pd.DataFrame({"record": out})
                        out, held = [], 0
                yield pd.DataFrame({"record": out})

    # The text writer ends every row with the separator, as WARC ends records.
    archives.join(revisits, "path", "left").mapInPandas(records, "record binary").select(
        F.col("record").cast("string").alias("value")
    ).write.option("lineSep", END.decode()).option("compression", "gzip").text(target)


def warc_contents(spark: SparkSession, path: str, order_header: str) -> DataFrame:
    """One row per response or revisit record of the WARC files in a folder.

    ``payload_bytes`` and ``payload_digest`` are of the full payload, worked
    out anew where the record holds it.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                out = []
                for fields, block in read_warc(open_archive(content)):
                    kind = fields["warc-type"]
                    if kind not in ("response", "revisit"):
                        continue
                    header, payload = http_parts(block)
                    size, digest = int(fields["warc-payload-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response":
                        size, digest = len(payload), digest_of(payload)
                    out.append(
                        (http_number(header, order_header), size, digest, kind, fields["warc-record-id"],
                         fields.get("warc-refers-to"), fields["warc-target-uri"], fields["warc-date"])
                    )
                names = ["number", "payload_bytes", "payload_digest", "record_type", "record_id", "original", "url", "date"]
                yield pd.DataFrame(out, columns=names).astype({"number": "Int64"})

    schema = (
        "number long, payload_bytes long, payload_digest string, record_type string, record_id string, "
        "original string, url string, date string"
    )
    return archive_files(spark, path).mapInPandas(rows, schema)
