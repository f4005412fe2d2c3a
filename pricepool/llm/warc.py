"""WARC archives written and read as splittable files.

An archive is a series of gzip members with one record each.  The reader cuts
files into byte ranges.  A task looks for the gzip magic number in its range
and owns every member that starts there, however far it reaches beyond.  The
magic number also turns up by chance inside compressed data, so a candidate
counts only if it unpacks to a WARC header; other finds are put back together
with the member that they lie in.

Both directions go through Spark's own file reader and writer, so archives can
lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)

#: Payloads of fewer bytes are always stored in full.
REVISIT_BYTES = 1_000

RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if not revisit:
        block += payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Writes a record for every row, with the html in UTF-8 as payload.

    Among pages with equal payloads of at least 1,000 bytes, the one with the
    largest id is a response and the others revisit it; all smaller ones are
    responses.  A null html is an empty payload.  A page without an id is a
    response.  The folder must not exist yet."""
    pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url).alias("url"),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.when(F.octet_length("payload") >= REVISIT_BYTES, F.sha1("payload")))
    repeated = (
        pages.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark's text writer ends each row with a separator. It is set to the
        # byte 0, the last one of a gzip member of less than 16 MiB, which is
        # left out here. A larger member is followed by an empty one.
        for batch in batches:
            for row in range(len(batch)):
                page_id, url, payload, refers_to = (c[row].as_py() for c in batch.columns)
                revisit = refers_to is not None and page_id is not None and page_id != refers_to
                member = gzip.compress(_record(page_id, url, payload, refers_to, revisit), 6, mtime=0)
                if member[-1]:
                    member += EMPTY_MEMBER
                yield pa.RecordBatch.from_arrays([pa.array([member[:-1]], pa.binary())], ["member"])

    (
        pages.join(repeated, "digest", "left")
        .select("page_id", "url", "payload", "refers_to")
        .mapInArrow(pack, "member binary")
        .select(F.col("member").cast("string").alias("value"))
        .write.option("lineSep", "\0")
        .text(path)
    )


class _Member:
    """A gzip member that is unpacked piece by piece."""

    def __init__(self, piece: bytes):
        self._unpack = zlib.decompressobj(31)
        self._start = b""
        self._parts: list[bytes] = []
        self.sound = True
        self.add(piece)

    def add(self, piece: bytes) -> None:
        try:
            part = self._unpack.decompress(piece)
        except zlib.error:
            self.sound = False
            return
        self._start = self._start if len(self._start) >= 5 else self._start + part[:5]
        self._parts.append(part)
        self.sound = b"WARC/".startswith(self._start[:5]) or self._start.startswith(b"WARC/")

    @property
    def whole(self) -> bool:
        return self._unpack.eof

    def record(self) -> bytes:
        return b"".join(self._parts)


def _fields(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def _page_number(urn: str | None) -> int | None:
    digits = (urn or "").rpartition(":")[2].rstrip(">")
    return int(digits) if digits.lstrip("-").isdigit() else None


def parse_record(record: bytes) -> tuple | None:
    """The columns of ``RECORD`` for a response or revisit; None for others.

    A response's digest and length are worked out from its payload, a
    revisit's are those that its headers give."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    if kind == "response":
        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    else:
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        size, payload = int(_fields(http)["content-length"]), None
    return (
        _page_number(fields.get("warc-record-id")),
        fields.get("warc-target-uri"),
        kind,
        _page_number(fields.get("warc-refers-to")),
        digest,
        size,
        payload,
    )


def _members(pieces: Iterator[bytes]) -> Iterator[tuple[bool, bytes]]:
    """(True, text) for each whole member in consecutive pieces of a file, each
    of which begins with a magic number.

    (False, piece) stands for pieces that only neighbouring ranges can
    complete: those before the first sound member, and a last member that does
    not end here."""
    again: deque[bytes] = deque()
    begun = False
    take = lambda: again.popleft() if again else next(pieces, None)
    while (piece := take()) is not None:
        member, used = _Member(piece), [piece]
        while member.sound and not member.whole and (piece := take()) is not None:
            member.add(piece)
            used.append(piece)
        if not member.sound:
            again.extendleft(reversed(used[1:]))
            if not begun:
                yield False, used[0]
        elif member.whole:
            begun = True
            yield True, member.record()
        else:
            yield from ((False, x) for x in used)


def archive_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The bytes of the files at ``path``, cut at gzip magic numbers: the file,
    where the task's byte range starts in it, and the piece.

    Spark would unpack files named ``.gz`` from their start, in one task each.
    It takes the codec whose ending sorts closest before the file's name, read
    backwards, and none if that ending doesn't fit.  A codec for names ending
    in ``.!.gz`` sorts between ``.gz`` and all usual names, so these files are
    read as they are and split like any others."""
    reader = spark.read.option("io.compression.codecs", "org.apache.hadoop.io.compress.PassthroughCodec")
    for prefix in ("", "org.apache.hadoop.shaded."):  # Spark's own Hadoop library has renamed the option
        reader = reader.option(f"{prefix}io.compress.passthrough.extension", ".!.gz")
    return (
        reader.option("encoding", "ISO-8859-1")
        .option("lineSep", MAGIC.decode("latin-1"))
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("value").cast("binary").alias("piece"),
        )
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit record of the gzipped WARC files at
    ``path``, with the columns of ``RECORD``.

    ``spark.sql.files.maxPartitionBytes`` sets the size of the byte ranges.  A
    revisit has no payload.  Records of other types are skipped."""
    found = archive_pieces(spark, path)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[bytes]]]:
        rows = ((f.as_py(), s.as_py(), p.as_py()) for b in batches for f, s, p in zip(*b.columns))
        for (file, start), part in groupby(rows, itemgetter(0, 1)):
            pieces = (MAGIC + piece for _, _, row in part for piece in row.split(MAGIC))
            # A file's first piece is what stands before its first magic number.
            yield file, start, pieces if start else islice(pieces, 1, None)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text for _, _, pieces in ranges(batches) for whole, text in _members(pieces) if whole)
        return _as_batches(texts)

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, pieces in ranges(batches):
            left = [piece for whole, piece in _members(pieces) if not whole]
            for number, piece in enumerate(left):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([start]), pa.array([number]), pa.array([piece], pa.binary())],
                    ["file", "start", "number", "piece"],
                )

    def join_fragments(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["start", "number"])
        rows = [parse_record(text) for whole, text in _members(iter(part["piece"])) if whole]
        return pd.DataFrame([r for r in rows if r], columns=_COLUMNS).astype({"page_id": "Int64", "refers_to": "Int64"})

    joined = (
        found.mapInArrow(fragments, "file string, start bigint, number bigint, piece binary")
        .groupBy("file")
        .applyInPandas(join_fragments, RECORD)
    )
    return found.mapInArrow(records, RECORD).unionByName(joined)


_COLUMNS = [column.split()[0] for column in RECORD.split(", ")]
_TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in RECORD.split(", "))])


def _as_batches(texts: Iterator[bytes], most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Parsed records in batches of about so many bytes."""
    rows, size = [], 0
    for text in texts:
        if row := parse_record(text):
            rows.append(row)
            size += len(text)
        if size > most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SCHEMA.types)], schema=_SCHEMA)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SCHEMA.types)], schema=_SCHEMA)
