"""Web archives (.warc.zst): one zstandard frame per record, the dictionary in a leading frame.

Spark's text writer puts the archives, one a row and one a file, on any file system Spark can write
to, so a task that is lost and run again leaves whole files. It writes a separator after each row;
here that is an empty skippable frame, which every zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import arrow_text
from gridcast.llm.storage import save
from gridcast.session import work_path

DICTIONARY_MAGIC, SKIPPABLE = 0x184D2A5D, range(0x184D2A50, 0x184D2A60)
DICTIONARY_START = b"\x37\xa4\x30\xec"
#: An empty skippable frame, all of it ASCII.
SEPARATOR = "P*M\x18\0\0\0\0"
#: Payload bytes an archive's dictionary is trained on, and its size.
SAMPLE_BYTES, DICTIONARY_BYTES = 2 << 20, 64 << 10
#: Bytes at which a new archive begins, few enough for a task to hold one whole.
ARCHIVE_BYTES = 32 << 20
#: Payloads of fewer bytes are stored each time.
LEAST_REVISIT = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """One record: its type, headers by lower-case name, and block."""

    kind: str
    headers: dict[str, str]
    block: bytes


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 64))}>"


def page_of(urn: str) -> int:
    """The page id within a record id."""
    number = uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int
    return number - (1 << 64) if number >> 63 else number


def _line(value: str) -> str:
    """A header value on one line; white space and control characters are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def write_record(page_id: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit record that refers to the page ``original``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    headers = [f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}",
               f"WARC-Target-URI: {_line(url or f'urn:page:{page_id}')}", f"WARC-Payload-Digest: sha1:{digest}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if original is not None:
        headers += [f"WARC-Refers-To: {record_id(original)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(["WARC/1.1", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> Record:
    """The record in ``data``, which must hold one whole record and nothing else."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError("a frame doesn't begin with a WARC header")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"a record lacks {', '.join(sorted(missing))}")
    if not headers["content-length"].isdigit() or len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"record {headers['warc-record-id']} isn't as long as its header says")
    return Record(headers["warc-type"], headers, rest[:-4])


def dictionary_frame(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressionDict | None]:
    """The leading frame with a dictionary trained on ``samples``; too few of them give none."""
    if len(samples) < 16 or sum(map(len, samples)) < 8 * DICTIONARY_BYTES:
        return b"", None
    trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
    return struct.pack("<II", DICTIONARY_MAGIC, len(packed)) + packed, trained


def read_archive(data: bytes) -> Iterator[Record]:
    """The records of an archive, each checked against its headers."""
    at, known = 0, None
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError("an archive ends within a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE:
            if magic == DICTIONARY_MAGIC and at == 0:
                packed = data[8:8 + size]
                known = zstandard.ZstdCompressionDict(packed if packed.startswith(DICTIONARY_START) else zstandard.ZstdDecompressor().decompress(packed))
            at += 8 + size
            continue
        reader = zstandard.ZstdDecompressor(dict_data=known).decompressobj()
        record = reader.decompress(memoryview(data)[at:])
        if not reader.eof:
            raise ValueError("an archive ends within a frame")
        at = len(data) - len(reader.unused_data)
        yield parse_record(record)


def _archives(date: str, most: int):
    """Archives of at most ``most`` bytes, all with the dictionary trained on the task's first pages."""
    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        for piece in arrow_text.pieces(batches, "html"):
            for page, url, html, original in zip(*(piece.column(c).to_pylist() for c in ("page_id", "url", "html", "original"))):
                yield write_record(page, url, (html or "").encode(), original, date)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, sample, size = records(batches), [], 0
        while size < SAMPLE_BYTES and (record := next(left, None)):
            sample.append(record)
            size += len(record)
        leading, trained = dictionary_frame(sample)
        packer, archive = zstandard.ZstdCompressor(level=6, dict_data=trained), bytearray(leading)
        for record in chain(sample, left):
            frame = packer.compress(record)
            if len(archive) > len(leading) and len(archive) + len(frame) > most:
                yield pa.RecordBatch.from_arrays([pa.array([bytes(archive)], pa.binary())], ["archive"])
                archive = bytearray(leading)
            archive += frame
        if sample:
            yield pa.RecordBatch.from_arrays([pa.array([bytes(archive)], pa.binary())], ["archive"])
    return run


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", most: int = ARCHIVE_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in the new folder ``path``.

    Of the pages with one payload of LEAST_REVISIT bytes or more, that with the largest page_id
    is a response and the others are revisits that refer to it; smaller payloads are all
    responses. A null html is an empty payload; a null url becomes an address made of the page_id.
    ``date`` is given to all records. Page ids must not be null; other columns are ignored. Each
    task trains a dictionary on the first pages it gets and begins a new archive where one would
    exceed ``most`` bytes; only a record that is longer by itself makes a longer one.
    """
    pages = pages.select("page_id", "url", F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias("html"))
    pages = pages.withColumn("digest", F.when(F.octet_length("html") >= LEAST_REVISIT, F.sha1("html")))
    # Adaptive execution splits a digest with many pages, as both sides of the join are exchanged.
    originals = save(pages.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                     .where("n > 1").select("digest", "original"), "repeated_payloads")
    marked = pages.join(originals, "digest", "left").withColumn("original", F.when(F.col("original") != F.col("page_id"), F.col("original")))
    (marked.select("page_id", "url", "html", "original").mapInArrow(_archives(date, most), "archive binary")
     .select(F.col("archive").cast("string").alias("value")).write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 1).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of all archives in ``path``.

    Columns: page_id, url, payload_bytes, payload_digest (SHA-1 in hex), record_type, refers_to,
    payload (null for a revisit). A record whose length, headers or payload digest don't hold
    raises an error. A folder without archives has no records. An archive is read whole by one
    task.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in read_archive(content.as_py()):
                    rows.append(_page(record))
                    size += len(record.block)
                    if size >= arrow_text.PIECE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"))


def _page(record: Record) -> dict:
    head, _, payload = record.block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?im)^content-length:\s*(\d+)", head)[1])
    digest = base64.b32decode(record.headers["warc-payload-digest"].removeprefix("sha1:"))
    if record.kind == "response" and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"the payload of record {record.headers['warc-record-id']} isn't what its headers say")
    original = record.headers.get("warc-refers-to")
    return {"page_id": page_of(record.headers["warc-record-id"]), "url": record.headers.get("warc-target-uri"), "payload_bytes": size,
            "payload_digest": digest.hex(), "record_type": record.kind, "refers_to": original and page_of(original),
            "payload": payload if record.kind == "response" else None}


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages table to archives in the shared folder and read them back."""
    path = work_path(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path).drop("payload", "url")
