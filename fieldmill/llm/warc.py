"""WARC archives in seekable Zstandard bundles.

Every page becomes a WARC record. Records are grouped into frames that decompress on their
own, and each bundle ends with a seek table that lists its frames' sizes (the layout of the
public seekable format, so plain ``zstd -d`` reads a bundle too). An index maps each record to
its bundle, frame and offset within the frame; reading a record decompresses one frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmill.session import cut_lineage, read_table, ship_package, work_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 1000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "record_id string, bundle string, frame int, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


class BundleWriter:
    """Writes records to one bundle, frame by frame."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = pafs.FileSystem.from_uri(self.path)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = files.open_output_stream(path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.open: list[bytes] = []
        self.raw = self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset there."""
        if self.raw and self.raw + len(record) > FRAME_BYTES:
            self._end_frame()
        at = (len(self.frames), self.raw)
        self.open.append(record)
        self.raw += len(record)
        return at

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=6).compress(b"".join(self.open))
        self.out.write(packed)
        self.frames.append((len(packed), self.raw))
        self.written += len(packed)
        self.open, self.raw = [], 0

    def close(self) -> None:
        if self.raw:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle through its seek table."""

    def __init__(self, path: str):
        files, local = pafs.FileSystem.from_uri(path)
        self.file = files.open_input_file(local)
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, self.file.size() - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = struct.unpack(f"<{2 * count}I", self.file.read_at(8 * count, self.file.size() - 9 - 8 * count))
        self.frames, at = [], 0
        for packed in sizes[::2]:
            self.frames.append((at, packed))
            at += packed

    def frame(self, n: int) -> bytes:
        at, size = self.frames[n]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(size, at))


def _urn(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of another page's equal payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_urn(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else _urn(page_id),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{_urn(refers_to)}>"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORDS``. A payload that does not match its digest is an error."""
    top, _, rest = record.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(head["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    number = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
    full = head["WARC-Type"] == "response"
    if full and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {head['WARC-Record-ID']}")
    return {
        "page_id": number(head["WARC-Record-ID"]),
        "payload_bytes": len(payload) if full else int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest,
        "record_type": head["WARC-Type"],
        "refers_to": number(head.get("WARC-Refers-To")),
        "url": head["WARC-Target-URI"],
        "payload": payload if full else None,
    }


def write_archive(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) under ``folder``; returns the index.

    Of payloads of at least ``MIN_REVISIT_BYTES`` bytes that are equal, the largest page_id
    stores it and the others refer to that one. A null html is an empty payload, a null url
    becomes the record's own name, characters that a URI can't hold are percent-encoded, and a
    null page_id gives a record without a number. Rows that repeat a page_id are all stored.
    ``folder`` is a path or URI that all executors reach. A task that runs again writes a new
    bundle; the index lists only bundles of tasks that finished.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    stored = cut_lineage(
        rows.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest", "size").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"), "originals"
    )
    rows = rows.join(stored, ["digest", "size"], "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            places = []
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if bundle and bundle.written > BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
                bundle = bundle or BundleWriter(folder)
                record = make_record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date)
                places.append((_urn(row["page_id"]), bundle.path, *bundle.add(record), len(record)))
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*places)], schema=pa.schema([("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]))
        if bundle:
            bundle.close()

    return cut_lineage(rows.mapInArrow(write, INDEX), "archive-index")


def read_archive(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that ``index`` (or a part of it) points to, checked against their digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = path = at = frame = None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                found = []
                for row in batch.slice(start, 256).to_pylist():
                    if row["bundle"] != path:
                        path, at = row["bundle"], None
                        bundle = BundleReader(path)
                    if row["frame"] != at:
                        at, frame = row["frame"], bundle.frame(row["frame"])
                    record = parse_record(frame[row["offset"] : row["offset"] + row["length"]])
                    found.append(record if payloads else record | {"payload": None})
                schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    ship_package(index.sparkSession)
    return index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records as read back."""
    index = write_archive(read_table(spark, folder, "pages"), work_dir(spark, "archive"))
    return read_archive(index, payloads=False).drop("payload", "url")
