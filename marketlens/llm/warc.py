"""Web archives as seekable Zstandard bundles of WARC records.

Records are grouped into frames that decompress on their own.  The file ends
in a seek table (a skippable frame of the Zstandard seekable format), and an
index maps every record id to its file, its frame and the offset inside the
decompressed frame.  So one record costs one small read, and the frames of a
large archive can be read by many tasks.

Pages with equal content are stored once: the page with the smallest id
becomes a response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import math
import struct
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import Interim
from marketlens.session import scratch_path
from marketlens.sources.tables import scan_table

#: Record bytes after which a frame is closed, and compressed bytes after which a new file begins.
FRAME_BYTES = 1 << 20
FILE_BYTES = 1 << 29
#: Compressed bytes that a task reads back.
READ_BYTES = 1 << 23
#: Duplicates of smaller payloads are stored again instead of referring to the first.
MIN_REVISIT_BYTES = 0

#: Magic numbers of the Zstandard seekable format: its skippable frame and its footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

_INDEX = "record_id string, path string, frame_start long, frame_bytes long, offset long, length long"
_RECORDS = "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record; with ``refers_to`` a revisit, which has the page's HTTP header but not its content."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record; a response's digest is computed from its content and must match."""
    head, _, block = record.partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(field["Content-Length"])].partition(b"\r\n\r\n")
    stated = field["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = field["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != stated:
        raise ValueError(f"damaged record {field['WARC-Record-ID']}")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    return {
        "record_id": field["WARC-Record-ID"][1:-1], "record_type": field["WARC-Type"],
        "refers_to": field.get("WARC-Refers-To", "<>")[1:-1] or None, "url": field.get("WARC-Target-URI"),
        "payload_bytes": length, "payload_digest": stated, "payload": None if revisit else payload,
    }


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames given as (compressed, decompressed) sizes."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer


class _Bundle:
    """One archive file in the making; ``close`` returns the index rows of its records."""

    def __init__(self, folder: str):
        # Every attempt of a task has files of its own; the index names those of the attempt that counts.
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(self.path)
        self._out = store.open_output_stream(path, compression=None)
        self._frames: list[tuple[int, int]] = []
        self._records: list[tuple[str, int, int]] = []
        self._buffer = bytearray()
        self._index: list[tuple] = []
        self.size = 0

    def add(self, record_id: str, record: bytes) -> None:
        self._records.append((record_id, len(self._buffer), len(record)))
        self._buffer += record
        if len(self._buffer) >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        frame = zstandard.ZstdCompressor().compress(bytes(self._buffer))
        self._out.write(frame)
        self._index += [(i, self.path, self.size, len(frame), at, n) for i, at, n in self._records]
        self._frames.append((len(frame), len(self._buffer)))
        self.size += len(frame)
        self._records, self._buffer = [], bytearray()

    def close(self) -> list[tuple]:
        if self._records:
            self._end_frame()
        self._out.write(seek_table(self._frames))
        self._out.close()
        return self._index


def _batches(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, date: str = "1970-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", content_col: str = "html") -> DataFrame:
    """Write every page as a WARC record below ``folder`` and return the index, one row per record.

    ``folder`` is in a store that all executors can write to.  Record ids are
    ``urn:page:<id>``.  NULL content is an empty payload.  Pages without an
    id are always responses, with the record id ``urn:page:``.  Of repeated
    rows with the smallest id, each is a response.  An empty table writes no
    file.  The index is a written table, so the archives are written once.
    """
    tables = Interim(pages.sparkSession, "warc")
    content = F.coalesce(F.col(content_col).cast("binary"), F.lit(b""))
    page = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), content.alias("content"), F.sha1(content).alias("sha1"))
    # Only contents that occur more than once: a small table in most corpora, and then broadcast by its true size.
    first = tables.keep(
        page.where((F.length("content") >= min_revisit_bytes) & F.col("id").isNotNull()).groupBy("sha1")
        .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("sha1", "first"), "first")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("")))
    rows = page.join(first, "sha1", "left").select(
        urn(F.col("id")).alias("record_id"), "url", "content",
        F.when((F.col("id") > F.col("first")), urn(F.col("first"))).alias("refers_to"))
    index_schema = pa.schema([("record_id", pa.string()), ("path", pa.string()), *((n, pa.int64()) for n in ("frame_start", "frame_bytes", "offset", "length"))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for record_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                bundle = bundle or _Bundle(folder)
                bundle.add(record_id, warc_record(record_id, url, payload, refers_to, date))
                if bundle.size >= FILE_BYTES:
                    yield _batches(bundle.close(), index_schema)
                    bundle = None
        if bundle:
            yield _batches(bundle.close(), index_schema)

    return tables.keep(rows.mapInArrow(write, _INDEX), "index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that index rows point to; any part of an index will do.

    Frames are spread over tasks, as many as the size of the archives asks for,
    and each is read and decompressed once.  A revisit has no ``payload``, but the size and digest of the full one.
    """
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                        for n in ("record_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "payload")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(n).to_pylist() for n in ("path", "frame_start", "frame_bytes", "offset", "length")))
            for (uri, start, size), records in groupby(rows, key=lambda r: r[:3]):
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as f:
                    f.seek(start)
                    frame = zstandard.ZstdDecompressor().decompress(f.read(size))
                found = [parse_record(frame[at:at + n]) for *_, at, n in records]
                yield _batches([tuple(r.values()) for r in found], schema)

    # The index is small even where the archives are not, so its own size would put all frames into few tasks.
    size = index.select("path", "frame_start", "frame_bytes").distinct().agg(F.sum("frame_bytes")).first()[0] or 0
    by_frame = index.repartition(math.ceil(size / READ_BYTES) or 1, "path", "frame_start").sortWithinPartitions("path", "frame_start", "offset")
    return by_frame.mapInArrow(read, _RECORDS)


def run_page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages below the shared folder, read every record back and describe it."""
    index = write_archives(scan_table(spark, root, "pages"), _made_folder(spark))
    page = lambda c: F.expr(f"try_cast(substring({c}, {len('urn:page:') + 1}) AS bigint)")
    return read_records(index).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def _made_folder(spark: SparkSession) -> str:
    """A new folder for archives below the shared one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, "archives"))
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(path)
    return store.makeQualified(path).toString().replace("file:/", "file:///", 1) if store.getScheme() == "file" else path.toString()
