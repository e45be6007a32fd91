"""Web archives: WARC records in Zstandard frames behind a shared dictionary.

An archive starts with a skippable frame that holds the compression dictionary;
each record is a frame of its own.  Pages with equal payloads are stored once, as
the response with the smallest page_id; the others are revisits that refer to it.
Reading loads the dictionary, decodes record by record, and checks headers,
lengths and digests.

Rows: a null html is an empty payload, a null url leaves out its header.  A null
page_id counts as the largest.  Repeated rows are repeated records.  An empty table
gives no archive.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.session import run_dir
from scholarlake.sources.tables import stored

DICTIONARY_MAGIC = 0x184D2A5D
ARCHIVE_BYTES = 32 << 20
LEAST_SHARED_BYTES = 100
SAMPLE_PAGES, SAMPLE_BYTES = 400, 50_000
READ_BYTES = 1 << 14
URI_MARKS = ":/?#[]@!$&'()*+,;=%~-._"

RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def train_dictionary(pages: DataFrame, size: int = 1 << 16) -> bytes:
    """A compression dictionary from at most ``SAMPLE_PAGES`` pages; plain page text if they are too few to train on."""
    rows = (pages.where("html is not null").orderBy(F.xxhash64("page_id", "url")).limit(SAMPLE_PAGES)
            .select(F.substring("html", 1, SAMPLE_BYTES).alias("html")).collect())
    samples = [row.html.encode() for row in rows]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size] or b"<!DOCTYPE html>"


def plan_records(pages: DataFrame) -> DataFrame:
    """Each page with its payload, digest, record_type and refers_to.

    Only digests that occur twice are joined back, so the join carries no group of copies.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    shared = (pages.where(F.length("payload") >= LEAST_SHARED_BYTES).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page"))
    return pages.join(shared, "payload_digest", "left").withColumn("refers_to", refers).drop("first_page")


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                  date: str) -> bytes:
    """One WARC record; its block is the HTTP response, without the payload if it is a revisit."""
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe=URI_MARKS)}")
    if refers_to is None:
        block += payload
    else:
        headers += [f"WARC-Refers-To: {name(refers_to)}",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(headers).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The record's fields; raises ValueError where headers, lengths or digest don't hold."""
    def fields(head: bytes) -> tuple[str, dict[str, str]]:
        first, *lines = head.decode().split("\r\n")
        return first, {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}

    head, _, rest = record.partition(b"\r\n\r\n")
    version, headers = fields(head)
    block, end = rest[:-4], rest[-4:]
    if not version.startswith("WARC/1.") or end != b"\r\n\r\n" or int(headers["content-length"]) != len(block):
        raise ValueError(f"damaged record: {head[:200]!r}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(fields(http)[1]["content-length"])
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    kind = headers["warc-type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"payload differs from its digest: {head[:200]!r}")
    page = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None
    return {"page_id": page(headers["warc-record-id"]), "url": headers.get("warc-target-uri"), "record_type": kind,
            "refers_to": page(headers.get("warc-refers-to")), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if kind == "response" else None}


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write all pages as archives into ``folder`` and return their paths and record counts.

    An archive's name is new for every attempt of a task, and only the paths of
    attempts that succeeded are returned, so a repeated task leaves no double record.
    ``folder`` may be any location that Arrow's file systems open on the executors.
    """
    dictionary = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        words = dictionary.value
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words))
        start = struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words
        out, count = io.BytesIO(), 0

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{root}/{name}") as stream:
                stream.write(out.getbuffer())
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count])], ["name", "records"])

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "payload_digest", "refers_to"))):
                if not count:
                    out = io.BytesIO()
                    out.write(start)
                out.write(packer.compress(format_record(*(value.as_py() for value in row), date)))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    yield flush()
                    count = 0
        if count:
            yield flush()

    return stored(plan_records(pages).mapInArrow(write, "name string, records long"), "archives")


def archive_frames(stream) -> Iterator[bytes]:
    """Decode an archive's records one by one, with the dictionary from its leading frame."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    data = stream.read(READ_BYTES)
    while data:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data or stream.read(READ_BYTES)
        yield b"".join(parts)


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives listed in ``archives``; an archive is read as a stream by one task."""
    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")][:None if with_payload else -1]
    schema = ", ".join(RECORD_SCHEMA.split(", ")[:len(columns)])
    types = dict(zip(columns, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        make = lambda rows: pa.RecordBatch.from_pylist(rows, pa.schema(list(types.items())))
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{root}/{name}") as stream:
                    for record in archive_frames(stream):
                        found = parse_record(record)
                        rows.append({c: found[c] for c in columns})
                        size += len(record) if with_payload else 200
                        if size > 1 << 22:
                            yield make(rows)
                            rows, size = [], 0
                yield make(rows)

    tasks = archives.sparkSession.sparkContext.defaultParallelism
    return archives.repartition(max(tasks, archives.rdd.getNumPartitions()), "name").mapInArrow(read, schema)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages under the shared folder and list the records as read back."""
    folder = run_dir(pages.sparkSession, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_archives(write_archives(pages, folder), folder, with_payload=False)
