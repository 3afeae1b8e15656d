"""Web archives: WARC records, each compressed alone with a shared dictionary.

An archive starts with a skippable Zstandard frame that holds a dictionary
built from the archive's first records. Every record then is a frame of its
own, so single records can be read by their offset. Payloads that repeat are
stored once; the other records of that payload refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.llm.blocks import record_batch
from reckon.llm.components import stored
from reckon.session import run_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20
READ_BYTES = 1 << 20
ID = "urn:page:"


def record(page_id: int, url: str | None, payload: bytes | None, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: quote(m[0]), url) if url else f"{ID}{page_id}",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{ID}{refers_to}>"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[int, int, str, str, int | None]:
    """(page_id, payload bytes, SHA-1, type, id referred to) of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len(ID) + 1 : -1])
    if fields["WARC-Type"] == "response":
        return number("WARC-Record-ID"), len(payload), hashlib.sha1(payload).hexdigest(), "response", None
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    return number("WARC-Record-ID"), size, digest, "revisit", number("WARC-Refers-To")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path, and the path on it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def built_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from sample records; empty if they are too few for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(path: str, records: Iterator[bytes], most: int) -> int:
    """Write records until the archive has `most` bytes; returns how many."""
    sample: list[bytes] = []
    size = 0
    for data in records:
        sample.append(data)
        size += len(data)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return 0
    dictionary = built_dictionary(sample)
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    system, place = file_system(path)
    count = 0
    with system.open_output_stream(place, compression=None) as out:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        for data in chain(sample, records):
            out.write(compressor.compress(data))
            count += 1
            if count >= len(sample) and out.tell() >= most:
                break
    return count


def read_archive(path: str) -> Iterator[bytes]:
    """The records of an archive, in order, holding one at a time."""
    system, place = file_system(path)
    with system.open_input_stream(place, compression=None) as source:
        _, size = struct.unpack("<II", source.read(8))
        dictionary = zstandard.ZstdCompressionDict(source.read(size)) if size else None
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        data = source.read(READ_BYTES)
        while data:
            frame = decompressor.decompressobj()
            parts = [frame.decompress(data)]
            while not frame.eof:
                data = source.read(READ_BYTES)
                if not data:
                    raise EOFError(f"{path} ends within a record")
                parts.append(frame.decompress(data))
            yield b"".join(parts)
            data = frame.unused_data or source.read(READ_BYTES)


def write_archives(pages: DataFrame, least_shared: int = 1000, archive_bytes: int = 256 << 20) -> DataFrame:
    """Archive all pages in the shared folder; returns one row for each archive.

    `pages` needs page_id, url and html; a NULL html is empty. Of pages with
    equal html of at least `least_shared` bytes, that with the largest page_id
    is stored and the others refer to it. Rows that repeat that page_id are
    all stored. The list of archives is itself a written table, so an archive
    that a lost or repeated task left behind is on no list.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    known = pages.select(F.col("page_id").cast("long"), "url", html.alias("html")).withColumns(
        {"size": F.octet_length("html"), "digest": F.sha1("html")}
    )
    shared = (
        known.where(F.col("size") >= least_shared).groupBy("digest")
        .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("pages")).where("pages > 1").select("digest", "kept_id")
    )
    refers_to = F.when(F.col("page_id") < F.col("kept_id"), F.col("kept_id"))
    placed = known.join(shared, "digest", "left").withColumn("refers_to", refers_to).select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).cast("binary").alias("payload"),
        "size", "digest", "refers_to",
    )

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record(*(value.as_py() for value in row), date) for batch in batches for row in zip(*batch.columns)
        )
        system, place = file_system(folder)
        system.create_dir(place, recursive=True)
        rows = []
        while count := write_archive(path := f"{folder}/{uuid.uuid4().hex}.warc.zst", records, archive_bytes):
            rows.append((path, count))
        yield record_batch(rows, pa.schema([("archive", pa.string()), ("records", pa.int64())]))

    return stored(spark, placed.mapInArrow(archived, "archive string, records long"), "warc-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """What the records of all listed archives say, one row for each record.

    Size and digest of a response are taken from its payload as read, those of
    a revisit from its headers.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield record_batch([parsed(data) for data in read_archive(path)], schema)

    each_alone = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return each_alone.mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
