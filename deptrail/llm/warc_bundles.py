"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends
with a seek table (the Zstandard seekable format: a skippable frame with every
frame's compressed and plain size), and an index table maps each record
identifier to its bundle, the frame's offset there and the record's offset in
the frame, so one record can be read without decompressing the rest.
Repeated payloads are written once; later copies become revisit records.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deptrail.llm.rows import map_rows
from deptrail.llm.scratch import stored

#: Magic numbers of the skippable frame that holds a seek table, and of the table's footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 64 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = ("record_id string, bundle string, frame_offset long, frame_bytes long, "
                "record_offset long")
RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, url string, payload binary")


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes
    payload_bytes: int


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(record: str | None) -> int | None:
    number = record[len("<urn:page:"):-1] if record else ""
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, original: int | None,
                  date: str) -> bytes:
    """A response record, or a revisit record without the payload if `original` is given."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = original is not None
    block = http if revisit else http + payload
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page_id),
               "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}"}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if revisit:
        headers |= {"WARC-Refers-To": record_id(original), "WARC-Profile": IDENTICAL}
    headers |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def decode_record(data: bytes, start: int = 0) -> tuple[Record, int]:
    """The record at `start`, and where the next one starts."""
    body = data.index(b"\r\n\r\n", start) + 4
    lines = data[start:body - 4].decode().split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError(f"no WARC record at {start}")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    end = body + int(headers["Content-Length"])
    payload = data.index(b"\r\n\r\n", body) + 4
    size = int(re.search(rb"Content-Length: (\d+)", data[body:payload])[1])
    return Record(headers, data[payload:end], size), end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame for frames of these compressed and plain sizes."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return (struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries
            + struct.pack("<IBI", len(frames), 0, SEEKABLE))


def frames_of(file: BinaryIO, size: int) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame, read from the bundle's end."""
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(size - 9 - 8 * count)
    offsets, at = [], 0
    for compressed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        offsets.append((at, compressed))
        at += compressed
    return offsets


def read_frame(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return zstandard.ZstdDecompressor().decompress(file.read(size))


def read_record(bundle: str, frame_offset: int, frame_bytes: int, record_offset: int) -> Record:
    """One record by its index entry; only its frame is decompressed."""
    files, path = fs.FileSystem.from_uri(bundle)
    with files.open_input_file(path) as file:
        return decode_record(read_frame(file, frame_offset, frame_bytes), record_offset)[0]


def write_bundles(pages: DataFrame, folder: str, revisit_bytes: int = 1000,
                  date: datetime | None = None, frame_bytes: int = FRAME_BYTES,
                  bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write a record per row of pages (page_id, url, html) into `folder`; return the index.

    A null html is an empty payload. Of pages with equal payloads of at least
    `revisit_bytes` bytes, the one with the largest page_id is the response
    and the others revisit it; rows repeating that page_id are responses too.
    Null ids and urls are left out of the record. `folder` is a URI that all
    executors can write. Bundles of failed attempts are not in the index. An
    empty table writes nothing.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"),
                        (F.octet_length(html) >= revisit_bytes).alias("large"))
    originals = (rows.filter("large").groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                 .filter("copies > 1").drop("copies").withColumn("large", F.lit(True)))
    rows = rows.join(originals, ["digest", "large"], "left").select(
        "page_id", "url", "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(records: Iterator[tuple]) -> Iterator[tuple]:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        context, compressor = TaskContext.get(), zstandard.ZstdCompressor(level=3)
        bundle, file, sizes, at = 0, None, [], 0
        frame, waiting = bytearray(), []

        def flush() -> Iterator[tuple]:
            nonlocal file, at
            if file is None:
                file = files.open_output_stream(f"{base}/{name}", compression=None)
            packed = compressor.compress(bytes(frame))
            file.write(packed)
            yield from ((key, f"{folder}/{name}", at, len(packed), offset)
                        for key, offset in waiting)
            sizes.append((len(packed), len(frame)))
            at += len(packed)
            frame.clear()
            waiting.clear()

        def close() -> None:
            nonlocal bundle, file, at
            file.write(seek_table(sizes))
            file.close()
            sizes.clear()
            bundle, file, at = bundle + 1, None, 0

        for page_id, url, text, original in records:
            name = f"pages-{context.taskAttemptId():08d}-{bundle:05d}.warc.zst"
            waiting.append((record_id(page_id), len(frame)))
            frame += encode_record(page_id, url, text.encode(), original, stamp)
            if len(frame) >= frame_bytes:
                yield from flush()
                if at >= bundle_bytes:
                    close()
        if frame:
            yield from flush()
        if file:
            close()

    return stored(map_rows(rows, write, INDEX_SCHEMA), "warc-index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles that `index` names, a row each, frame by frame.

    `payload_bytes` and `payload_digest` describe the full payload, also for a
    revisit record, whose own `payload` is empty.
    """
    def read(bundles: Iterator[tuple]) -> Iterator[tuple]:
        for (bundle,) in bundles:
            files, path = fs.FileSystem.from_uri(bundle)
            with files.open_input_file(path) as file:
                for offset, size in frames_of(file, file.size()):
                    data, at = read_frame(file, offset, size), 0
                    while at < len(data):
                        record, at = decode_record(data, at)
                        head = record.headers
                        revisit = head["WARC-Type"] == "revisit"
                        digest = (head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                                  else hashlib.sha1(record.payload).hexdigest())
                        yield (_page(head["WARC-Record-ID"]), record.payload_bytes, digest,
                               head["WARC-Type"], _page(head.get("WARC-Refers-To")),
                               head.get("WARC-Target-URI"), record.payload)

    bundles = index.select("bundle").distinct()
    # A fixed number of partitions, since adaptive execution would merge the short list of names into one.
    return map_rows(bundles.repartition(max(1, bundles.count())), read, RECORD_SCHEMA)
