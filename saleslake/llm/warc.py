"""WARC archives of web pages, compressed with Zstandard and a dictionary."""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.llm.common import small_batches, stage_table
from saleslake.session import new_run_folder

#: Magic number of the skippable frame that holds the dictionary at the start of an archive.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xB5\x2F\xFD"
#: An archive is closed once it has so many compressed bytes.
ARCHIVE_BYTES = 64 << 20
DICTIONARY_BYTES = 64 << 10
#: Shorter payloads are always stored in full.
MIN_SHARED_BYTES = 100


class ArchiveError(ValueError):
    """An archive breaks the format, or a record isn't what its headers say."""


def train_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary for small records like ``samples``; empty if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def header_value(text: str) -> str:
    """A header's value on one line: %, line breaks and outer white space are percent-encoded."""
    code = lambda m: "".join(f"%{b:02X}" for b in m[0].encode())
    return re.sub(r"[%\r\n\0]|^\s+|\s+$", code, text)


def make_record(page_id: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{header_value(page_id)}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s+", lambda m: quote(m[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{header_value(refers_to)}>"
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def split_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """The first line, the headers by lower-case name, and what follows the blank line."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    if not blank:
        raise ArchiveError("headers don't end")
    first, *lines = head.decode("utf-8").split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in pairs):
        raise ArchiveError("a header has no colon")
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def parse_record(record: bytes) -> dict:
    """Check a record's version, lengths and payload digest, and return its fields."""
    version, headers, rest = split_headers(record)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError(f"not a WARC record: {version[:40]!r}")
    missing = {"warc-type", "warc-record-id", "content-length"} - headers.keys()
    if missing:
        raise ArchiveError(f"headers are missing: {', '.join(sorted(missing))}")
    size = int(headers["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ArchiveError(f"the block has {len(rest) - 4} bytes, its header says {size}")
    _, http, payload = split_headers(rest[:size])
    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    kind, length = headers["warc-type"], int(http["content-length"])
    if kind == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ArchiveError("the payload isn't what its headers say")
    name = lambda key: (unquote(headers[key].removeprefix("<urn:page:").removesuffix(">"))
                        if key in headers else None)
    return {
        "page_id": name("warc-record-id") or None, "url": headers.get("warc-target-uri"), "record_type": kind,
        "payload_bytes": length, "payload_digest": digest, "refers_to": name("warc-refers-to"),
        "payload": payload if kind == "response" else None,
    }


def write_archive(out: BinaryIO, dictionary: bytes) -> zstandard.ZstdCompressor:
    """Put the dictionary first and return the compressor for the records, one frame each."""
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
    return zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def read_archive(source: BinaryIO, chunk: int = 1 << 20) -> Iterator[dict]:
    """The records of an archive, one at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ArchiveError("the archive doesn't begin with a dictionary")
    dictionary = source.read(size)
    if len(dictionary) != size:
        raise ArchiveError("the dictionary is cut off")
    if dictionary.startswith(ZSTD_MAGIC):  # the format allows a dictionary that is compressed itself
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    data = source.read(chunk)
    while data:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ArchiveError("the last record is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(chunk)
        yield parse_record(b"".join(parts))
        data = data or source.read(chunk)


def open_store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it; s3a and s3n are names for s3, abfs for abfss."""
    scheme, colon, rest = address.partition("://")
    known = {"s3a": "s3", "s3n": "s3", "abfs": "abfss"}
    return fs.FileSystem.from_uri(known.get(scheme, scheme) + colon + rest)


def write_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> DataFrame:
    """Write one record per page to archives in ``folder`` and return their ``archive`` addresses.

    Line breaks and white space in addresses, and line breaks and % in ids, are
    percent-encoded; ids are decoded when they are read.  A null address is left out.

    Of pages with equal payloads of at least 100 bytes, that with the smallest id
    is a response and the others revisit it.  Null html is an empty payload; rows
    that share the smallest id, or have none, are responses.

    Each task writes archives of its own, under names that no other attempt
    uses.  Spark keeps the addresses of finished tasks only, so what a lost
    executor leaves behind is never read.
    """
    rows = pages.select(
        F.col(f"`{id_col}`").cast("string").alias("page_id"), F.col(f"`{id_col}`").alias("order"),
        F.col(f"`{url_col}`").cast("string").alias("url"),
        F.encode(F.coalesce(F.col(f"`{html_col}`"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    shared = stage_table(
        rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
        .agg(F.min("order").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
        .select("digest", "first"), "warc-shared")
    typed = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("order") != F.col("first"), F.col("first").cast("string")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        out, archives, dictionary = None, [], None
        for batch in small_batches(batches):
            for r in batch.to_pylist():
                if dictionary is None:
                    dictionary = train_dictionary([x.as_py()[:DICTIONARY_BYTES] for x in batch.column(2)[:400]])
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    archives.append(f"{folder}/{name}")
                    out = store.open_output_stream(f"{root}/{name}")
                    pack = write_archive(out, dictionary)
                out.write(pack.compress(
                    make_record(r["page_id"] or "", r["url"] or "", r["payload"], r["digest"], r["refers_to"])))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(archives, pa.string())], ["archive"])

    return stage_table(typed.mapInArrow(run, "archive string"), "warc-archives")


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of all archives whose addresses ``archive`` holds.

    Archives are dealt to tasks and read as streams; a record that breaks the
    format, or isn't as long as its headers say, ends the job with an error.
    A revisit has the length and digest of the payload that it refers to, and no
    payload of its own.
    """
    out = StructType.fromDDL("""page_id string, url string, record_type string, payload_bytes long,
        payload_digest string, refers_to string, payload binary""")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(f.name, {"long": pa.int64(), "binary": pa.binary()}.get(f.dataType.typeName(), pa.string()))
                           for f in out])
        for batch in batches:
            for address in batch.column(0).to_pylist():
                store, path = open_store(address)
                records, size = [], 0
                with store.open_input_stream(path) as source:
                    for record in read_archive(source):
                        records.append(record)
                        size += record["payload_bytes"]
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(records, kinds)
                            records, size = [], 0
                yield pa.RecordBatch.from_pylist(records, kinds)

    tasks = max(1, min(archives.count(), 100_000))
    return archives.select("archive").repartition(tasks).mapInArrow(run, out)
