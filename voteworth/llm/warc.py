"""Zstandard-compressed WARC archives: a writer and a validating reader.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one Zstandard frame per WARC record. The reader loads the
dictionary, decodes frame after frame, and checks headers, lengths and digests,
so it never holds more than one record. It also reads archives of other writers,
with compressed dictionaries, other record ids and records that are no pages.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import posixpath
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteworth.llm.native import sent_if_small
from voteworth.workspace import freeze, new_run_folder

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
VERSION = "WARC/1.1"
CAPTURED_AT = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URI = "urn:page:"
ARCHIVE_BYTES = 64 << 20
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20
READ_BYTES = 1 << 20

RECORDS = (
    "page_id bigint, url string, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint, payload binary, record_id string"
)


class ArchiveError(ValueError):
    """An archive that breaks the format."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(page_id: int | None) -> str:
    return f"<{RECORD_URI}{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    """The page behind a record id; none for ids that other writers gave."""
    number = (uri or "").removeprefix(f"<{RECORD_URI}").removesuffix(">")
    return int(number) if number.isdecimal() else None


def _header(lines: list[tuple[str, str]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines).encode() + b"\r\n"


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record. A revisit keeps the HTTP header but not the payload."""
    block = b"HTTP/1.1 200 OK\r\n" + _header(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))]
    )
    lines = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _uri(page_id))]
    if url is not None:
        lines.append(("WARC-Target-URI", "".join(url.split())))
    if revisit:
        lines += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _uri(refers_to))]
    else:
        block += payload
    lines += [
        ("WARC-Date", CAPTURED_AT),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    return f"{VERSION}\r\n".encode() + _header(lines) + block + b"\r\n\r\n"


def _split_header(data: bytes, first: str) -> tuple[dict[str, str], bytes]:
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not version.startswith(first):
        raise ArchiveError(f"header starts with {version[:20]!r}")
    pairs = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in pairs):
        raise ArchiveError("header line without a colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def _payload(header: dict[str, str], block: bytes) -> tuple[bytes, int | None]:
    """The payload of a block and the length that its HTTP header states, if it has one."""
    if not header.get("content-type", "").startswith("application/http") or not block:
        return block, None
    http, payload = _split_header(block, "" if header["warc-type"] == "request" else "HTTP/")
    stated = http.get("content-length", "")
    encoded = {"content-encoding", "transfer-encoding"} & http.keys()
    return payload, int(stated) if stated.isdecimal() and not encoded else None


def decode_record(data: bytes) -> tuple:
    """Checks one record and returns it as a row of RECORDS.

    Records that are no HTTP messages, such as ``warcinfo``, have their whole block
    as payload. A payload must match its SHA-1 digest and stated length where the
    record has them.
    """
    header, rest = _split_header(data, "WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - header.keys()
    if missing:
        raise ArchiveError(f"header lacks {', '.join(sorted(missing))}")
    length = int(header["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"{header['warc-record-id']}: block is not {length} bytes")
    payload, stated = _payload(header, rest[:length])
    revisit = header["warc-type"] == "revisit"
    algorithm, _, digest = header.get("warc-payload-digest", "").partition(":")
    if not revisit:
        own = payload_digest(payload)
        if stated not in (None, len(payload)) or (algorithm == "sha1" and len(digest) == len(own) and digest != own):
            raise ArchiveError(f"{header['warc-record-id']}: payload does not match its length and digest")
        digest = own
    return (
        _page_id(header["warc-record-id"]),
        header.get("warc-target-uri"),
        stated if revisit else len(payload),
        digest or None,
        header["warc-type"],
        _page_id(header.get("warc-refers-to")) if revisit else None,
        None if revisit else payload,
        header["warc-record-id"].strip("<>"),
    )


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for one archive, or None where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def write_archive(out: BinaryIO, records: Iterator[bytes], limit: int = ARCHIVE_BYTES) -> int:
    """Writes records until the archive holds ``limit`` bytes; returns how many it took."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = train_dictionary(first)
    if dictionary:
        data = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True)
    count = written = 0
    for source in (iter(first), records):
        for record in source:
            written += out.write(packer.compress(record))
            count += 1
            if source is records and written >= limit:
                return count
    return count


def read_archive(source: BinaryIO) -> Iterator[bytes]:
    """Decoded records of an archive, one frame at a time."""
    lead = source.read(8)
    dictionary, data = None, lead
    if len(lead) == 8 and struct.unpack("<I", lead[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", lead[4:])[0]
        data = source.read(size)
        if len(data) != size:
            raise ArchiveError("dictionary frame is cut off")
        if data.startswith(ZSTD_MAGIC):
            data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
        dictionary, data = zstandard.ZstdCompressionDict(data), b""
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := source.read(READ_BYTES)):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data and not (data := source.read(READ_BYTES)):
                raise ArchiveError("last frame is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def write_warc(pages: DataFrame, folder: str, limit: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes pages to archives under ``folder``; returns the archives' paths and record counts.

    ``pages`` has page_id, url, payload (binary), refers_to and revisit. Each
    task writes archives under names of its own, so a repeated task leaves
    unlisted files, not repeated records. It starts a new archive when one holds
    ``limit`` bytes.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        records = (encode_record(*(v.as_py() for v in row)) for b in batches for row in zip(*b.columns))
        for record in records:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(posixpath.join(root, name), compression=None) as out:
                count = write_archive(out, itertools.chain([record], records), limit)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    columns = pages.select("page_id", "url", "payload", "refers_to", "revisit")
    return columns.mapInArrow(write, "path string, records bigint")


def read_warc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of the archives named in column ``path``; a broken archive raises ArchiveError.

    Without ``payloads`` the payload is checked but not returned.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path.as_py() for batch in batches for path in batch.column(0)):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as source:
                for record in read_archive(source):
                    row = dict(zip(schema.names, decode_record(record)))
                    rows.append(row if payloads else row | {"payload": None})
                    size += len(record) if payloads else 200
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in RECORDS.split(", "))])
    return archives.select("path").mapInArrow(read, RECORDS)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Adds revisit and refers_to: of equal payloads, the smallest page_id keeps the payload.

    Only payloads that occur more than once are joined back. They are sent to
    every task if there are few of them; otherwise rows meet by digest, and
    Spark splits a payload that very many pages share.
    """
    keyed = pages.withColumn("digest", F.sha1("payload"))
    repeated = freeze(
        keyed.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    )
    joined = keyed.join(sent_if_small(repeated), "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.col("page_id").isNull() & F.col("first_id").isNotNull())
    return joined.withColumn("revisit", revisit).withColumn("refers_to", F.when(revisit, F.col("first_id")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and returns what the archives hold, without the payloads.

    A null html is an empty payload. Rows that repeat a page_id and its payload
    are all written; a null page_id stays null and never keeps a shared payload
    that a numbered page has too.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    archives = freeze(write_warc(mark_revisits(pages), f"{new_run_folder(spark, 'warc')}"))
    spread = archives.repartition(max(1, archives.count()))
    return read_warc(spread, payloads=False).drop("url", "payload", "record_id")
