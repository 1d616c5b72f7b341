from __future__ import annotations

import io
import struct

import pytest
import zstandard

from voteworth.llm import warc

PAGES = "page_id bigint, url string, html string"


def test_archive_round_trip(spark, folder_of):
    html = ["<p>same</p>", "ünï \r\n\r\n code", None, "", "<p>same</p>", "x" * 3_000_000, "<p>same</p>"]
    rows = [(i, f"http://a.example/{i} b", text) for i, text in enumerate(html, 10)]
    rows += [(None, None, "<p>same</p>"), (None, None, "only here"), (11, "again", html[1])]
    folder = folder_of(pages=spark.createDataFrame(rows, PAGES))
    got = sorted(warc.archive_pages(spark, folder).collect(), key=lambda r: (r.page_id is None, r.page_id or 0))
    want = []
    first = {"<p>same</p>": 10, "": 12}
    for page, _, text in rows:
        payload = (text or "").encode()
        kept_by = first.get(text or "", page)
        revisit = page != kept_by
        want.append((page, len(payload), warc.payload_digest(payload), "revisit" if revisit else "response", kept_by if revisit else None))
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, want))


def test_payloads_come_back(spark, tmp_path):
    rows = [(i, "u", bytearray(f"page {i} ".encode() * 50), None, False) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, payload binary, refers_to bigint, revisit boolean")
    archives = warc.write_warc(pages, f"file://{tmp_path}/archives").cache()
    back = {r.page_id: bytes(r.payload) for r in warc.read_warc(archives).collect()}
    assert back == {i: bytes(p) for i, _, p, _, _ in rows}
    stored = next((tmp_path / "archives").iterdir()).read_bytes()
    assert all(record.startswith(b"WARC/1.1") for record in warc.read_archive(io.BytesIO(stored)))


def test_pages_beyond_one_archive_are_kept(spark, tmp_path):
    rows = [(i, "u", bytearray(b"%d " % i * 100_000), None, False) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, payload binary, refers_to bigint, revisit boolean")
    archives = warc.write_warc(pages.coalesce(1), f"file://{tmp_path}/archives", limit=1).cache()
    assert archives.count() > 2
    assert sorted(r.page_id for r in warc.read_warc(archives, payloads=False).collect()) == list(range(30))


def archive(records):
    out = io.BytesIO()
    warc.write_archive(out, iter(records))
    return out.getvalue()


def test_dictionary_leads_the_archive_and_each_record_has_its_frame():
    records = [warc.encode_record(i, "http://a.example", b"<html>some page %d</html>" % i * 9, None, False) for i in range(500)]
    data = archive(records)
    assert struct.unpack("<I", data[:4])[0] == warc.DICTIONARY_MAGIC
    assert list(warc.read_archive(io.BytesIO(data))) == records


@pytest.mark.parametrize("broken", [
    b"WARC/1.1\r\nWARC-Type: response\r\n\r\n",
    b"HTTP/1.1 200 OK\r\n\r\n",
    warc.encode_record(1, None, b"payload", None, False)[:-5],
    warc.encode_record(1, None, b"payload", None, False).replace(b"payload", b"changed"),
])
def test_broken_records_are_refused(broken):
    with pytest.raises(warc.ArchiveError):
        warc.decode_record(broken)


def test_cut_archive_is_refused():
    data = archive([warc.encode_record(1, None, b"payload" * 99, None, False)])
    with pytest.raises(warc.ArchiveError):
        list(warc.read_archive(io.BytesIO(data[:-3])))


def test_archive_without_dictionary_is_read():
    record = warc.encode_record(1, None, b"payload", None, False)
    data = zstandard.ZstdCompressor().compress(record)
    assert list(warc.read_archive(io.BytesIO(data))) == [record]


def test_archives_of_other_writers_are_read(spark, tmp_path):
    """Compressed dictionary, random record ids, a record about the archive, and an encoded page; made up for the test."""
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:{}>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nContent-Type: {}\r\nContent-Length: {}\r\n\r\n"
    page = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Length: 7\r\n\r\nunpacked page"
    blocks = [("warcinfo", "a-1", "application/warc-fields", b"software: other\r\n"), ("response", "b-2", "application/http; msgtype=response", page)]
    records = [head.format(kind, uid, media, len(block)).encode() + block + b"\r\n\r\n" for kind, uid, media, block in blocks]
    dictionary = zstandard.train_dictionary(2000, [b"%d some sample text %d" % (i, i * i) for i in range(2000)])
    packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    frames = [zstandard.ZstdCompressor(dict_data=dictionary).compress(r) for r in records]
    (tmp_path / "other.warc.zst").write_bytes(struct.pack("<II", warc.DICTIONARY_MAGIC, len(packed)) + packed + b"".join(frames))
    got = warc.read_warc(spark.createDataFrame([(f"file://{tmp_path}/other.warc.zst",)], "path string")).collect()
    assert [(r.page_id, r.record_type, r.record_id, bytes(r.payload)) for r in got] == [
        (None, "warcinfo", "urn:uuid:a-1", blocks[0][3]), (None, "response", "urn:uuid:b-2", b"unpacked page")
    ]


def test_large_ids_stay_exact_beside_nulls(spark, folder_of):
    big = (1 << 53) + 1
    folder = folder_of(pages=spark.createDataFrame([(big, None, "same"), (big + 2, None, "same"), (None, None, "other")], PAGES))
    got = {r.page_id: r.refers_to for r in warc.archive_pages(spark, folder).collect()}
    assert got == {big: None, big + 2: big, None: None}


def test_empty_table(spark, folder_of):
    assert warc.archive_pages(spark, folder_of(pages=spark.createDataFrame([], PAGES))).count() == 0
