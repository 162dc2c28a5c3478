import hashlib
import io
import struct

import zstandard

from tidemark.llm.warc_archives import DICTIONARY_FRAME, first_records, read_archive, read_archives, record_bytes, write_archive, write_archives

SCHEMA = "page_id long, url string, html string, refers_to string"
PAGE = "<html><head><title>A made-up page</title></head><body>" + "<p>words</p>" * 100 + "{}</body></html>"


def test_each_record_is_a_frame_of_its_own_after_the_dictionary():
    records = [record_bytes(i, f"http://example.org/{i}", PAGE.format(i * 7919), None, "2026-01-01T00:00:00Z") for i in range(600)]
    out = io.BytesIO()
    write_archive(out, iter(records))
    data = out.getvalue()
    magic, size = struct.unpack("<II", data[:8])
    assert magic == DICTIONARY_FRAME and len(data) < sum(map(len, records)) / 5
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
    at, found = 8 + size, []
    while at < len(data):
        one = unpack.decompressobj()
        found.append(one.decompress(data[at:]))
        at = len(data) - len(one.unused_data)
    assert found == records
    assert [block.split(b"\r\n\r\n", 1)[1].decode() for _, block in read_archive(io.BytesIO(data))] == [PAGE.format(i * 7919) for i in range(600)]


def test_pages_come_back_from_the_archives(spark, work_dir):
    same, other = PAGE.format("same"), PAGE.format("\r\n\r\nWARC/1.1\r\n é \U0001f600")
    rows = [(1, "http://a.example/", same), (2, None, same), (9, "http://b.example/x y\nz", same), (3, "u", other), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short"), (None, None, "x"), (6, "u", "short")]
    pages = spark.createDataFrame([(*row, "own") for row in rows], SCHEMA).repartition(3)
    got = sorted(map(tuple, read_archives(write_archives(pages, work_dir), work_dir).collect()), key=str)

    def wanted(page_id, html):
        payload = (html or "").encode()
        revisit = html == same and page_id != 9
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None

    assert got == sorted((wanted(page_id, html) for page_id, _, html in rows), key=str)


def test_repeated_and_missing_ids_lose_no_payload(spark, work_dir):
    same, other, third = (PAGE.format(text) for text in ("same", "other", "third"))
    rows = [(1, "u", same), (1, "u", other), (5, "u", same), (None, "u", same), (None, "u", third), (None, "u", third)]
    got = read_archives(write_archives(spark.createDataFrame([(*row, "own") for row in rows], SCHEMA), work_dir), work_dir).collect()
    sha = {hashlib.sha1(html.encode()).hexdigest(): name for name, html in (("same", same), ("other", other), ("third", third))}
    found = sorted(((r["page_id"], sha[r["payload_digest"]], r["record_type"], r["refers_to"]) for r in got), key=str)
    assert found == sorted(
        [(1, "same", "revisit", 5), (1, "other", "response", None), (5, "same", "response", None), (None, "same", "revisit", 5)]
        + [(None, "third", "response", None)] * 2,
        key=str,
    )


def test_dictionary_samples_are_bounded_in_bytes():
    sizes = [len(record) for record in first_records(iter([b"x" * (5 << 20)] * 20))]
    assert len(sizes) == 4 and len(list(first_records(iter([b"x" * (99 << 20)] * 2)))) == 1


def test_no_pages_no_archives(spark, work_dir):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), work_dir), work_dir).count() == 0
