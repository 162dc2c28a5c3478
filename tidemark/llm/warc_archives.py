"""Web pages as WARC archives, each compressed with a dictionary of its own records.

Every task writes one ``.warc.zst`` file: a Zstandard dictionary trained on its first records, in
a leading skippable frame, and then each record as a frame of its own, so that any record can be
read alone. Of pages with equal payloads only one is stored; the others refer to it.

Defined results: a null page is an empty payload; a null url is replaced by the record's own id; a
page id that stands for several payloads has a record for each; repeated rows of a stored page are
stored each time; pages without an id refer to an equal one that has an id, and are stored if there is
none; no pages give no archives. An archive
appears under its final name only when complete, and a repeated task replaces it with the same
records. Only page_id, url and html are read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.joins import broadcast_if_small
from tidemark.session import new_work_dir, read_table

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 65_536
# A dictionary is trained on the first records, up to so many and so many bytes.
DICTIONARY_RECORDS, SAMPLE_BYTES = 400, 16 << 20
SHARED_PAYLOAD_BYTES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:x-page:"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named by a path or URI."""
    if ":/" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder.replace("s3a://", "s3://", 1)))


def record_bytes(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a reference to the equal page ``refers_to``."""
    payload = (html or "").encode()
    name = f"<{RECORD_URN}{'' if page_id is None else page_id}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda c: f"%{ord(c[0]):02X}", url or name[1:-1]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{RECORD_URN}{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the records share, or none if they are too few to tell."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def first_records(records: Iterator[bytes]) -> Iterator[bytes]:
    size = 0
    for record in islice(records, DICTIONARY_RECORDS):
        yield record
        size += len(record)
        if size >= SAMPLE_BYTES:
            return


def write_archive(out, records: Iterator[bytes]) -> None:
    first = list(first_records(records))
    dictionary = build_dictionary(first)
    if dictionary:
        content = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        dictionary.precompute_compress(level=3)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    for record in chain(first, records):
        out.write(compressor.compress(record))


def read_archive(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """The (fields, block) of every record of an archive, one after the other."""
    head = file.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", head)[1]))
    else:
        file.seek(0)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def _page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix(f"<{RECORD_URN}").rstrip(">")
    return int(number) if number else None


def describe_record(fields: dict[str, str], block: bytes) -> tuple:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of a record that was read."""
    http, payload = block.split(b"\r\n\r\n", 1)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not have its digest")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return _page_of(fields["WARC-Record-ID"]), length, digest.hex(), fields["WARC-Type"], _page_of(fields.get("WARC-Refers-To"))


def payload_sha1() -> Column:
    return F.sha1(F.coalesce("html", F.lit("")).cast("binary"))


def find_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) for pages whose payload is also that of a page with a larger id."""
    hashed = pages.where(F.octet_length("html") >= SHARED_PAYLOAD_BYTES).select("page_id", payload_sha1().alias("digest")).checkpoint()
    stored = hashed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    smaller = F.coalesce(F.col("page_id") < F.col("refers_to"), F.col("refers_to").isNotNull())
    return hashed.join(stored, "digest").where(smaller).select("page_id", "digest", "refers_to").distinct().checkpoint()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives into ``folder``; returns their (path, records)."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, written = TaskContext.get(), 0

        def records() -> Iterator[bytes]:
            nonlocal written
            for batch in batches:
                for page in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                    written += 1
                    yield record_bytes(*(value.as_py() for value in page), date)

        waiting = records()
        first = next(waiting, None)
        if first is None:
            return
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/pages-{task.partitionId():05d}.warc.zst"
        with store.open_output_stream(f"{path}.{task.taskAttemptId()}") as out:
            write_archive(out, chain([first], waiting))
        store.move(f"{path}.{task.taskAttemptId()}", path)
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [written]})

    revisits = broadcast_if_small(find_revisits(pages).select(F.col("page_id").alias("revisit"), "digest", "refers_to"))
    same = F.col("page_id").eqNullSafe(F.col("revisit")) & (payload_sha1() == F.col("digest"))
    records = pages.select("page_id", "url", "html").join(revisits, same, "left").drop("revisit", "digest")
    return records.mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """What every record of the ``archives`` (path) in ``folder`` says, read as a stream."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORDS.split(", ")]
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open_store(folder)[0].open_input_file(path) as file:
                    found = (describe_record(*record) for record in read_archive(file))
                    while rows := list(islice(found, 10_000)):
                        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return archives.select("path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in the shared work folder, and describe the records read back from there."""
    folder = new_work_dir(spark, "warc")
    return read_archives(write_archives(read_table(spark, tables_dir, "pages"), folder), folder)
