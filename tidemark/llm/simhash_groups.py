"""Near-duplicate groups by SimHash, with every pair of fingerprints in reach compared exactly.

Equal fingerprints are merged first. The rest is cut into tiles of fingerprints with the same
population counts in each quarter. Two fingerprints cannot be closer than their population
counts, so only tiles whose counts differ by no more than the radius are paired; those are
compared whole with exclusive-or and bit counts. A comparison returns a spanning forest of its
links and not the links themselves, so a large group of near copies stays linear in size.

Defined results: a null, empty or blank text has fingerprint zero and is linked like any other;
repeated rows are returned as often as they occur; a group's id is its smallest document id, and
null only if all its ids are null. Only the id and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import read_table

QUARTERS, QUARTER_BITS = 4, 16
TILE_ROWS = 2048
COMPARED_AT_ONCE = 1 << 20
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64 majority bits of the XXH64 hashes of all word shingles, as a signed integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), dtype="<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ BITS_OF_BYTE
    return int(np.packbits(2 * ones > len(hashes), axis=None, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _population(value: Column) -> Column:
    """The bit counts of the four quarters, five bits each, in one integer."""
    quarters = [F.bit_count(F.shiftrightunsigned(value, QUARTER_BITS * q).bitwiseAND(F.lit(0xFFFF))).cast("int") for q in range(QUARTERS)]
    return sum((count * 32**q for q, count in enumerate(quarters)), F.lit(0))


def _steps(radius: int) -> list[int]:
    """Differences between population counts within the radius, one of each opposite two.

    Counts reach 16 of the 31 that five bits hold, so up to a radius of 14 a step that leaves
    the range meets no existing tile.
    """
    if radius > 14:
        raise ValueError("the radius is at most 14 bits")
    reach = range(-radius, radius + 1)
    steps = {sum(d * 32**q for q, d in enumerate(ds)) for ds in product(reach, repeat=QUARTERS) if sum(map(abs, ds)) <= radius}
    return sorted(s for s in steps if s >= 0)


def _cut_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        population, values = batch["population"].to_numpy(), batch["fingerprint"].to_numpy()
        runs = np.flatnonzero(np.diff(population, prepend=-1))
        starts = [s for a, b in zip(runs, [*runs[1:], len(values)]) for s in range(a, b, TILE_ROWS)]
        members = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
        yield pa.RecordBatch.from_pydict(
            {"population": population[starts], "first": values[starts], "members": pa.array([m.tobytes() for m in members], pa.binary())}
        )


def _join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give linked nodes the same, smallest label; a label is the index of a node."""
    while (labels[left] != labels[right]).any():
        a, b = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def spanning_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, root) that connect what differs by at most ``radius`` bits between two tiles."""
    nodes, labels = np.concatenate([a, b]), np.arange(len(a) + len(b))
    rows = max(1, COMPARED_AT_ONCE // len(b))
    for start in range(0, len(a), rows):
        left, right = np.nonzero(np.bitwise_count(a[start : start + rows, None] ^ b) <= radius)
        if len(left):
            labels = _join_labels(labels, left + start, right + len(a))
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return nodes[linked], nodes[labels[linked]]


def link_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (node, root) that connect all distinct ``fingerprint`` values within the radius."""
    tiles = (
        fingerprints.select("fingerprint", _population(F.col("fingerprint")).alias("population"))
        .repartitionByRange("population", "fingerprint")
        .sortWithinPartitions("population", "fingerprint")
        .mapInArrow(_cut_tiles, "population int, first long, members binary")
        .checkpoint()
    )
    steps = F.explode(F.array(*map(F.lit, _steps(radius)))).alias("step")
    visitors = tiles.select("population", F.col("first").alias("visitor"), F.col("members").alias("visitors"), steps).withColumn(
        "population", F.col("population") + F.col("step")
    )
    pairs = tiles.join(visitors, "population").where("step > 0 or first <= visitor").select("members", "visitors")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["members"], batch["visitors"]):
                node, root = spanning_links(np.frombuffer(a.as_buffer(), "<u8"), np.frombuffer(b.as_buffer(), "<u8"), radius)
                if len(node):
                    yield pa.RecordBatch.from_pydict({"node": node.view("<i8"), "root": root.view("<i8")})

    return pairs.mapInArrow(compare, "node long, root long")


def group_fingerprints(marked: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, first_id, root) for every distinct fingerprint of ``marked`` (doc_id, fingerprint)."""
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a long, component_id) for every row of ``docs`` (doc_id, text)."""
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    rooted = group_fingerprints(marked, radius)
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, or any if none has an id.

    Rows are told apart by their id and text, so neither missing nor repeated ids matter. Only
    where the chosen row itself is repeated are whole rows shuffled, to keep one of them.
    """
    text_id = F.xxhash64("text").alias("text_id")
    marked = docs.select("doc_id", text_id, fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    roots = group_fingerprints(marked, radius).select("fingerprint", "root")
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), F.col("doc_id").alias("first_id"), F.col("text_id").alias("first_text"), "copies")
    first = (
        marked.groupBy("fingerprint", "doc_id", "text_id")
        .agg(F.count("*").alias("copies"))
        .groupBy("fingerprint")
        .agg(F.min(order).alias("first"))
        .join(roots, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.*")
        .checkpoint()
    )
    packed = docs.select(F.struct("*").alias("doc"), "doc_id", text_id)
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_id") == F.col("first_text"))
    single = packed.join(first.where("copies = 1"), is_first, "left_semi")
    repeated = packed.join(first.where("copies > 1"), is_first, "left_semi").dropDuplicates(["doc_id", "text_id"])
    return single.union(repeated).select("doc.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, with all its columns."""
    return one_of_each_group(docs)
