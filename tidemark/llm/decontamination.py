"""Benchmark decontamination: find benchmark passages in documents, up to a budget of edits.

Benchmark items are cut into overlapping passages. A passage that occurs in a text with at most
``k`` edits shares at least ``length - q + 1 - k*q`` of its character q-grams with it, all within
``k`` neighbouring diagonals (the q-gram lemma). Shared q-grams are therefore counted in
overlapping diagonal bands, and only regions that reach the bound are aligned, within the band.

Letter case and runs of white space do not matter. Defined results: null, empty and short texts
hold no passage; null items and items under eight characters are never found; equal items and
repeated documents are each reported. Without benchmark items nothing is reported. Columns other
than the id and the text are carried through but never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import read_table

Q = 8
PASSAGE_CHARS = 100
# An excerpt as long as a passage lacks at most half a step of the nearest one, which is within its edits.
PASSAGE_STEP = 10
EDITS_PER_CHAR = 0.1
MAX_EDITS = int(PASSAGE_CHARS * EDITS_PER_CHAR)
BAND = 2 * (MAX_EDITS + 1)
INDEX_CHARS = 2_000_000
BLOCK_CHARS = 500_000
ALIGNED_AT_ONCE = 4096
BASE = np.array([0x9E3779B97F4A7C15], np.uint64)
GAP = "\0"


def normalise(text: str | None) -> str:
    return " ".join((text or "").replace(GAP, " ").lower().split())


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def gram_hashes(chars: np.ndarray) -> np.ndarray:
    """A hash of the q-gram that begins at each character, from halves of doubling length."""
    grams, step, factor = chars.astype(np.uint64) + np.uint64(1), 1, BASE
    while step < Q:
        grams = grams[:-step] * factor + grams[step:]
        step, factor = 2 * step, factor * factor
    return grams * BASE


def passage_starts(length: int) -> list[int]:
    """Where the passages of an item begin: every few characters, the last one reaching its end."""
    if length <= PASSAGE_CHARS:
        return [0] if length >= Q else []
    return [*range(0, length - PASSAGE_CHARS, PASSAGE_STEP), length - PASSAGE_CHARS]


def _expand(first: np.ndarray, last: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``first`` to before ``last``, each with its ``value``."""
    count = last - first
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count), np.repeat(value, count)


@dataclass
class PassageIndex:
    """The q-grams of benchmark items, sorted by hash, each once. A passage is a stretch of ``chars``, the
    items in a row; passages are in the order of their ``starts``, and of their ends too."""

    items: list
    chars: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray
    item_of: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    seen: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[object, str]]) -> PassageIndex:
        sizes = np.array([len(text) for _, text in items], np.int64)
        begins = np.cumsum(sizes + 1) - sizes - 1
        cut = [(n, begin + start) for n, (begin, size) in enumerate(zip(begins.tolist(), sizes.tolist())) for start in passage_starts(size)]
        item_of, starts = (np.array(part, np.int64) for part in (zip(*cut) if cut else ((), ())))
        lengths = np.minimum(sizes[item_of], PASSAGE_CHARS)
        chars = characters("".join(text + GAP for _, text in items) + GAP * PASSAGE_CHARS)
        # Q-grams that reach over the end of an item are none.
        ends = np.cumsum(chars == 0)
        places = np.flatnonzero((ends[Q - 1 :] == ends[: len(ends) - Q + 1]) & (chars[: len(ends) - Q + 1] != 0))
        hashes = gram_hashes(chars)[places]
        order = np.argsort(hashes, kind="stable")
        seen = np.zeros(1 << max(16, (8 * len(hashes)).bit_length()), bool)
        index = cls(
            items=[item for item, _ in items],
            chars=chars,
            starts=starts,
            lengths=lengths,
            edits=np.minimum(lengths * EDITS_PER_CHAR, (lengths - Q) / Q).astype(np.int64),
            item_of=item_of,
            hashes=hashes[order],
            places=places[order],
            seen=seen,
        )
        seen[index.slots(index.hashes)] = True
        return index

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(65 - len(self.seen).bit_length())

    def shared_grams(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passage and diagonal of every q-gram that the text shares with a passage."""
        grams = gram_hashes(chars)
        at = np.flatnonzero(self.seen[self.slots(grams)])
        entry, at = _expand(np.searchsorted(self.hashes, grams[at], "left"), np.searchsorted(self.hashes, grams[at], "right"), at)
        place = self.places[entry]
        # A q-gram belongs to all passages that begin before it and end behind it.
        first = np.searchsorted(self.starts + self.lengths, place + Q, "left")
        passage, diagonal = _expand(first, np.searchsorted(self.starts, place, "right"), at - place)
        return passage, diagonal + self.starts[passage]

    def regions(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passage and first diagonal of every band that shares enough q-grams."""
        passage, diagonal = self.shared_grams(chars)
        least = self.lengths - Q + 1 - self.edits * Q
        bands = (len(chars) + PASSAGE_CHARS) // BAND + 3
        found = []
        for shift in (0, BAND // 2):
            key, count = np.unique(passage * bands + (diagonal + shift + PASSAGE_CHARS) // BAND, return_counts=True)
            key = key[count >= least[key // bands]]
            found.append((key // bands, key % bands * BAND - shift - PASSAGE_CHARS))
        return tuple(np.concatenate(part) for part in zip(*found))

    def align(self, chars: np.ndarray, passage: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits between each passage and the text near its band, and where that match ends."""
        width = BAND + 2 * MAX_EDITS
        before = BAND + MAX_EDITS + PASSAGE_CHARS
        padded = np.concatenate([np.zeros(before, chars.dtype), chars, np.zeros(width + PASSAGE_CHARS, chars.dtype)])
        start = diagonal - MAX_EDITS
        near = np.lib.stride_tricks.sliding_window_view(padded, width + PASSAGE_CHARS)[start + before]
        across = np.arange(width, dtype=np.int16)
        cost = np.zeros((len(passage), width), np.int16)
        best, end = np.full(len(passage), PASSAGE_CHARS), np.zeros(len(passage), np.int64)
        for i in range(int(self.lengths[passage].max(initial=0))):
            step = cost + (near[:, i : i + width] != self.chars[self.starts[passage] + i][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - across, axis=1) + across
            done = np.flatnonzero(self.lengths[passage] == i + 1)
            best[done], end[done] = cost[done].min(1), start[done] + i + 1 + cost[done].argmin(1)
        return best, end

    def search(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item, edits, end) of every passage found within its edit budget."""
        chars = characters(text)
        if len(chars) < Q or not len(self.hashes):
            return
        passage, diagonal = self.regions(chars)
        for s in range(0, len(passage), ALIGNED_AT_ONCE):
            part = passage[s : s + ALIGNED_AT_ONCE]
            edits, end = self.align(chars, part, diagonal[s : s + ALIGNED_AT_ONCE])
            within = edits <= self.edits[part]
            yield from zip(self.item_of[part[within]].tolist(), edits[within].tolist(), end[within].tolist())


def _blocks(texts: Iterable[str | None]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Texts joined into blocks of bounded length, with (start in block, row, offset in text) of each piece.

    A text longer than a block is cut into pieces that overlap by more than a passage.
    """
    pieces, parts, size = [], [], 0
    for row, text in enumerate(texts):
        text = normalise(text)
        for start in range(0, max(len(text), 1), BLOCK_CHARS):
            part = text[start : start + BLOCK_CHARS + 2 * PASSAGE_CHARS]
            pieces.append((size, row, start))
            parts.append(part)
            size += len(part) + 1
            if size >= BLOCK_CHARS:
                yield pieces, GAP.join(parts)
                pieces, parts, size = [], [], 0
    if parts:
        yield pieces, GAP.join(parts)


def find_passages(texts: Iterable[str | None], index: PassageIndex) -> dict[int, dict[int, tuple[int, int]]]:
    """For each row of ``texts`` with a find: item -> (fewest edits, end in the normalised text)."""
    found: dict[int, dict[int, tuple[int, int]]] = {}
    for pieces, block in _blocks(texts):
        starts = np.array([start for start, _, _ in pieces])
        for item, edits, end in index.search(block):
            start, row, offset = pieces[int(np.searchsorted(starts, end - 1, "right")) - 1]
            best = found.setdefault(row, {})
            best[item] = min(best.get(item, (edits, end - start + offset)), (edits, end - start + offset))
    return found


def benchmark_indexes(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """Indexes over ``benchmark`` (item_id, text), each of bounded size whatever the number of items."""
    items, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        items.append((row["item_id"], normalise(row["text"])))
        size += len(items[-1][1])
        if size >= INDEX_CHARS:
            yield PassageIndex.build(items)
            items, size = [], 0
    if items:
        yield PassageIndex.build(items)


def leaks(text: Column, index: PassageIndex, item_type: T.DataType) -> Column:
    """An array of (item_id, edits, end) for each whole text."""
    leak = T.StructType([T.StructField("item_id", item_type), T.StructField("edits", T.LongType()), T.StructField("end", T.LongType())])

    @F.pandas_udf(T.ArrayType(leak))
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = find_passages(texts, index)
            yield pd.Series(
                [
                    [{"item_id": index.items[item], "edits": edits, "end": end} for item, (edits, end) in sorted(found.get(row, {}).items())]
                    for row in range(len(texts))
                ]
            )

    return search(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, end): each benchmark item of which a document holds a passage."""
    item_type = benchmark.schema["item_id"].dataType
    pairs = docs.sparkSession.createDataFrame([], T.StructType([docs.schema["doc_id"], T.StructField("item_id", item_type)])).selectExpr("*", "0L as edits", "0L as end")
    for index in benchmark_indexes(benchmark):
        found = docs.select("doc_id", F.explode(leaks(docs["text"], index, item_type)).alias("leak"))
        pairs = pairs.union(found.select("doc_id", "leak.*"))
    return pairs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item it comes from."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    for index in benchmark_indexes(benchmark):
        docs = docs.where(F.size(leaks(docs["text"], index, benchmark.schema["item_id"].dataType)) == 0)
    return docs
