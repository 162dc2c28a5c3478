"""Language-model scores: stupid backoff over n-grams of words, counted on the scored texts themselves.

A word is expected after its context as often as all other texts continue that context with it. If
none does, the context is shortened by a word, at a penalty, down to how often the word occurs at all.
A text's own words do not vouch for it, so only what it shares with others makes it likely.

Every n-gram counts, and each is sent once for a whole block of texts. A block lists the keys of
its different n-grams in order, cut into ranges. One task for each range of keys adds up what all
blocks say about it, and answers each block with the totals in the order in which it asked. The block
then looks its n-grams up by their place in the list, and sums up the scores of each text.

Defined results: a document without words has ``n_words`` 0 and a null score; a word that no other text
has counts like one seen once, at one more penalty; repeated rows are documents of their own and vouch
for each other. Only doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.word_hashes import SPREAD, WordHashes, mix
from tidemark.session import landed, read_table

PENALTY = 0.4
BLOCK_BYTES = 3 << 20
# N-grams are known by hashes with so many bits more than it takes to count all words. However large the
# corpus is, about one n-gram in twenty thousand shares its key with another.
SPARE_BITS = 16
ANSWERS = "block long, part int, keys binary, counts binary"


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def pack(values: np.ndarray) -> bytes:
    """Integers in few bytes: their bytes are put together by place, so that the empty ones vanish."""
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_blocks(docs: DataFrame) -> DataFrame:
    """(block, doc_ids, sizes, texts, n_words): the texts of some megabytes of documents in each row, compressed."""

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            doc_ids = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.concat_arrays(ids))
            columns = [[number], doc_ids, [[len(t) for t in texts]], [zstandard.compress(b"".join(texts), 3)], [sum(len(t.split()) for t in texts)]]
            types = (pa.int64(), doc_ids.type, pa.list_(pa.int64()), pa.binary(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["block", "doc_ids", "sizes", "texts", "n_words"])

        for batch in batches:
            for row, text in enumerate(batch["text"]):
                ids.append(batch["doc_id"].slice(row, 1))
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
        if texts:
            yield block()

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block long, doc_ids array<{kind}>, sizes array<long>, texts binary, n_words long"
    return landed(docs.select("doc_id", "text").mapInArrow(pack_texts, schema), "text-blocks")


class Grams:
    """The n-grams of a block's texts. ``at[k]`` has, for every word, the place of the (k + 1)-gram that
    ends there among all different ``keys`` of the block, or -1 where the text has not enough words yet."""

    def __init__(self, texts: bytes, sizes: list[int], order: int, key_bits: int) -> None:
        hashes, data, ends = WordHashes(), zstandard.decompress(texts), np.cumsum(sizes)
        own = [hashes.of(words_of(data[end - size : end])) for size, end in zip(sizes, ends.tolist())]
        self.n_words = np.array([len(words) for words in own], np.int64)
        self.owner = np.repeat(np.arange(len(own)), self.n_words)
        words = np.concatenate(own)
        place = np.arange(len(words)) - np.repeat(np.cumsum(self.n_words) - self.n_words, self.n_words)
        keys, joined = [], np.zeros(len(words), np.uint64)
        for k in range(order):
            # The hash of a longer n-gram continues that of its first words.
            joined = mix(np.concatenate([np.zeros(min(k, 1), np.uint64), joined[: len(words) - min(k, 1)]]) * SPREAD + words + np.uint64(k))
            keys.append(joined[place >= k] >> np.uint64(64 - key_bits))
        self.keys, places, self.times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        self.at = np.full((order, len(words)), -1)
        for k, own_places in enumerate(np.split(places, np.cumsum([len(own) for own in keys])[:-1])):
            self.at[k, place >= k] = own_places

    def elsewhere(self, totals: np.ndarray) -> np.ndarray:
        """For every n-gram in ``at``, how often other texts have it."""
        pairs = np.where(self.at < 0, -1, self.at + self.owner * len(self.keys))
        own, places, times = np.unique(pairs, return_inverse=True, return_counts=True)
        return np.where(self.at < 0, 0, totals[self.at] - times[places].reshape(self.at.shape))


def _ask(batches: Iterator[pa.RecordBatch], order: int, key_bits: int, parts: int) -> Iterator[pa.RecordBatch]:
    """What each block has to say about each range of keys."""
    edges = np.array([(p << key_bits) // parts for p in range(1, parts)], np.uint64)
    for batch in batches:
        for block, sizes, texts in zip(*(batch[c].to_pylist() for c in ("block", "sizes", "texts"))):
            grams = Grams(texts, sizes, order, key_bits)
            cuts = np.searchsorted(grams.keys, edges)
            keys = [pack(np.diff(own, prepend=np.uint64(0))) for own in np.split(grams.keys, cuts)]
            counts = [pack(own) for own in np.split(grams.times, cuts)]
            yield pa.RecordBatch.from_pydict({"block": pa.array([block] * parts), "part": pa.array(range(parts), pa.int32()), "keys": keys, "counts": counts})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The totals of all n-grams that blocks ask for, as each asked."""
    found = list(batches)
    if not found:
        return
    asked = pa.Table.from_batches(found)
    keys = [np.cumsum(unpack(k.as_py()), dtype=np.uint64) for k in asked["keys"]]
    ends = np.cumsum([len(own) for own in keys])
    places = np.unique(np.concatenate(keys), return_inverse=True)[1]
    counts = np.concatenate([unpack(c.as_py()) for c in asked["counts"]]).astype(np.int64)
    totals = np.bincount(places, counts)[places] if len(places) else counts
    for row, own in enumerate(np.split(totals, ends[:-1])):
        one = asked.slice(row, 1)
        yield pa.RecordBatch.from_arrays([one["block"].combine_chunks(), one["part"].combine_chunks(), pa.array([pack(own)])], ["block", "part", "totals"])


def _log_scores(seen: np.ndarray, at: np.ndarray, n_words: float) -> np.ndarray:
    """The log score of every word, from how often other texts have the n-grams (rows, by length) that end there."""
    order, longest = len(seen), (at >= 0).sum(axis=0)
    score = np.where(seen[0] > 0, seen[0], PENALTY) / n_words
    used = np.ones(len(longest), np.int64)
    for k in range(1, order):
        context = np.concatenate([[0], seen[k - 1][:-1]])
        found = seen[k] > 0
        score[found] = seen[k][found] / context[found]
        used[found] = k + 1
    return np.log(score) + np.log(PENALTY) * (longest - used)


def score_texts(docs: DataFrame, order: int = 3) -> DataFrame:
    """(doc_id, n_words, score): the mean natural log score per word of every document.

    ``order`` is the length of the longest n-gram; a word's context has one word less.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = pack_blocks(docs)
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    key_bits = min(64, n_words.bit_length() + SPARE_BITS)
    asked = blocks.select("block", "sizes", "texts").mapInArrow(lambda batches: _ask(batches, order, key_bits, parts), ANSWERS)
    totals = asked.repartitionById(parts, "part").mapInArrow(_add_up, "block long, part int, totals binary")

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(block["texts"][0].as_py(), block["sizes"][0].as_py(), order, key_bits)
        told = np.concatenate([unpack(t.as_py()) for t in answers.sort_by("part")["totals"]]).astype(np.int64)
        words = _log_scores(grams.elsewhere(told), grams.at, n_words) if len(grams.owner) else np.zeros(0)
        sums = np.bincount(grams.owner, words, len(grams.n_words))
        means = pa.array(sums / np.maximum(grams.n_words, 1), mask=grams.n_words == 0)
        return pa.table({"doc_id": pc.list_flatten(block["doc_ids"]), "n_words": grams.n_words, "score": means})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, f"doc_id {kind}, n_words long, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How expected the words of every document are, given all other documents."""
    return score_texts(read_table(spark, tables_dir, "documents"))
