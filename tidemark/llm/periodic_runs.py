"""Stretches of a text that repeat themselves: the same few words over and over again.

A run is a stretch of words with smallest period q (words q apart are equal) that cannot be made
longer and lasts for at least four periods and six words. Periods are searched scale by scale. At
the scale of B words, the text is cut into overlapping blocks of B words, and each block is
compared with the text behind it at every distance up to B at once: the sum of squared differences
is a convolution, computed exactly in a finite field (a number-theoretic transform). The nearest
distance without a mismatch is the only possible period of a run around the block, and the stretch
is extended from there. A block is not compared if one of its words does not come again within B
words, or if it lies in a run that is already known; neither can show a new one.

Defined results: a null, empty or blank text has no words, no runs and an empty collapsed text;
rows are treated one by one, so repeated rows and ids are returned as often as they occur; no rows
give no rows. Only doc_id and text are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A prime with roots of unity for transforms of up to 2**27 values, and a generator of its field.
PRIME, GENERATOR = 2_013_265_921, 31
LEAST_WORDS, LEAST_PERIODS = 6, 4
# Texts are worked on together up to so many bytes, and blocks up to so many values.
BYTES_AT_ONCE, VALUES_AT_ONCE = 1 << 21, 1 << 21
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _powers(base: int, size: int) -> np.ndarray:
    """base**0 to base**(size - 1) in the field."""
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), PRIME)) % PRIME])
    return powers[:size]


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of every row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        turned = (left + (PRIME - right)) * _powers(pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME), half) % PRIME
        rows = np.stack([(left + right) % PRIME, turned], axis=2).reshape(rows.shape)
        half //= 2
    return rows


def restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of :func:`transform`."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        left = pairs[:, :, 0]
        right = pairs[:, :, 1] * _powers(pow(GENERATOR, PRIME - 1 - (PRIME - 1) // (2 * half), PRIME), half) % PRIME
        rows = np.stack([(left + right) % PRIME, (left + (PRIME - right)) % PRIME], axis=2).reshape(rows.shape)
        half *= 2
    return rows * np.uint64(pow(rows.shape[1], -1, PRIME)) % PRIME


def squared_differences(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For each block of ``size`` values from ``starts``, its sum of squared differences (in the field)
    from the values 1, 2, ... ``size`` places further on, as a row."""
    behind = values[starts[:, None] + np.arange(1, 2 * size + 1)]
    behind[:, -1] = 0
    blocks = np.zeros_like(behind)
    blocks[:, :size] = values[starts[:, None] + np.arange(size - 1, -1, -1)]
    products = restore(transform(blocks) * transform(behind) % PRIME)[:, size - 1 : 2 * size - 1]
    sums = np.cumsum(np.pad(behind * behind % PRIME, ((0, 0), (1, 0))), axis=1, dtype=np.uint64)
    squares = (blocks * blocks % PRIME).sum(axis=1, keepdims=True, dtype=np.uint64)
    return (squares + sums[:, size : 2 * size] - sums[:, :size] + 2 * (PRIME - products)) % PRIME


def nearest_repeats(words: np.ndarray, values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The smallest distance, up to ``size``, at which each block of ``size`` words comes again; 0 if none."""
    matches = squared_differences(values, starts, size) == 0
    found = np.zeros(len(starts), np.int64)
    open_rows = np.flatnonzero(matches.any(axis=1))
    while len(open_rows):
        # Different words can agree in the field by chance, so a match is checked on the words.
        distance = matches[open_rows].argmax(axis=1) + 1
        own = starts[open_rows, None] + np.arange(size)
        equal = (words[own] == words[own + distance[:, None]]).all(axis=1)
        found[open_rows[equal]] = distance[equal]
        matches[open_rows, distance - 1] = False
        open_rows = open_rows[~equal]
        open_rows = open_rows[matches[open_rows].any(axis=1)]
    return found


def extend(words: np.ndarray, start: int, period: int) -> tuple[int, int]:
    """The longest stretch (start, end) around ``start`` in which words ``period`` apart are equal."""
    end, step = start, 64
    while not len(breaks := np.flatnonzero(words[end : end + step][: len(words) - end - period] != words[end + period : end + period + step])):
        end, step = end + step, 2 * step
    end, step = end + int(breaks[0]) + period, 64
    while start > 0:
        low = max(0, start - step)
        breaks = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(breaks):
            return low + int(breaks[-1]) + 1, end
        start, step = low, 2 * step
    return start, end


def _next_distances(words: np.ndarray) -> np.ndarray:
    """How many places further on each word comes again; beyond the end if it does not."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    distances = np.full(len(words), len(words) + 1)
    distances[order[:-1][same]] = np.diff(order)[same]
    return distances


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in ``words`` (numbers below their count), as rows (start, end, period) by start and period.

    ``longest`` is the greatest length that a run can have.
    """
    top = 2
    while top < longest // LEAST_PERIODS:
        top *= 2
    # Words behind the end, each different from all others, so that every stretch ends there.
    words = np.concatenate([words, len(words) + np.arange(2 * top + 1)])
    values = np.random.default_rng(7).integers(PRIME, size=int(words.max()) + 1, dtype=np.uint64)[words]
    apart = _next_distances(words)
    runs: list[tuple[int, int, int]] = []
    size = 2
    while size <= top:
        half = size // 2
        # The greatest distance within each half of a block; two halves in a row are a block.
        widest = apart[: len(apart) // half * half].reshape(-1, half).max(axis=1)
        starts = np.flatnonzero(np.maximum(widest[:-1], widest[1:]) <= size) * half
        starts = starts[starts + 2 * size < len(words)]
        if runs:
            known = np.array(runs)
            reach = np.zeros(len(words), np.int64)
            np.maximum.at(reach, known[:, 0], known[:, 1])
            starts = starts[np.maximum.accumulate(reach)[starts] < starts + 2 * size]
        at_once = max(1, VALUES_AT_ONCE // (2 * size))
        for some in (starts[k : k + at_once] for k in range(0, len(starts), at_once)):
            distances = nearest_repeats(words, values, some, size)
            fitting = np.flatnonzero((distances > half) | ((distances > 0) & (size == 2)))
            ends: dict[int, int] = {}
            for start, period in zip(some[fitting].tolist(), distances[fitting].tolist()):
                if ends.get(period, 0) >= start + size + period:
                    continue
                first, end = extend(words, start, period)
                ends[period] = end
                if end - first >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    runs.append((first, end, period))
        size *= 2
    found = np.unique(np.array(runs, np.int64).reshape(-1, 3), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _describe(texts: list[str | None]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The number of words, the runs and the collapsed text of each text."""
    number: defaultdict[bytes | None, int] = defaultdict(count().__next__)
    split = [(text or "").encode().split() for text in texts]
    sizes = np.array([len(own) for own in split])
    # One word that occurs nowhere else follows each text, so no run goes on into the next.
    joined = np.concatenate([np.append(np.fromiter(map(number.__getitem__, own), np.int64, len(own)), -1) for own in split])
    joined[joined < 0] = len(number) + np.arange(len(texts))
    offsets = np.cumsum(sizes + 1) - sizes - 1
    runs = find_runs(joined, int(sizes.max()))
    owner = np.searchsorted(offsets, runs[:, 0], side="right") - 1

    dropped = np.zeros(len(joined) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    kept = np.cumsum(dropped)[:-1] == 0
    collapsed = [
        b" ".join(own if kept[start : start + len(own)].all() else [own[i] for i in np.flatnonzero(kept[start : start + len(own)])])
        for own, start in zip(split, offsets.tolist())
    ]
    fields = [runs[:, 0] - offsets[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    items = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], fields=list(RUNS.value_type))
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), items).cast(RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every whole text of ``docs``.

    ``runs`` holds the start (a word's number from 0), length and period of every run, by start and
    period. ``collapsed`` is the text without the repetitions: each run's words after its first
    period are left out, and the other words are joined by one space.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(ends):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE)))
                found = _describe(batch["text"][start:stop].to_pylist())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:stop], *found], ["doc_id", "n_words", "runs", "collapsed"])
                start = stop

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per document of :func:`periodic_runs`: its number of runs, the longest one, and digests of all
    runs and of the collapsed text. Of equally long runs, the first counts, then the shorter period."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    period = -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        period.alias("period"),
        F.floor(F.lit(1000) * F.col("longest.length") / period).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
