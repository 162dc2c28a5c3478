"""Document fingerprints that tell how alike two texts are, by consistent weighted sampling.

The terms of a text are its passages of five words, weighted by how often they occur. For each of 128
samples, every term draws from gamma distributions, and the term with the earliest draw for its
weight is chosen together with the step that its weight reaches. Draws depend on the term alone, so
two texts choose the same with a probability equal to their generalised Jaccard similarity: the sum
of the smaller weights over the sum of the larger ones. The share of equal samples estimates it,
with a standard error of at most 0.045.

Defined results: a null text counts as empty; texts without words share one fingerprint; a text of
fewer than five words is a single term. Equal texts have equal fingerprints everywhere and always.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.word_hashes import SPREAD, WordHashes, mix

TERM_WORDS = 5
SAMPLES = 128
DIGITS = 4
# Draws are looked up in tables of this many cells; each term has a cell of its own for every sample.
CELL_BITS = 16
TERMS_AT_ONCE = 2048


def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per cell: gamma draws r and log c, a uniform draw b, and the log time of a term of weight one.

    Cells are in the order of that time, so terms of weight one can be compared by their cells alone.
    """
    rng = np.random.Generator(np.random.PCG64(11))
    r, c = -np.log1p(-rng.random((2, 2, 1 << CELL_BITS))).sum(axis=1)
    b = rng.random(1 << CELL_BITS)
    once = np.log(c) - r * (1 - b)
    order = once.argsort()
    return r[order], np.log(c)[order], b[order], once[order]


R, LOG_C, B, LOG_ONCE = _draws()
SAMPLE = np.arange(SAMPLES, dtype=np.uint32)[:, None]


def weighted_terms(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's terms in ascending order, and how often each occurs."""
    words = (text or "").encode().split()
    if 0 < len(words) < TERM_WORDS:
        words = [b" ".join(words)]
    terms = hashes.of(words)
    if len(terms) >= TERM_WORDS:
        places, joined = len(terms) - TERM_WORDS + 1, np.uint64(0)
        for k in range(TERM_WORDS):
            joined = joined * SPREAD + terms[k : k + places]
        terms = joined
    return np.unique(mix(terms), return_counts=True)


def _places(terms: np.ndarray) -> np.ndarray:
    """Where each sample (row) puts each term: the cell in the upper bits, and a finer order within it."""
    low, high = terms.astype(np.uint32), (terms >> np.uint64(32)).astype(np.uint32)
    return low + SAMPLE * (high | np.uint32(1))


def _earliest_once(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log time, choice) of each sample among terms of weight one."""
    places = _places(terms)
    first = places.argmin(axis=1)
    return LOG_ONCE[places[SAMPLE[:, 0], first] >> np.uint32(32 - CELL_BITS)], terms[first]


def _earliest_heavy(terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log time, choice) of each sample among terms of greater weight; the choice includes the step."""
    cells = _places(terms) >> np.uint32(32 - CELL_BITS)
    r, b = R[cells], B[cells]
    steps = np.floor(np.log(weights) / r + b)
    times = LOG_C[cells] - r * (steps - b + 1)
    first = times.argmin(axis=1)
    return times[SAMPLE[:, 0], first], terms[first] + steps[SAMPLE[:, 0], first].astype(np.uint64) * SPREAD


def choose(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The choice of each sample among the weighted terms, as a number of 16 bits."""
    earliest, chosen = np.full(SAMPLES, np.inf), np.zeros(SAMPLES, np.uint64)
    once, heavy = terms[weights == 1], np.flatnonzero(weights > 1)
    found = [_earliest_once(once[k : k + TERMS_AT_ONCE]) for k in range(0, len(once), TERMS_AT_ONCE)]
    for some in (heavy[k : k + TERMS_AT_ONCE] for k in range(0, len(heavy), TERMS_AT_ONCE)):
        found.append(_earliest_heavy(terms[some], weights[some]))
    for times, choices in found:
        chosen = np.where(times < earliest, choices, chosen)
        earliest = np.minimum(times, earliest)
    return (mix(chosen) >> np.uint64(48)).astype(">u2")


class Fingerprinter:
    """Fingerprints texts one by one, for use within a task: four hexadecimal digits for each sample."""

    def __init__(self) -> None:
        self._hashes = WordHashes()

    def __call__(self, text: str | None) -> str:
        return choose(*weighted_terms(text, self._hashes)).tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text."""

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        mark = Fingerprinter()
        for texts in batches:
            yield texts.map(mark)

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """The estimated similarity of two texts, from 0 to 1, by their fingerprints."""
    places = F.sequence(F.lit(1), F.lit(SAMPLES * DIGITS), F.lit(DIGITS))
    same = F.filter(places, lambda i: F.substring(a, i, F.lit(DIGITS)) == F.substring(b, i, F.lit(DIGITS)))
    return F.size(same) / F.lit(float(SAMPLES))
