"""A quality classifier: a generalised additive model with pairwise interactions.

Each text becomes a few rates of its counts, and each rate falls into a bin. The model is one
table of scores per feature and one per chosen pair of features. Shallow trees are boosted in
turn over the features, then over the pairs, and added into those tables, so that scoring is
a lookup and an addition per table for a whole batch of texts.

Defined results: a null or empty text is scored by the bins that zero counts fall into; without
labels of both kinds every text gets the share of label 1 (0.5 if there are no labels). Repeated
rows get equal scores, and no column other than the text is read for a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text_stats import TextCounts, count_text
from tidemark.session import read_table

GOOD_FROM = 0.3
MAX_TRAINING_ROWS = 20_000


def features(counts: TextCounts) -> list[float]:
    """Size, shape and repetition of a text as numbers that do not depend on its language."""
    words, chars, lines = max(counts.n_words, 1), max(counts.word_chars, 1), max(counts.n_lines, 1)
    return [
        np.log1p(counts.n_words),
        counts.word_chars / words,
        counts.n_symbols / chars,
        counts.n_capitals / chars,
        counts.n_digits / chars,
        counts.n_marks / words,
        counts.n_shouts / words,
        counts.n_dup_lines / lines,
        counts.n_repeat_words / words,
        counts.n_distinct_words / words,
        np.log1p(words / lines),
    ]


N_FEATURES = len(features(count_text(None)))


def feature_matrix(texts: pd.Series) -> np.ndarray:
    return np.array([features(count_text(t)) for t in texts], dtype=float).reshape(-1, N_FEATURES)


@dataclass
class AdditiveModel:
    """Bin edges per feature, and the score tables of features and pairs of features."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)]) if self.edges else np.empty((0, len(x)), int)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        b = self.bins(x)
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[b[j]]
        for (i, j), table in self.pairs.items():
            total += table[b[i], b[j]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    return g * g / (h + ridge)


def _split(g: np.ndarray, h: np.ndarray) -> int:
    """The cut of a run of bins that best separates the gradients (0: none helps)."""
    if len(g) < 2:
        return 0
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(gl, hl) + _gain(g.sum() - gl, h.sum() - hl) - _gain(g.sum(), h.sum())
    return int(np.argmax(gains)) + 1 if gains.max() > 1e-9 else 0


def _line_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Leaf values per bin of a tree of depth two along one feature."""
    middle = _split(g, h)
    cuts = {0, middle, _split(g[:middle], h[:middle]), middle + _split(g[middle:], h[middle:]), len(g)}
    step = np.zeros(len(g))
    for start, end in zip(sorted(cuts), sorted(cuts)[1:]):
        step[start:end] = g[start:end].sum() / (h[start:end].sum() + 1.0)
    return step


def _quadrants(table: np.ndarray) -> np.ndarray:
    """Sums of the four quadrants for every cut of a two-feature table."""
    c = table.cumsum(0).cumsum(1)
    a, left, top, whole = c[:-1, :-1], c[-1:, :-1], c[:-1, -1:], c[-1, -1]
    return np.stack([a, top - a, left - a, whole - left - top + a])


def _plane_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts each of two features once."""
    step = np.zeros(g.shape)
    if min(g.shape) < 2:
        return 0.0, step
    gq, hq = _quadrants(g), _quadrants(h)
    gains = _gain(gq, hq).sum(0)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    leaf = gq[:, i, j] / (hq[:, i, j] + 1.0)
    step[: i + 1, : j + 1], step[: i + 1, j + 1 :], step[i + 1 :, : j + 1], step[i + 1 :, j + 1 :] = leaf
    return float(gains[i, j] - _gain(g.sum(), h.sum())), step


def fit_model(x: np.ndarray, y: np.ndarray, max_bins: int = 32, rounds: int = 120, rate: float = 0.15, n_pairs: int = 6) -> AdditiveModel:
    """Boost the tables on rows ``x`` with labels ``y`` (0 or 1)."""
    if len(y) == 0 or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return AdditiveModel(intercept=float(np.log(share / (1 - share))))
    model = AdditiveModel(intercept=float(np.log(y.mean() / (1 - y.mean()))))
    model.edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, max_bins + 1)[1:-1])) for j in range(x.shape[1])]
    b = model.bins(x)
    sizes = [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(n) for n in sizes]
    total = np.full(len(y), model.intercept)

    def sums(key: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(key, y - p, size), np.bincount(key, p * (1 - p), size)

    for _ in range(rounds):
        for j, size in enumerate(sizes):
            step = rate * _line_tree(*sums(b[j], size))
            model.tables[j] += step
            total += step[b[j]]

    keys = {(i, j): b[i] * sizes[j] + b[j] for i, j in combinations(range(len(sizes)), 2)}

    def plane(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        shape = (sizes[pair[0]], sizes[pair[1]])
        g, h = sums(keys[pair], shape[0] * shape[1])
        return _plane_tree(g.reshape(shape), h.reshape(shape))

    chosen = sorted(keys, key=lambda pair: -plane(pair)[0])[:n_pairs]
    model.pairs = {pair: np.zeros((sizes[pair[0]], sizes[pair[1]])) for pair in chosen}
    for _ in range(rounds):
        for pair in chosen:
            step = rate * plane(pair)[1]
            model.pairs[pair] += step
            total += step.ravel()[keys[pair]]
    return model


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents, drawn by the hash of their id.

    One in five ids is held out. Only the features and labels of the drawn rows reach the
    driver; their texts are read and counted in the tasks.
    """
    drawn = (
        labels.where((F.crc32(F.col("doc_id").cast("string")) % 5 != 0) & F.col("quality").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_rows)
    )

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(feature_matrix(texts)))

    # At most max_rows pairs of an id and a label are broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "quality", measure("text").alias("x"))
    sample = rows.orderBy("doc_id", "quality", "x").limit(max_rows).toPandas()
    x = np.array(sample["x"].tolist(), dtype=float).reshape(-1, N_FEATURES)
    return fit_model(x, sample["quality"].to_numpy(dtype=float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The probability that each whole text is of good quality."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(feature_matrix(texts)))

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, with the held-out fifth marked."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    model = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(docs["text"], model) >= GOOD_FROM)
