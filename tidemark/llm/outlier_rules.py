"""Quality rules: texts that are too short or repeat themselves, and texts unlike their peers.

Peers are the texts of the same language and source. Each text becomes a vector of transformed
statistics, and the centre and covariance of a group are estimated from the three quarters of its
texts that lie closest together (the minimum-covariance-determinant estimate), so junk cannot
shift them. A text whose Mahalanobis distance from its group's centre is too large is rejected.
Each group starts from its medians and from a few small draws of its texts. All starts are refined
side by side, and the one whose covariance has the smallest determinant is refined to the end. These
are passes over all texts in which a group is only ever summed up.

Defined results: a null text has no words and fails the base rules; null languages and sources
are groups like others; groups below ``min_rows`` texts share the estimate of the small groups
of their language, and if these are still too few, the estimate over all texts. Below ``min_rows``
texts in all, only the base rules decide. Equal texts of a group get equal results. Only doc_id,
text, lang and source are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.joins import broadcast_if_small
from tidemark.llm.text_stats import TextCounts, count_text
from tidemark.session import read_table

COUNTS = T.StructType([T.StructField(name, T.LongType()) for name in TextCounts._fields])
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SUBSET = 0.75
# The 0.75 quantile of the chi-squared distribution with as many degrees of freedom as statistics (5).
CHI2_AT_SUBSET = 6.626
# Typical counts that a text is taken to have beside its own, so that a few words cannot be outliers.
PRIOR_WORDS, PRIOR_WORD_CHARS, PRIOR_MARKS = 50, 5.0, 0.12
# Smaller differences between texts are of no interest, and keep the estimates of uniform groups regular.
SMALLEST_SPREAD = 0.05
# The customary cutoff: the root of the chi-squared distribution's 0.975 quantile.
MAX_DISTANCE = 3.58
# Draws of texts to start from besides the medians, and the refinements before and after the best is chosen.
DRAWS, FIRST_REFINEMENTS, REFINEMENTS = 3, 2, 4


def text_counts(text: Column) -> Column:
    """The counts of each whole text as a struct."""

    @F.pandas_udf(COUNTS)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([count_text(t) for t in texts], columns=COUNTS.names)

    return count(text)


def statistics() -> list[Column]:
    """Word length and the shares of symbols, capitals, shouts and punctuation, transformed to even spread."""
    words = F.col("n_words") + PRIOR_WORDS
    chars = F.col("word_chars") + PRIOR_WORDS * PRIOR_WORD_CHARS
    return [
        F.log(chars / words),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_capitals") / chars),
        F.sqrt(F.col("n_shouts") / words),
        F.sqrt((F.col("n_marks") + PRIOR_WORDS * PRIOR_MARKS) / words),
    ]


SIZE = 5
ESTIMATE = "peers array<string>, start int, center array<double>, precision array<double>, log_determinant double"
# Groups are (language, source, level), so that a null source cannot be taken for a group of small sources.
EVERYONE = (None, None, "all")


def _square_distance() -> Column:
    away = [F.col("x")[i] - F.col("center")[i] for i in range(SIZE)]
    return sum((away[i] * away[j] * F.col("precision")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE)), F.lit(0.0))


def _moments() -> list[Column]:
    x = [F.col("x")[i] for i in range(SIZE)]
    return [F.array(*map(F.avg, x)).alias("center"), F.array(*(F.avg(a * b) for a in x for b in x)).alias("products")]


def _estimate(center: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Centre, inverse covariance and log determinant from mean values and mean products, with a least spread."""
    covariance = np.reshape(products, (SIZE, SIZE)) - np.outer(center, center) + np.eye(SIZE) * SMALLEST_SPREAD**2
    return center, np.linalg.inv(covariance).ravel(), float(np.linalg.slogdet(covariance)[1])


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for groups in batches:
        rows = [(g.peers, g.start, *_estimate(g.center, g.products)) for g in groups.itertuples()]
        yield pd.DataFrame(rows, columns=["peers", "start", "center", "precision", "log_determinant"])


def _starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One start from the medians with equal spreads, and one from each draw of texts."""
    for groups in batches:
        rows = []
        for group in groups.itertuples():
            rows.append((group.peers, 0, group.medians, np.eye(SIZE).ravel(), 0.0))
            for number, drawn in enumerate(np.split(np.stack(group.drawn), DRAWS), 1):
                rows.append((group.peers, number, *_estimate(drawn.mean(axis=0), drawn.T @ drawn / len(drawn))))
        yield pd.DataFrame(rows, columns=["peers", "start", "center", "precision", "log_determinant"])


def _refine(texts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimate again from the three quarters of each group that each estimate has closest."""
    keys = ["peers", "start"]
    measured = texts.join(broadcast_if_small(estimates), "peers").select(*keys, "x", _square_distance().alias("d2"))
    reach = measured.groupBy(*keys).agg(F.percentile_approx("d2", SUBSET).alias("reach")).checkpoint()
    closest = measured.join(broadcast_if_small(reach), keys).where("d2 <= reach")
    return closest.groupBy(*keys).agg(*_moments()).mapInPandas(_estimates, ESTIMATE).checkpoint()


def estimate_groups(texts: DataFrame) -> DataFrame:
    """(peers, center, precision, log_determinant, reach) for every group of ``texts`` (peers, x).

    ``reach`` is the square distance that the closest three quarters of the group span.
    """
    medians = F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in range(SIZE)))
    # The text with the smallest of some hash is a random one; a draw has one text more than there are statistics.
    drawn = F.array(*(F.min_by("x", F.xxhash64("x", F.lit(k))) for k in range(DRAWS * (SIZE + 1))))
    starts = texts.groupBy("peers").agg(medians.alias("medians"), drawn.alias("drawn"))
    estimates = starts.mapInPandas(_starts, ESTIMATE).checkpoint()
    for _ in range(FIRST_REFINEMENTS):
        estimates = _refine(texts, estimates)
    best = F.min_by(F.struct("start", "center", "precision", "log_determinant"), F.struct("log_determinant", "start"))
    estimates = estimates.groupBy("peers").agg(best.alias("best")).select("peers", "best.*")
    for _ in range(REFINEMENTS):
        estimates = _refine(texts, estimates)
    measured = texts.join(broadcast_if_small(estimates), "peers").select("peers", _square_distance().alias("d2"))
    return estimates.drop("start").join(measured.groupBy("peers").agg(F.percentile_approx("d2", SUBSET).alias("reach")), "peers").checkpoint()


def _with_peers(counted: DataFrame, min_rows: int) -> DataFrame:
    """Add the group of each text: its language and source, the small sources of its language, or everyone."""
    source = F.array("lang", "source", F.lit("source"))
    language = F.array("lang", F.lit(None).cast("string"), F.lit("language"))
    grouped = counted.withColumn("peers", source)
    for wider in (language, F.array(*(F.lit(part).cast("string") for part in EVERYONE))):
        large = grouped.where("not base_failed").groupBy("peers").count().where(F.col("count") >= min_rows)
        large = large.select("peers", F.lit(True).alias("is_large")).checkpoint()
        joined = grouped.join(broadcast_if_small(large), "peers", "left")
        grouped = joined.withColumn("peers", F.when(F.col("is_large"), F.col("peers")).otherwise(wider)).drop("is_large")
    return grouped


def _texts_to_fit(judged: DataFrame, min_rows: int) -> DataFrame:
    """(peers, x) of all groups that are estimated. The estimate for everyone is over all texts."""
    fit = judged.where("not base_failed").select("peers", "x")
    is_everyone = F.col("peers")[2] == EVERYONE[2]
    if judged.where(is_everyone).isEmpty():
        return fit
    everyone = F.array(*(F.lit(part).cast("string") for part in EVERYONE)).alias("peers")
    known = fit.where(~is_everyone)
    return known.union(fit.select(everyone, "x")) if fit.count() >= min_rows else known


def judge_texts(docs: DataFrame, max_distance: float = MAX_DISTANCE, min_rows: int = 50) -> DataFrame:
    """The counts of every text of ``docs``, its distance from its peers, and whether it is kept."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counted = docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("counts")).select("doc_id", "lang", "source", "counts.*")
    counted = counted.withColumn("base_failed", failed).withColumn("x", F.array(*statistics())).checkpoint()
    judged = _with_peers(counted, min_rows)
    estimates = estimate_groups(_texts_to_fit(judged, min_rows))
    distance = F.sqrt(_square_distance() / F.greatest(F.col("reach") / CHI2_AT_SUBSET, F.lit(1.0)))
    return (
        judged.join(broadcast_if_small(estimates), "peers", "left")
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True)))
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    judged = judge_texts(read_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
