"""Mixing sources to target weights, without repeating any source too often.

Every source is to give words in proportion to its weight. A source that would be read more
than the greatest number of epochs is clamped there, and its excess goes to the others by
weight until all are feasible. A source is then read whole as often as its target allows, and
for the remaining fraction its documents are taken in a seeded order. Documents are taken whole: the
one at which the target is reached is in if that ends nearer to the target, so a source misses its
target by half a document at most.

Defined results: sizes count words; null and empty texts have size 0 and take no words; null is
a source of its own; a null, zero or negative weight takes nothing; repeated rows are taken equally
often, so at the point where the target is reached they count as one document; no rows give no rows.
Reruns with the same seed agree. Columns other than doc_id, text and source are carried through but
never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.joins import broadcast_if_small
from tidemark.session import read_table

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def seeded_order(docs: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def source_key(docs: DataFrame) -> Column:
    """The source as a one-element array, so that null joins and groups like any other source."""
    return F.array(docs["source"])


def weights_in_turn(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Weigh the sources by ``weights`` in turn, in code point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("key")[0].asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """(key, source_size, target) for ``sources`` (key, source_size, weight).

    Sources fill up in the order of capacity per weight. With those before it clamped, each
    source offers a common level for the rest; that level rises while sources are clamped and
    falls afterwards, so the feasible level is the highest.
    """
    by_fill = Window.orderBy("fills_at", "key")
    weight = F.greatest(F.coalesce(F.col("weight"), F.lit(0)), F.lit(0)).cast("double")
    capacity = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    offered = (
        sources.withColumn("fills_at", F.when(weight > 0, capacity / weight).otherwise(F.lit(float("inf"))))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("clamped", F.coalesce(F.sum(capacity).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum(weight).over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", F.when(F.col("weight_left") > 0, (F.col("total") - F.col("clamped")) / F.col("weight_left")))
        .withColumn("level", F.max("level").over(everything))
    )
    target = F.when(weight > 0, F.least(capacity, F.col("level") * weight)).otherwise(F.lit(0.0))
    return offered.select("key", "source_size", target.alias("target"))


def _reached(rows: DataFrame, order: str) -> DataFrame:
    """Of ``rows`` (key, missing, size, order), the one in which each source's missing words are reached."""
    before = F.sum("size").over(Window.partitionBy("key").orderBy(order)) - F.col("size")
    return rows.withColumn("missing", F.col("missing") - before).where("missing > 0 and missing <= size")


def plan_repeats(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole epochs, and the place ``until`` in the seeded order up to which one more is taken.

    ``sizes`` is (key, draw, size). The place is found in two steps, first among 4096 slices
    of the order and then within one slice, so that no task orders a whole source.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "missing", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    )
    sliced = sizes.withColumn("slice", F.shiftright("draw", 52))
    per_slice = sliced.groupBy("key", "slice").agg(F.sum("size").alias("size"))
    slices = _reached(per_slice.join(plan.select("key", "missing"), "key"), "slice").select("key", "slice", "missing")
    drawn = sliced.join(slices, ["key", "slice"]).groupBy("key", "draw").agg(F.sum("size").alias("size"), F.first("missing").alias("missing"))
    until = F.when(2 * F.col("missing") >= F.col("size"), F.col("draw")).otherwise(F.col("draw") - 1)
    return plan.drop("missing").join(_reached(drawn, "draw").select("key", until.alias("until")), "key", "left")


def mixing_plan(docs: DataFrame, share: float, max_epochs: float, weights: tuple[float, ...], seed: int) -> tuple[DataFrame, DataFrame]:
    """(sizes per document, plan per source); both are written to the checkpoint folder."""
    sizes = docs.select("doc_id", source_key(docs).alias("key"), n_words(docs["text"]).alias("size"), seeded_order(docs, seed).alias("draw")).checkpoint()
    sources = weights_in_turn(sizes.groupBy("key").agg(F.sum("size").alias("source_size")), weights)
    plan = plan_repeats(sizes, water_fill(sources, share, max_epochs)).checkpoint()
    return sizes, broadcast_if_small(plan)


def times_taken() -> Column:
    """How often a document is taken, when joined to its source's plan."""
    return F.col("epochs") + F.coalesce((F.col("draw") <= F.col("until")).cast("long"), F.lit(0))


def mix_sizes(docs: DataFrame, share: float = 1.5, max_epochs: float = 2, weights: tuple[float, ...] = (3, 1, 2), seed: int = 17) -> DataFrame:
    """How many words the mix takes of every document, and its source's size and target."""
    sizes, plan = mixing_plan(docs, share, max_epochs, weights, seed)
    return sizes.join(plan, "key").select("doc_id", "size", "source_size", "target", (times_taken() * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix_sizes(read_table(spark, tables_dir, "documents"))


def mix_documents(docs: DataFrame, share: float = 1.5, max_epochs: float = 2, weights: tuple[float, ...] = (3, 1, 2), seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, with all its columns."""
    _, plan = mixing_plan(docs, share, max_epochs, weights, seed)
    # The document stays one column beside the plan, so that its own column names cannot clash.
    packed = docs.select(F.struct("*").alias("doc"), source_key(docs).alias("key"), seeded_order(docs, seed).alias("draw"))
    return packed.join(plan, "key").select(F.explode(F.array_repeat("doc", times_taken().cast("int"))).alias("doc")).select("doc.*")


def mixed_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents repeated to their sources' target weights."""
    return mix_documents(docs)
