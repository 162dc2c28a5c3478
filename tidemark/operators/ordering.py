"""Global orderings: positions over a whole table, and the first rows in key order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import landed, read_table


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order`` across the whole table, with no gaps.

    A window without a partition would pull every row into one task. Instead the rows are
    range-partitioned and sorted, and written with their partition and their place in it.
    Partition sizes and rows are then both read from that one written copy: range bounds are
    sampled, so a second shuffle could cut the table elsewhere and the offsets would not fit.
    The place comes from ``monotonically_increasing_id``, which keeps the partition id in the
    upper 31 bits and the record number in the lower 33. The offsets are one row per
    partition, so the broadcast side is bounded by the partition count, not by the data.
    """
    number = F.monotonically_increasing_id()
    ranged = landed(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.shiftright(number, 33))
        .withColumn("_local", number.bitwiseAND(F.lit((1 << 33) - 1))),
        "positions",
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), on="_pid", how="left")
        .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
        .drop("_pid", "_local", "_offset")
    )


def market_cap_order() -> list[Column]:
    """Market cap descending (nulls last), then id and last_updated ascending (nulls last)."""
    return [F.desc_nulls_last("market_cap"), F.asc_nulls_last("id"), F.asc_nulls_last("last_updated")]


def order_by_market_cap(quotes: DataFrame) -> DataFrame:
    """All quotes with their position by market cap (largest first, nulls last), then id and time."""
    cols = quotes.columns
    positioned = with_positions(quotes, market_cap_order())
    return positioned.select(*cols, F.col("position").cast("long").alias("position"))


def preview_rows(quotes: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` quotes by id, last_updated, date and hour (ascending, nulls first).

    ``orderBy().limit()`` is planned as a top-k: each task keeps its own first ``n`` rows.
    """
    return quotes.orderBy(
        F.asc_nulls_first("id"), F.asc_nulls_first("last_updated"), F.asc_nulls_first("date"), F.asc_nulls_first("hour")
    ).limit(n)


def order_by_market_cap_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored silver quotes numbered by market cap, largest first."""
    return order_by_market_cap(read_table(spark, tables_dir, "quote_history"))


def preview_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five stored silver quotes in key order."""
    return preview_rows(read_table(spark, tables_dir, "quote_history"))
