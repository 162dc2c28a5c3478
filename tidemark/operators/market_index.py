"""A daily index of the whole market, weighted by market cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import read_table

START = 100.0


def market_index(quotes: DataFrame) -> DataFrame:
    """One row per calendar day: how the prices of all assets changed since the day before, and the chained index.

    Only assets with a close on both days count, each weighted by its market cap at the earlier close, so
    an asset that appears or disappears does not move the index. The chain runs over days alone.
    """
    price, cap, infinite = F.col("current_price"), F.col("market_cap"), float("inf")
    usable = (price > 0) & (price < infinite) & (cap > 0) & (cap < infinite)
    closes = (
        quotes.where(F.col("coin").isNotNull() & F.col("last_updated").isNotNull() & usable)
        .groupBy("coin", F.to_date("last_updated").alias("day"))
        .agg(F.max(F.struct("last_updated", "current_price", "market_cap")).alias("close"))
    )
    before = closes.select("coin", F.date_add("day", 1).alias("day"), F.col("close").alias("previous"))
    change = (F.col("close.current_price") / F.col("previous.current_price") - 1) * F.col("previous.market_cap")
    moves = closes.join(before, ["coin", "day"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("members"), (F.sum(change) / F.sum("previous.market_cap") * 100).alias("return_pct")
    )
    span = closes.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(moves, "day", "left")
    growth = F.sum(F.log1p(F.col("return_pct") / 100)).over(Window.orderBy("date"))
    return days.select(
        F.date_format("day", "yyyy-MM-dd").alias("date"), F.coalesce("members", F.lit(0)).alias("members"), F.coalesce("return_pct", F.lit(0.0)).alias("return_pct")
    ).withColumn("index_value", START * F.exp(growth))


def market_index_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index over the stored silver quotes."""
    return market_index(read_table(spark, tables_dir, "quote_history"))


# The index, each day's value from all returns up to it.
MARKET_INDEX_SQL = """
WITH c AS (
  SELECT coin, CAST(last_updated AS DATE) AS day, current_price AS price, market_cap AS cap FROM quote_history
  WHERE coin IS NOT NULL AND last_updated IS NOT NULL AND isfinite(current_price) AND isfinite(market_cap) AND current_price > 0 AND market_cap > 0
  QUALIFY row_number() OVER (PARTITION BY coin, CAST(last_updated AS DATE) ORDER BY last_updated DESC, current_price DESC, market_cap DESC) = 1
), m AS (
  SELECT b.day, count(*) AS members, sum(a.cap * (b.price / a.price - 1)) / sum(a.cap) * 100 AS return_pct
  FROM c a JOIN c b ON a.coin = b.coin AND b.day = a.day + 1 GROUP BY b.day
), d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT strftime(day, '%Y-%m-%d') AS date, coalesce(members, 0) AS members, coalesce(return_pct, 0) AS return_pct,
  100 * product(1 + coalesce(return_pct, 0) / 100) OVER (ORDER BY day) AS index_value
FROM d LEFT JOIN m USING (day)
"""
