"""Each asset's share of the whole market, per ingestion hour, per day and over all time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import contracts
from tidemark.functions.partition_keys import two_digits
from tidemark.session import read_table

PERIOD = ["level", "date", "hour"]


def market_share_rollup(quotes: DataFrame) -> DataFrame:
    """Market cap and share of each asset in every period, and one total row for each period.

    The three levels come from one pass with grouping sets: an asset's market cap is its mean over the
    period. The totals are another grouping set over those means. Which columns a row was grouped by
    tells totals and levels apart, not nulls in the data.
    """
    cap = F.col("market_cap")
    known = quotes.where(cap.isNotNull() & ~F.isnan(cap) & (F.abs(cap) != float("inf")) & (cap != contracts.QUOTE_FILLS["market_cap"]))
    rows = known.select("date", two_digits("hour").alias("hour"), "coin", cap)
    date, hour, coin = F.col("date"), F.col("hour"), F.col("coin")
    level = F.when(F.grouping("hour") == 0, "hour").when(F.grouping("date") == 0, "day").otherwise("all")
    means = rows.groupingSets([[date, hour, coin], [date, coin], [coin]], date, hour, coin).agg(level.alias("level"), F.avg("market_cap").alias("market_cap"))

    level = F.col("level")
    shares = means.groupingSets([[level, date, hour, coin], [level, date, hour]], level, date, hour, coin).agg(
        (F.grouping("coin") == 1).alias("is_total"), F.sum("market_cap").alias("market_cap")
    )
    # A period's dates and hours are null where its level does not use them, so they are compared as a whole.
    totals = shares.where("is_total").select(F.struct(*PERIOD).alias("period"), F.col("market_cap").alias("total"))
    joined = shares.join(totals, F.struct(*PERIOD).eqNullSafe(F.col("period")))
    share = F.when(F.col("total") != 0, F.col("market_cap") / F.col("total") * 100)
    return joined.select(*PERIOD, "coin", "is_total", "market_cap", share.alias("share_pct"))


def market_share_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market shares of the stored silver quotes."""
    return market_share_rollup(read_table(spark, tables_dir, "quote_history"))


# Market shares per level, each level stated by itself.
MARKET_SHARE_ROLLUP_SQL = """
WITH q AS (
  SELECT date, printf('%02d', CAST(hour AS INTEGER)) AS hour, coin, market_cap FROM quote_history WHERE isfinite(market_cap) AND market_cap <> -1
), c AS (
  SELECT 'hour' AS level, date, hour, coin, avg(market_cap) AS market_cap FROM q GROUP BY ALL
  UNION ALL SELECT 'day', date, NULL, coin, avg(market_cap) FROM q GROUP BY ALL
  UNION ALL SELECT 'all', NULL, NULL, coin, avg(market_cap) FROM q GROUP BY ALL
), t AS (SELECT level, date, hour, sum(market_cap) AS total FROM c GROUP BY ALL)
SELECT c.level, c.date, c.hour, coin, false AS is_total, market_cap, market_cap / nullif(total, 0) * 100 AS share_pct
FROM c JOIN t ON c.level = t.level AND c.date IS NOT DISTINCT FROM t.date AND c.hour IS NOT DISTINCT FROM t.hour
UNION ALL
SELECT level, date, hour, NULL, true, total, total / nullif(total, 0) * 100 FROM t
"""
