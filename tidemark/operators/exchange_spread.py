"""What an asset costs on different exchanges, from landed ticker responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import contracts
from tidemark.session import read_table
from tidemark.sources.responses import is_json_object, latest_attempts, successful

TICKERS = "struct<tickers: array<struct<target: string, last: double, volume: double, market: struct<identifier: string>>>>"


def exchange_price_spread(responses: DataFrame) -> DataFrame:
    """Per answer and target currency: cheapest and dearest exchange, their spread, and the mean price by volume.

    Of equally priced exchanges the first by name is given. Tickers without a target, price or
    exchange take no part.
    """
    answers = latest_attempts(successful(responses, contracts.TICKERS_ENDPOINT).where(is_json_object("body")))
    asked = F.regexp_extract("query", "(?:^|&)coin=([^&]*)", 1)
    coin = F.when(F.col("query").rlike("(^|&)coin="), asked).alias("coin")
    tickers = answers.select("request_id", coin, F.explode(F.from_json("body", TICKERS)["tickers"]).alias("t")).select(
        "request_id", "coin", "t.target", "t.last", "t.volume", F.col("t.market.identifier").alias("exchange")
    )
    low = F.min(F.struct("last", "exchange"))
    high = F.min(F.struct((-F.col("last")).alias("minus"), "exchange"))
    weighed = F.sum(F.col("last") * F.col("volume")) / F.nullif(F.sum("volume"), F.lit(0.0))
    return (
        tickers.where("target is not null and last is not null and exchange is not null")
        .groupBy("request_id", "target", "coin")
        .agg(F.countDistinct("exchange").alias("exchanges"), low.alias("low"), high.alias("high"), weighed.alias("vwap"))
        .select("request_id", "target", "coin", "exchanges", F.col("low.last").alias("low_price"), F.col("low.exchange").alias("low_exchange"),
                (-F.col("high.minus")).alias("high_price"), F.col("high.exchange").alias("high_exchange"), "vwap")
        .withColumn("spread_pct", (F.col("high_price") - F.col("low_price")) / F.nullif("low_price", F.lit(0.0)) * 100)
        .select("request_id", "target", "coin", "exchanges", "low_price", "low_exchange", "high_price", "high_exchange", "spread_pct", "vwap")
    )


def exchange_price_spread_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange prices of every landed ticker answer."""
    return exchange_price_spread(read_table(spark, tables_dir, "api_responses"))


# Cheapest and dearest exchange, spread and mean price by volume, per ticker answer and target currency.
EXCHANGE_PRICE_SPREAD_SQL = """
WITH r AS (
  SELECT * FROM api_responses WHERE endpoint = 'coins/tickers' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) = 1
), e AS (
  SELECT request_id, nullif(regexp_extract(query, '(?:^|&)coin=([^&]*)', 1), '') AS coin,
    unnest(from_json(json_extract(body, '$.tickers'), '["JSON"]')) AS t FROM r
), p AS (
  SELECT request_id, coin, t->>'$.target' AS target, CAST(t->'$.last' AS DOUBLE) AS last, CAST(t->'$.volume' AS DOUBLE) AS volume,
    t->>'$.market.identifier' AS exchange FROM e
), g AS (
  SELECT *, min(last) OVER w AS lo, max(last) OVER w AS hi FROM p WHERE target IS NOT NULL AND last IS NOT NULL AND exchange IS NOT NULL
  WINDOW w AS (PARTITION BY request_id, target)
)
SELECT request_id, target, any_value(coin) AS coin, count(DISTINCT exchange) AS exchanges, min(last) AS low_price,
  min(exchange) FILTER (WHERE last = lo) AS low_exchange, max(last) AS high_price, min(exchange) FILTER (WHERE last = hi) AS high_exchange,
  (max(last) - min(last)) / nullif(min(last), 0) * 100 AS spread_pct, sum(last * volume) / nullif(sum(volume), 0) AS vwap
FROM g GROUP BY request_id, target
"""
