"""The asset catalog over time: every version of an entry, and the entry that held when a quote was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import parse_utc_timestamp
from tidemark.operators.dedup import keep_first
from tidemark.session import read_table


def catalog_history(catalog: DataFrame) -> DataFrame:
    """Every version of an asset's symbol and name, and the snapshots between which it held.

    A version is a run of snapshots in a row that list the same symbol and name. Snapshots are
    numbered over their distinct timestamps, one or so a day; an asset has one entry in each.
    """
    in_order = Window.orderBy("timestamp")
    snapshots = catalog.select("timestamp").distinct().select("timestamp", F.row_number().over(in_order).alias("n"), F.lead("timestamp").over(in_order).alias("next"))
    entries = keep_first(catalog.where("id is not null"), ["timestamp", "id"], [F.col("_seq")]).join(snapshots, "timestamp")
    # Within a version, the snapshot number and the place among equal entries rise together.
    same = Window.partitionBy("id", "symbol", "name").orderBy("n")
    return (
        entries.withColumn("version", F.col("n") - F.row_number().over(same))
        .groupBy("id", "symbol", "name", "version")
        .agg(F.min("timestamp").alias("valid_from"), F.max_by("next", "n").alias("valid_to"), F.count(F.lit(1)).alias("snapshots"))
        .drop("version")
    )


def quotes_with_catalog(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every quote with the catalog entry of its asset that was the latest at the quote's time.

    An entry holds until the asset's next one, so one entry at most fits a quote. Every entry is put into
    each month in which it held, and quotes are joined by asset and month: a quote is compared with
    one month's entries, however long the history is, and a much-quoted asset is spread over its months.
    """
    listed = catalog.withColumn("_from", parse_utc_timestamp("timestamp")).where("_from is not null and id is not null")
    first = keep_first(listed, ["id", "_from"], [F.col("_seq")])
    until = F.lead("_from").over(Window.partitionBy("id").orderBy("_from"))
    newest = F.timestamp_micros(F.lit(quotes.agg(F.unix_micros(F.max("last_updated"))).first()[0]).cast("long"))
    held_until = F.least(F.coalesce("_until", newest), newest)
    months = F.sequence(F.trunc("_from", "month"), F.trunc(held_until, "month"), F.expr("INTERVAL 1 MONTH"))
    entries = first.withColumn("_until", until).where(F.col("_from") <= newest).select(
        F.col("id").alias("_id"), "_from", "_until", F.explode(months).alias("_month"),
        F.col("symbol").alias("catalog_symbol"), F.col("name").alias("catalog_name"), F.col("timestamp").alias("listed_at"),
    )
    time = F.col("last_updated")
    held = (F.col("id") == F.col("_id")) & (F.trunc(time, "month") == F.col("_month")) & (time >= F.col("_from")) & (F.col("_until").isNull() | (time < F.col("_until")))
    return quotes.join(entries, held, "left").drop("_id", "_from", "_until", "_month")


def catalog_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of all catalog entries."""
    return catalog_history(read_table(spark, tables_dir, "coin_listing"))


def quotes_with_catalog_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver quotes with the catalog entries of their time."""
    return quotes_with_catalog(read_table(spark, tables_dir, "quote_history"), read_table(spark, tables_dir, "coin_listing"))


# Every version of an asset's symbol and name, found from where an entry differs from the snapshot before.
CATALOG_HISTORY_SQL = """
WITH s AS (
  SELECT timestamp, row_number() OVER (ORDER BY timestamp) AS n, lead(timestamp) OVER (ORDER BY timestamp) AS next
  FROM (SELECT DISTINCT timestamp FROM coin_listing)
), e AS (
  SELECT c.*, s.n, s.next FROM (
    SELECT * FROM coin_listing WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY timestamp, id ORDER BY _seq) = 1
  ) c JOIN s ON c.timestamp = s.timestamp
), b AS (
  SELECT *, coalesce(lag(n) OVER w = n - 1 AND lag(symbol) OVER w IS NOT DISTINCT FROM symbol
    AND lag(name) OVER w IS NOT DISTINCT FROM name, false) AS goes_on
  FROM e WINDOW w AS (PARTITION BY id ORDER BY n)
), v AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY id ORDER BY n) AS version FROM b)
SELECT id, any_value(symbol) AS symbol, any_value(name) AS name, min(timestamp) AS valid_from,
  CASE WHEN max(n) < (SELECT max(n) FROM s) THEN arg_max(next, n) END AS valid_to, count(*) AS snapshots
FROM v GROUP BY id, version
"""

# Every stored quote with the catalog entry of its time.
QUOTES_WITH_CATALOG_SQL = """
WITH e AS (
  SELECT id, symbol, name, timestamp, TRY_CAST(timestamp || 'Z' AS TIMESTAMPTZ) AS t FROM coin_listing
  WHERE id IS NOT NULL AND t IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id, t ORDER BY _seq) = 1
)
SELECT q.*, e.symbol AS catalog_symbol, e.name AS catalog_name, e.timestamp AS listed_at
FROM quote_history q ASOF LEFT JOIN e ON q.id = e.id AND q.last_updated >= e.t
"""
