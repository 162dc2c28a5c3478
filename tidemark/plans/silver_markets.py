"""Bronze quotes to silver quotes.

The silver rules, per ingestion slice (date, hour read as an integer):

1. keep the first-arrived row per (id, last_updated as raw text; nulls equal);
2. fill a missing price, market cap or volume with -1;
3. type every declared column (rank to smallint, percentages to float, times to UTC instants);
4. ``avg_price``: the mean price of the asset in the slice (fill values included);
5. ``is_high_value``: price strictly above 50,000;
6. day and hour written with two digits.

Across slices the table then keeps one row per (id, instant): the latest slice wins, then
the first arrival. ``avg_price`` keeps the value of the row's own slice.

Plan shape: one shuffle on (date, hour, id, last_updated) deduplicates, a second on
(id, instant) collapses across slices, and the slice means are a map-side-combined
aggregation joined back at the end. No key used for a shuffle is a single asset, so a hot
asset is spread over its hours and update times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import contracts
from tidemark.functions.partition_keys import two_digits
from tidemark.operators.casting import typed_sql, cast_by_contract
from tidemark.operators.dedup import keep_first
from tidemark.operators.filling import fill_nulls
from tidemark.operators.filters import filter_watchlist
from tidemark.operators.price_trends import price_outliers
from tidemark.operators.prices import HOUR_N, attach_mean_price, flag_high_value, hourly_mean_prices
from tidemark.operators.quality import assert_required_columns, verify_write
from tidemark.session import read_table
from tidemark.sinks.merge import merge_upsert
from tidemark.sinks.storage import path_exists
from tidemark.sources.tables import table_scan

SILVER_COLUMNS = contracts.column_names(contracts.SILVER_QUOTES)


def slice_survivors(raw: DataFrame) -> DataFrame:
    """Bronze rows kept by the within-slice deduplication, filled and typed, with ``_hour_n``."""
    sliced = raw.withColumn(HOUR_N, F.col("hour").try_cast("int"))
    kept = keep_first(sliced, ["date", HOUR_N, "id", "last_updated"], [F.col("_seq")])
    return cast_by_contract(fill_nulls(kept))


def finish_silver_rows(rows: DataFrame, means: DataFrame, attach=attach_mean_price) -> DataFrame:
    """Attach slice means and the flag, pad day and hour, and select the silver columns."""
    enriched = flag_high_value(attach(rows, means))
    return enriched.withColumns({"day": two_digits("day"), "hour": two_digits("hour")}).select(*SILVER_COLUMNS)


def enrich_hourly_quotes(raw: DataFrame) -> DataFrame:
    """Silver rows of every slice, without the collapse across slices. Nothing is written."""
    survivors = slice_survivors(raw)
    return finish_silver_rows(survivors, hourly_mean_prices(survivors))


def collapse_across_slices(rows: DataFrame) -> DataFrame:
    """One row per (id, instant): the latest slice, then the first arrival.

    The input is already deduplicated within each slice, so a group holds at most one row
    per slice and spelling of the instant: groups are bounded by the number of hours, not
    by the data, and one window pass suffices. Rows whose id or instant is null all stay;
    they are salted by ``_seq`` into their own window groups, so many of them never
    gather in one task.
    """
    keyless = ~(F.col("id").isNotNull() & F.col("last_updated").isNotNull())
    salt = F.when(keyless, F.col("_seq"))
    w = Window.partitionBy("id", "last_updated", salt).orderBy(
        F.desc_nulls_last("date"), F.desc_nulls_last(HOUR_N), F.asc("_seq")
    )
    return rows.withColumn("_rn", F.row_number().over(w)).where((F.col("_rn") == 1) | keyless).drop("_rn")


def build_silver_markets(raw: DataFrame) -> DataFrame:
    """The silver quotes table built from bronze quotes across all ingestion hours.

    Stops when a required column is absent.
    """
    assert_required_columns(raw, contracts.REQUIRED_QUOTE_COLUMNS)
    survivors = slice_survivors(raw)
    means = hourly_mean_prices(survivors)
    return finish_silver_rows(collapse_across_slices(survivors), means)


def watchlist_silver_markets(raw: DataFrame, watchlist: DataFrame, currency: str = "usd") -> DataFrame:
    """Silver quotes of the watched assets only (ids compared exactly).

    Both deduplications are within one id, so the quotes are filtered before the first
    shuffle. Means are per ``coin``, which need not equal ``id``: they are taken over all quotes
    of the coins that the watched quotes name.
    """
    watched = collapse_across_slices(slice_survivors(filter_watchlist(raw, watchlist, currency)))
    coins = raw.join(filter_watchlist(raw, watchlist, currency).select("coin").distinct(), "coin", "left_semi")
    return finish_silver_rows(watched, hourly_mean_prices(slice_survivors(coins)))


def date_range(raw: DataFrame, first_date: str, last_date: str) -> DataFrame:
    """Bronze rows of ingestion dates ``first_date`` to ``last_date`` inclusive (text order)."""
    return raw.where(F.col("date").between(F.lit(first_date), F.lit(last_date)))


def silver_markets_build_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver quotes built from all bronze quotes."""
    return build_silver_markets(read_table(spark, tables_dir, "market_quotes_raw"))


def enrich_hourly_quotes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, filled and enriched bronze quotes of every hour, before the cross-hour collapse."""
    return enrich_hourly_quotes(read_table(spark, tables_dir, "market_quotes_raw"))


def watchlist_silver_markets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver quotes of the assets on the watchlist in USD."""
    return watchlist_silver_markets(
        read_table(spark, tables_dir, "market_quotes_raw"), read_table(spark, tables_dir, "watchlist")
    )


def price_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver quotes, built from all bronze quotes, that are far from the asset's prices the day before."""
    return price_outliers(collapse_across_slices(slice_survivors(read_table(spark, tables_dir, "market_quotes_raw"))))


def publish_silver_markets(
    spark: SparkSession,
    raw: DataFrame,
    silver_path: str,
    partition_by=contracts.QUOTE_PARTITIONS,
):
    """Build silver quotes from a bronze batch and upsert them into the silver table.

    Stops without writing when a required column is absent or a partition value is null
    or empty; an empty batch writes nothing. The upsert is keyed on (id, last_updated),
    creates the table on first run and moves a re-stated quote out of its old partition.
    Returns the merge result and an audit of rows per date and hour read back from the
    table (the rows written are also observed during the write itself).
    """
    assert_required_columns(raw, contracts.REQUIRED_QUOTE_COLUMNS)
    silver = build_silver_markets(raw)
    result = merge_upsert(
        spark, silver, silver_path, contracts.SILVER_QUOTES, contracts.QUOTE_KEY, partition_by
    )
    stored = path_exists(spark, silver_path)  # an empty first batch creates no table
    silver = table_scan(spark, silver_path, contracts.SILVER_QUOTES) if stored else spark.createDataFrame([], contracts.SILVER_QUOTES)
    return result, verify_write(silver)


def silver_markets_backfill(
    spark: SparkSession,
    raw: DataFrame,
    silver_path: str,
    first_date: str,
    last_date: str,
    partition_by=contracts.QUOTE_PARTITIONS,
):
    """Recompute silver quotes for ingestion dates ``first_date``..``last_date`` and upsert them.

    Stored rows outside the range keep their values, ``avg_price`` included; a re-stated
    quote leaves its old partition; a failure leaves the stored table intact. Null
    partition values are stored as Spark's default partition and read back as null.
    """
    rows = build_silver_markets(date_range(raw, first_date, last_date))
    return merge_upsert(
        spark, rows, silver_path, contracts.SILVER_QUOTES, contracts.QUOTE_KEY, partition_by,
        check_partitions=False,
    )


def _silver_sql(source: str, collapse: bool) -> str:
    """DuckDB text of the silver rules over a bronze quotes relation."""
    fills = ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN -1 ELSE {c} END AS {c}" for c in contracts.QUOTE_FILLS
    )
    typed = ", ".join(typed_sql(n) for n in contracts.QUOTE_FIELDS)
    keep = (
        "QUALIFY id IS NULL OR last_updated IS NULL OR row_number() OVER "
        "(PARTITION BY id, last_updated ORDER BY date DESC NULLS LAST, _h DESC NULLS LAST, _seq) = 1"
        if collapse
        else ""
    )
    fields = ", ".join(f"c.{n}" for n in contracts.QUOTE_FIELDS)
    return f"""
WITH s AS (SELECT *, TRY_CAST(hour AS INTEGER) AS _h FROM ({source})),
k AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY date, _h, id, last_updated ORDER BY _seq) = 1),
f AS (SELECT * REPLACE ({fills}) FROM k),
t AS (SELECT _seq, _h, {typed}, coin, date, day, hour FROM f),
m AS (SELECT coin, date, _h, avg(current_price) AS avg_price FROM t WHERE coin IS NOT NULL GROUP BY coin, date, _h),
c AS (SELECT * FROM t {keep})
SELECT {fields}, c.coin, c.date,
  printf('%02d', TRY_CAST(c.day AS INTEGER)) AS day,
  printf('%02d', c._h) AS hour,
  m.avg_price,
  coalesce(c.current_price > 50000 AND NOT isnan(c.current_price), false) AS is_high_value
FROM c LEFT JOIN m ON c.coin = m.coin AND c.date IS NOT DISTINCT FROM m.date AND c._h IS NOT DISTINCT FROM m._h
"""


# Silver quotes built from all bronze quotes.
SILVER_MARKETS_BUILD_SQL = _silver_sql("SELECT * FROM market_quotes_raw", collapse=True)

# Typed, filled and enriched bronze quotes of every hour, before the cross-hour collapse.
ENRICH_HOURLY_QUOTES_SQL = _silver_sql("SELECT * FROM market_quotes_raw", collapse=False)

# Silver quotes of the watched USD assets.
WATCHLIST_SILVER_MARKETS_SQL = f"""
SELECT * FROM ({SILVER_MARKETS_BUILD_SQL}) WHERE id IN (SELECT coin_id FROM watchlist WHERE vs_currency = 'usd')
"""

# Silver quotes of bronze rows with a usable key (what the incremental stream converges to).
INCREMENTAL_MARKETS_STREAM_SQL = f"""
SELECT * FROM ({SILVER_MARKETS_BUILD_SQL}) WHERE id IS NOT NULL AND last_updated IS NOT NULL
"""

# Silver quotes far from the asset's median price in the 24 hours before.
PRICE_OUTLIERS_SQL = f"""
WITH q AS (
  SELECT id, last_updated, current_price FROM ({SILVER_MARKETS_BUILD_SQL})
  WHERE id IS NOT NULL AND last_updated IS NOT NULL AND isfinite(current_price) AND current_price <> -1
), w AS (
  SELECT a.id, a.last_updated, any_value(a.current_price) AS current_price, list(b.current_price) AS prices
  FROM q a JOIN q b ON a.id = b.id AND b.last_updated < a.last_updated AND b.last_updated >= a.last_updated - INTERVAL 24 HOUR
  GROUP BY a.id, a.last_updated
), m AS (
  SELECT *, list_median(prices) AS median_price, list_median([abs(p - list_median(prices)) for p in prices]) AS median_deviation FROM w
)
SELECT id, last_updated, current_price, len(prices) AS window_quotes, median_price, median_deviation,
  (current_price - median_price) / nullif(median_deviation, 0) AS deviations
FROM m WHERE len(prices) >= 5 AND abs(current_price - median_price) > 5 * median_deviation
"""

# Hourly mean price per asset, after the within-hour deduplication and filling.
HOURLY_AVG_PRICE_STREAM_SQL = """
WITH s AS (SELECT *, TRY_CAST(hour AS INTEGER) AS _h FROM market_quotes_raw),
k AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY date, _h, id, last_updated ORDER BY _seq) = 1)
SELECT coin, date, printf('%02d', _h) AS hour,
  avg(CASE WHEN current_price IS NULL OR isnan(current_price) THEN -1 ELSE current_price END) AS avg_price
FROM k WHERE coin IS NOT NULL GROUP BY coin, date, _h
"""


def upsert_sql(target: str, source: str) -> str:
    """DuckDB text of a keyed upsert on (id, last_updated): replaced, kept and inserted rows."""
    on = "t.id = s.id AND t.last_updated = s.last_updated"
    return f"""
WITH t AS (SELECT * FROM {target}), s AS ({source})
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE {on})
UNION ALL
SELECT s.* FROM t JOIN s ON {on}
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE {on})
"""


# Silver quotes of ingestion dates 2026-03-01..2026-03-07 rebuilt and upserted into the stored table.
SILVER_MARKETS_BACKFILL_SQL = upsert_sql(
    "quote_history",
    _silver_sql("SELECT * FROM market_quotes_raw WHERE date BETWEEN '2026-03-01' AND '2026-03-07'", collapse=True),
)
