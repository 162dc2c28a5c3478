"""Table contracts: the column names, types, required columns, fill values, keys and
partition layout of every table the market-data jobs read and write.

Each job takes its schema from here, so a change of layout is made in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one quote object returned by the markets endpoint, in the order the API sends them.
QUOTE_FIELDS = (
    "id",
    "symbol",
    "name",
    "image",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "fully_diluted_valuation",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "market_cap_change_24h",
    "market_cap_change_percentage_24h",
    "circulating_supply",
    "total_supply",
    "max_supply",
    "ath",
    "ath_change_percentage",
    "ath_date",
    "atl",
    "atl_change_percentage",
    "atl_date",
    "roi",
    "last_updated",
)

QUOTE_TEXT_FIELDS = ("id", "symbol", "name", "image", "ath_date", "atl_date", "roi", "last_updated")
QUOTE_PERCENT_FIELDS = (
    "price_change_percentage_24h",
    "market_cap_change_percentage_24h",
    "ath_change_percentage",
    "atl_change_percentage",
)
QUOTE_INSTANT_FIELDS = ("ath_date", "atl_date", "last_updated")

# Ingestion-time partition columns of the quote tables, in folder order.
QUOTE_PARTITIONS = ("coin", "date", "day", "hour")
# Columns a quote batch must carry before it may be loaded (names only, values may be null).
REQUIRED_QUOTE_COLUMNS = (
    "id",
    "coin",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "total_volume",
    "last_updated",
)
# Missing price, market cap and volume are stored as -1.
QUOTE_FILLS = {"current_price": -1.0, "market_cap": -1.0, "total_volume": -1.0}
# A quote is "high value" when its price is strictly above this many units of the quote currency.
HIGH_VALUE_PRICE = 50000.0
# A stored quote is identified by its asset and its update time.
QUOTE_KEY = ("id", "last_updated")


def _raw_quote_type(name: str) -> T.DataType:
    if name in QUOTE_TEXT_FIELDS:
        return T.StringType()
    if name == "market_cap_rank":
        return T.LongType()
    return T.DoubleType()


def _typed_quote_type(name: str) -> T.DataType:
    if name == "market_cap_rank":
        return T.ShortType()
    if name in QUOTE_PERCENT_FIELDS:
        return T.FloatType()
    if name in QUOTE_INSTANT_FIELDS:
        return T.TimestampType()
    return _raw_quote_type(name)


def _fields(pairs) -> list[T.StructField]:
    return [T.StructField(n, t, True) for n, t in pairs]


_PARTITION_FIELDS = [(c, T.StringType()) for c in QUOTE_PARTITIONS]

# A quote as parsed from a response body: every field by name, dates still text.
PARSED_QUOTE = T.StructType(_fields((n, _raw_quote_type(n)) for n in QUOTE_FIELDS))

# Bronze quotes as landed: arrival order, fetching run, raw fields and ingestion-time stamps.
BRONZE_QUOTES = T.StructType(
    _fields([("_seq", T.LongType()), ("run_id", T.LongType())])
    + list(PARSED_QUOTE.fields)
    + _fields(_PARTITION_FIELDS)
)

# The declared type of every quote column once typed (the partition columns stay text).
QUOTE_TYPES: dict[str, T.DataType] = {n: _typed_quote_type(n) for n in QUOTE_FIELDS}
QUOTE_TYPES.update({c: T.StringType() for c in QUOTE_PARTITIONS})

# Bronze quotes after typing; arrival order and run are kept.
TYPED_BRONZE_QUOTES = T.StructType(
    _fields([("_seq", T.LongType()), ("run_id", T.LongType())])
    + _fields((n, QUOTE_TYPES[n]) for n in QUOTE_FIELDS)
    + _fields(_PARTITION_FIELDS)
)

# Silver quotes: typed fields, ingestion partitions, hourly mean price and the high-value flag.
SILVER_QUOTES = T.StructType(
    _fields((n, QUOTE_TYPES[n]) for n in QUOTE_FIELDS)
    + _fields(_PARTITION_FIELDS)
    + _fields([("avg_price", T.DoubleType()), ("is_high_value", T.BooleanType())])
)

# Asset catalog snapshots.
CATALOG_REQUIRED = ("id", "symbol", "name")
CATALOG_PARTITIONS = ("date", "hour")
BRONZE_CATALOG = T.StructType(
    _fields(
        [
            ("_seq", T.LongType()),
            ("id", T.StringType()),
            ("symbol", T.StringType()),
            ("name", T.StringType()),
            ("timestamp", T.StringType()),
            ("date", T.StringType()),
            ("hour", T.StringType()),
            ("run_id", T.LongType()),
        ]
    )
)
# Catalog as refreshed from one run's catalog responses.
REFRESHED_CATALOG = T.StructType(
    _fields(
        [
            ("id", T.StringType()),
            ("symbol", T.StringType()),
            ("name", T.StringType()),
            ("platforms", T.StringType()),
            ("timestamp", T.StringType()),
            ("date", T.StringType()),
            ("hour", T.StringType()),
        ]
    )
)

# Landed HTTP responses, one row per attempt.
API_RESPONSES = T.StructType(
    _fields(
        [
            ("request_id", T.LongType()),
            ("attempt", T.IntegerType()),
            ("run_id", T.LongType()),
            ("endpoint", T.StringType()),
            ("query", T.StringType()),
            ("status", T.IntegerType()),
            ("body", T.StringType()),
            ("error", T.StringType()),
            ("fetched_at", T.TimestampType()),
        ]
    )
)

RUN_LOG = T.StructType(
    _fields([("run_id", T.LongType()), ("job_name", T.StringType()), ("run_ts", T.TimestampType())])
)

WATCHLIST = T.StructType(
    _fields(
        [
            ("watch_id", T.LongType()),
            ("coin_id", T.StringType()),
            ("vs_currency", T.StringType()),
            ("added_at", T.TimestampType()),
        ]
    )
)

# Endpoint names as they appear in landed responses.
MARKETS_ENDPOINT = "coins/markets"
CATALOG_ENDPOINT = "coins/list"
SPOT_PRICE_ENDPOINT = "simple/price"
TICKERS_ENDPOINT = "coins/tickers"

# Job names recorded in the run log.
MARKETS_JOB = "markets_incremental"
CATALOG_JOB = "catalog_full"

# Table file names inside a tables folder.
TABLE_FILES = {
    "market_quotes_raw": BRONZE_QUOTES,
    "quote_history": SILVER_QUOTES,
    "quote_updates": SILVER_QUOTES,
    "coin_listing": BRONZE_CATALOG,
    "api_responses": API_RESPONSES,
    "run_log": RUN_LOG,
    "watchlist": WATCHLIST,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
