"""Data-quality checks that run before and after loads.

Each check is a small report DataFrame computed in one pass over its input, plus an
``assert_*`` form that stops a load. Only the report's few rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import contracts
from tidemark.functions.partition_keys import hour_number
from tidemark.functions.timestamps import parse_utc_timestamp, utc_timestamp_sql
from tidemark.operators.filters import filter_hour_slice
from tidemark.session import read_table


class LoadCheckError(ValueError):
    """A batch failed a pre-load check; nothing was written."""


def require_columns(df: DataFrame, required: Sequence[str] = contracts.REQUIRED_QUOTE_COLUMNS) -> DataFrame:
    """One row per required name: whether ``df`` has a column of exactly that name.

    Names only; values, nulls included, play no part, so no data is read.
    """
    present = set(df.columns)
    rows = [(name, name in present) for name in required]
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("present", T.BooleanType())])
    return df.sparkSession.createDataFrame(rows, schema)


def assert_required_columns(df: DataFrame, required: Sequence[str]) -> None:
    missing = [c for c in required if c not in set(df.columns)]
    if missing:
        raise LoadCheckError(f"required columns absent: {missing}")


def check_partition_keys(df: DataFrame, columns: Sequence[str] = contracts.QUOTE_PARTITIONS) -> DataFrame:
    """Per partition column: present, rows where it is null or empty, and ok.

    Text of spaces is not empty. One aggregation pass covers every present column.
    """
    present = [c for c in columns if c in df.columns]
    counts = [F.count_if(F.col(c).isNull() | (F.col(c).cast("string") == "")).alias(c) for c in present]
    row = df.agg(*counts) if counts else df.sparkSession.range(1).select()
    items = []
    for c in columns:
        bad = F.col(c) if c in present else F.lit(0).cast("long")
        items.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(c in present).alias("present"),
                bad.cast("long").alias("bad_rows"),
                (F.lit(c in present) & (bad == 0)).alias("ok"),
            )
        )
    return row.select(F.inline(F.array(*items)))


def assert_partition_keys(df: DataFrame, columns: Sequence[str]) -> None:
    """Stop a load when a partition column is absent or holds a null or empty value."""
    failed = [r["column_name"] for r in check_partition_keys(df, columns).where(~F.col("ok")).collect()]
    if failed:
        raise LoadCheckError(f"partition columns absent or with null/empty values: {failed}")


def skip_empty_batch(raw: DataFrame, date: str, hour: int) -> DataFrame:
    """One row for an ingestion slice: its row count and whether a load would write it."""
    n = filter_hour_slice(raw, date, hour).agg(F.count(F.lit(1)).alias("rows"))
    return n.select(
        F.lit(date).alias("date"),
        F.lit(f"{int(hour):02d}").alias("hour"),
        F.col("rows"),
        (F.col("rows") > 0).alias("written"),
    )


def verify_write(table: DataFrame) -> DataFrame:
    """Audit of a table as read back: rows per (date, hour read as an integer)."""
    return table.groupBy("date", hour_number("hour").alias("hour")).agg(F.count(F.lit(1)).alias("rows"))


_FIXED_WIDTH = {
    "bigint": 8,
    "double": 8,
    "int": 4,
    "smallint": 2,
    "tinyint": 1,
    "float": 4,
    "boolean": 1,
    "timestamp": 8,
    "timestamp_ntz": 8,
    "date": 4,
}


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type name, values neither null nor NaN, and logical size in bytes.

    Text counts its UTF-8 bytes; fixed-width types count their width per value. One
    aggregation pass covers every column.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        ok = c.isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        aggs.append(F.count_if(ok).alias(f"n_{f.name}"))
        if f.dataType.simpleString() not in _FIXED_WIDTH:
            aggs.append(F.coalesce(F.sum(F.octet_length(c.cast("string"))), F.lit(0)).cast("long").alias(f"b_{f.name}"))
    row = df.agg(*aggs)
    items = []
    for f in df.schema.fields:
        type_name = f.dataType.simpleString()
        non_null = F.col(f"n_{f.name}").cast("long")
        size = non_null * _FIXED_WIDTH[type_name] if type_name in _FIXED_WIDTH else F.col(f"b_{f.name}")
        items.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(type_name).alias("data_type"),
                non_null.alias("non_null"),
                size.cast("long").alias("logical_bytes"),
            )
        )
    return row.select(F.inline(F.array(*items)))


def quarantine_null_keys(raw: DataFrame) -> DataFrame:
    """Bronze quotes without a usable merge key, with the reason.

    'null_id' when id is null, else 'bad_last_updated' when the update time is null, empty
    or unparseable. An id of spaces is not null.
    """
    bad_time = parse_utc_timestamp("last_updated").isNull()
    reason = F.when(F.col("id").isNull(), F.lit("null_id")).when(bad_time, F.lit("bad_last_updated"))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def require_columns_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence of each required quote column in the bronze quotes table."""
    return require_columns(read_table(spark, tables_dir, "market_quotes_raw"))


def check_partition_keys_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition-column check of the stored silver quotes."""
    return check_partition_keys(read_table(spark, tables_dir, "quote_history"))


def skip_empty_batch_from_tables(spark: SparkSession, tables_dir: str, date: str = "2026-03-05", hour: int = 7):
    """Row count of the bronze slice 2026-03-05 hour 7 and whether a load would write it."""
    return skip_empty_batch(read_table(spark, tables_dir, "market_quotes_raw"), date, hour)


def verify_write_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per date and hour of the stored silver quotes."""
    return verify_write(read_table(spark, tables_dir, "quote_history"))


def column_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every bronze quote column."""
    return column_profile(read_table(spark, tables_dir, "market_quotes_raw"))


def quarantine_null_keys_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze quotes set aside for a missing or unparseable key."""
    return quarantine_null_keys(read_table(spark, tables_dir, "market_quotes_raw"))


# Presence of each required quote column.
REQUIRE_COLUMNS_SQL = """
WITH req(column_name, ord) AS (VALUES ('id', 1), ('coin', 2), ('symbol', 3), ('name', 4), ('current_price', 5),
  ('market_cap', 6), ('total_volume', 7), ('last_updated', 8))
SELECT column_name, column_name IN (SELECT column_name FROM (DESCRIBE market_quotes_raw)) AS present FROM req
"""

# Partition-column check of the stored silver quotes.
CHECK_PARTITION_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, true AS present, CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS BIGINT)"
    f" AS bad_rows, count(*) FILTER (WHERE {c} IS NULL OR {c} = '') = 0 AS ok FROM quote_history"
    for c in contracts.QUOTE_PARTITIONS
)

# Row count of the bronze slice 2026-03-05 hour 7 and whether a load writes it.
SKIP_EMPTY_BATCH_SQL = """
SELECT '2026-03-05' AS date, '07' AS hour, count(*) AS rows, count(*) > 0 AS written
FROM market_quotes_raw WHERE date = '2026-03-05' AND TRY_CAST(hour AS INTEGER) = 7
"""

# Rows per date and hour number of the stored silver quotes.
VERIFY_WRITE_SQL = """
SELECT date, TRY_CAST(hour AS INTEGER) AS hour, count(*) AS rows FROM quote_history
GROUP BY date, TRY_CAST(hour AS INTEGER)
"""


def _profile_sql(field) -> str:
    name, type_name = field.name, field.dataType.simpleString()
    ok = f"{name} IS NOT NULL" + (f" AND NOT isnan({name})" if type_name in ("double", "float") else "")
    size = f"CAST(count(*) FILTER (WHERE {ok}) AS BIGINT) * {_FIXED_WIDTH[type_name]}" if type_name in _FIXED_WIDTH else (
        f"CAST(coalesce(sum(strlen({name})), 0) AS BIGINT)"
    )
    return (
        f"SELECT '{name}' AS column_name, '{type_name}' AS data_type,"
        f" CAST(count(*) FILTER (WHERE {ok}) AS BIGINT) AS non_null, {size} AS logical_bytes FROM market_quotes_raw"
    )


# Profile of every bronze quote column.
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(f) for f in contracts.BRONZE_QUOTES.fields)

# Bronze quotes without a usable key, with the reason.
QUARANTINE_NULL_KEYS_SQL = f"""
SELECT *, CASE WHEN id IS NULL THEN 'null_id' ELSE 'bad_last_updated' END AS reason
FROM market_quotes_raw WHERE id IS NULL OR {utc_timestamp_sql('last_updated')} IS NULL
"""
