"""Keep-first deduplication by key, ordered by arrival.

Spark's ``dropDuplicates`` keeps an arbitrary row; these keep the first-arrived one
(smallest ``_seq``), which makes reruns repeatable. A ``row_number() == 1`` filter is
planned with a partial ``WindowGroupLimit`` before the shuffle, so a key repeated many
times is cut down on the map side and a hot key does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.partition_keys import hour_number
from tidemark.functions.timestamps import parse_utc_timestamp
from tidemark.operators.casting import CAST_BY_CONTRACT_SQL, cast_by_contract
from tidemark.session import read_table


def keep_first(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    keep_all: Column | None = None,
) -> DataFrame:
    """One row per ``keys`` group, the first by ``order``. Null keys equal each other.

    Rows matching ``keep_all`` are all kept and take no part in the grouping. They go
    through a separate branch of the plan, so the grouped branch keeps its partial
    (map-side) group limit and a hot key is cut down before the shuffle.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in keys]
    if keep_all is not None:
        keep_all = F.coalesce(keep_all, F.lit(False))
    grouped = df if keep_all is None else df.where(~keep_all)
    w = Window.partitionBy(*keys).orderBy(*order)
    firsts = grouped.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    if keep_all is None:
        return firsts
    return firsts.unionByName(df.where(keep_all))


def dedup_quotes(raw: DataFrame) -> DataFrame:
    """First-arrived bronze quote per (id, last_updated), the time compared as raw text."""
    return keep_first(raw, ["id", "last_updated"], [F.col("_seq")])


def dedup_catalog(catalog: DataFrame) -> DataFrame:
    """First-arrived catalog row per asset id (exact text; all null ids count as one id)."""
    return keep_first(catalog, ["id"], [F.col("_seq")])


def dedup_parsed_keys(raw: DataFrame) -> DataFrame:
    """Typed quotes, one per ingestion slice, asset and parsed update instant.

    Two spellings of one instant ('...Z' and '...+00:00') are one key here. Rows whose
    id or instant is null are all kept.
    """
    typed = cast_by_contract(raw)
    has_key = F.col("id").isNotNull() & F.col("last_updated").isNotNull()
    return keep_first(
        typed, ["date", hour_number("hour"), "id", "last_updated"], [F.col("_seq")], keep_all=~has_key
    )


def dedup_quotes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze quotes deduplicated on (id, last_updated text)."""
    return dedup_quotes(read_table(spark, tables_dir, "market_quotes_raw"))


def dedup_catalog_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows deduplicated on id over the whole table."""
    return dedup_catalog(read_table(spark, tables_dir, "coin_listing"))


def dedup_parsed_keys_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bronze quotes deduplicated on (slice, id, parsed instant)."""
    return dedup_parsed_keys(read_table(spark, tables_dir, "market_quotes_raw"))


# First-arrived bronze quote per (id, last_updated text), nulls equal.
DEDUP_QUOTES_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, last_updated ORDER BY _seq) AS _rn FROM market_quotes_raw
) WHERE _rn = 1
"""

# First-arrived catalog row per id over the whole table.
DEDUP_CATALOG_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _seq) AS _rn FROM coin_listing
) WHERE _rn = 1
"""

# Typed quotes, one per (slice, id, parsed instant); rows with a null id or instant all kept.
DEDUP_PARSED_KEYS_SQL = f"""
WITH t AS ({CAST_BY_CONTRACT_SQL})
SELECT * FROM t
QUALIFY id IS NULL OR last_updated IS NULL
   OR row_number() OVER (PARTITION BY date, TRY_CAST(hour AS INTEGER), id, last_updated ORDER BY _seq) = 1
"""
