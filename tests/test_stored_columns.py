"""Checks see the columns that a stored table really has. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark import contracts
from tidemark.operators.quality import LoadCheckError, check_partition_keys_from_tables, column_profile_from_tables, require_columns_from_tables
from tidemark.plans.silver_markets import publish_silver_markets, silver_markets_build_from_tables
from tidemark.session import read_table
from tests.rows import frame

QUOTE = {"_seq": 1, "run_id": 1, "id": "a", "coin": "a", "symbol": "a", "name": "A", "current_price": 1.0, "market_cap": 1.0,
         "total_volume": 1.0, "last_updated": "2026-03-01T01:00:00Z", "date": "2026-03-01", "day": "01", "hour": "01"}
ASSET = {"_seq": 1, "id": "a", "symbol": "a", "name": "A", "timestamp": "2026-03-01 01:00:00", "date": "2026-03-01", "hour": "01"}


def _write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_absent_quote_columns_are_noticed(spark, work_dir):
    _write(frame(spark, contracts.BRONZE_QUOTES, [QUOTE]).drop("market_cap", "last_updated"), work_dir, "market_quotes_raw")
    absent = {r["column_name"] for r in require_columns_from_tables(spark, work_dir).where("not present").collect()}
    assert absent == {"market_cap", "last_updated"}
    assert not absent & {r["column_name"] for r in column_profile_from_tables(spark, work_dir).collect()}
    with pytest.raises(LoadCheckError):
        silver_markets_build_from_tables(spark, work_dir)


def test_absent_partition_column_is_reported(spark, work_dir):
    _write(frame(spark, contracts.SILVER_QUOTES, [{"id": "a", "coin": "", "date": "2026-03-01", "day": " "}]).drop("hour"), work_dir, "quote_history")
    rows = {r["column_name"]: tuple(r)[1:] for r in check_partition_keys_from_tables(spark, work_dir).collect()}
    assert rows == {"coin": (True, 1, False), "date": (True, 0, True), "day": (True, 0, True), "hour": (False, 0, False)}


def test_declared_types_are_kept(spark, work_dir):
    _write(frame(spark, contracts.SILVER_QUOTES, [{"id": "a", "hour": "05"}]).withColumn("extra", F.lit("x")), work_dir, "quote_history")
    table = read_table(spark, work_dir, "quote_history")
    assert table.drop("extra").schema == contracts.SILVER_QUOTES and "extra" in table.columns


def test_an_empty_first_batch_writes_nothing_and_has_an_empty_audit(spark, work_dir):
    raw = frame(spark, contracts.BRONZE_QUOTES, [QUOTE]).where("id = 'nobody'")
    _, audit = publish_silver_markets(spark, raw, f"{work_dir}/silver", ("date",))
    assert audit.count() == 0 and not os.path.exists(f"{work_dir}/silver")
