"""The hourly job: catalog and market loads through bronze and silver under one run time.

Steps, all stamped with the run time of the markets run being loaded:

1. replace the raw catalog with the catalog run's listing;
2. replace the silver catalog with that snapshot hour;
3. upsert the markets run's quotes into bronze;
4. build silver for the run's ingestion hour from bronze and upsert it into silver;
5. append the run to the run log, only after every write succeeded.

Before anything, the run is checked against the last logged markets run: under an hour
later it is skipped, over two hours later it proceeds and the gap is reported. Returns
one row per step with the rows it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import contracts
from tidemark.operators.filters import filter_hour_slice
from tidemark.plans.bronze import bronze_catalog_refresh, bronze_markets_load, silver_catalog_refresh
from tidemark.plans.silver_markets import publish_silver_markets
from tidemark.sinks.storage import path_exists
from tidemark.sinks.writes import write_table
from tidemark.sources.rest import Transport, catalog_request, land_responses, market_requests
from tidemark.sources.tables import table_scan
from tidemark.session import prepare_session

REPORT = T.StructType(
    [T.StructField("step", T.StringType()), T.StructField("table", T.StringType()), T.StructField("rows", T.LongType())]
)


@dataclass
class HourlyRunTables:
    bronze_catalog: str
    silver_catalog: str
    bronze_quotes: str
    silver_quotes: str
    run_log: str
    bronze_layout: tuple = ("date",)
    silver_layout: tuple = contracts.QUOTE_PARTITIONS


def spacing_since_last_run(
    spark: SparkSession, run_log_path: str, run_ts, run_id: int, job_name: str = contracts.MARKETS_JOB
) -> str:
    """The cadence label of run ``run_id`` at ``run_ts`` against the job's previous logged
    run: 'first', 'too_soon' (under 1 hour), 'on_time' (1 to 2 hours inclusive) or 'gap'."""
    if not path_exists(spark, run_log_path):
        return "first"
    log = spark.read.schema(contracts.RUN_LOG).parquet(run_log_path)
    earlier = log.where(
        (F.col("job_name") == job_name) & (F.col("run_id") != int(run_id)) & (F.col("run_ts") <= F.lit(run_ts).cast("timestamp"))
    )
    last = F.max("run_ts")
    now = F.lit(run_ts).cast("timestamp")
    label = (
        F.when(last.isNull(), F.lit("first"))
        .when(now < last + F.expr("INTERVAL 1 HOUR"), F.lit("too_soon"))
        .when(now <= last + F.expr("INTERVAL 2 HOURS"), F.lit("on_time"))
        .otherwise(F.lit("gap"))
    )
    return earlier.agg(label.alias("label")).first()["label"]


def fetch_and_run(
    spark: SparkSession, watchlist: DataFrame, transport: Transport, run_id: int, run_ts: datetime, responses_path: str, tables: HourlyRunTables
) -> DataFrame:
    """Request the asset catalog and the watched assets' quotes, land the answers, and run the hourly job on them.

    A run that is too soon after the last one sends nothing.
    """
    if spacing_since_last_run(spark, tables.run_log, run_ts, run_id) == "too_soon":
        return spark.createDataFrame([("skipped_too_soon", tables.run_log, 0)], REPORT)
    requests = catalog_request(spark, run_id).union(market_requests(watchlist, run_id))
    land_responses(requests, transport, responses_path)
    responses = spark.read.parquet(responses_path).where(F.col("run_id") == int(run_id))
    return hourly_run(spark, responses, run_id, run_id, run_ts, tables)


def hourly_run(
    spark: SparkSession,
    responses: DataFrame,
    markets_run: int,
    catalog_run: int,
    run_ts,
    tables: HourlyRunTables,
    enforce_spacing: bool = True,
) -> DataFrame:
    """Run the hourly job. With ``enforce_spacing`` a run less than an hour after the last
    logged markets run writes nothing (reported as ``skipped_too_soon``); a run more than two
    hours after it proceeds and is reported as ``gap_since_last_run``."""
    prepare_session(spark)
    spacing = spacing_since_last_run(spark, tables.run_log, run_ts, markets_run) if enforce_spacing else "unchecked"
    if spacing == "too_soon":
        return spark.createDataFrame([("skipped_too_soon", tables.run_log, 0)], REPORT)
    runs = spark.createDataFrame([(run,) for run in {int(markets_run), int(catalog_run)}], "run_id long")
    run_times = runs.select("run_id", F.lit(run_ts).cast("timestamp").alias("run_ts"), F.lit(None).cast("string").alias("job_name"))
    date, hour = run_ts.strftime("%Y-%m-%d"), run_ts.strftime("%H")
    report = [("gap_since_last_run", tables.run_log, 0)] if spacing == "gap" else []

    cat = bronze_catalog_refresh(spark, responses, run_times, runs.where(F.col("run_id") == int(catalog_run)), tables.bronze_catalog)
    report.append(("bronze_catalog_refresh", tables.bronze_catalog, cat.rows))
    if cat.written:
        raw_catalog = table_scan(spark, tables.bronze_catalog, contracts.REFRESHED_CATALOG)
        silver_cat = silver_catalog_refresh(spark, raw_catalog, date, hour, tables.silver_catalog)
        report.append(("silver_catalog_refresh", tables.silver_catalog, silver_cat.rows))

    loaded = bronze_markets_load(
        spark, responses, run_times, runs.where(F.col("run_id") == int(markets_run)), tables.bronze_quotes, tables.bronze_layout
    )
    report.append(("bronze_markets_load", tables.bronze_quotes, 0 if loaded is None else loaded.rows_written))
    if loaded is not None:
        bronze = table_scan(spark, tables.bronze_quotes, contracts.BRONZE_QUOTES)
        result, _ = publish_silver_markets(spark, filter_hour_slice(bronze, date, int(hour)), tables.silver_quotes, tables.silver_layout)
        report.append(("silver_markets", tables.silver_quotes, result.rows_written))
        logged = spark.createDataFrame(
            [(int(markets_run), contracts.MARKETS_JOB, run_ts)], contracts.RUN_LOG
        )
        write_table(logged, tables.run_log, "append")
        report.append(("run_log", tables.run_log, 1))
    return spark.createDataFrame(report, REPORT)
