"""Hourly mean price per asset, maintained while bronze quotes land.

Each micro-batch is upserted into the bronze store, then the mean of every ingestion hour
the batch touched is recomputed from bronze and that hour's folder of the averages table
is replaced (dynamic partition overwrite). A late quote of an earlier hour therefore
updates that hour, and no row is dropped for lateness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.functions.partition_keys import two_digits
from tidemark.operators.prices import HOUR_N, hourly_mean_prices
from tidemark.plans.silver_markets import slice_survivors
from tidemark.sinks.writes import FOLDERS_PER_TASK, write_table
from tidemark import contracts
from tidemark.streaming.batches import (
    BRONZE_STORE_LAYOUT,
    bronze_rows_of,
    landed_stream,
    profile_batch,
    read_epochs,
    run_to_completion,
    upsert_bronze_store,
)

HOURLY_AVERAGES = T.StructType(
    [
        T.StructField("coin", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
    ]
)


@dataclass
class AverageStreamPaths:
    bronze_store: str
    averages: str
    checkpoint: str


def process_average_batch(
    spark: SparkSession, batch: DataFrame, paths: AverageStreamPaths, bronze_layout=BRONZE_STORE_LAYOUT
) -> None:
    profile = profile_batch(batch)
    if not profile.rows:
        return
    upsert_bronze_store(spark, batch, paths.bronze_store, bronze_layout)
    means = hourly_mean_prices(slice_survivors(bronze_rows_of(spark, paths.bronze_store, profile.slices)))
    rows = means.select("coin", "date", two_digits(HOUR_N).alias("hour"), "avg_price")
    # All hours of a date that are no numbers form one group, stored in the date's null partition.
    # Means of few hours are written as they are computed. Those of many are stored first, so that
    # their folders can be counted and dealt over several tasks.
    many = len(profile.slices) > FOLDERS_PER_TASK
    write_table(rows, paths.averages, "overwrite", ("date", "hour"), skip_empty=many, dynamic=True, check_partitions=False)


def hourly_avg_price_stream(
    spark: SparkSession,
    landing_dir: str,
    paths: AverageStreamPaths,
    files_per_batch: int | None = None,
    bronze_layout=BRONZE_STORE_LAYOUT,
) -> DataFrame:
    """Run the stream over everything landed so far and return the averages table."""
    stream = landed_stream(spark, landing_dir, contracts.BRONZE_QUOTES, files_per_batch)
    run_to_completion(
        stream, lambda df, epoch: process_average_batch(spark, df, paths, bronze_layout), paths.checkpoint, "hourly_avg_price"
    )
    return read_epochs(spark, paths.averages, HOURLY_AVERAGES)
