"""Newly landed bronze quotes into silver, restart-safe.

Each micro-batch: (1) upsert the rows into the bronze store, (2) set rows without a usable
key aside in the quarantine, (3) recompute every ingestion hour the batch touched from
bronze (dedup, fill, type, mean, flag), (4) keep, per (id, instant), the row of the latest
hour, and (5) upsert those rows into silver unless silver already holds the key from a
later hour. After all batches, silver equals the batch build over the same rows minus
the quarantined ones, however the rows were split, ordered or replayed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark import contracts
from tidemark.functions.partition_keys import hour_number
from tidemark.operators.casting import cast_by_contract
from tidemark.operators.filling import fill_nulls
from tidemark.operators.prices import HOUR_N, attach_mean_price_by_hour, hourly_mean_prices, with_hour_number
from tidemark.operators.quality import quarantine_null_keys
from tidemark.plans.silver_markets import finish_silver_rows, collapse_across_slices, slice_survivors
from tidemark.session import landed
from tidemark.sinks.merge import key_range, merge_upsert, within_key_range
from tidemark.sinks.storage import path_exists
from tidemark.sinks.writes import write_table
from tidemark.sources.tables import table_scan
from tidemark.streaming.batches import (
    BRONZE_STORE_LAYOUT,
    bronze_rows_of,
    epoch_folder,
    landed_stream,
    run_to_completion,
    profile_batch,
    upsert_bronze_store,
)

# Default silver layout for the stream: one folder per ingestion date.
SILVER_LAYOUT = ("date",)
# The columns that decide which bronze quotes go to silver, and their means.
DECIDING_COLUMNS = ("_seq", "id", "last_updated", "coin", "current_price", "date", "hour")


@dataclass
class SilverStreamPaths:
    bronze_store: str
    silver: str
    quarantine: str
    checkpoint: str


def newer_in_silver(spark: SparkSession, silver: str, candidates: DataFrame, ends: dict) -> DataFrame:
    """Keys of candidates that silver already holds from a later ingestion hour.

    A null date or hour counts as the earliest. Only stored rows in the candidates' range of
    keys, ``ends``, are read.
    """
    near = within_key_range(table_scan(spark, silver, contracts.SILVER_QUOTES), ends, contracts.QUOTE_KEY)
    place = lambda hour: F.struct(F.coalesce("date", F.lit("")), F.coalesce(hour, F.lit(-(2**31))))
    stored = near.select("id", "last_updated", place(hour_number("hour")).alias("_stored"))
    return (
        candidates.select("id", "last_updated", place(F.col(HOUR_N)).alias("_place"))
        .join(stored, on=["id", "last_updated"])
        .where("_stored > _place")
        .select("id", "last_updated")
    )


def process_quotes_batch(
    spark: SparkSession,
    batch: DataFrame,
    epoch: int,
    paths: SilverStreamPaths,
    layout=SILVER_LAYOUT,
    bronze_layout=BRONZE_STORE_LAYOUT,
):
    profile = profile_batch(batch)
    if not profile.rows:
        return
    upsert_bronze_store(spark, batch, paths.bronze_store, bronze_layout)
    if profile.keyless:
        write_table(quarantine_null_keys(batch), epoch_folder(paths.quarantine, epoch), "overwrite", skip_empty=False)
    bronze = bronze_rows_of(spark, paths.bronze_store, profile.slices)
    # A few columns decide which rows go to silver. The few rows that do not are then left out of
    # the whole rows, which are shuffled only once.
    survivors = landed(slice_survivors(bronze.select(*DECIDING_COLUMNS)).drop("hour"), "survivors")
    keyed = survivors.where(F.col("id").isNotNull() & F.col("last_updated").isNotNull())
    ends = Observation()
    collapsed = collapse_across_slices(keyed.drop("coin", "current_price"))
    candidates = landed(collapsed.observe(ends, *key_range(collapsed.schema, contracts.QUOTE_KEY)), "candidates")
    if ends.get and path_exists(spark, paths.silver):
        newer = landed(newer_in_silver(spark, paths.silver, candidates, ends.get), "newer")
        candidates = candidates.join(newer, on=["id", "last_updated"], how="left_anti")
    left_out = landed(bronze.select("_seq").join(candidates.select("_seq"), "_seq", "left_anti"), "left-out")
    rows = cast_by_contract(fill_nulls(with_hour_number(bronze.join(left_out, "_seq", "left_anti"))))
    merge_upsert(
        spark, finish_silver_rows(rows, hourly_mean_prices(survivors), attach_mean_price_by_hour),
        paths.silver, contracts.SILVER_QUOTES, contracts.QUOTE_KEY, layout,
        check_partitions=False, keep_copies=False,  # a batch that stopped is run again
        grouped=True,
    )


def incremental_markets_stream(
    spark: SparkSession,
    landing_dir: str,
    paths: SilverStreamPaths,
    files_per_batch: int | None = None,
    layout=SILVER_LAYOUT,
    bronze_layout=BRONZE_STORE_LAYOUT,
) -> DataFrame:
    """Run the stream over everything landed so far and return the silver table.

    ``layout`` and ``bronze_layout`` are the folder layouts of silver and of the bronze
    store; by (date, hour) a micro-batch rereads and rewrites only the hours it touches.
    """
    stream = landed_stream(spark, landing_dir, contracts.BRONZE_QUOTES, files_per_batch)
    run_to_completion(
        stream,
        lambda df, epoch: process_quotes_batch(spark, df, epoch, paths, layout, bronze_layout),
        paths.checkpoint,
        "incremental_markets",
    )
    if not path_exists(spark, paths.silver):
        return spark.createDataFrame([], contracts.SILVER_QUOTES)
    return table_scan(spark, paths.silver, contracts.SILVER_QUOTES)
