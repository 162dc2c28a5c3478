"""Each asset's newest quote, while bronze quotes land in any order.

A batch compares its quotes with the newest ones so far, one per asset, and leaves the newest of both in
a folder named by the batch, which a replay overwrites. So neither the order of arrival nor the way
the input is cut into batches matters, and the last folder holds all current quotes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import contracts
from tidemark.functions.partition_keys import hour_number
from tidemark.functions.timestamps import parse_utc_timestamp, utc_timestamp_sql
from tidemark.operators.dedup import keep_first
from tidemark.operators.quality import quarantine_null_keys
from tidemark.streaming.batches import epoch_folder, landed_stream, last_epoch, run_to_completion

CURRENT_COLUMNS = ("symbol", "name", "current_price", "market_cap", "total_volume", "_seq", "run_id")
NEWEST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("last_updated", T.TimestampType()),
        *(contracts.BRONZE_QUOTES[c] for c in CURRENT_COLUMNS),
        T.StructField("date", T.StringType()),
        T.StructField("hour", T.IntegerType()),
    ]
)


@dataclass
class CurrentQuotePaths:
    newest: str
    quarantine: str
    checkpoint: str


def newest_quotes(quotes: DataFrame) -> DataFrame:
    """Per asset the quote of the latest instant, then of the latest hour, then the first arrival."""
    return keep_first(quotes, ["id"], [F.desc("last_updated"), F.desc_nulls_last("date"), F.desc_nulls_last("hour"), F.asc("_seq")])


def process_batch(batch: DataFrame, epoch: int, paths: CurrentQuotePaths) -> None:
    """``epoch`` is the number of the batch; batches come one after the other, from 0 on."""
    keyed = batch.select("id", parse_utc_timestamp("last_updated").alias("last_updated"), *CURRENT_COLUMNS, "date", hour_number("hour").alias("hour"))
    known = keyed.where("id is not null and last_updated is not null").select(*NEWEST.names)
    if epoch > 0:
        known = known.union(batch.sparkSession.read.schema(NEWEST).parquet(epoch_folder(paths.newest, epoch - 1)))
    newest = newest_quotes(known)
    newest.write.mode("overwrite").parquet(epoch_folder(paths.newest, epoch))
    quarantine_null_keys(batch).write.mode("overwrite").parquet(epoch_folder(paths.quarantine, epoch))


def current_quotes_stream(spark: SparkSession, landing_dir: str, paths: CurrentQuotePaths, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything landed so far and return each asset's newest quote."""
    stream = landed_stream(spark, landing_dir, contracts.BRONZE_QUOTES, files_per_batch)
    run_to_completion(stream, lambda df, epoch: process_batch(df, epoch, paths), paths.checkpoint, "current_quotes")
    last = last_epoch(spark, paths.newest)
    if last is None:
        return spark.createDataFrame([], NEWEST).drop("date", "hour")
    return spark.read.schema(NEWEST).parquet(epoch_folder(paths.newest, last)).drop("date", "hour")


# Each asset's newest quote.
CURRENT_QUOTES_SQL = f"""
SELECT id, t AS last_updated, symbol, name, current_price, market_cap, total_volume, _seq, run_id
FROM (SELECT * EXCLUDE (last_updated), {utc_timestamp_sql('last_updated')} AS t FROM market_quotes_raw)
WHERE id IS NOT NULL AND t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY t DESC, date DESC NULLS LAST, TRY_CAST(hour AS INTEGER) DESC NULLS LAST, _seq) = 1
"""
