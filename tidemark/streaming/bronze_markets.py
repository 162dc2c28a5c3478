"""Landed markets responses into the bronze quotes table, whatever the order they land in.

Runs may land late, and one run's requests and retries may be spread over several batches. So
each micro-batch first stores its responses, and then recomputes every run that it touches
from all responses stored for that run. What a batch computes goes to folders named by the
batch, which a replay overwrites; nothing stored earlier is changed. The bronze table is read
from there: of each run the newest computation counts, and of each (id, last_updated text) the
quote of the latest run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import contracts
from tidemark.operators.dedup import keep_first
from tidemark.plans.bronze import BRONZE_COLUMNS, has_no_key, run_quotes
from tidemark.session import landed
from tidemark.sinks.merge import rows_of_partitions
from tidemark.sinks.storage import path_exists
from tidemark.streaming.batches import epoch_folder, landed_stream, run_to_completion

RUN_QUOTES = T.StructType([*contracts.BRONZE_QUOTES.fields, T.StructField("run_ts", T.TimestampType()), T.StructField("epoch", T.LongType())])
TOUCHED = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("epoch", T.LongType())])


@dataclass
class BronzeStreamPaths:
    """Folders of the stream: stored responses, quotes and keyless quotes per computed run, and progress."""

    responses: str
    bronze: str
    quarantine: str
    checkpoint: str


def process_bronze_batch(spark: SparkSession, batch: DataFrame, epoch: int, run_log: DataFrame, paths: BronzeStreamPaths) -> None:
    arrived = epoch_folder(paths.responses, epoch)
    batch.where(F.col("endpoint") == contracts.MARKETS_ENDPOINT).write.mode("overwrite").partitionBy("run_id").parquet(arrived)
    stored = spark.read.schema(contracts.API_RESPONSES).parquet(paths.responses).select(*contracts.column_names(contracts.API_RESPONSES))
    runs = epoch_folder(f"{paths.bronze}/touched", epoch)
    spark.read.schema(contracts.API_RESPONSES).parquet(arrived).select("run_id").distinct().write.mode("overwrite").parquet(runs)
    touched = spark.read.schema("run_id long").parquet(runs)
    # Bodies are parsed once, into a work table.
    quotes = landed(run_quotes(rows_of_partitions(stored, touched, ["run_id"]), run_log), "quotes")
    first = keep_first(quotes.where(~has_no_key()), ["run_id", "id", "last_updated"], [F.col("_seq")])
    # Copies of one answer may lie in several batches.
    keyless = quotes.where(has_no_key()).dropDuplicates(["request_id", "pos"])
    for rows, folder in ((first, f"{paths.bronze}/quotes"), (keyless, paths.quarantine)):
        rows.select(*BRONZE_COLUMNS, "run_ts").write.mode("overwrite").parquet(epoch_folder(folder, epoch))


def newest_of_runs(spark: SparkSession, folder: str, paths: BronzeStreamPaths) -> DataFrame:
    """Rows of each run's newest computation in ``folder`` (quotes or quarantine)."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], RUN_QUOTES)
    newest = spark.read.schema(TOUCHED).parquet(f"{paths.bronze}/touched").groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    return spark.read.schema(RUN_QUOTES).parquet(folder).join(newest, ["run_id", "epoch"], "left_semi")


def bronze_quotes(spark: SparkSession, paths: BronzeStreamPaths) -> DataFrame:
    """The bronze quotes table as of all finished batches."""
    order = [F.desc_nulls_last("run_ts"), F.desc("run_id")]
    return keep_first(newest_of_runs(spark, f"{paths.bronze}/quotes", paths), ["id", "last_updated"], order).select(*BRONZE_COLUMNS)


def bronze_markets_stream(
    spark: SparkSession, landing_dir: str, run_log: DataFrame, paths: BronzeStreamPaths, files_per_batch: int | None = None
) -> DataFrame:
    """Run the stream over everything landed so far and return the bronze table."""
    stream = landed_stream(spark, landing_dir, contracts.API_RESPONSES, files_per_batch)
    run_to_completion(
        stream, lambda df, epoch: process_bronze_batch(spark, df, epoch, run_log, paths), paths.checkpoint, "bronze_markets"
    )
    return bronze_quotes(spark, paths)
