"""Landed API responses parsed into quote rows as they arrive, restart-safe.

Each micro-batch writes its quote rows, and the responses unusable for their status or
body with the reason, to folders named by the batch id. A replayed batch overwrites its
own folders, so every row appears once however the stream was split or restarted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import contracts
from tidemark.sinks.writes import write_table
from tidemark.sources.responses import json_records_scan, quarantine_bad_payloads
from tidemark.streaming.batches import epoch_folder, landed_stream, read_epochs, run_to_completion

RECORDS = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("attempt", T.IntegerType()), T.StructField("pos", T.IntegerType())]
    + list(contracts.PARSED_QUOTE.fields)
)
QUARANTINED_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass
class ResponseStreamPaths:
    records: str
    quarantine: str
    checkpoint: str


def process_responses_batch(batch: DataFrame, epoch: int, paths: ResponseStreamPaths) -> None:
    write_table(json_records_scan(batch), epoch_folder(paths.records, epoch), "overwrite", skip_empty=False)
    bad = quarantine_bad_payloads(batch).where(F.col("reason") != "ok")
    write_table(bad, epoch_folder(paths.quarantine, epoch), "overwrite", skip_empty=False)


def landed_responses_stream(
    spark: SparkSession, landing_dir: str, paths: ResponseStreamPaths, files_per_batch: int | None = None
) -> DataFrame:
    """Run the stream over everything landed so far and return the parsed quote rows."""
    stream = landed_stream(spark, landing_dir, contracts.API_RESPONSES, files_per_batch)
    run_to_completion(stream, lambda df, epoch: process_responses_batch(df, epoch, paths), paths.checkpoint, "landed_responses")
    return read_epochs(spark, paths.records, RECORDS)
