"""Recorded answers read in bulk and as a stream. The answers are copies of the stored ones."""

from __future__ import annotations

from tidemark import contracts
from tidemark.session import read_table
from tidemark.sources.recorded_answers import RecordedAnswers, record_answers


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def deliver(spark, folder: str, work_dir: str) -> None:
    """Run the stream over what has been recorded so far."""
    stream = spark.readStream.format("recorded_answers").load(folder).writeStream.format("parquet")
    stream.option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start(f"{work_dir}/delivered").awaitTermination()


def test_bulk_and_stream_give_every_answer_once(spark, data_dir, work_dir):
    spark.dataSource.register(RecordedAnswers)
    answers, folder = read_table(spark, f"{data_dir}/sf0.01", "api_responses"), f"{work_dir}/recorded"
    first, second = answers.where("request_id % 3 = 0"), answers.where("request_id % 3 != 0")
    record_answers(first.repartition(3), folder)
    deliver(spark, folder, work_dir)
    assert rows_of(spark.read.parquet(f"{work_dir}/delivered")) == rows_of(first)
    deliver(spark, folder, work_dir)
    record_answers(second.repartition(2), folder)
    deliver(spark, folder, work_dir)
    assert rows_of(spark.read.parquet(f"{work_dir}/delivered")) == rows_of(answers)
    bulk = spark.read.format("recorded_answers").load(folder)
    assert bulk.schema == contracts.API_RESPONSES and bulk.rdd.getNumPartitions() == 5
    assert rows_of(bulk) == rows_of(answers)


def test_an_empty_recording_is_an_empty_table(spark, data_dir, work_dir):
    spark.dataSource.register(RecordedAnswers)
    assert spark.read.format("recorded_answers").load(f"{work_dir}/nothing").count() == 0
    record_answers(spark.createDataFrame([], contracts.API_RESPONSES), f"{work_dir}/empty")
    empty = spark.read.format("recorded_answers").load(f"{work_dir}/empty")
    assert empty.count() == 0 and empty.schema == contracts.API_RESPONSES
