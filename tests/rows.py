"""Small typed frames built by the tests; unspecified columns are null."""

from __future__ import annotations

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def frame(spark: SparkSession, schema: T.StructType, rows: list[dict]) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def counted_frame(spark: SparkSession, schema: T.StructType, rows: list[dict]) -> tuple[DataFrame, Accumulator]:
    """A table of ``rows``, and the number of rows read from it so far."""
    read = spark.sparkContext.accumulator(0)

    def passed(row):
        read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(frame(spark, schema, rows).collect(), 2).map(passed), schema), read
