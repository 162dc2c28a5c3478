"""Reading stored tables: a whole table with its declared schema, or the files a path
pattern selects from a partitioned table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark import contracts
from tidemark.session import read_table, prepare_session


def table_scan(spark: SparkSession, path: str, schema: T.StructType = contracts.SILVER_QUOTES) -> DataFrame:
    """Current contents of a stored (possibly partitioned) Parquet table, in declared order.

    The explicit schema keeps partition values as text ('05' stays '05' rather than being
    inferred as the integer 5) and lets the reader prune columns and push filters down.
    """
    prepare_session(spark)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*contracts.column_names(schema))


def partition_glob_scan(
    spark: SparkSession, root: str, pattern: str, schema: T.StructType = contracts.SILVER_QUOTES
) -> DataFrame:
    """Rows of the files under ``root`` matched by ``pattern`` (a path glob relative to it).

    ``basePath`` keeps the partition columns that the matched folders name; without it
    they would be lost. Columns come back in declared order.
    """
    prepare_session(spark)
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(f"{root.rstrip('/')}/{pattern}").select(*contracts.column_names(schema))


def table_scan_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver quotes with their declared schema."""
    return read_table(spark, tables_dir, "quote_history").select(*contracts.column_names(contracts.SILVER_QUOTES))


# The stored silver quotes as they are.
TABLE_SCAN_SQL = "SELECT * FROM quote_history"
# Rows of the date folders matching 2026-03-0*.
PARTITION_GLOB_SCAN_SQL = "SELECT * FROM quote_history WHERE date LIKE '2026-03-0%'"
