"""Writing a new table of many small partition folders on a local or mounted file system.

Without its native library, Hadoop starts a process for each folder and file that it makes there,
which takes far longer than writing the rows. Here each task writes its folders with Arrow instead.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sinks.storage import local_path, path_exists, publish_new_folder, remove_own_folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PLAIN_TYPES = (T.StringType, T.NumericType, T.BooleanType, T.DatetimeType, T.BinaryType)


def escaped(text: str) -> str:
    """``text`` as Spark reads it back from a folder's name."""
    return re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f-\xff{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", text)


def folder_of(columns: Sequence[str], values: Sequence[str | None]) -> str:
    return "/".join(f"{escaped(c)}={escaped(v) if v else NULL_PARTITION}" for c, v in zip(columns, values))


def can_write_folders(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]) -> bool:
    """Whether :func:`write_new_folders` can make this table: a new one, on a file system with plain paths."""
    plain = all(isinstance(f.dataType, PLAIN_TYPES) for f in schema.fields)
    return plain and len(schema.fields) > len(partition_by) and local_path(spark, path) is not None and not path_exists(spark, path)


def write_new_folders(df: DataFrame, path: str, partition_by: Sequence[str]) -> int:
    """Write ``df`` as the new partitioned Parquet table ``path``; returns its number of rows.

    The partitions of ``df`` stay as they are, each writing one file per folder. The table is built
    under a hidden name beside ``path`` and appears there at once when it is whole. A task that
    runs again replaces its own files. The files hold the partition columns too, so that
    :func:`scan_files` can read them; ordinary readers take those from the folders.
    """
    spark, keys = df.sparkSession, [f"_folder_{i}" for i in range(len(partition_by))]
    parent, name = path.rstrip("/").rsplit("/", 1)
    hidden = f"{parent}/.{name}-{uuid.uuid4().hex}"
    root, names = local_path(spark, hidden), list(partition_by)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        file, rows = f"part-{task.partitionId():05d}.parquet", 0
        unfinished = f".{file}-{task.taskAttemptId()}"
        now, folder, writer = None, "", None

        def finish() -> None:
            if writer:
                writer.close()
                os.replace(f"{folder}/{unfinished}", f"{folder}/{file}")

        for batch in batches:
            data, start = batch.drop_columns(keys), 0
            for values, same in groupby(zip(*(batch.column(k).to_pylist() for k in keys))):
                if values != now:
                    finish()
                    now, folder = values, f"{root}/{folder_of(names, values)}"
                    os.makedirs(folder, exist_ok=True)
                    writer = pq.ParquetWriter(f"{folder}/{unfinished}", data.schema, store_schema=False, use_dictionary=False)
                n = sum(1 for _ in same)
                writer.write_batch(data.slice(start, n))
                start += n
            rows += start
        finish()
        yield pa.record_batch({"rows": pa.array([rows], pa.int64())})

    # An empty value and null are one folder.
    texts = {k: F.nullif(F.col(c).cast("string"), F.lit("")) for c, k in zip(partition_by, keys)}
    blank = {c: F.nullif(F.col(c), F.lit("")) for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)}
    try:
        written = df.withColumns(texts).withColumns(blank).sortWithinPartitions(*keys).mapInArrow(write, "rows long")
        rows = written.agg(F.sum("rows")).first()[0]
        publish_new_folder(spark, hidden, path)
    except BaseException:
        remove_own_folder(spark, hidden)
        raise
    return rows or 0


def scan_files(spark: SparkSession, path: str, schema: T.StructType, tasks: int) -> DataFrame:
    """The rows of a table that :func:`write_new_folders` has just made, read by at most ``tasks`` tasks.

    Spark's search for partition values in the names of folders takes time with the square of
    their number, so the values come from the files. Once others have written to the table, use
    :func:`tidemark.sources.tables.table_scan`.
    """
    files = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    return files.select(*(F.col(f"`{f.name}`") for f in schema.fields)).coalesce(tasks)
