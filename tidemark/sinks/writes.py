"""Writing Parquet tables: overwrite, append, error-if-exists and ignore, optionally laid out
in partition folders, with the guards a load needs (no empty overwrite, no null partition
values) and the row count observed during the write itself."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import contracts
from tidemark.operators.quality import assert_partition_keys
from tidemark.session import landed, new_work_dir, read_table
from tidemark.sinks.folders import can_write_folders, scan_files, write_new_folders
from tidemark.sinks.storage import path_exists
from tidemark.sources.tables import table_scan

WRITE_MODES = ("overwrite", "append", "error", "errorifexists", "ignore")

# Making a folder and its file takes time however few rows it gets, so one task writes this many at most.
FOLDERS_PER_TASK = 256
# Folders with fewer rows than this on average are small: their number, not their size, makes the work.
SMALL_FOLDER_ROWS = 1000
SMALL_FILE_BYTES = 1 << 20


@dataclass
class WriteResult:
    """``folder_tasks``: how many tasks wrote a new table of many small folders, whose files hold all columns; else 0."""

    written: bool
    rows: int
    folder_tasks: int = 0


def laid_out(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows of one partition into few tasks before a partitioned write.

    A ``rebalance`` on the partition columns sends each partition's rows to one task
    (one file per partition) while adaptive execution still splits a partition that is
    far larger than the rest, so a hot partition does not become one straggler task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def small_folder_tasks(df: DataFrame, partition_by: Sequence[str]) -> int:
    """How many tasks should write ``df`` because of its many small folders; 0 if it has none such.

    ``df`` is read for it, so it should be a stored table.
    """
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(F.struct(*partition_by)).alias("folders")).first()
    tasks = -(-size["folders"] // FOLDERS_PER_TASK)
    return 0 if tasks < 2 or size["rows"] >= SMALL_FOLDER_ROWS * size["folders"] else tasks


def spread_out(df: DataFrame, partition_by: Sequence[str], tasks: int) -> DataFrame:
    """Like :func:`laid_out`, but many small folders are dealt over ``tasks`` by their number.

    Adaptive execution sizes tasks by bytes alone, so it would leave thousands of folders with
    few rows to one task. Here each task gets a run of neighbouring folders, which share their
    upper folders. ``df`` is read once more, so it should be a stored table.
    """
    # The hash lets the rows of one large folder among the small ones go to several tasks.
    plain = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.NumericType, T.DatetimeType))]
    return df.repartitionByRange(tasks, *partition_by, F.xxhash64(*plain))


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    skip_empty: bool = True,
    dynamic: bool = False,
    check_partitions: bool = True,
    relayout: bool = True,
    small_folders: bool = False,
) -> WriteResult:
    """Write ``df`` as Parquet at ``path``.

    - ``overwrite`` replaces every partition (static overwrite) unless ``dynamic``, which
      replaces only the partitions present in ``df``;
    - ``append``, ``error`` and ``ignore`` follow Spark's save modes;
    - with ``check_partitions``, partition values must be neither null nor empty (Spark
      stores both as one default partition that reads back as null), else nothing is written;
    - an empty ``df`` writes nothing when ``skip_empty``, so an overwrite cannot blank a table.

    The number of rows written is observed during the write, not counted beforehand.
    ``relayout=False`` skips the rebalance for input already grouped by partition (such as
    a staging folder written by this function), saving a shuffle. ``small_folders`` then says that
    it has many small partitions, which a new table gets in a faster way.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    partition_by = list(partition_by)
    stored = skip_empty or bool(partition_by and check_partitions)
    if stored:
        df = landed(df, "checked")  # the checks and the write then share one computation
    if partition_by and check_partitions:
        assert_partition_keys(df, partition_by)
    if skip_empty and df.isEmpty():
        return WriteResult(False, 0)
    source, tasks = df, 0
    if relayout and partition_by:
        tasks = small_folder_tasks(df, partition_by) if stored else 0
        source = spread_out(df, partition_by, tasks) if tasks else laid_out(df, partition_by)
        small_folders = tasks > 0
    if small_folders and can_write_folders(df.sparkSession, path, df.schema, partition_by):
        return WriteResult(True, write_new_folders(source, path, partition_by), tasks)
    obs = Observation()
    observed = source.observe(obs, F.count(F.lit(1)).alias("rows"))
    existed = path_exists(observed.sparkSession, path) if mode == "ignore" else False
    writer = observed.write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if existed:
        return WriteResult(False, 0)
    return WriteResult(True, int(obs.get.get("rows", 0)))


def compact_partitions(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str], into: str, file_bytes: int = 256 << 20
) -> WriteResult:
    """Copy the table at ``path`` to the new location ``into`` with fewer, larger files.

    A partition gets as many files as its bytes fill at ``file_bytes`` each, and never more than
    it has now. The table itself is not touched: its readers move to the copy in one step
    with :func:`publish_version`.
    """
    cols = list(partition_by)
    stored = spark.read.schema(schema).option("basePath", path).parquet(path)
    files = stored.select(*cols, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes")).distinct()
    wanted = F.ceil(F.sum("_bytes") / F.lit(file_bytes))
    planned = landed(files.groupBy(*cols).agg(F.least(F.count(F.lit(1)), wanted).alias("_files"), F.sum("_bytes").alias("_bytes")), "planned")
    # Tasks by the number of files as well as by bytes, as small files take time too.
    total = planned.agg(F.sum("_files").alias("files"), F.sum("_bytes").alias("bytes")).first()
    tasks = max(1, -(-(total["files"] or 0) // FOLDERS_PER_TASK), -(-(total["bytes"] or 0) // file_bytes))
    named = planned.select(*(F.col(c).alias(f"_p_{c}") for c in cols), "_files")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    # All rows of one partition and file number meet in one task, which writes one file for them.
    number = F.pmod(F.xxhash64(*(F.col(f.name) for f in schema.fields)), F.col("_files"))
    rows = stored.join(named, same).withColumn("_number", number).repartition(tasks, *cols, "_number").select(*contracts.column_names(schema))
    small = (total["files"] or 0) > FOLDERS_PER_TASK and total["bytes"] < SMALL_FILE_BYTES * total["files"]
    return write_table(rows, into, "error", cols, skip_empty=False, check_partitions=False, relayout=False, small_folders=small)


def publish_version(spark: SparkSession, name: str, path: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Make the view ``name`` show the table at ``path``; a reader sees the old or the new one, never both."""
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    layout = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {version} ({columns}) USING parquet {layout} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {version}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(f'`{f.name}`' for f in schema.fields)} FROM {version}")


def write_partitioned_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored silver quotes written in coin/date/day/hour folders to a new location, read back."""
    path = new_work_dir(spark, "quotes-partitioned")
    written = write_table(read_table(spark, tables_dir, "quote_history"), path, "overwrite", contracts.QUOTE_PARTITIONS)
    if written.folder_tasks:
        return scan_files(spark, path, contracts.SILVER_QUOTES, written.folder_tasks)
    return table_scan(spark, path, contracts.SILVER_QUOTES)


# A partitioned write read back unchanged.
WRITE_PARTITIONED_SQL = "SELECT * FROM quote_history"
# An overwrite leaves exactly the batch.
WRITE_OVERWRITE_SQL = "SELECT * FROM quote_updates"
# An append keeps the stored rows and adds the batch.
WRITE_MODES_APPEND_SQL = "SELECT * FROM quote_history UNION ALL SELECT * FROM quote_updates"
# Compaction changes files, not rows.
COMPACT_SILVER_PARTITIONS_SQL = "SELECT * FROM quote_history"
