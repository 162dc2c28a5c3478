"""Session helpers: UTC time zone, the shared work folder, and reading the stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import contracts
from tidemark.sinks.storage import modified_at

# The columns of tables that were read before, with the time of their last change.
_SCHEMAS: dict[str, tuple[int, T.StructType]] = {}
MOST_SCHEMAS = 1000


def prepare_session(spark: SparkSession) -> None:
    """Settings that every job relies on.

    Ingestion stamps and instants are read and written as UTC. Instants are stored as
    microseconds, whose file statistics let a read skip row groups. JSON that repeats a field
    name is valid; the last one counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Work tables, staging folders and streaming checkpoints live under it, so a lost
    executor or a restarted driver finds them again. It must be set on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their work tables")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/tidemark-work/{label}-{uuid.uuid4().hex}"


def landed(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new work table and read it from there, so that it is computed once."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The columns that the files at ``path`` have. They are looked up again only once the table has changed.

    Stores that keep no times for folders are always asked.
    """
    changed, seen = modified_at(spark, path), _SCHEMAS.get(path)
    if changed and seen and seen[0] == changed:
        return seen[1]
    schema = spark.read.parquet(path).schema
    if len(_SCHEMAS) >= MOST_SCHEMAS:
        _SCHEMAS.clear()
    _SCHEMAS[path] = changed, schema
    return schema


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    """A stored table with the columns it really has, in the types ``schema`` declares for them.

    The files' own columns are looked up first. Reading with a declared schema alone would
    show an absent column as nulls and hide one that was added, so no check could notice.
    """
    prepare_session(spark)
    stored = stored_schema(spark, path)
    if schema is None:
        return spark.read.schema(stored).parquet(path)
    declared = {f.name: f for f in schema.fields}
    fields = [declared.get(f.name, f) for f in stored.fields]
    return spark.read.schema(T.StructType(fields)).parquet(path).select(*(F.col(f"`{f.name}`") for f in fields))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name. Known tables get their declared types."""
    return read_stored(spark, table_path(tables_dir, name), contracts.TABLE_FILES.get(name))


# SQL settings the jobs are designed around on a large cluster. All are runtime settings:
# adaptive execution re-plans joins and partition counts from measured sizes, splits
# skewed join and rebalance partitions, and broadcasts a join side only when its
# measured size is under the threshold.
CLUSTER_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_cluster_conf(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Apply :data:`CLUSTER_SQL_CONF`; ``shuffle_partitions`` sets the initial shuffle width
    (adaptive execution coalesces it down for small stages)."""
    for key, value in CLUSTER_SQL_CONF.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
