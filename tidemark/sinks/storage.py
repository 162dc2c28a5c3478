"""Filesystem calls the sinks need: existence checks and the removal of a job's own staging folders. They go through Hadoop's FileSystem, so any store Spark writes to works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def modified_at(spark: SparkSession, path: str) -> int:
    """When the file or folder last changed, in milliseconds; 0 if the store does not know."""
    fs, p = _fs_path(spark, path)
    return fs.getFileStatus(p).getModificationTime() if fs.exists(p) else 0


def path_of_uri(spark: SparkSession, uri: str) -> str:
    """The path that a URI such as Spark's ``_metadata.file_path`` (percent-encoded) names."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString()


def local_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a file or folder on a local or mounted file system; None in any other store."""
    fs, p = _fs_path(spark, path)
    return p.toUri().getPath() if fs.getUri().getScheme() == "file" else None


def publish_new_folder(spark: SparkSession, built: str, path: str) -> None:
    """Give the whole folder ``built`` the name ``path``, which must be free."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p) or not fs.rename(_fs_path(spark, built)[1], p):
        raise FileExistsError(f"{path} cannot be created")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders right under ``path``; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()] if fs.exists(p) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
