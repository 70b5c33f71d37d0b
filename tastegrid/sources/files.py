"""Small-file operations on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file rather than a directory or a glob pattern."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def replace_folder(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> None:
    """Run `write` on a staging directory and move it to `<folder>/<name>`, backing up old data under `_replaced`."""
    unique_name = f"{name}-{uuid.uuid4().hex[:12]}"
    write(f"{folder}/_drafts/{unique_name}")
    fs, path = resolve_hadoop_path(spark, f"{folder}/{name}")
    staging_path, backup_path = (
        resolve_hadoop_path(spark, f"{folder}/{subdir}/{unique_name}")[1]
        for subdir in ("_drafts", "_replaced")
    )
    if fs.exists(path) and not (
        fs.mkdirs(backup_path.getParent()) and fs.rename(path, backup_path)
    ):
        raise OSError(f"could not move {folder}/{name} out of the way")
    if not fs.rename(staging_path, path):
        raise OSError(f"could not move {folder}/_drafts/{unique_name} into place")


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    fs, path = resolve_hadoop_path(spark, location)
    staging_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(staging_path, path):
        raise FileExistsError(f"another writer has created {location}")
