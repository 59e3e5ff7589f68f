"""Hadoop file system operations that Spark's readers and writers don't provide.

Only ``remove_owned`` deletes, and only paths reserved by ``reserve_location`` in the same process.
"""

from __future__ import annotations

import os
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_reserved_locations: set[str] = set()


def join(location: str, *parts: str) -> str:
    """Join path components onto a base location."""
    return "/".join([str(location).rstrip("/"), *parts])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the location as a percent-encoded URI with scheme and authority."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toString()


def list_names(spark: SparkSession, location: str) -> list[str]:
    """List a folder's entry names, or a file's own name; empty if the location doesn't exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they don't exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_if_absent(
    spark: SparkSession, folder: str, name: str, text: str
) -> bool:
    """Atomically create a small text file, returning False if it already exists.

    Exactly one concurrent writer succeeds on POSIX file systems and HDFS. On object stores without
    an atomic rename, this guarantee doesn't hold for writers that publish simultaneously.
    """
    temp_location = reserve_location(folder, "_draft")
    filesystem, temp_path = _resolve_hadoop_path(spark, temp_location)
    _, target_path = _resolve_hadoop_path(spark, join(folder, name))
    try:
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if filesystem.getUri().getScheme() != "file":
            return not filesystem.exists(target_path) and filesystem.rename(
                temp_path, target_path
            )
        # A POSIX rename would overwrite a concurrent writer's file, whereas a hard link fails.
        os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
        return True
    except FileExistsError:
        return False
    finally:
        remove_owned(spark, temp_location)


def reserve_location(parent: str, prefix: str) -> str:
    """Reserve a unique location under ``parent`` that this process may write to and delete."""
    location = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    _reserved_locations.add(location)
    return location


def is_owned(location: str) -> bool:
    """Return whether this process reserved the location or its immediate parent."""
    parent, _, name = location.rpartition("/")
    return location in _reserved_locations or (
        parent in _reserved_locations and name != ".."
    )


def move_owned(spark: SparkSession, location: str, destination: str) -> None:
    """Move a path owned by this process to a destination that must not already exist."""
    _require_owned(location)
    filesystem, source_path = _resolve_hadoop_path(spark, location)
    _, target_path = _resolve_hadoop_path(spark, destination)
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {location} to {destination}")


def remove_owned(spark: SparkSession, location: str, *, at_exit: bool = False) -> None:
    """Recursively delete a path owned by this process, immediately or on application exit."""
    _require_owned(location)
    filesystem, path = _resolve_hadoop_path(spark, location)
    if at_exit:
        filesystem.deleteOnExit(path)
    else:
        filesystem.delete(path, True)


def _require_owned(location: str) -> None:
    if not is_owned(location):
        raise PermissionError(f"{location} was not made by this run")


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
