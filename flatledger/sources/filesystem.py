"""Hadoop FileSystem helpers that work on any storage Spark can read."""

import posixpath
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    filesystem, path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None."""
    filesystem, path = _resolve_path(spark, pattern)
    matches = filesystem.globStatus(path)
    return matches[-1].getPath().toString() if matches else None


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as UTF-8 text."""
    filesystem, path = _resolve_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    filesystem, path = _resolve_path(spark, location)
    _, temp_path = _resolve_path(
        spark, f"{posixpath.dirname(location)}/_{uuid.uuid4().hex}"
    )
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)


def make_temporary_folder(spark: SparkSession, location: str) -> Callable[[], None]:
    """Create a directory that is deleted on exit, and return a callback to delete it sooner."""
    filesystem, path = _resolve_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)

    def cleanup() -> None:
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)

    return cleanup


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, using Spark's default file system and working directory."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.makeQualified(path).toString()
