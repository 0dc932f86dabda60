"""Access files on shared storage from within a Spark task.

Writers give every file a unique name and record it in a manifest table that Spark commits. Orphan
files from failed or duplicate task attempts are not in any manifest, so they are never read.
"""

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from flatledger.sources.filesystem import qualify_path


def resolve_data_dir(spark: SparkSession, path: str) -> str:
    """Return a dataset's data directory, fully qualified so executors resolve the same path."""
    return f"{qualify_path(spark, path)}/data"


def unique_file_name(sequence_number: int) -> str:
    """Generate a file name that is unique across task attempts."""
    return f"{TaskContext.get().partitionId():06d}-{sequence_number:04d}-{uuid.uuid4().hex}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing, without automatic compression."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def open_sequential(uri: str) -> pa.NativeFile:
    """Open a file for sequential reads, without automatic decompression."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(path, compression=None, buffer_size=2**23)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
