"""Helpers for passing rows to Python workers in bounded chunks and limiting a job's disk usage."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import StructType

from flatledger.llm.arrays import lengths_to_offsets, runs
from flatledger.sources.scratch import materialize, scratch_scope

type Batches = Iterable[pa.RecordBatch]

# Sized so that the working arrays for one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**20
# Fixed per-row overhead, which also bounds the number of rows in a chunk.
_ROW_BYTES = 64
_STRING_TYPES = pa.string(), pa.binary(), pa.large_string(), pa.large_binary()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return each chunk's start and count. A chunk exceeds ``limit`` by at most its last item."""
    starts, counts = runs(lengths_to_offsets(sizes)[:-1] // limit)
    return zip(starts.tolist(), counts.tolist())


def iter_chunks(batches: Batches, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``limit`` bytes of text or list items."""
    for batch in batches:
        sizes = np.full(batch.num_rows, _ROW_BYTES)
        for column in batch.columns:
            if pa.types.is_list(column.type):
                sizes += column.value_lengths().fill_null(0).to_numpy()
            elif column.type in _STRING_TYPES:
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, count in chunk_ranges(sizes, limit):
            yield batch.slice(start, count)


def iter_groups(batches: Batches, *key_cols: str) -> Iterator[Batches]:
    """Iterate over each group's batches. Rows must be sorted by the integer ``key_cols``."""

    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy() for name in key_cols]
            for start, count in zip(*runs(*columns)):
                yield [column[start] for column in columns], batch.slice(start, count)

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    add_package_to_worker_path()
    return df.mapInArrow(func, schema)


def batch_udf_column(
    func: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    **inputs: Column,
) -> Column:
    """Return a column computed by applying ``func`` to chunks of the named ``inputs``."""
    add_package_to_worker_path()

    @arrow_udf(return_type)
    def apply_to_chunks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            func,
            iter_chunks(map(pa.RecordBatch.from_struct_array, arrays), chunk_bytes),
        )

    return apply_to_chunks(
        struct(*(column.alias(name) for name, column in inputs.items()))
    )


def add_package_to_worker_path() -> None:
    """Add this package's location to the workers' ``PYTHONPATH``, in case it is not installed."""
    environment = SparkContext.getOrCreate().environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep) + [
        str(Path(__file__).parents[2])
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def estimate_partition_count(
    spark: SparkSession, total_size: float, partition_size: int
) -> int:
    """Return the session's shuffle partition count, raised if needed to fit ``partition_size``."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(total_size / partition_size))


def total(df: DataFrame, column: Column) -> int:
    """Return the sum of a column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Join each row to the aggregates of its group.

    The aggregates are materialized first, so that Spark can split skewed partitions in the join.
    """
    return df.join(materialize(df.groupBy(key).agg(*aggregates), "totals"), key)


@contextmanager
def tidy_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a scratch scope that also deletes a step's shuffle files once its result is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        with scratch_scope() as persist_result:
            yield persist_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
