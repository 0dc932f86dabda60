"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flatledger.sources.filesystem import make_temporary_folder

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``; only a local session may go without."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage, deleted when its scope or application ends."""
    scratch_dir = f"{scratch_root(spark)}/flatledger-{label}-{uuid.uuid4().hex}"
    cleanup = make_temporary_folder(spark, scratch_dir)
    if scope := _SCOPE.get():
        scope.callback(cleanup)
    return scratch_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once by writing it to shared storage and reading it back.

    Downstream steps then see the same rows on every evaluation, benefit from column pruning, and
    are planned with accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the scratch directories created inside a ``with`` block when it exits.

    Yields :func:`materialize` bound to the outer scope, for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield materialize_in_outer_scope
