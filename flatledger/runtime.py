"""Caching, concurrency and session utilities for Spark jobs."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import lru_cache, wraps

from pyspark import SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def built_once[T](builder: Callable[[], T]) -> Callable[[], T]:
    """Memoize a large expression per SparkContext, since building it takes many JVM calls."""
    cached_builder = lru_cache(maxsize=1)(lambda sc: builder())
    return wraps(builder)(lambda: cached_builder(SparkContext.getOrCreate()))


def ship_module_with_tasks(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block. Spark recomputes partitions lost with an executor.

    The cache is populated eagerly, or concurrent readers would each compute the DataFrame.
    """
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


@contextmanager
def meanwhile(
    spark: SparkSession, *steps: Callable[[], object]
) -> Iterator[list[Future]]:
    """Run independent steps in background threads, using cores that the ``with`` block leaves idle.

    On exit, wait for all steps to finish and re-raise the exception if one of them failed.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in argument order."""
    with meanwhile(spark, *steps) as futures:
        return [future.result() for future in futures]


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the configuration of ``spark`` but none of its temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session
