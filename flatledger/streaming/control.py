"""Start streaming jobs with shared default settings."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flatledger.sources.scratch import is_local
from flatledger.sources.tables import Table

# State is never evicted, so it is kept on disk in RocksDB with changelog checkpointing. Session
# windows are merged before the shuffle so that a hot key does not send all its rows to one task.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamingJobHandle:
    """A running streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


@contextmanager
def _apply_default_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Spark cannot coalesce state partitions, and the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
        for name in unset_keys:
            spark.conf.set(name, defaults[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``folder``.

    With an ``interval`` such as ``"1 minute"`` it runs on a processing-time trigger; without one it
    processes all available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _apply_default_settings(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )


def start_aggregate_upsert(
    aggregate_df: DataFrame, key: Sequence[str], folder: str, interval: str | None
) -> StreamingJobHandle:
    """Write a streaming aggregate to a table, upserting the groups each micro-batch updates."""
    spark = aggregate_df.sparkSession
    table = Table(spark, f"{folder}/result", aggregate_df.schema)
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.replace_rows(batch_df, key)
    )
    return StreamingJobHandle(start(spark, writer, folder, interval), table.read)
