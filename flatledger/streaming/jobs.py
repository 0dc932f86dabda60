"""Registry of streaming jobs and their input tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from flatledger.sources.inputs import read_inputs, stream_input
from flatledger.streaming import feeds, health, sales
from flatledger.streaming.control import StreamingJobHandle


@dataclass(frozen=True)
class StreamingJob:
    """A job function with its streaming (``streamed``) and static (``fixed``) input tables.

    ``job`` is called with those inputs, an output directory and a trigger interval.
    """

    job: Callable[..., StreamingJobHandle]
    streamed: tuple[str, ...]
    fixed: tuple[str, ...] = ()

    def start(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        interval: str | None = None,
    ) -> StreamingJobHandle:
        """Start the job on the tables in ``data_dir``, resuming from any state in ``folder``."""
        streams = [stream_input(spark, data_dir, name) for name in self.streamed]
        return self.job(
            *streams, *read_inputs(spark, data_dir, *self.fixed), folder, interval
        )


STREAMING_JOBS = {
    "monthly_summary": StreamingJob(sales.live_monthly_summary, ("raw_trades",)),
    "top_per_region": StreamingJob(sales.live_top_per_region, ("raw_trades",)),
    "record_alerts": StreamingJob(
        sales.live_record_alerts, ("raw_trades",), ("apt_trade",)
    ),
    "feed_match": StreamingJob(
        feeds.live_feed_match, ("raw_trades", "raw_detail_trades")
    ),
    "fetch_health": StreamingJob(health.live_fetch_health, ("api_responses",)),
    "failure_bursts": StreamingJob(health.live_failure_bursts, ("api_responses",)),
}
