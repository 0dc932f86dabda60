"""Run the streaming jobs over all available input, storing state in scratch directories."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.plans.warehouse import Warehouse
from flatledger.sources.inputs import stream_input
from flatledger.sources.scratch import create_scratch_dir
from flatledger.streaming.ingest import ingest_responses
from flatledger.streaming.jobs import STREAMING_JOBS


def _run_to_completion(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        STREAMING_JOBS[name]
        .start(spark, data_dir, create_scratch_dir(spark, name))
        .finish()
    )


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses into an empty sales table and return the table."""
    responses = stream_input(spark, data_dir, "api_responses")
    return ingest_responses(responses, Warehouse.temporary(spark)).finish()


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly district summary from a stream of raw records."""
    return _run_to_completion(spark, data_dir, "monthly_summary")


def stream_top_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the sales at each district's three highest prices in a stream of raw records."""
    return _run_to_completion(spark, data_dir, "top_per_region")


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming sale above the stored maximum price for its flat type."""
    return _run_to_completion(spark, data_dir, "record_alerts")


def stream_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join basic and detail records for the same sale that arrive within a week of each other."""
    return _run_to_completion(spark, data_dir, "feed_match")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls, retries and failures per hour."""
    return _run_to_completion(spark, data_dir, "fetch_health")


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each district's failed calls into bursts."""
    return _run_to_completion(spark, data_dir, "failure_bursts")
