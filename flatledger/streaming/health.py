"""Monitor the health of the sales API from the stream of logged responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    session_window,
    window,
)
from pyspark.sql.types import StructType

from flatledger.operators.layout import contract_month
from flatledger.operators.ordering import cumulative_frame
from flatledger.runtime import persisted
from flatledger.schemas import LONG, make_schema
from flatledger.sources import xml_reader
from flatledger.sources.responses import classify_responses
from flatledger.sources.tables import Table
from flatledger.streaming.control import (
    StreamingJobHandle,
    start_aggregate_upsert,
    start,
)

BURST_GAP = "5 minutes"
_BATCH_SCHEMA = make_schema(batch_id=LONG)

_COUNTED_STATUSES = {
    "accepted": xml_reader.ACCEPTED,
    "api_errors": xml_reader.API_ERROR,
    "malformed": xml_reader.MALFORMED,
    "http_errors": xml_reader.HTTP_ERROR,
    "transport_errors": xml_reader.TRANSPORT_ERROR,
}


def aggregate_hourly_health(responses: DataFrame) -> DataFrame:
    """Count calls, retries, statuses and items per hour. Supports batch and streaming input."""
    return (
        classify_responses(
            responses.select("fetched_at", "attempt", "http_status", "body")
        )
        .groupBy(window("fetched_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("calls"),
            count_if(col("attempt") > 1).alias("retries"),
            *(
                count_if(col("status") == status).alias(name)
                for name, status in _COUNTED_STATUSES.items()
            ),
            F.sum("item_count").alias("items"),
        )
    )


def failure_bursts(responses: DataFrame, gap: str = BURST_GAP) -> DataFrame:
    """Sessionize each district's failed calls into bursts of calls at most ``gap`` apart.

    Supports batch and streaming input.
    """
    return (
        responses.where(~col("http_status").eqNullSafe(xml_reader.HTTP_OK))
        .groupBy("lawd_cd", session_window("fetched_at", gap))
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("failures"),
            count_if(col("error_kind") == "timeout").alias("timeouts"),
        )
        .drop("session_window")
    )


def live_fetch_health(
    responses: DataFrame, folder: str, interval: str | None = None
) -> StreamingJobHandle:
    """Start a stream that upserts :func:`aggregate_hourly_health` results into ``folder``."""
    return start_aggregate_upsert(
        aggregate_hourly_health(responses), ["hour_start"], folder, interval
    )


def live_failure_bursts(
    responses: DataFrame, folder: str, interval: str | None = None
) -> StreamingJobHandle:
    """Start a stream that maintains :func:`failure_bursts` results in ``folder``.

    The stored bursts, partitioned by end month, are the only state. Each micro-batch is merged
    with the partitions recent enough to be affected, and only changed partitions are rewritten.
    Each burst records the latest batch ID merged into it, so a replayed batch is not counted twice.
    """
    spark = responses.sparkSession
    burst_schema = failure_bursts(responses).schema
    table = Table(
        spark, f"{folder}/result", StructType([*burst_schema, *_BATCH_SCHEMA]), "month"
    )

    def upsert_bursts(batch_df: DataFrame, batch_id: int) -> None:
        is_current_batch = col("batch_id") == batch_id
        with persisted(
            failure_bursts(batch_df).withColumn("batch_id", lit(batch_id))
        ) as new_bursts:
            (min_month,) = new_bursts.agg(
                F.min(contract_month(col("first_at") - _burst_gap_interval()))
            ).first()
            if min_month is None:
                return
            recent_bursts = table.read(
                {month for month in table.partitions() if month >= min_month}
            )
            if not recent_bursts.where(is_current_batch).isEmpty():
                return
            with persisted(
                _merge_bursts(recent_bursts.union(new_bursts))
            ) as merged_bursts:
                changed_months_df = (
                    merged_bursts.where(is_current_batch)
                    .select(explode("months"))
                    .distinct()
                )
                changed_months = [month for (month,) in changed_months_df.collect()]
                output_df = merged_bursts.where(col("month").isin(changed_months))
                table.write(
                    output_df.hint("rebalance", "month"), replacing=changed_months
                )

    writer = responses.drop("body").writeStream.foreachBatch(upsert_bursts)
    return StreamingJobHandle(
        start(spark, writer, folder, interval), lambda: table.read().drop("batch_id")
    )


def _burst_gap_interval() -> Column:
    return expr(f"INTERVAL {BURST_GAP}")


def _merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge bursts at most ``BURST_GAP`` apart, collecting their end months in ``months``."""
    district_window = Window.partitionBy("lawd_cd").orderBy("first_at", "batch_id")
    previous_max_end = F.max("last_at").over(
        district_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn(
            "begins", col("first_at") > previous_max_end + _burst_gap_interval()
        )
        .withColumn("burst", count_if("begins").over(cumulative_frame(district_window)))
        .groupBy("lawd_cd", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("failures").alias("failures"),
            F.sum("timeouts").alias("timeouts"),
            F.max("batch_id").alias("batch_id"),
            collect_set(contract_month("last_at")).alias("months"),
        )
        .withColumn("month", contract_month("last_at"))
    )
