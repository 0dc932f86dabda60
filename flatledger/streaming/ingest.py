"""Streaming ingestion of API responses into the warehouse."""

from pyspark.sql import DataFrame

from flatledger.operators.cleaning import get_rejected_records
from flatledger.plans.warehouse import Warehouse
from flatledger.runtime import run_concurrently, persisted
from flatledger.sources.inputs import repartition_for_parsing
from flatledger.sources.responses import (
    extract_raw_records,
    get_rejected_responses,
    unpack_responses,
)
from flatledger.streaming.control import StreamingJobHandle, start

_ORDER_COLUMNS = ("response_id", "item_no")


def ingest_responses(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingJobHandle:
    """Upsert a stream of responses into the sales table and keep its views up to date.

    Records are applied in ``response_id`` and ``item_no`` order, regardless of arrival order. The
    table and its arrival markers are the only state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = f"stream-{batch_id}"
        with persisted(
            unpack_responses(repartition_for_parsing(batch_df, "response_id"))
        ) as unpacked:
            records = extract_raw_records(unpacked, "fetched_at")
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.upsert(
                    records, _ORDER_COLUMNS, "fetched_at", in_any_order=True
                ),
                lambda: warehouse.quarantine(
                    run_id, "responses", get_rejected_responses(unpacked)
                ),
                lambda: warehouse.quarantine(
                    run_id, "records", get_rejected_records(records)
                ),
            )

    warehouse.publish_views()
    writer = responses.writeStream.foreachBatch(process_batch)
    query = start(warehouse.spark, writer, warehouse.path("streams/ingest"), interval)
    return StreamingJobHandle(query, warehouse.sales)
