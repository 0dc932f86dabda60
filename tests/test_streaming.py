"""Test that split, reordered, restarted and replayed streams match a single pass over the input."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from flatledger.plans.views import DETAIL_VIEW
from flatledger.plans.warehouse import Warehouse
from flatledger.schemas import RESPONSES_SCHEMA, SALES_SCHEMA
from flatledger.sources.inputs import stream_files
from flatledger.streaming import feeds, health, ingest, queries
from flatledger.streaming.jobs import STREAMING_JOBS, StreamingJob
from tests.support import (
    LOADED_AT,
    make_arrow_table,
    assert_same_rows,
    make_input_df,
    make_item_xml,
    make_raw_record,
    make_response,
    rows,
    settings,
    make_stored_sale,
    collect_tuples,
    write_table,
)

PARTS = 3


def ingest_into(responses, folder, interval):
    return ingest.ingest_responses(
        responses, Warehouse(responses.sparkSession, folder), interval
    )


JOBS = STREAMING_JOBS | {
    "response_ingest": StreamingJob(ingest_into, ("api_responses",))
}


def delete_last_commit(folder):
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    commit = max(
        Path(folder).glob("**/checkpoint/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_restarts_and_replays_are_idempotent(spark, awkward_dir, tmp_path, name):
    job, job_dir = JOBS[name], str(tmp_path / "job")
    for part in range(PARTS):
        for streaming_input in job.streamed:
            table = pq.read_table(f"{awkward_dir}/{streaming_input}.parquet")
            landing_dir = tmp_path / f"{streaming_input}.parquet"
            landing_dir.mkdir(exist_ok=True)
            pq.write_table(table[part::PARTS], landing_dir / f"{part}.parquet")
        for static_input in job.fixed:
            shutil.copy(f"{awkward_dir}/{static_input}.parquet", tmp_path)
        result = rows(job.start(spark, str(tmp_path), job_dir).finish())
        if part == 1:
            delete_last_commit(job_dir)
    assert result
    assert_same_rows(result, getattr(queries, f"stream_{name}")(spark, awkward_dir))


def write_and_stream_response(spark, folder, response):
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("api_responses", [response]),
        folder / f"{response['response_id']}.parquet",
    )
    return stream_files(spark, str(folder), RESPONSES_SCHEMA)


def test_late_failure_merges_two_bursts_in_running_query(spark, tmp_path):
    def write_failure(minute):
        response = make_response(
            minute, http_status=500, fetched_at=LOADED_AT + timedelta(minutes=minute)
        )
        return write_and_stream_response(spark, tmp_path / "landing", response)

    write_failure(10)
    job = health.live_failure_bursts(
        write_failure(0), str(tmp_path / "job"), "100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        assert collect_tuples(job.read(), "failures") == [(1,), (1,)]
        write_failure(5)
        job.query.processAllAvailable()
        assert collect_tuples(job.read(), "failures") == [(3,)]
    finally:
        job.query.stop()


def test_ingest_updates_existing_table_and_views_without_changing_session_config(
    spark, warehouse, tmp_path
):
    warehouse.upsert(make_input_df(spark, "raw_trades", [make_raw_record()]))
    items = [make_item_xml(reqGbn="직거래", umdNm="나동"), make_item_xml(dealDay="32")]
    responses = write_and_stream_response(
        spark, tmp_path / "landing", make_response(1, items)
    )
    ingest.ingest_responses(responses, warehouse).finish()
    assert collect_tuples(spark.table(DETAIL_VIEW), "req_gbn", "dong") == [
        ("직거래", "가동")
    ]
    rejected = pq.read_table(
        warehouse.path("quarantine/stream-0/records/version=00000001")
    )
    assert collect_tuples(rejected, "item_no", "reason") == [(2, "bad_date")]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_ingest_preserves_record_ordering_across_batch_upserts(
    spark, warehouse, tmp_path
):
    def ingest_response(response_id):
        response = make_response(
            response_id,
            [make_item_xml(reqGbn=f"type {response_id}", umdNm=f"dong {response_id}")],
        )
        ingest.ingest_responses(
            write_and_stream_response(spark, tmp_path / "landing", response), warehouse
        ).finish()

    ingest_response(2)
    for deal_type in ("first", "revised"):
        warehouse.upsert(
            make_input_df(
                spark, "raw_trades", [make_raw_record(floor="1", req_gbn=deal_type)]
            )
        )
    ingest_response(1)
    streamed_df = warehouse.sales().where("floor = 12")
    assert collect_tuples(streamed_df, "req_gbn", "dong") == [("type 2", "dong 1")]
    files = list(Path(warehouse.sales_table.path).glob("**/*.parquet"))
    assert files and all(
        pq.read_schema(file).names == SALES_SCHEMA.names for file in files
    )


def run_with_unreadable_partition(
    spark, tmp_path, job_name, first_batch, second_batch, corrupt_partition
):
    """Run a job on two batches, corrupting one partition's file before the second batch.

    Returns the partitions that the second batch wrote.
    """
    job = STREAMING_JOBS[job_name]
    result_dir = tmp_path / "job" / "result"
    landing_dir = tmp_path / f"{job.streamed[0]}.parquet"
    landing_dir.mkdir()
    for batch_id, batch in enumerate((first_batch, second_batch)):
        pq.write_table(
            make_arrow_table(job.streamed[0], batch),
            landing_dir / f"{batch_id}.parquet",
        )
        job.start(spark, str(tmp_path), str(result_dir.parent)).query.awaitTermination()
        (file,) = result_dir.glob(f"*/{corrupt_partition}/*.parquet")
        file.write_text("damaged for the test")
    return [
        partition_dir.name for partition_dir in result_dir.glob("version=00000002/*=*")
    ]


def test_late_alert_reads_and_writes_only_its_month_partition(spark, tmp_path):
    write_table(tmp_path, "apt_trade", [make_stored_sale(price=1)])
    first_batch = [make_raw_record(1, "2025-11-05"), make_raw_record(2, "2026-01-05")]
    second_batch = [first_batch[0], make_raw_record(3, "2025-11-06")]
    written = run_with_unreadable_partition(
        spark, tmp_path, "record_alerts", first_batch, second_batch, "deal_ym=202601"
    )
    assert written == ["deal_ym=202511"]
    assert pq.read_table(tmp_path / "job/result/version=00000002").num_rows == 1


def test_failure_skips_earlier_partitions_and_rewrites_only_its_month(spark, tmp_path):
    responses = [
        make_response(
            response_id, http_status=500, fetched_at=LOADED_AT + timedelta(days=days)
        )
        for response_id, days in enumerate([-40, 0, 40, 1])
    ]
    written = run_with_unreadable_partition(
        spark, tmp_path, "failure_bursts", responses[:3], responses[3:], "month=202512"
    )
    assert written == ["month=202602"]


def test_burst_crossing_month_boundary_moves_to_later_partition(spark, tmp_path):
    for response_id, minutes in enumerate([-2, 3]):
        fetched_at = datetime(2026, 2, 1) + timedelta(minutes=minutes)
        responses = write_and_stream_response(
            spark,
            tmp_path / "landing",
            make_response(response_id, http_status=500, fetched_at=fetched_at),
        )
        bursts_df = health.live_failure_bursts(
            responses, str(tmp_path / "job")
        ).finish()
    assert collect_tuples(bursts_df, "failures", "last_at") == [(2, fetched_at)]


def test_match_feeds_spreads_skewed_key_across_partitions(spark):
    duplicates = [make_raw_record(record_id) for record_id in range(100)]
    basic_df, detail_df = (
        make_input_df(spark, name, duplicates)
        for name in ("raw_trades", "raw_detail_trades")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pairs_df = feeds.match_feeds(
            basic_df.coalesce(1), detail_df.coalesce(1), bundle=8
        )
        partition_sizes = [
            size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 100 * 100 and max(partition_sizes) < 2500
