"""Tests for batch job outputs (tables, quarantine, views and reports) and failure recovery."""

import shutil
from datetime import datetime
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flatledger.operators import marts, panels
from flatledger.plans import extract, load, publish, runs
from flatledger.plans.summary import refresh_summary, get_or_create_summary_table
from flatledger.plans.views import (
    DETAIL_VIEW,
    RANK_VIEW,
    SALES_VIEW,
    SUMMARY_VIEW,
    attach,
)
from flatledger.plans.warehouse import KeyConstraintError, Warehouse
from flatledger.schemas import RAW_COLUMNS, RESPONSES_SCHEMA, SALES_SCHEMA
from flatledger.sources.inputs import read_input
from flatledger.sources.paging import ScanPolicy
from flatledger.sources.tables import find_superseded_paths
from tests import by_hand, fake_service
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_item_xml,
    make_raw_record,
    read_table,
    make_response,
    rows,
    make_stored_sale,
    collect_tuples,
)

NO_WAIT_POLICY = ScanPolicy(pause=0, wait_after_bad_status=0, wait_after_no_answer=0)

BATCH = [
    make_raw_record(1),
    make_raw_record(2, "2026-01-09", apt_name="B", area="59.9", floor="3"),
    make_raw_record(3, "2025-12-31", price="120000", floor="2"),
    make_raw_record(
        4, "2025-12-01", apt_name="B", price="98000", area="59.9", floor="-1"
    ),
    make_raw_record(
        5, "2025-11-15", apt_name="C", price="10050", area="33.058", build_year=""
    ),
    make_raw_record(
        6, "2026-01-02", lawd_cd="11170", apt_name="D", price="300000", area="132.232"
    ),
    make_raw_record(
        7, "2026-01-03", lawd_cd="11170", apt_name="D", price="300040", area="132.232"
    ),
    make_raw_record(
        8, "2026-01-20", lawd_cd="11680", apt_name="E", price="50000", area="66.116"
    ),
    make_raw_record(9, "2026-01-10", lawd_cd="11140", price=""),
    make_raw_record(10, "2026-01-11", lawd_cd="11140", area="N/A"),
    make_raw_record(11, "2026-02-30", lawd_cd="11140"),
]


def load_batch(warehouse, *records):
    return load.load_records(
        warehouse, "test", make_input_df(warehouse.spark, "raw_trades", records)
    )


def read_side_table(warehouse, name):
    """Return the rows of a side table's latest version in file order."""
    return pq.read_table(max(Path(warehouse.path(name)).glob("v*"))).to_pylist()


def list_versions(warehouse):
    return sorted(Path(warehouse.sales_table.path).glob("v*"))


def test_load_reports_and_dashboard_end_to_end(spark, warehouse):
    assert load_batch(warehouse, *BATCH).stored_rows == 10
    assert warehouse.sales().schema == SALES_SCHEMA
    rejected = read_side_table(warehouse, "quarantine/test/records")
    assert collect_tuples(rejected, "src_seq", "deal_day", "reason") == [
        (11, "30", "bad_date")
    ]

    publish.publish_and_report(warehouse)
    assert [
        tuple(row.values())
        for row in read_side_table(warehouse, "reports/monthly_summary")
    ] == [
        (2025, "11", "종로구", 1, 10050, 1005, 10050, 10050),
        (2025, "12", "종로구", 2, 109000, 5042, 120000, 98000),
        (2026, "01", "11680", 1, 50000, 2500, 50000, 50000),
        (2026, "01", "용산구", 2, 300020, 7501, 300040, 300000),
        (2026, "01", "종로구", 2, 150000, 7062, 150000, 150000),
    ]
    assert collect_tuples(
        read_side_table(warehouse, "reports/top_per_region"), "sgg_nm", "rank_in_sgg"
    ) == [
        ("11680", 1),
        *(("용산구", rank) for rank in (1, 2)),
        *(("종로구", rank) for rank in (1, 1, 2, 3)),
    ]

    region_lists = [["종로구"], ["용산구"], []]
    choices = [
        {"choice_id": n, "sgg_names": names} for n, names in enumerate(region_lists)
    ]
    tables = publish.publish_dashboard(
        warehouse, make_input_df(spark, "region_choices", choices)
    )
    assert sorted(tuple(row.values()) for row in rows(tables["cards"])) == [
        (0, 5, 10.56, 5042, 15.0, "A", "종로구"),
        (1, 2, 30.0, 7500, 30.0, "D", "용산구"),
        (2, 0, 0, 0, None, None, None),
    ]
    recent_trades = rows(tables["recent_trades"].orderBy("choice_id", "position"))
    assert [row["deal_date"].day for row in recent_trades] == [9, 5, 31, 1, 15, 3, 2]
    expected_counts = {
        "regions": 3,
        "volume_trend": 4,
        "unit_price_trend": 4,
        "top_overall": 7,
    }
    assert {name: tables[name].count() for name in expected_counts} == expected_counts
    assert len(list_versions(warehouse)) == 1

    filtered_dfs = [
        panels.filter_by_regions(spark.table(DETAIL_VIEW), names)
        for names in (*region_lists, None)
    ]
    assert [df.count() for df in filtered_dfs] == [5, 2, 0, 8]


def test_upsert_updates_only_mutable_columns_in_affected_month_partition(warehouse):
    load_batch(warehouse, *BATCH)
    updated_record = make_raw_record(
        20, req_gbn="", dong="나동", load_ts=datetime(2027, 1, 1)
    )
    result = load_batch(warehouse, updated_record, make_raw_record(21, price="151000"))
    assert sorted(
        collect_tuples(result.touched_sales(), "price", "req_gbn", "dong", "created_at")
    ) == [
        (150000, "", "가동", BATCH[0]["load_ts"]),
        (151000, "중개거래", "가동", BATCH[0]["load_ts"]),
    ]
    assert result.stored_rows == 11
    assert [
        partition.name for partition in list_versions(warehouse)[-1].glob("deal_ym=*")
    ] == ["deal_ym=202601"]


def test_load_writes_only_new_sales_and_updated_district_months(warehouse):
    load_batch(warehouse, *BATCH)
    load_batch(warehouse, *BATCH)
    assert len(list_versions(warehouse)) == 1
    new_record = make_raw_record(20, price="7")
    updated_record = BATCH[5] | {"src_seq": 21, "req_gbn": "직거래"}
    assert load_batch(warehouse, *BATCH, new_record, updated_record).stored_rows == 11
    assert sorted(collect_tuples(read_side_table(warehouse, "apt_trade"), "price")) == [
        (7,),
        (300000,),
        (300040,),
    ]


def test_empty_batch_only_creates_table_if_missing(warehouse):
    assert load_batch(warehouse).stored_rows == 0
    assert len(list_versions(warehouse)) == 1
    load_batch(warehouse)
    load_batch(warehouse, BATCH[-1])
    assert len(list_versions(warehouse)) == 1


def test_split_and_replayed_feed_produces_same_table(spark, awkward_dir, tmp_path):
    feed = sorted(read_table(awkward_dir, "raw_trades"), key=itemgetter("src_seq"))
    expected = by_hand.ReferenceSalesTable(read_table(awkward_dir, "apt_trade"))
    for record in feed:
        expected.load(record, record["load_ts"])
    warehouse = Warehouse(
        spark, str(tmp_path), read_input(spark, awkward_dir, "apt_trade")
    )
    for batch in (feed[:7], feed[7:400], feed[7:400], feed[400:]):
        load_batch(warehouse, *batch)
    assert_same_rows(warehouse.sales(), expected.values())
    assert_same_rows(load_batch(warehouse, *feed).sales, expected.values())


def test_rerun_after_partial_write_does_not_lose_or_duplicate_rows(warehouse):
    before = rows(load_batch(warehouse, *BATCH[:4]).sales)
    after = rows(load_batch(warehouse, *BATCH[2:]).sales)
    partial_version = list_versions(warehouse)[-1]
    max(Path(f"{warehouse.sales_table.path}.log").glob("*.json")).unlink()
    next(partial_version.glob("deal_ym=202601/*.parquet")).unlink()
    assert_same_rows(warehouse.sales(), before)
    assert_same_rows(load_batch(warehouse, *BATCH[2:]).sales, after)


def test_views_reflect_later_loads_of_their_source_table_only(
    spark, warehouse, tmp_path
):
    warehouse.publish_views()
    assert spark.table(DETAIL_VIEW).isEmpty()
    load_batch(Warehouse(spark, warehouse.root), *BATCH)
    load_batch(Warehouse(spark, str(tmp_path / "other")), BATCH[0])
    row_counts = [
        spark.table(view).count() for view in (DETAIL_VIEW, SUMMARY_VIEW, RANK_VIEW)
    ]
    assert row_counts == [8, 5, 8]


def test_views_match_marts_after_load_from_another_session(
    spark, awkward_dir, tmp_path, monkeypatch
):
    history_df = read_input(spark, awkward_dir, "apt_trade")
    root = str(tmp_path)
    warehouse = Warehouse(spark, root, history_df, "housing")
    reader = spark.newSession()
    warehouse.publish_views()
    attach(reader, root)
    assert_same_rows(reader.table(f"housing.{SALES_VIEW}"), history_df)

    writer = Warehouse(spark.newSession(), root)
    assert load_batch(writer, *BATCH).stored_rows > history_df.count()
    load_batch(writer, make_raw_record(req_gbn="직거래"))
    monkeypatch.setattr("flatledger.sources.tables.MAX_MOVED_SECTIONS", 0)
    load_batch(writer, BATCH[2] | {"req_gbn": "직거래"})
    assert writer.sales_table.superseded_folders()
    for path in find_superseded_paths(spark, root):
        expired_path = Path(path.removeprefix("file:"))
        (shutil.rmtree if expired_path.is_dir() else Path.unlink)(expired_path)

    detail_df = marts.build_trade_detail(warehouse.sales())
    expected = {
        SALES_VIEW: warehouse.sales(),
        DETAIL_VIEW: detail_df,
        SUMMARY_VIEW: marts.monthly_summary(detail_df),
        RANK_VIEW: marts.build_price_rank(detail_df),
    }
    for name, mart_df in expected.items():
        for view_df in (
            spark.table(name),
            reader.table(name),
            reader.table(f"housing.{name}"),
        ):
            assert view_df.dtypes == mart_df.dtypes
            assert_same_rows(view_df, mart_df, tolerance=0)


def test_views_preserve_stored_year_and_month_when_deal_date_differs(spark, tmp_path):
    mismatched_sales = [
        make_stored_sale(floor=1, deal_month="1"),
        make_stored_sale(floor=2, deal_year=1999),
    ]
    history_df = make_input_df(
        spark, "apt_trade", [make_stored_sale(), *mismatched_sales]
    )
    warehouse = Warehouse(spark, str(tmp_path), history_df)
    warehouse.publish_views()
    assert_same_rows(spark.table(SALES_VIEW), history_df)
    load_batch(
        warehouse, make_raw_record(day="2025-01-05", floor="1", req_gbn="직거래")
    )
    assert collect_tuples(
        spark.table(DETAIL_VIEW).where("deal_month = '1'"), "req_gbn"
    ) == [("직거래",)]
    assert spark.table(SALES_VIEW).count() == 3


def test_attach_requires_published_views(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        attach(spark, warehouse.root)


def test_catalog_views_of_empty_table_preserve_schema(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="vacant")
    warehouse.publish_views()
    assert spark.table(f"vacant.{SALES_VIEW}").dtypes == warehouse.sales().dtypes
    assert spark.table(f"vacant.{RANK_VIEW}").isEmpty()
    load_batch(warehouse, BATCH[0])
    assert spark.table(f"vacant.{RANK_VIEW}").count() == 1


def test_create_sales_table_is_idempotent(spark, tmp_path):
    history_df = make_input_df(
        spark, "apt_trade", [make_stored_sale(), make_stored_sale("1000-01-01")]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), history_df)
    warehouse.create_sales_table()
    assert_same_rows(warehouse.sales(), history_df)
    load_batch(warehouse, BATCH[0])
    warehouse.create_sales_table()
    assert warehouse.sales().count() == 3


@pytest.mark.parametrize(
    "second", [make_stored_sale(dong="나동"), make_stored_sale(floor=None)]
)
def test_history_with_duplicate_or_null_key_is_rejected(spark, tmp_path, second):
    history_df = make_input_df(spark, "apt_trade", [make_stored_sale(), second])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), history_df)
    with pytest.raises(KeyConstraintError):
        warehouse.create_sales_table()
    with pytest.raises(KeyConstraintError):
        load_batch(warehouse, BATCH[0])
    report_df = load.load_onto_history(
        warehouse, "test", make_input_df(spark, "raw_trades", BATCH)
    )
    null_key_count, duplicate_key_count = (
        len(read_side_table(warehouse, f"quarantine/history/{name}"))
        for name in ("keyless_rows", "repeated_keys")
    )
    assert collect_tuples(report_df, *report_df.columns) == [
        ("refused", 2, null_key_count, duplicate_key_count, 0)
    ]
    assert null_key_count + duplicate_key_count == 1 and not list_versions(warehouse)


def test_failed_batch_writes_no_rows(spark, warehouse):
    failed_records = [
        make_raw_record(1, dong="나동"),
        make_raw_record(3, req_gbn=""),
        make_raw_record(4, floor="1"),
    ]
    raw_df = make_input_df(
        spark,
        "raw_trades",
        [*failed_records, BATCH[-1], make_raw_record(2, batch_id=2)],
    )
    load.load_whole_batches(warehouse, "test", raw_df)
    assert collect_tuples(warehouse.sales(), "dong", "req_gbn") == [
        ("가동", "중개거래")
    ]


def test_incremental_load_report_reads_only_affected_months(spark, warehouse):
    load_batch(warehouse, *BATCH)
    raw_df = make_input_df(
        spark, "raw_trades", [BATCH[2], make_raw_record(20, "2025-12-02")]
    )
    assert collect_tuples(warehouse.sales_facing(raw_df), "deal_month") == [("12",)] * 2
    report_df = load.load_whole_batches(warehouse, "test", raw_df)
    assert collect_tuples(report_df, "status", "record_count", "inserted") == [
        ("loaded", 2, 1)
    ]


def test_every_record_is_either_valid_or_rejected(spark, warehouse):
    valid_df, rejected_df = load.split_valid_and_rejected(
        warehouse, "test", make_input_df(spark, "raw_trades", BATCH)
    )
    src_seqs = collect_tuples(valid_df, "src_seq") + collect_tuples(
        rejected_df, "src_seq"
    )
    assert sorted(src_seqs) == collect_tuples(BATCH, "src_seq")


def test_stored_summary_is_consistent_when_refreshed_before_or_after_load(
    spark, warehouse
):
    first_df = make_input_df(spark, "raw_trades", BATCH[3:6])
    second_df = make_input_df(spark, "raw_trades", BATCH[5:])
    load_batch(warehouse, *BATCH[:3])
    for _ in range(2):
        assert (
            collect_tuples(refresh_summary(warehouse, first_df), "added_trades")
            == [(1,)] * 3
        )
    load_batch(warehouse, *BATCH[3:])
    assert refresh_summary(warehouse, second_df).isEmpty()
    expected = by_hand.monthly_summary(rows(warehouse.sales()))
    assert_same_rows(get_or_create_summary_table(warehouse).read(), expected)


def test_summary_does_not_double_count_sale_with_unpadded_month(spark, tmp_path):
    history_df = make_input_df(
        spark, "apt_trade", [make_stored_sale("2026-01-05", deal_month="1")]
    )
    raw_df = make_input_df(spark, "raw_trades", [make_raw_record(day="2026-01-05")])
    assert refresh_summary(
        Warehouse(spark, str(tmp_path), history_df), raw_df
    ).isEmpty()


def test_empty_extract_reports_failures_and_preserves_schema(spark, warehouse):
    responses_df = make_input_df(
        spark, "api_responses", [make_response(1), make_response(2, http_status=503)]
    )
    batch_df = extract.extract_batch(warehouse, "test", responses_df)
    assert batch_df.isEmpty() and {
        dict(batch_df.dtypes)[name] for name in RAW_COLUMNS
    } == {"string"}
    rejected = read_side_table(warehouse, "quarantine/test/responses")
    assert collect_tuples(rejected, "response_id", "status") == [(2, "http_error")]
    assert (
        collect_tuples(
            read_side_table(warehouse, "reports/test/batch_profile"), "total_rows"
        )
        == [(0,)] * 12
    )


def test_runs_with_invalid_bounds_are_quarantined(spark, warehouse, awkward_dir):
    extract.plan_requests(
        warehouse, "test", read_input(spark, awkward_dir, "fetch_runs")
    )
    problems = sorted(
        collect_tuples(
            read_side_table(warehouse, "quarantine/test/runs"), "run_id", "problem"
        )
    )
    expected = ["reversed_bounds", *["malformed_bound"] * 3, "missing_bound"]
    assert [problem for _, problem in problems] == expected


def test_live_backfill_tolerates_failed_requests_and_resumes(spark, warehouse):
    log_path = warehouse.response_log

    def make_fetcher(behaviour):
        return extract.make_service_fetcher(
            fake_service.make_endpoint(behaviour), log_path, NO_WAIT_POLICY
        )

    districts = ["11110", "00500"]
    reports = runs.backfill(
        warehouse, make_fetcher(fake_service.flaky), districts, "202512", "202601"
    )
    assert (
        collect_tuples(reports["monthly_summary"], "sgg_nm", "trade_count")
        == [("종로구", 5)] * 2
    )
    logged_df = spark.read.schema(RESPONSES_SCHEMA).parquet(log_path)
    assert logged_df.count() == 2 + 6
    (backfill_dir,) = Path(warehouse.path("quarantine")).glob("backfill-*")
    failed_requests = read_side_table(
        warehouse, f"quarantine/{backfill_dir.name}/requests"
    )
    assert (
        collect_tuples(failed_requests, "lawd_cd", "calls_made", "last_status")
        == [("00500", 3, "http_error")] * 2
    )

    assert (
        runs.resume(
            warehouse, "resume", make_fetcher(fake_service.healthy), logged_df
        ).stored_rows
        == 20
    )
    assert spark.read.schema(RESPONSES_SCHEMA).parquet(log_path).count() == 2 + 6 + 2
    assert not read_side_table(warehouse, "quarantine/resume/requests")


def test_backfill_interrupted_before_first_response_can_resume(warehouse):
    def interrupted_fetch(requests):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        runs.backfill(warehouse, interrupted_fetch, ["11110"], "202601", "202601")
    service = fake_service.make_endpoint(fake_service.healthy)
    fetch = extract.make_service_fetcher(
        service, warehouse.response_log, NO_WAIT_POLICY
    )
    for _ in range(2):
        resumed = runs.resume(warehouse, "resume", fetch, warehouse.logged_responses())
        assert (resumed.stored_rows, warehouse.logged_responses().count()) == (5, 1)


def run_live_fetch(warehouse, months=None):
    """Return a fetcher backed by a healthy fake service.

    If ``months`` is given, the fetcher logs responses for only those months and then raises
    ``InterruptedError``.
    """
    service = fake_service.make_endpoint(fake_service.healthy)
    fetch = extract.make_service_fetcher(
        service, warehouse.response_log, NO_WAIT_POLICY
    )

    def interrupted_fetch(requests):
        fetch(requests.where(requests["deal_ymd"].isin(months)))
        raise InterruptedError

    return interrupted_fetch if months else fetch


@pytest.mark.parametrize(
    "fetched", [["202511", "202512"], ["202511", "202512", "202601"]]
)
def test_backfill_interrupted_before_load_matches_uninterrupted_run(
    spark, tmp_path, fetched
):
    baseline, interrupted = (
        Warehouse(spark, str(tmp_path / name)) for name in ("one", "other")
    )
    for warehouse in (baseline, interrupted):
        load_batch(
            warehouse,
            make_raw_record(day="2025-11-05", floor="1", req_gbn="to be revised"),
        )
    runs.backfill(baseline, run_live_fetch(baseline), ["11110"], "202511", "202601")
    with pytest.raises(InterruptedError):
        runs.backfill(
            interrupted,
            run_live_fetch(interrupted, fetched),
            ["11110"],
            "202511",
            "202601",
        )
    runs.resume(
        interrupted,
        "resume",
        run_live_fetch(interrupted),
        interrupted.logged_responses(),
    )

    assert interrupted.logged_responses().count() == 3
    assert_same_rows(
        interrupted.sales().drop("created_at"), baseline.sales().drop("created_at")
    )
    for report in ("reports/monthly_summary", "reports/top_per_region"):
        assert read_side_table(interrupted, report) == read_side_table(baseline, report)


def test_resuming_old_run_inserts_sales_without_overwriting_newer_data(warehouse):
    with pytest.raises(InterruptedError):
        runs.backfill(
            warehouse,
            run_live_fetch(warehouse, ["202601"]),
            ["11110"],
            "202601",
            "202601",
        )
    load_batch(warehouse, make_raw_record(floor="1", req_gbn="직거래"))
    for _ in range(2):
        runs.resume(
            warehouse, "resume", run_live_fetch(warehouse), warehouse.logged_responses()
        )
    deal_types = sorted(collect_tuples(warehouse.sales(), "floor", "req_gbn"))
    assert deal_types == [
        (1, "직거래"),
        *((floor, "중개거래") for floor in range(2, 6)),
    ]
    assert len(list_versions(warehouse)) == 2


def test_loading_another_district_does_not_block_updates_from_resumed_run(warehouse):
    load_batch(warehouse, make_raw_record(floor="1", req_gbn="to be revised"))
    with pytest.raises(InterruptedError):
        runs.backfill(
            warehouse,
            run_live_fetch(warehouse, ["202601"]),
            ["11110"],
            "202601",
            "202601",
        )
    load_batch(warehouse, make_raw_record(lawd_cd="11170", req_gbn="직거래"))
    runs.resume(
        warehouse, "resume", run_live_fetch(warehouse), warehouse.logged_responses()
    )
    deal_types = sorted(collect_tuples(warehouse.sales(), "lawd_cd", "req_gbn"))
    assert deal_types == [("11110", "중개거래")] * 5 + [("11170", "직거래")]


def test_profile_backfill_loads_no_rows(warehouse):
    service = fake_service.make_endpoint(fake_service.flaky)
    fetch = extract.make_service_fetcher(
        service, warehouse.response_log, NO_WAIT_POLICY
    )
    profiles = runs.profile_backfill(
        warehouse, fetch, ["11110", "00500"], "202512", "202601"
    )
    fetch_profile_df = profiles["fetch_profile"].orderBy("position")
    columns = ("lawd_cd", "failed_requests", "calls", "record_count")
    assert collect_tuples(fetch_profile_df, *columns) == [
        ("11110", 0, 2, 10),
        ("00500", 2, 6, 0),
    ]
    assert not warehouse.sales_table.exists()
    assert (
        runs.resume(
            warehouse, "resume", fetch, warehouse.logged_responses()
        ).stored_rows
        == 0
    )


def test_resume_completes_paginated_request_from_next_page(spark, warehouse):
    pages = [
        make_response(1, ["<item/>"] * 1000),
        make_response(2, [make_item_xml()], page_no=2),
    ]
    bounds = {"lawd_cd_list": ["11110"], "start_ymd": "202601", "end_ymd": "202601"}
    interrupted_runs_df = make_input_df(
        spark, "fetch_runs", [{"run_id": 1, "run_kind": "backfill", **bounds}]
    )
    fetch = extract.make_archive_fetcher(make_input_df(spark, "api_responses", pages))
    logged_df = make_input_df(spark, "api_responses", pages[:1])
    resumed = runs.resume(warehouse, "resume", fetch, logged_df, interrupted_runs_df)
    assert sorted(collect_tuples(resumed.raw, "response_id")) == [(1,)] * 1000 + [(2,)]
    assert not read_side_table(warehouse, "quarantine/resume/requests")


def test_backfill_accepts_empty_range_but_rejects_malformed_bound(spark, warehouse):
    fetch = extract.make_archive_fetcher(
        make_input_df(spark, "api_responses", [make_response(1, [make_item_xml()])])
    )
    reports = runs.backfill(warehouse, fetch, ["11110"], "202602", "202601")
    assert reports["top_per_region"].isEmpty()
    with pytest.raises(ValueError, match="YYYYMM"):
        runs.backfill(warehouse, fetch, ["11110"], "2026-1", "202601")


def test_refresh_stages_can_be_retried_independently(spark, warehouse):
    run_time = datetime(2026, 2, 1, 6, 0, 0, 7)
    archive = [
        make_response(
            1, [make_item_xml(), make_item_xml(dealDay="32")], lawd_cd="03110"
        ),
        make_response(
            2, [make_item_xml(floor="1")], lawd_cd="03110", deal_ymd="202512"
        ),
    ]
    fetch = extract.make_archive_fetcher(make_input_df(spark, "api_responses", archive))

    def make_refresh():
        return runs.Refresh.at(Warehouse(spark, warehouse.root), run_time, ["03110"])

    with pytest.raises(FileNotFoundError):
        make_refresh().load()
    for _ in range(2):
        make_refresh().extract(fetch)
        stored = collect_tuples(
            make_refresh().load().sales, "lawd_cd", "deal_month", "created_at"
        )
        assert stored == [("03110", "01", run_time)]
    make_refresh().publish()
    assert collect_tuples(spark.table(SUMMARY_VIEW), "sgg_nm", "trade_count") == [
        ("03110", 1)
    ]
    assert collect_tuples(
        read_side_table(warehouse, f"quarantine/{make_refresh().name}/records"),
        "item_no",
    ) == [(2,)]

    retried = runs.Refresh.at(warehouse, run_time)
    runs.Refresh.at(warehouse, run_time, ["99999"]).publish()
    assert collect_tuples(warehouse.run_log.read(), "lawd_cd_list") == [(["03110"],)]
    assert collect_tuples(retried.runs, "lawd_cd_list") == [(["03110"],)]
