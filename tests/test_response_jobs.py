"""Compare the XML-parsing queries with row-by-row reference implementations."""

from collections import Counter
from itertools import count, pairwise
from operator import itemgetter

import pytest

from flatledger.audits import queries as audits
from flatledger.plans import queries as jobs
from flatledger.plans.sql import REQUEST_GRID_SQL
from flatledger.schemas import RAW_COLUMNS, REQUEST_KEY, SALE_KEY
from flatledger.steps import queries as steps
from flatledger.streaming import queries as streams
from tests import by_hand
from tests.by_hand import ReferenceSalesTable, group_rows, request_of, get_run_requests
from tests.support import assert_same_rows, read_table, rows, run_sql, collect_tuples


@pytest.fixture
def responses(data_dir):
    log = sorted(read_table(data_dir, "api_responses"), key=itemgetter("response_id"))
    return [by_hand.classify_response(response) for response in log]


@pytest.fixture
def runs(data_dir):
    return read_table(data_dir, "fetch_runs")


@pytest.fixture
def trades(data_dir):
    return read_table(data_dir, "apt_trade")


def collect_requests(runs, kind=None):
    return set().union(
        *(get_run_requests(run) for run in runs if kind in (None, run["run_kind"]))
    )


def test_response_gate(spark, data_dir, responses):
    columns = ("response_id", "status", "result_code", "result_msg", "item_count")
    expected = [{name: response[name] for name in columns} for response in responses]
    assert len({response["status"] for response in responses}) == 5
    assert_same_rows(jobs.response_gate(spark, data_dir), expected)


def test_batch_extract(spark, data_dir, responses):
    expected = [record for response in responses for record in response["records"]]
    assert_same_rows(jobs.batch_extract(spark, data_dir), expected)


def replay_pages(request, recorded_responses):
    """Yield the page number, attempt count and final response for each page of a request."""
    timeout_response = {
        "response_id": None,
        "http_status": None,
        "error_kind": "timeout",
        "status": "transport_error",
        "item_count": 0,
        "records": [],
    }
    for page_no in count(1):
        for attempt in (1, 2, 3):
            response = recorded_responses.get(
                (*request, page_no, attempt), [timeout_response]
            )[0]
            is_non_retryable = response["error_kind"] not in ("timeout", "connection")
            if response["http_status"] == 200 or (
                response["http_status"] is None and is_non_retryable
            ):
                break
        yield page_no, attempt, response
        if response["item_count"] < 1000:
            break


def test_fetch_and_profile(spark, data_dir, responses):
    recorded_responses = group_rows(responses, *REQUEST_KEY, "page_no", "attempt")
    expected = []
    grid = rows(run_sql(data_dir, REQUEST_GRID_SQL))
    for (run_id, lawd_cd), requests in group_rows(grid, "run_id", "lawd_cd").items():
        fetches = [
            list(replay_pages(request_of(request), recorded_responses))
            for request in requests
        ]
        records = [
            record
            for pages in fetches
            for page in pages
            for record in page[2]["records"]
        ]
        counts = {
            "request_count": len(requests),
            "failed_requests": sum(
                pages[-1][2]["status"] != "accepted" for pages in fetches
            ),
            "calls": sum(attempts for pages in fetches for _, attempts, _ in pages),
            "record_count": len(records),
            "blank_cells": sum(
                record[name] == "" for record in records for name in RAW_COLUMNS
            ),
        }
        expected.append({"run_id": run_id, "lawd_cd": lawd_cd} | counts)
    expected.sort(key=lambda row: (-row["record_count"], row["lawd_cd"]))
    numbered = [
        row | {"position": position}
        for run_rows in group_rows(expected, "run_id").values()
        for position, row in enumerate(run_rows, 1)
    ]
    assert_same_rows(jobs.fetch_and_profile(spark, data_dir), numbered)


def test_api_scan(spark, data_dir, responses):
    recorded_responses = group_rows(responses, *REQUEST_KEY, "page_no", "attempt")
    expected = [
        dict(zip(REQUEST_KEY, request), page_no=page_no, attempts=attempts)
        | {name: response[name] for name in ("response_id", "status", "item_count")}
        for request in set(map(request_of, responses))
        for page_no, attempts, response in replay_pages(request, recorded_responses)
    ]
    assert_same_rows(jobs.api_scan(spark, data_dir), expected)


def test_extract_resume(spark, data_dir, responses, runs):
    pages = group_rows(responses, *REQUEST_KEY, "page_no")
    expected = []
    for request in collect_requests(runs):
        page_no = 1
        while any(call["item_count"] >= 1000 for call in pages[(*request, page_no)]):
            page_no += 1
        statuses = [call["status"] for call in pages[(*request, page_no)]]
        if "accepted" not in statuses:
            resume_state = {
                "next_page": page_no,
                "calls_made": len(statuses),
                "last_status": statuses[-1] if statuses else "not_requested",
            }
            expected.append(dict(zip(REQUEST_KEY, request)) | resume_state)
    assert_same_rows(jobs.extract_resume(spark, data_dir), expected)


def test_backfill_elt(spark, data_dir, responses, runs):
    reference_table = ReferenceSalesTable()
    backfill_requests = collect_requests(runs, "backfill")
    for response in responses:
        if request_of(response) in backfill_requests:
            reference_table.load_response(response)
    assert_same_rows(
        jobs.backfill_elt(spark, data_dir),
        by_hand.monthly_summary(reference_table.values()),
    )


def test_scheduled_refresh(spark, data_dir, responses, runs, trades):
    reference_table = ReferenceSalesTable(trades)
    scheduled_requests = collect_requests(runs, "scheduled")
    start_times = {run["run_id"]: run["started_at"] for run in runs}
    scheduled_responses = [
        response for response in responses if request_of(response) in scheduled_requests
    ]
    for response in sorted(
        scheduled_responses, key=lambda response: start_times[response["run_id"]]
    ):
        reference_table.load_response(response, start_times[response["run_id"]])
    assert_same_rows(jobs.scheduled_refresh(spark, data_dir), reference_table.values())


def test_extract_and_load(spark, data_dir, responses, trades):
    reference_table = ReferenceSalesTable(trades)
    expected = []
    for (run_id,), calls in sorted(group_rows(responses, "run_id").items()):
        outcomes = Counter(
            outcome for call in calls for outcome in reference_table.load_response(call)
        )
        expected.append(
            {
                "run_id": run_id,
                "extracted": outcomes.total(),
                "stored_rows": len(reference_table),
            }
            | {
                outcome: outcomes[outcome]
                for outcome in ("rejected", "inserted", "matched")
            }
        )
    assert_same_rows(jobs.extract_and_load(spark, data_dir), expected)


def test_fetch_coverage(spark, data_dir, responses, trades):
    calls = group_rows(responses, "lawd_cd", "deal_ymd")
    stored_counts = Counter(
        (sale["lawd_cd"], f"{sale['deal_date']:%Y%m}") for sale in trades
    )
    months = {response["deal_ymd"] for response in responses}
    expected = []
    for district in read_table(data_dir, "districts"):
        for month in months:
            district_month = district["lawd_cd"], month
            accepted = [
                call for call in calls[district_month] if call["status"] == "accepted"
            ]
            expected.append(
                {
                    "lawd_cd": district["lawd_cd"],
                    "deal_ymd": month,
                    "calls": len(calls[district_month]),
                    "accepted_calls": len(accepted),
                    "last_accepted_at": max(
                        (call["fetched_at"] for call in accepted), default=None
                    ),
                    "later_page_items": sum(
                        c["item_count"] for c in accepted if c["page_no"] > 1
                    ),
                    "stored_rows": stored_counts[district_month],
                }
            )
    assert_same_rows(audits.fetch_coverage(spark, data_dir), expected)


def test_refetch_diff(spark, data_dir, responses):
    def get_valid_sale_keys(calls):
        keys = {
            by_hand.get_sale_key(by_hand.clean(r))
            for call in calls
            for r in call["records"]
        }
        return {key for key in keys if None not in key}

    accepted = [response for response in responses if response["status"] == "accepted"]
    expected = []
    for (lawd_cd, deal_ymd), calls in group_rows(
        accepted, "lawd_cd", "deal_ymd"
    ).items():
        fetches = [
            (run, get_valid_sale_keys(run_calls))
            for (run,), run_calls in sorted(group_rows(calls, "run_id").items())
        ]
        for (previous_run_id, previous_keys), (run_id, current_keys) in pairwise(
            fetches
        ):
            expected.append(
                {
                    "lawd_cd": lawd_cd,
                    "deal_ymd": deal_ymd,
                    "run_id": run_id,
                    "previous_run_id": previous_run_id,
                    "added": len(current_keys - previous_keys),
                    "removed": len(previous_keys - current_keys),
                    "kept": len(previous_keys & current_keys),
                }
            )
    assert_same_rows(audits.refetch_diff(spark, data_dir), expected)


def test_withdrawn_sales(spark, data_dir, responses):
    def is_complete(calls):
        for page_no in count(1):
            sizes = [call["item_count"] for call in calls if call["page_no"] == page_no]
            if max(sizes, default=0) < 1000:
                return bool(sizes)

    accepted = [response for response in responses if response["status"] == "accepted"]
    conclusive_responses = [
        response
        for response in accepted
        if response["result_code"] or response["records"]
    ]
    expected = []
    for (_, deal_ymd), calls in group_rows(
        conclusive_responses, "lawd_cd", "deal_ymd"
    ).items():
        complete_runs = [
            run
            for (run,), run_calls in group_rows(calls, "run_id").items()
            if is_complete(run_calls)
        ]
        last_seen = {
            by_hand.get_sale_key(by_hand.clean(record)): call["run_id"]
            for call in sorted(calls, key=itemgetter("run_id"))
            for record in call["records"]
        }
        expected += [
            dict(zip(SALE_KEY, key), deal_ymd=deal_ymd)
            | {"last_seen_run_id": run_id, "checked_run_id": max(complete_runs)}
            for key, run_id in last_seen.items()
            if None not in key and complete_runs and run_id < max(complete_runs)
        ]
    assert expected
    assert_same_rows(audits.withdrawn_sales(spark, data_dir), expected)


def test_stream_response_ingest(spark, data_dir, responses):
    reference_table = ReferenceSalesTable()
    for response in responses:
        reference_table.load_response(response)
    assert_same_rows(
        streams.stream_response_ingest(spark, data_dir), reference_table.values()
    )


def test_stream_fetch_health(spark, data_dir, responses):
    for response in responses:
        response["hour"] = response["fetched_at"].replace(
            minute=0, second=0, microsecond=0
        )
    expected = []
    for (hour,), calls in group_rows(responses, "hour").items():
        statuses = Counter(call["status"] for call in calls)
        expected.append(
            {
                "hour_start": hour,
                "calls": len(calls),
                "retries": sum(call["attempt"] > 1 for call in calls),
                "accepted": statuses["accepted"],
                "api_errors": statuses["api_error"],
                "malformed": statuses["malformed"],
                "http_errors": statuses["http_error"],
                "transport_errors": statuses["transport_error"],
                "items": sum(call["item_count"] for call in calls),
            }
        )
    assert_same_rows(streams.stream_fetch_health(spark, data_dir), expected)


def test_individual_extract_steps(spark, awkward_dir):
    log = [
        by_hand.classify_response(response)
        for response in read_table(awkward_dir, "api_responses")
    ]
    expected_records = [
        record | {name: response[name] for name in ("run_id", "deal_ymd", "page_no")}
        for response in log
        for record in response["records"]
    ]
    assert_same_rows(steps.record_project(spark, awkward_dir), expected_records)

    items = rows(steps.xml_items(spark, awkward_dir))
    assert {None, ""} < {item["dong"] for item in items}
    stripped = [item | {"dong": (item["dong"] or "").strip()} for item in items]
    columns = ("response_id", "item_no", "dong")
    assert sorted(collect_tuples(stripped, *columns)) == sorted(
        collect_tuples(expected_records, *columns)
    )

    texts = rows(steps.clean_text(spark, awkward_dir))
    assert all(row["value"] == (row["text"] or "").strip() for row in texts)
    assert sum(row["row_count"] for row in texts) == 4 * len(items)

    amounts = rows(steps.strip_thousands(spark, awkward_dir))
    assert dict(collect_tuples(amounts, "text", "row_count")) == Counter(
        item["price"] for item in items
    )
    assert all(
        row["value"] == (row["text"] and row["text"].replace(",", ""))
        for row in amounts
    )
