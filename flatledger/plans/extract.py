"""Extract stage: plan the requests for each run, fetch responses and parse them into records."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from flatledger.operators.profiling import batch_profile, fetch_profile, count_by_region
from flatledger.operators.requests import (
    LOOKBACK_DAYS,
    find_pending_requests,
    build_request_grid,
    find_invalid_runs,
)
from flatledger.plans.warehouse import Warehouse
from flatledger.runtime import run_concurrently, meanwhile
from flatledger.schemas import REQUEST_KEY, RESPONSES_SCHEMA
from flatledger.sources.paging import Endpoint, ScanPolicy
from flatledger.sources.responses import (
    classify_responses,
    get_classified_calls,
    extract_raw_records,
    get_rejected_responses,
    unpack_responses,
)
from flatledger.sources.scratch import materialize, create_scratch_dir, scratch_scope
from flatledger.sources.service import deduplicate_requests, scan_live, scan_recorded

log = logging.getLogger(__name__)

# Takes a DataFrame of requests and returns rows in the response log schema.
Fetcher = Callable[[DataFrame], DataFrame]


def make_service_fetcher(
    endpoint: Endpoint,
    log_path: str,
    policy: ScanPolicy = ScanPolicy(),
    connections: int = 4,
) -> Fetcher:
    """Create a fetcher that calls the live service and appends every call to ``log_path``.

    Responses are persisted before they are read, so downstream steps never call the service again.
    They are written per month, so an interruption or executor failure loses at most one month.
    """

    def fetch(requests: DataFrame) -> DataFrame:
        spark = requests.sparkSession
        scratch_dir = create_scratch_dir(spark, "responses")
        reader = spark.read.schema(RESPONSES_SCHEMA)
        months = sorted(requests.select("deal_ymd").distinct().collect())
        for index, (month,) in enumerate(months):
            month_requests = requests.where(col("deal_ymd") == month)
            calls = scan_live(month_requests, endpoint, policy, connections).select(
                RESPONSES_SCHEMA.names
            )
            calls.write.parquet(f"{scratch_dir}/{index}")
            reader.parquet(f"{scratch_dir}/{index}").write.mode("append").parquet(
                log_path
            )
        return reader.parquet(scratch_dir, recursiveFileLookup=True)

    return fetch


def make_log_fetcher(responses: DataFrame) -> Fetcher:
    """Create a fetcher that returns the responses logged for each request by its own run."""
    return lambda requests: responses.join(requests, list(REQUEST_KEY), "left_semi")


def make_archive_fetcher(responses: DataFrame) -> Fetcher:
    """Create a fetcher that returns responses logged by any run for the same district and month."""

    def fetch(requests: DataFrame) -> DataFrame:
        unique_requests = deduplicate_requests(requests)
        matched = responses.drop("run_id").join(
            unique_requests, ["lawd_cd", "deal_ymd"]
        )
        return matched.where(col("page_no") >= col("next_page")).select(
            responses.columns
        )

    return fetch


def make_replay_fetcher(
    responses: DataFrame, policy: ScanPolicy = ScanPolicy()
) -> Fetcher:
    """Create a fetcher that replays a response log page by page. Unrecorded calls time out."""

    def fetch(requests: DataFrame) -> DataFrame:
        calls = materialize(scan_recorded(responses, policy, requests), "calls")
        unmatched_calls = calls.where(isnull("response_id")).select(responses.columns)
        return responses.join(calls, "response_id", "left_semi").unionByName(
            unmatched_calls
        )

    return fetch


def plan_requests(
    warehouse: Warehouse, run: str, runs: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Write the requests for ``runs`` to staging and quarantine runs with invalid bounds."""
    with meanwhile(
        warehouse.spark,
        lambda: warehouse.quarantine(run, "runs", find_invalid_runs(runs)),
    ):
        return warehouse.save(
            f"staging/{run}/requests", build_request_grid(runs, lookback_days)
        )


@scratch_scope()
def plan_resume(
    warehouse: Warehouse, run: str, runs: DataFrame, responses: DataFrame
) -> DataFrame:
    """Write the pending requests for ``runs`` to staging so any :data:`Fetcher` can resume them."""
    requests = materialize(build_request_grid(runs), "requests")
    calls = classify_responses(make_log_fetcher(responses)(requests))
    return warehouse.save(
        f"staging/{run}/requests", find_pending_requests(requests, calls)
    )


@contextmanager
def extracted_records(
    warehouse: Warehouse,
    run: str,
    responses: DataFrame,
    requests: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the raw records in ``responses``, with ``run_id`` and ``fetched_at``.

    Each response body is parsed once. Failures are non-fatal: rejected or malformed responses and
    any incomplete ``requests`` are quarantined concurrently with the ``with`` block.
    """
    with _unpack_and_report(warehouse, run, responses, requests) as unpacked:
        yield extract_raw_records(unpacked, "run_id", "fetched_at")


@contextmanager
def _unpack_and_report(
    warehouse: Warehouse, run: str, responses: DataFrame, requests: DataFrame | None
) -> Iterator[DataFrame]:
    unpacked = materialize(unpack_responses(responses), "items")

    def quarantine_responses() -> None:
        warehouse.quarantine(run, "responses", get_rejected_responses(unpacked))

    def quarantine_requests() -> None:
        warehouse.quarantine(
            run,
            "requests",
            find_pending_requests(requests, get_classified_calls(unpacked)),
        )

    tasks = (
        [quarantine_responses]
        if requests is None
        else [quarantine_responses, quarantine_requests]
    )
    with meanwhile(warehouse.spark, *tasks):
        yield unpacked


@scratch_scope()
def extract_batch(warehouse: Warehouse, run: str, responses: DataFrame) -> DataFrame:
    """Write the raw records in ``responses``, with their column profile and counts per district."""
    with extracted_records(warehouse, run, responses) as records:
        return _save_batch(warehouse, run, records)["records"]


@scratch_scope()
def profile_runs(
    warehouse: Warehouse, run: str, fetch: Fetcher, runs: DataFrame
) -> dict[str, DataFrame]:
    """Fetch and profile the data for ``runs`` without modifying the sales table or any view.

    Returns the ``records``, their ``batch_profile`` and ``region_counts``, and the
    ``fetch_profile`` of each run and district.
    """
    requests = plan_requests(warehouse, run, runs)
    with _unpack_and_report(warehouse, run, fetch(requests), requests) as unpacked:
        records = extract_raw_records(unpacked, "run_id", "fetched_at")
        return _save_batch(
            warehouse, run, records, fetch_profile=fetch_profile(requests, unpacked)
        )


def _save_batch(
    warehouse: Warehouse, run: str, records: DataFrame, **reports: DataFrame
) -> dict[str, DataFrame]:
    reports |= {
        "batch_profile": batch_profile(records),
        "region_counts": count_by_region(records),
    }
    results = run_concurrently(
        warehouse.spark,
        partial(warehouse.save, f"staging/{run}/records", records),
        *(
            partial(warehouse.save, f"reports/{run}/{name}", df)
            for name, df in reports.items()
        ),
        lambda: log.info("Extracted %d records", records.count()),
    )
    return dict(zip(["records", *reports], results))
