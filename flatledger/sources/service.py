"""Scan the sales service from the executors, either live or by replaying a response log.

Both scans share the same pagination and retry logic and return one row per call, with the response
log columns plus ``status``, ``item_count`` and ``is_final``.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatledger.schemas import (
    BOOLEAN,
    INT,
    REQUEST_KEY,
    RESPONSES_SCHEMA,
    TEXT,
    make_schema,
)
from flatledger.sources.paging import (
    MAX_CONNECTIONS,
    Endpoint,
    ScanPolicy,
    recorded_caller,
    scan_batches,
)
from flatledger.sources.responses import classify_responses, explode_expected_pages

CALLS_SCHEMA = StructType(
    [*RESPONSES_SCHEMA, *make_schema(status=TEXT, item_count=INT, is_final=BOOLEAN)]
)


def get_start_page(requests: DataFrame) -> Column:
    """Return each request's start page: ``next_page`` if that column exists, otherwise 1."""
    return col("next_page") if "next_page" in requests.columns else lit(1)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by key, keeping the lowest start page as ``next_page``."""
    return requests.groupBy(*REQUEST_KEY).agg(
        F.min(get_start_page(requests)).alias("next_page")
    )


def _scan(requests: DataFrame, connect: Callable, policy: ScanPolicy) -> DataFrame:
    scan_fn = partial(
        scan_batches,
        connect=connect,
        policy=policy,
        schema=to_arrow_schema(CALLS_SCHEMA),
    )
    return requests.mapInArrow(scan_fn, CALLS_SCHEMA)


def scan_live(
    requests: DataFrame,
    endpoint: Endpoint,
    policy: ScanPolicy = ScanPolicy(),
    connections: int = 4,
) -> DataFrame:
    """Call the service for each distinct request, using ``connections`` parallel tasks.

    A request starts at ``next_page`` if that column exists. Each task's delay is scaled so that the
    combined request rate stays within the policy's limit. Every action on the result calls the
    service again, so write it once and read from the written copy.
    """
    if not 1 <= connections <= MAX_CONNECTIONS:
        raise ValueError(f"connections must lie between 1 and {MAX_CONNECTIONS}")
    partitioned_requests = deduplicate_requests(requests).repartition(connections)
    return _scan(
        partitioned_requests,
        endpoint.caller,
        replace(policy, pause=policy.pause * connections),
    )


def scan_recorded(
    responses: DataFrame,
    policy: ScanPolicy = ScanPolicy(),
    requests: DataFrame | None = None,
) -> DataFrame:
    """Replay ``requests`` (default: all logged requests) against a response log without delays.

    A call logged more than once gets its first response. Bodies are classified and dropped before
    the shuffle, and only the first page and pages following a full page are reachable. A request's
    recording is therefore a few values per thousand records, regardless of its logged call count.
    """
    response = struct(
        "response_id", "http_status", "error_kind", "status", "item_count"
    )
    first_responses = [
        F.min(when((col("ahead") == 0) & (col("attempt") == attempt), response))
        for attempt in range(1, policy.max_attempts + 1)
    ]
    is_reachable = (col("page") == 1) | (col("ahead") == 1)
    recording = collect_list(when(is_reachable, struct("page", "answers")))
    recordings = (
        classify_responses(responses.drop("fetched_at"))
        .select("*", explode_expected_pages(policy.page_size))
        .groupBy(*REQUEST_KEY, "page")
        .agg(array(*first_responses).alias("answers"), F.max("ahead").alias("ahead"))
        .groupBy(*REQUEST_KEY)
        .agg(recording.alias("recording"), lit(1).alias("next_page"))
    )
    if requests is not None:
        recorded_responses = recordings.drop("next_page")
        recordings = deduplicate_requests(requests).join(
            recorded_responses, list(REQUEST_KEY), "left"
        )
    no_delay_policy = replace(
        policy, pause=0, wait_after_bad_status=0, wait_after_no_answer=0
    )
    return _scan(recordings, recorded_caller, no_delay_policy)


def summarize_page_outcomes(calls: DataFrame) -> DataFrame:
    """Return one row per requested page with its attempt count and final outcome."""
    return calls.where("is_final").select(
        *REQUEST_KEY,
        "page_no",
        col("attempt").alias("attempts"),
        "response_id",
        "status",
        "item_count",
    )
