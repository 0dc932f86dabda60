"""Audits of the response log: coverage gaps and changes between fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    posexplode,
    when,
)

from flatledger.functions.dates import month_label, month_number
from flatledger.functions.numbers import sum_if
from flatledger.operators.cleaning import get_valid_records
from flatledger.operators.ordering import with_previous_sequence
from flatledger.operators.requests import find_pending_requests
from flatledger.schemas import SALE_KEY
from flatledger.sources.responses import (
    classify_responses,
    get_classified_calls,
    is_accepted,
    extract_raw_records,
    unpack_responses,
)
from flatledger.sources.scratch import materialize

_DISTRICT_MONTH_KEY = ["lawd_cd", "deal_ymd"]
_SNAPSHOT_KEY = [*_DISTRICT_MONTH_KEY, "run_id"]


def fetch_coverage(
    districts: DataFrame, responses: DataFrame, trades: DataFrame
) -> DataFrame:
    """Count API calls and stored rows for every registered district and every requested month.

    ``later_page_items`` counts the records that would be missed without pagination.
    """
    call_stats = (
        classify_responses(
            responses.select(
                *_DISTRICT_MONTH_KEY, "page_no", "fetched_at", "http_status", "body"
            )
        )
        .groupBy(*_DISTRICT_MONTH_KEY)
        .agg(
            count("*").alias("calls"),
            count_if(is_accepted()).alias("accepted_calls"),
            F.max(when(is_accepted(), col("fetched_at"))).alias("last_accepted_at"),
            sum_if(col("page_no") > 1, "item_count").alias("later_page_items"),
        )
    )
    stored_counts = (
        trades.groupBy("lawd_cd", month_number("deal_date").alias("deal_ymd"))
        .agg(count("*").alias("stored_rows"))
        .withColumn("deal_ymd", month_label("deal_ymd", separator=""))
    )
    # The district list is small and fixed, so collect it into one array and explode it per month.
    district_codes = districts.agg(collect_list("lawd_cd")).scalar()
    district_months = (
        responses.select("deal_ymd")
        .distinct()
        .withColumn("lawd_cd", explode(district_codes))
    )
    return (
        district_months.join(call_stats, _DISTRICT_MONTH_KEY, "left")
        .join(stored_counts, _DISTRICT_MONTH_KEY, "left")
        .fillna(0)
    )


def refetch_diff(responses: DataFrame) -> DataFrame:
    """Count sales added, removed and retained between consecutive snapshots of a district-month.

    Each sale is assigned to both its own run and the next one, so a single group-by can compare
    the two snapshots.
    """
    projected = responses.select(*_SNAPSHOT_KEY, "response_id", "http_status", "body")
    unpacked = materialize(unpack_responses(projected), "items")
    snapshots = unpacked.where(is_accepted()).select(*_SNAPSHOT_KEY).distinct()
    run_pairs = with_previous_sequence(
        snapshots, _DISTRICT_MONTH_KEY, "run_id", "previous_run_id"
    )
    run_pairs = materialize(run_pairs.where(isnotnull("previous_run_id")), "refetches")

    exploded_pairs = run_pairs.select(
        *_DISTRICT_MONTH_KEY,
        col("run_id").alias("step"),
        posexplode(array("previous_run_id", "run_id")).alias("is_later", "run_id"),
    )
    sales = get_valid_records(extract_raw_records(unpacked, "run_id", "deal_ymd"))
    in_previous = col("earliest") == 0
    in_current = col("latest") == 1
    diff_counts = (
        sales.join(exploded_pairs, _SNAPSHOT_KEY)
        .groupBy(*SALE_KEY, "deal_ymd", "step")
        .agg(F.min("is_later").alias("earliest"), F.max("is_later").alias("latest"))
        .groupBy(*_DISTRICT_MONTH_KEY, col("step").alias("run_id"))
        .agg(
            count_if(~in_previous).alias("added"),
            count_if(~in_current).alias("removed"),
            count_if(in_previous & in_current).alias("kept"),
        )
    )
    return run_pairs.join(diff_counts, _SNAPSHOT_KEY, "left").fillna(0)


def withdrawn_sales(responses: DataFrame) -> DataFrame:
    """Find previously fetched sales missing from their district-month's latest complete fetch.

    The API drops cancelled or corrected sales, but loads never delete, so these rows still count
    in the marts. Fetches that failed or stopped on any page are inconclusive and are ignored,
    as are responses with neither a result code nor items, such as gateway errors.
    """
    projected = responses.select(
        *_SNAPSHOT_KEY, "page_no", "response_id", "http_status", "body"
    )
    unpacked = materialize(unpack_responses(projected), "items")
    calls = get_classified_calls(unpacked).where(
        (col("result_code") != "") | (col("item_count") > 0)
    )
    fetches = calls.select(*_SNAPSHOT_KEY).distinct()
    complete_fetches = fetches.join(
        find_pending_requests(fetches, calls), _SNAPSHOT_KEY, "left_anti"
    )
    latest_runs = complete_fetches.groupBy(*_DISTRICT_MONTH_KEY).agg(
        F.max("run_id").alias("checked_run_id")
    )
    return (
        get_valid_records(extract_raw_records(unpacked, "run_id", "deal_ymd"))
        .groupBy(*SALE_KEY, "deal_ymd")
        .agg(F.max("run_id").alias("last_seen_run_id"))
        .join(materialize(latest_runs, "checks"), _DISTRICT_MONTH_KEY)
        .where(col("last_seen_run_id") < col("checked_run_id"))
        .select(*SALE_KEY, "deal_ymd", "last_seen_run_id", "checked_run_id")
    )
