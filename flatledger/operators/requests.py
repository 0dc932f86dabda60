"""Generate the requests for extract runs and identify those still pending."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from flatledger.functions.dates import (
    lookback_start,
    month_label,
    month_number,
    month_range,
    parse_ymd,
)
from flatledger.schemas import REQUEST_KEY
from flatledger.sources.paging import PAGE_SIZE
from flatledger.sources.responses import is_accepted, explode_expected_pages
from flatledger.sources.service import get_start_page

BACKFILL = "backfill"
SCHEDULED = "scheduled"
LOOKBACK_DAYS = 30


def with_month_bounds(runs: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Add the month numbers ``first_month`` and ``last_month``, null where a bound is invalid.

    Scheduled runs use a lookback window from their start time; other runs use explicit bounds.
    """
    is_scheduled = col("run_kind") == SCHEDULED
    started_at = col("started_at")
    first = when(is_scheduled, lookback_start(started_at, lookback_days))
    last = when(is_scheduled, month_number(started_at))
    return runs.withColumns(
        {
            "first_month": first.otherwise(parse_ymd(col("start_ymd"))),
            "last_month": last.otherwise(parse_ymd(col("end_ymd"))),
        }
    )


def build_request_grid(
    runs: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build one request per run, district and month, numbered by district list order then month."""
    first = col("first_month")
    last = col("last_month")
    month = col("month")
    districts = posexplode(array_compact("lawd_cd_list")).alias("index", "lawd_cd")
    return (
        with_month_bounds(runs, lookback_days)
        .select("run_id", first, last, districts)
        .withColumn("month", explode(month_range(first, last)))
        .select(
            "run_id",
            (col("index") * (last - first + 1) + (month - first) + 1).alias(
                "request_no"
            ),
            "lawd_cd",
            month_label(month, separator="").alias("deal_ymd"),
        )
    )


def find_invalid_runs(runs: DataFrame) -> DataFrame:
    """Return runs whose invalid bounds produce no requests, with the reason in ``problem``."""
    problem = (
        when(isnull("start_ymd") | isnull("end_ymd"), "missing_bound")
        .when(isnull("first_month") | isnull("last_month"), "malformed_bound")
        .when(col("first_month") > col("last_month"), "reversed_bounds")
    )
    return (
        with_month_bounds(runs.where(col("run_kind") != SCHEDULED))
        .select("run_id", "start_ymd", "end_ymd", problem.alias("problem"))
        .where(isnotnull("problem"))
    )


def find_pending_requests(
    requests: DataFrame, calls: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return incomplete requests and the page to resume from, given their classified ``calls``.

    A request's first page is always expected, as is the page after any full page. The request is
    complete if the first expected page that is not full was accepted.
    """
    is_full = col("item_count") >= page_size
    call = struct(
        "response_id", "status", is_accepted().alias("done"), is_full.alias("full")
    )
    expected_pages = (
        calls.where(col("page_no") >= 1)
        .select("*", explode_expected_pages(page_size))
        .select(*REQUEST_KEY, "page", when(col("ahead") == 0, call).alias("call"))
    )
    first_pages = requests.select(*REQUEST_KEY, get_start_page(requests).alias("page"))
    page_stats = (
        expected_pages.unionByName(first_pages, allowMissingColumns=True)
        .groupBy(*REQUEST_KEY, col("page").alias("next_page"))
        .agg(
            count("call").alias("calls_made"),
            coalesce(F.max("call")["status"], lit("not_requested")).alias(
                "last_status"
            ),
            count_if("call.done").alias("accepted_calls"),
            count_if("call.full").alias("full_calls"),
        )
    )
    earliest_page = F.min(
        struct("next_page", "calls_made", "last_status", "accepted_calls")
    )
    return (
        page_stats.where(col("full_calls") == 0)
        .groupBy(*REQUEST_KEY)
        .agg(earliest_page.alias("page"))
        .where(col("page.accepted_calls") == 0)
        .select(*REQUEST_KEY, "page.next_page", "page.calls_made", "page.last_status")
    )
