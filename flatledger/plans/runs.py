"""End-to-end pipeline runs: backfills, scheduled refreshes, and resuming either."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from flatledger.functions.dates import YMD_PATTERN
from flatledger.functions.housing import DISTRICT_NAMES
from flatledger.operators.cleaning import raw_deal_date, get_valid_records
from flatledger.operators.layout import contract_month
from flatledger.operators.merge import find_new_sales
from flatledger.operators.requests import (
    BACKFILL,
    LOOKBACK_DAYS,
    SCHEDULED,
    find_pending_requests,
    build_request_grid,
)
from flatledger.plans.extract import (
    Fetcher,
    extracted_records,
    plan_requests,
    profile_runs,
)
from flatledger.plans.load import LoadResult, load_records, load_responses
from flatledger.plans.publish import publish_and_report
from flatledger.plans.warehouse import Warehouse
from flatledger.runtime import run_concurrently
from flatledger.schemas import (
    FETCH_RUNS_SCHEMA,
    INT,
    LONG,
    MONTH_PARTITION,
    RAW_COLUMNS,
    REQUEST_KEY,
    TEXT,
    make_schema,
)
from flatledger.sources.responses import (
    get_classified_calls,
    extract_raw_records,
    unpack_responses,
)
from flatledger.sources.scratch import materialize, scratch_scope
from flatledger.sources.staging import get_staging_table
from flatledger.sources.tables import Table

_RUN_KEY = ["run_id", "run_kind"]

# Stage the run time as a string, because JSON timestamps only have millisecond precision.
_HANDOFF_SCHEMA = make_schema(
    started_at=TEXT, response_id=LONG, item_no=INT, **dict.fromkeys(RAW_COLUMNS, TEXT)
)


def _make_run_id(started_at: datetime) -> int:
    return int(f"{started_at:%Y%m%d%H%M%S}")


def _build_run_record(
    spark: SparkSession,
    kind: str,
    started_at: datetime,
    lawd_cd_list: Sequence[str],
    month_range: tuple[str | None, str | None] = (None, None),
) -> DataFrame:
    """Build a single-row DataFrame for the run log."""
    row = (
        _make_run_id(started_at),
        kind,
        started_at.replace(tzinfo=None),
        list(lawd_cd_list),
        *month_range,
    )
    return spark.createDataFrame([row], FETCH_RUNS_SCHEMA)


def checked_month(text: str) -> str:
    """Validate that ``text`` is a month in ``YYYYMM`` format and return it unchanged."""
    if not re.fullmatch(YMD_PATTERN, text):
        raise ValueError(f"{text!r} is not a month written as YYYYMM")
    return text


def backfill(
    warehouse: Warehouse,
    fetcher: Fetcher,
    lawd_cd_list: Sequence[str],
    start_ymd: str,
    end_ymd: str,
) -> dict[str, DataFrame]:
    """Extract and load the given districts for a ``YYYYMM`` month range, then publish.

    Returns the reports. A reversed range makes no requests; a malformed month raises ``ValueError``.
    """
    now = datetime.now()
    month_range = (checked_month(start_ymd), checked_month(end_ymd))
    runs_df = _build_run_record(
        warehouse.spark, BACKFILL, now, lawd_cd_list, month_range
    )
    warehouse.run_log.replace_rows(runs_df, _RUN_KEY)
    return backfill_runs(warehouse, f"{BACKFILL}-{_make_run_id(now)}", fetcher, runs_df)


def profile_backfill(
    warehouse: Warehouse,
    fetcher: Fetcher,
    lawd_cd_list: Sequence[str],
    start_ymd: str,
    end_ymd: str,
) -> dict[str, DataFrame]:
    """Fetch and profile the data for a :func:`backfill` without loading it. Not resumable."""
    now = datetime.now()
    month_range = (checked_month(start_ymd), checked_month(end_ymd))
    runs_df = _build_run_record(
        warehouse.spark, BACKFILL, now, lawd_cd_list, month_range
    )
    return profile_runs(warehouse, f"profile-{_make_run_id(now)}", fetcher, runs_df)


@scratch_scope()
def backfill_runs(
    warehouse: Warehouse, run_name: str, fetcher: Fetcher, runs_df: DataFrame
) -> dict[str, DataFrame]:
    """Backfill every run in ``runs_df`` with a single upsert. See :func:`backfill`."""
    requests_df = plan_requests(warehouse, run_name, runs_df)
    load_responses(warehouse, run_name, fetcher(requests_df), requests_df)
    return publish_and_report(warehouse)


def resume(
    warehouse: Warehouse,
    run_name: str,
    fetcher: Fetcher,
    response_log_df: DataFrame,
    runs_df: DataFrame | None = None,
) -> LoadResult:
    """Resume ``runs_df`` (by default, the warehouse's run log) from the response log, then publish.

    Only pending pages are fetched. Previously logged pages are loaded with them, since a run may
    have stopped before its load stage.
    """
    resumed_runs_df = warehouse.run_log.read() if runs_df is None else runs_df
    parsed_df = materialize(
        unpack_responses(response_log_df.join(resumed_runs_df, "run_id", "left_semi")),
        "logged",
    )
    requests_df = materialize(build_request_grid(resumed_runs_df), "requests")
    calls_df = get_classified_calls(parsed_df).join(
        requests_df, list(REQUEST_KEY), "left_semi"
    )
    pending_df = warehouse.save(
        f"staging/{run_name}/requests", find_pending_requests(requests_df, calls_df)
    )
    recovered_df = _drop_stale_updates(
        warehouse, extract_raw_records(parsed_df, "run_id", "fetched_at")
    )
    with extracted_records(
        warehouse, run_name, fetcher(pending_df), pending_df
    ) as fetched_df:
        records_df = materialize(recovered_df, "recovered").withColumn(
            "is_fresh", lit(False)
        )
        records_df = records_df.unionByName(
            fetched_df.withColumn("is_fresh", lit(True))
        )
        order_cols = ("is_fresh", "response_id", "item_no")
        result = load_records(warehouse, run_name, records_df, order_cols, "fetched_at")
    publish_and_report(warehouse)
    return result


def _drop_stale_updates(warehouse: Warehouse, records_df: DataFrame) -> DataFrame:
    """Return the logged records that can be loaded without overwriting newer data.

    A record is stale if its district and month were loaded after it was fetched. Stale records may
    insert new sales but must not update existing ones.
    """
    extra_cols = {"raw": struct("*"), MONTH_PARTITION: contract_month(raw_deal_date())}
    with_load_time_df = records_df.withColumns(extra_cols).join(
        warehouse.load_times(), ["lawd_cd", MONTH_PARTITION], "left"
    )
    is_stale = (col("fetched_at") < col("loaded_at")).eqNullSafe(True)
    stale_inserts_df = find_new_sales(
        warehouse.sales(), get_valid_records(with_load_time_df.where(is_stale))
    )
    return (
        with_load_time_df.where(~is_stale)
        .select("raw.*")
        .unionByName(stale_inserts_df.select("raw.*"))
    )


@dataclass(frozen=True)
class Refresh:
    """Re-fetch recent months to pick up late-arriving and updated sales.

    The three stages share state only through files, so a scheduler can run each in a separate
    process and retry it independently.
    """

    warehouse: Warehouse
    name: str
    runs: DataFrame
    lookback_days: int = LOOKBACK_DAYS

    @classmethod
    def at(
        cls,
        warehouse: Warehouse,
        run_time: datetime,
        lawd_cd_list: Sequence[str] | None = None,
        lookback_days: int = LOOKBACK_DAYS,
    ) -> "Refresh":
        """Create the refresh scheduled for ``run_time`` without writing anything.

        ``run_time`` also determines its file paths. If ``lawd_cd_list`` is omitted, use the
        districts recorded by an earlier extract of this run, falling back to the default districts.
        """
        if lawd_cd_list is None:
            is_current_run = (col("run_id") == _make_run_id(run_time)) & (
                col("run_kind") == SCHEDULED
            )
            logged_run = warehouse.run_log.read().where(is_current_run).first()
            lawd_cd_list = logged_run["lawd_cd_list"] if logged_run else DISTRICT_NAMES
        runs_df = _build_run_record(warehouse.spark, SCHEDULED, run_time, lawd_cd_list)
        return cls(
            warehouse, f"{SCHEDULED}-{_make_run_id(run_time)}", runs_df, lookback_days
        )

    @scratch_scope()
    def extract(self, fetcher: Fetcher) -> None:
        """Log the run, fetch the months in its lookback window and stage the records as JSON."""
        requests_df, _ = run_concurrently(
            self.warehouse.spark,
            lambda: plan_requests(
                self.warehouse, self.name, self.runs, self.lookback_days
            ),
            lambda: self.warehouse.run_log.replace_rows(self.runs, _RUN_KEY),
        )
        start_times_df = self.runs.select(
            "run_id", self.runs["started_at"].cast("string")
        )
        with extracted_records(
            self.warehouse, self.name, fetcher(requests_df), requests_df
        ) as records_df:
            self._hand_off().write(records_df.join(start_times_df, "run_id"))

    def load(self) -> LoadResult:
        """Upsert the staged records, using their run's start time as the load timestamp."""
        staging_table = self._hand_off()
        if not staging_table.exists():
            raise FileNotFoundError(
                f"Nothing is staged in {staging_table.path}: run the extract first"
            )
        staged_df = staging_table.read()
        records_df = staged_df.withColumn(
            "started_at", staged_df["started_at"].cast("timestamp_ntz")
        )
        order_cols = ("started_at", "response_id", "item_no")
        return load_records(
            self.warehouse, self.name, records_df, order_cols, "started_at"
        )

    def publish(self) -> None:
        """Publish the views, whether or not anything was loaded."""
        self.warehouse.publish_views()

    def run(self, fetcher: Fetcher) -> LoadResult:
        """Run the extract, load and publish stages in order."""
        self.extract(fetcher)
        result = self.load()
        self.publish()
        return result

    def _hand_off(self) -> Table:
        path = self.warehouse.path(f"staging/{self.name}/hand_off")
        return get_staging_table(self.warehouse.spark, path, _HANDOFF_SCHEMA)
