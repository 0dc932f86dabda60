"""Entry points that run the batch jobs and marts on a directory of input tables.

Each function takes a Spark session and that directory. Jobs write to a temporary warehouse that
uses the ``apt_trade`` input as its history, so the inputs are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatledger.functions.text import zero_pad
from flatledger.operators import cleaning, marts, panels, profiling
from flatledger.operators.requests import BACKFILL, SCHEDULED
from flatledger.plans import extract, load, publish, views
from flatledger.plans.runs import Refresh, backfill_runs
from flatledger.plans.summary import refresh_summary
from flatledger.plans.warehouse import Warehouse
from flatledger.runtime import create_isolated_session
from flatledger.schemas import RAW_COLUMNS
from flatledger.sources.inputs import (
    read_feed,
    read_input,
    read_responses,
    repartition_for_parsing,
)
from flatledger.sources.responses import classify_responses
from flatledger.sources.scratch import create_scratch_dir
from flatledger.sources.service import summarize_page_outcomes, scan_recorded
from flatledger.sources.staging import stage_batch
from flatledger.sources.tables import overwrite_table, read_table_if_exists


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.temporary(spark, history=read_input(spark, data_dir, "apt_trade"))


def _read_runs_by_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_input(spark, data_dir, "fetch_runs").where(col("run_kind") == kind)


def _read_trade_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_trade_detail(read_input(spark, data_dir, "apt_trade"))


def _build_chart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary, zero-padding months first to avoid duplicate chart labels."""
    detail_df = _read_trade_detail(spark, data_dir)
    return marts.monthly_summary(
        detail_df.withColumn("deal_month", zero_pad("deal_month"))
    )


def _read_region_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "region_choices")


def backfill_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and load all backfill runs into an empty table, and return its monthly summary."""
    fetcher = extract.make_log_fetcher(read_responses(spark, data_dir))
    runs_df = _read_runs_by_kind(spark, data_dir, BACKFILL)
    reports = backfill_runs(Warehouse.temporary(spark), BACKFILL, fetcher, runs_df)
    return marts.sort_summary(reports["monthly_summary"])


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, load and publish all scheduled runs, and return the sales table."""
    runs_df = _read_runs_by_kind(spark, data_dir, SCHEDULED)
    refresh = Refresh(
        _create_warehouse_with_history(spark, data_dir), SCHEDULED, runs_df
    )
    return refresh.run(extract.make_log_fetcher(read_responses(spark, data_dir))).sales


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every run into its requests, one per district and month."""
    runs_df = read_input(spark, data_dir, "fetch_runs")
    return extract.plan_requests(Warehouse.temporary(spark), "planning", runs_df)


def api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the API scan, including pagination and retries, against the logged responses."""
    return summarize_page_outcomes(scan_recorded(read_responses(spark, data_dir)))


def response_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each API response as a success or a transport, HTTP, XML or service error."""
    responses_df = read_responses(spark, data_dir).select(
        "response_id", "http_status", "body"
    )
    return classify_responses(responses_df).drop("http_status")


def batch_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every accepted response into raw sale records."""
    responses_df = read_responses(spark, data_dir)
    batch_df = extract.extract_batch(
        Warehouse.temporary(spark), "extract", responses_df
    )
    return batch_df.select("response_id", "item_no", *RAW_COLUMNS)


def fetch_and_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every run's requests from the response log and profile the results without loading."""
    fetcher = extract.make_replay_fetcher(read_responses(spark, data_dir))
    runs_df = read_input(spark, data_dir, "fetch_runs")
    return extract.profile_runs(
        Warehouse.temporary(spark), "profile", fetcher, runs_df
    )["fetch_profile"]


def extract_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending requests of interrupted or failed runs, with the page to resume from."""
    runs_df = read_input(spark, data_dir, "fetch_runs")
    responses_df = read_responses(spark, data_dir)
    return extract.plan_resume(
        Warehouse.temporary(spark), "resume", runs_df, responses_df
    )


def json_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw batch through JSON files, preserving all values and types."""
    batch_df = read_input(spark, data_dir, "raw_trades").select("src_seq", *RAW_COLUMNS)
    return stage_batch(
        batch_df, Warehouse.temporary(spark).path("staging/basic/hand_off")
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the basic and detail feeds, aligned to the columns that the loader needs."""
    return cleaning.union_feeds(
        {
            "basic": read_input(spark, data_dir, "raw_trades"),
            "detail": read_input(spark, data_dir, "raw_detail_trades"),
        }
    )


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw batch's row count and the non-null count of each column."""
    return profiling.batch_profile(read_input(spark, data_dir, "raw_trades"))


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records per district, ranked by descending count."""
    return profiling.count_by_region(read_input(spark, data_dir, "raw_trades"))


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw batch to typed columns leniently, without dropping any rows."""
    raw_df = read_input(spark, data_dir, "raw_trades")
    return cleaning.clean_records(raw_df.select("src_seq", *RAW_COLUMNS))


def rejected_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw records and return them with their rejection reason."""
    raw_df = read_feed(spark, data_dir)
    _, rejected_df = load.split_valid_and_rejected(
        Warehouse.temporary(spark), "basic", raw_df
    )
    return rejected_df.select("src_seq", "batch_id", "reason", *RAW_COLUMNS)


def table_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the sales table from historical data and summarise the stored rows by month."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    warehouse.create_sales_table()
    return profiling.summarise_stored_months(warehouse.sales())


def trade_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the basic feed into the sales table and return the full table."""
    raw_df = read_feed(spark, data_dir)
    return load.load_records(
        _create_warehouse_with_history(spark, data_dir), "basic", raw_df
    ).sales


def detail_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the detail feed, including buyer and seller types, and return the affected sales."""
    raw_df = read_feed(spark, data_dir, "raw_detail_trades")
    warehouse = _create_warehouse_with_history(spark, data_dir)
    return load.load_records(warehouse, "detail", raw_df).touched_sales()


def staged_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batches staged as column-oriented JSON and return the affected sales."""
    staged_df = repartition_for_parsing(
        read_input(spark, data_dir, "staged_batches"), "stage_id"
    )
    warehouse = _create_warehouse_with_history(spark, data_dir)
    return load.load_payloads(warehouse, "staged", staged_df).touched_sales()


def strict_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the fully valid batches of the basic feed and return a per-batch report."""
    raw_df = read_feed(spark, data_dir)
    return load.load_whole_batches(
        _create_warehouse_with_history(spark, data_dir), "strict", raw_df
    )


def extract_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full response log and report how many rows each run added to the table."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    return load.load_and_tally_runs(warehouse, "log", read_responses(spark, data_dir))


def incremental_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored monthly summary from the basic feed and return the rows with new sales."""
    raw_df = read_feed(spark, data_dir)
    return refresh_summary(_create_warehouse_with_history(spark, data_dir), raw_df)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three views and their reports, and return each view's totals per district."""
    views.publish_to_session(spark, data_dir)
    publish.write_reports(Warehouse.temporary(spark), spark.table(views.DETAIL_VIEW))
    return publish.compute_view_totals(spark)


def lasting_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, load and read in separate sessions, and return pre- and post-load view totals."""
    warehouse_dir = create_scratch_dir(spark, "warehouse")
    snapshots_dir = create_scratch_dir(spark, "readings")
    publisher, writer, reader = (create_isolated_session(spark) for _ in range(3))

    def snapshot_totals(stage: str) -> DataFrame:
        overwrite_table(
            publish.compute_district_totals(reader), f"{snapshots_dir}/{stage}"
        )
        return read_table_if_exists(spark, f"{snapshots_dir}/{stage}").select(
            lit(stage).alias("stage"), "*"
        )

    Warehouse(
        publisher, warehouse_dir, read_input(publisher, data_dir, "apt_trade")
    ).publish_views()
    views.attach(reader, warehouse_dir)
    before_df = snapshot_totals("before")
    load.load_records(
        Warehouse(writer, warehouse_dir), "basic", read_feed(writer, data_dir)
    )
    return before_df.union(snapshot_totals("after"))


def trade_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every valid sale with its district name, local units and building age."""
    return _read_trade_detail(spark, data_dir)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale counts and price statistics per district and month."""
    return marts.sort_summary(
        marts.monthly_summary(_read_trade_detail(spark, data_dir))
    )


def price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every valid sale by price within its district."""
    return marts.build_price_rank(_read_trade_detail(spark, data_dir))


def top_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales at the three highest prices in each district."""
    return marts.top_per_region(_read_trade_detail(spark, data_dir))


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables for every district filter, and return the headline cards."""
    choices_df = _read_region_choices(spark, data_dir)
    return publish.publish_dashboard(Warehouse.temporary(spark), choices_df, data_dir)[
        "cards"
    ]


def top_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-priced sales for each district filter."""
    return panels.top_overall(
        _read_trade_detail(spark, data_dir), _read_region_choices(spark, data_dir)
    )


def recent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a row number to every valid sale, newest first, for pagination."""
    return panels.recent_trades(_read_trade_detail(spark, data_dir))


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by month and selected district for each filter."""
    return panels.volume_trend(
        _build_chart_summary(spark, data_dir), _read_region_choices(spark, data_dir)
    )


def unit_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price per pyeong by month and selected district for each filter."""
    return panels.unit_price_trend(
        _build_chart_summary(spark, data_dir), _read_region_choices(spark, data_dir)
    )


def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the district names available in the dashboard filter."""
    return panels.get_distinct_regions(_read_trade_detail(spark, data_dir))
