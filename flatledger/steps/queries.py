"""Queries that run individual pipeline steps on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit

from flatledger.functions import dates, housing, numbers, text
from flatledger.operators import cleaning, marts, merge, panels
from flatledger.operators.requests import SCHEDULED, with_month_bounds
from flatledger.plans.load import load_records
from flatledger.plans.views import SUMMARY_VIEW
from flatledger.plans.warehouse import Warehouse
from flatledger.schemas import RAW_COLUMNS, SALES_SCHEMA
from flatledger.sources.inputs import read_feed, read_input, read_inputs, read_responses
from flatledger.sources.responses import (
    extract_raw_records,
    explode_response_items,
    unpack_responses,
)
from flatledger.steps.conversions import summarize_conversions, summarize_derived_values


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "apt_trade")


def _read_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_trades")


def _build_headline_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    trades, choices = read_inputs(spark, data_dir, "apt_trade", "region_choices")
    return panels.compute_headline_metrics(marts.build_trade_detail(trades), choices)


def lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last month that each scheduled run fetches."""
    runs = read_input(spark, data_dir, "fetch_runs").where(col("run_kind") == SCHEDULED)
    return with_month_bounds(runs).select(
        "run_id",
        "started_at",
        dates.month_label("first_month", separator="").alias("start_ymd"),
        dates.month_label("last_month", separator="").alias("end_ymd"),
    )


def month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months that each run covers."""
    runs = with_month_bounds(read_input(spark, data_dir, "fetch_runs"))
    months = explode(dates.month_range(col("first_month"), col("last_month")))
    label = dates.month_label("month", separator="")
    return runs.withColumn("month", months).select("run_id", label.alias("deal_ymd"))


def xml_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items of all accepted responses with their raw values unchanged."""
    return extract_raw_records(explode_response_items(read_responses(spark, data_dir)))


def record_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record with its source run, month and page."""
    unpacked = unpack_responses(read_responses(spark, data_dir))
    return extract_raw_records(unpacked, "run_id", "deal_ymd", "page_no")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed value of each name and label from the service."""
    columns = ["apt_name", "dong", "req_gbn", "estate_agent_sgg_nm"]
    return summarize_conversions(xml_items(spark, data_dir), columns, text.clean_text)


def strip_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price from the service with thousands separators removed."""
    return summarize_conversions(
        xml_items(spark, data_dir), ["price"], text.strip_thousands
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the basic feed to the loader schema by adding missing columns as blanks."""
    return cleaning.add_missing_columns(
        _read_raw_trades(spark, data_dir).select("src_seq", *RAW_COLUMNS)
    )


def zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-padded value of each raw month and day."""
    return summarize_conversions(
        _read_raw_trades(spark, data_dir), ["deal_month", "deal_day"], text.zero_pad
    )


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer parsed from each raw price, year and floor."""
    return summarize_conversions(
        _read_raw_trades(spark, data_dir), cleaning.INTEGER_COLUMNS, numbers.lenient_int
    )


def lenient_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the double parsed from each raw area."""
    return summarize_conversions(
        _read_raw_trades(spark, data_dir), ["area"], numbers.lenient_double
    )


def assemble_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date built from each raw year, month and day, or null if invalid."""
    date_cols = ["deal_year", "deal_month", "deal_day"]
    return summarize_derived_values(
        _read_raw_trades(spark, data_dir),
        date_cols,
        "deal_date",
        cleaning.raw_deal_date(),
    )


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's records by key validation result: ``storable`` or a rejection reason."""
    validation_result = coalesce(cleaning.rejection_reason(), lit("storable")).alias(
        "verdict"
    )
    grouped = _read_raw_trades(spark, data_dir).groupBy("batch_id", validation_result)
    return grouped.agg(count("*").alias("record_count"))


def upsert_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that upserting the basic feed would insert."""
    changes = merge.deduplicate_deliveries(read_feed(spark, data_dir))
    return merge.find_new_sales(_read_sales(spark, data_dir), changes).select(
        SALES_SCHEMA.names
    )


def upsert_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing rows with updates from the basic feed applied."""
    changes = merge.deduplicate_deliveries(read_feed(spark, data_dir))
    return merge.merge_sales(
        _read_sales(spark, data_dir), changes.hint("merge"), insert=False
    )


def table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored rows and the valid rows included in the marts."""
    return _read_sales(spark, data_dir).agg(
        count("*").alias("stored_rows"),
        count_if(housing.is_valid_sale()).alias("valid_rows"),
    )


def valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored rows with a positive price and area."""
    return marts.filter_valid_trades(_read_sales(spark, data_dir))


def region_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name for each district code."""
    return summarize_derived_values(
        _read_sales(spark, data_dir), ["lawd_cd"], "sgg_nm", housing.region_name()
    )


def price_eok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct sale price to eok."""
    sales = valid_trades(spark, data_dir)
    return summarize_derived_values(sales, ["price"], "price_eok", housing.price_eok())


def area_pyeong(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct floor area to pyeong."""
    sales = valid_trades(spark, data_dir)
    return summarize_derived_values(
        sales, ["area"], "area_pyeong", housing.area_pyeong()
    )


def price_per_pyeong(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price per pyeong for each pair of price and area."""
    sales = valid_trades(spark, data_dir)
    return summarize_derived_values(
        sales, ["price", "area"], "price_per_pyeong", housing.price_per_pyeong()
    )


def building_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building age for each pair of deal year and build year."""
    sales = valid_trades(spark, data_dir)
    year_cols = ["deal_year", "build_year"]
    return summarize_derived_values(
        sales, year_cols, "building_age", housing.building_age()
    )


def year_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart label for each stored year and month."""
    label = dates.year_month_label(col("deal_year"), col("deal_month"))
    return summarize_derived_values(
        _read_sales(spark, data_dir), ["deal_year", "deal_month"], "ym", label
    )


def mart_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views, load the basic feed, and read the summary view, which reflects the load."""
    warehouse = Warehouse.temporary(spark, history=_read_sales(spark, data_dir))
    warehouse.publish_views()
    load_records(warehouse, "basic", read_feed(spark, data_dir))
    return spark.table(SUMMARY_VIEW)


def region_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full monthly summary for each district filter."""
    trades, choices = read_inputs(spark, data_dir, "apt_trade", "region_choices")
    detail = panels.filter_by_regions(
        marts.build_trade_detail(trades), panels.get_selected_regions(choices)
    )
    return panels.join_region_choices(marts.monthly_summary(detail), choices)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count and average prices for each district filter."""
    return _build_headline_cards(spark, data_dir).select(
        "choice_id", "total_trades", "avg_price_eok", "avg_pyeong_price"
    )


def highest_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priced sale for each district filter that matches any sales."""
    nonempty_metrics = _build_headline_cards(spark, data_dir).where(
        col("total_trades") > 0
    )
    return nonempty_metrics.select(
        "choice_id", "top_price_eok", "top_apt_name", "top_sgg_nm"
    )
