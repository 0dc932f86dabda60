"""Incrementally refresh the materialized monthly summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit

from flatledger.operators import marts
from flatledger.operators.cleaning import get_valid_records
from flatledger.operators.merge import find_new_sales
from flatledger.plans.warehouse import Warehouse
from flatledger.runtime import run_concurrently
from flatledger.schemas import SALE_KEY
from flatledger.sources.scratch import materialize
from flatledger.sources.tables import Table

_SALE_COLUMNS = (*SALE_KEY, "deal_year", "deal_month")


def get_or_create_summary_table(warehouse: Warehouse) -> Table:
    """Return the summary table, building it from the sales table if it does not exist."""
    summary_df = marts.monthly_summary(marts.with_measures(warehouse.sales()))
    table = Table(warehouse.spark, warehouse.path("monthly_summary"), summary_df.schema)
    if not table.exists():
        table.write(summary_df)
    return table


def refresh_summary(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Update the summary table for one load of raw records, regardless of how old they are.

    Affected groups are recomputed from their stored and new sales rather than incremented. The
    refresh is therefore idempotent and can run before or after the records are loaded, provided all
    earlier loads are in the sales table. Returns the summary rows that include sales not yet in the
    sales table, with the count of those sales in ``added_trades``.
    """
    valid_df = (
        marts.filter_valid_trades(get_valid_records(raw_df))
        .select(*_SALE_COLUMNS)
        .distinct()
    )
    table, incoming_df = run_concurrently(
        warehouse.spark,
        lambda: get_or_create_summary_table(warehouse),
        lambda: materialize(valid_df, "arrived"),
    )
    stored_df = _filter_affected_months(warehouse.sales(), incoming_df).select(
        *_SALE_COLUMNS
    )
    sales_df = stored_df.withColumn("is_new", lit(False)).unionByName(
        find_new_sales(stored_df, incoming_df).withColumn("is_new", lit(True))
    )
    recomputed_df = marts.monthly_summary(
        marts.with_measures(sales_df), count_if("is_new").alias("added_trades")
    )
    affected_keys_df = (
        marts.with_measures(incoming_df).select(*marts.SUMMARY_KEY).distinct()
    )
    updates_df = materialize(
        recomputed_df.join(affected_keys_df, list(marts.SUMMARY_KEY)), "summary"
    )
    table.replace_rows(updates_df, marts.SUMMARY_KEY)
    return updates_df.where(col("added_trades") > 0)


def _filter_affected_months(sales_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Prune the scan to sales that may share a summary group or key with the incoming sales.

    Groups use the stored year and month, while keys use the date. Both are checked because they may
    be inconsistent in historical data.
    """
    years, months, min_date, max_date = incoming_df.agg(
        collect_set("deal_year"),
        collect_set("deal_month"),
        F.min("deal_date").cast("string"),
        F.max("deal_date").cast("string"),
    ).first()
    in_affected_groups = col("deal_year").isin(years) & col("deal_month").isin(months)
    return sales_df.where(
        in_affected_groups | col("deal_date").between(min_date, max_date)
    )
