"""Publish stage: mart views, the reports built on them, and the dashboard tables."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from flatledger.functions.housing import DIRECT_DEAL
from flatledger.operators import marts, panels
from flatledger.plans.views import (
    DETAIL_VIEW,
    RANK_VIEW,
    SUMMARY_VIEW,
    publish_to_session,
)
from flatledger.plans.warehouse import Warehouse
from flatledger.runtime import run_concurrently, meanwhile
from flatledger.sources.scratch import materialize, scratch_scope


def _publish_all(
    warehouse: Warehouse, folder: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write several tables concurrently."""

    def publish_table(name: str) -> DataFrame:
        return warehouse.publish(f"{folder}/{name}", builders[name]())

    published_dfs = run_concurrently(
        warehouse.spark, *(partial(publish_table, name) for name in builders)
    )
    return dict(zip(builders, published_dfs))


def publish_and_report(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the warehouse views and run :func:`write_reports` on its sales."""
    warehouse.create_sales_table()
    with meanwhile(warehouse.spark, warehouse.publish_views):
        return write_reports(warehouse, marts.build_trade_detail(warehouse.sales()))


@scratch_scope()
def write_reports(warehouse: Warehouse, detail_df: DataFrame) -> dict[str, DataFrame]:
    """Write the sorted monthly summary and the sales at each district's top three prices."""
    return _publish_all(
        warehouse,
        "reports",
        monthly_summary=lambda: marts.sort_summary(marts.monthly_summary(detail_df)),
        top_per_region=lambda: marts.top_per_region(detail_df),
    )


def compute_view_totals(spark: SparkSession) -> DataFrame:
    """Read the published views by name and compute their totals per district.

    ``sale_count`` must match across all three views; ``last_rank`` is set only for the rank view.
    """
    row_count = count("*")
    null_rank = lit(None).cast("long")
    aggs_by_view = {
        DETAIL_VIEW: (row_count, null_rank),
        SUMMARY_VIEW: (F.sum("trade_count"), null_rank),
        RANK_VIEW: (row_count, F.max("rank_in_sgg")),
    }
    totals_dfs = (
        spark.table(view)
        .groupBy(lit(view).alias("view_name"), "sgg_nm")
        .agg(
            row_count.alias("row_count"),
            sale_count.alias("sale_count"),
            last_rank.alias("last_rank"),
        )
        for view, (sale_count, last_rank) in aggs_by_view.items()
    )
    return reduce(DataFrame.unionByName, totals_dfs)


def compute_district_totals(spark: SparkSession) -> DataFrame:
    """Aggregate the three views and join their current totals into one row per district."""
    is_direct = col("req_gbn") == DIRECT_DEAL
    aggs_by_view = {
        DETAIL_VIEW: {"detail_rows": count("*"), "direct_rows": count_if(is_direct)},
        SUMMARY_VIEW: {
            "summary_rows": count("*"),
            "summary_trades": F.sum("trade_count"),
        },
        RANK_VIEW: {"last_rank": F.max("rank_in_sgg")},
    }
    totals_dfs = (
        spark.table(view)
        .groupBy("sgg_nm")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        for view, aggs in aggs_by_view.items()
    )
    return reduce(lambda left, right: left.join(right, "sgg_nm"), totals_dfs)


@scratch_scope()
def publish_dashboard(
    warehouse: Warehouse, choices_df: DataFrame, data_dir: str | None = None
) -> dict[str, DataFrame]:
    """Write the dashboard cards, charts and lists for every district filter.

    Sales are read from ``data_dir`` if given, otherwise from the warehouse, and are not modified.
    Every table except the list of available districts is built only from the districts selected by
    at least one filter.
    """
    spark = warehouse.spark
    with meanwhile(
        spark, lambda: publish_to_session(spark, data_dir or warehouse.root)
    ):
        selected_regions = panels.get_selected_regions(choices_df)
    detail_df, summary_df, ranked_df = (
        panels.filter_by_regions(spark.table(view), selected_regions)
        for view in (DETAIL_VIEW, SUMMARY_VIEW, RANK_VIEW)
    )

    def publish_lists() -> dict[str, DataFrame]:
        return _publish_all(
            warehouse,
            "dashboard",
            recent_trades=lambda: panels.get_recent_trades_by_choice(
                detail_df, choices_df
            ),
            cards=lambda: panels.compute_headline_metrics(detail_df, choices_df),
            top_overall=lambda: panels.top_overall(ranked_df, choices_df),
        )

    def publish_charts() -> dict[str, DataFrame]:
        monthly_df = materialize(summary_df, "summary")
        return _publish_all(
            warehouse,
            "dashboard",
            regions=lambda: panels.get_distinct_regions(spark.table(DETAIL_VIEW)),
            volume_trend=lambda: panels.volume_trend(monthly_df, choices_df),
            unit_price_trend=lambda: panels.unit_price_trend(monthly_df, choices_df),
        )

    charts, lists = run_concurrently(warehouse.spark, publish_charts, publish_lists)
    return charts | lists
