"""Tests for the physical plan properties that let the jobs scale to large tables."""

import re

import pytest

from flatledger.audits import queries as audits
from flatledger.market import queries as market
from flatledger.market.auctions import build_name_key_lookup
from flatledger.market.comparables import comparable_sales
from flatledger.operators import marts, panels
from flatledger.operators.cleaning import get_valid_records
from flatledger.operators.layout import (
    SLOT,
    MonthLayout,
    month_partition,
    count_sales_per_month,
)
from flatledger.operators.merge import merge_sales
from flatledger.plans import queries as jobs
from flatledger.plans.views import DETAIL_VIEW, RANK_VIEW, SUMMARY_VIEW
from flatledger.plans.warehouse import Warehouse
from flatledger.schemas import SALE_KEY
from flatledger.sources.inputs import read_input
from tests.support import make_input_df, settings, make_stored_sale


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_summary_prunes_columns_and_pushes_down_filters(spark, small_dir, capsys):
    plan = get_query_plan(jobs.monthly_summary(spark, small_dir), capsys)
    assert "GreaterThan(price,0), GreaterThan(area,0.0)" in plan
    assert (
        "struct<lawd_cd:string,price:int,deal_year:int,deal_month:string,area:double>"
        in plan
    )


def test_views_prune_month_partitions_and_push_down_district_filter(
    spark, small_dir, tmp_path, capsys
):
    Warehouse(
        spark, str(tmp_path), read_input(spark, small_dir, "apt_trade")
    ).publish_views()
    for view in (SUMMARY_VIEW, DETAIL_VIEW):
        month_df = spark.table(view).where("deal_year = 2024 AND deal_month = '03'")
        panels.filter_by_regions(month_df, ["용산구"]).explain("formatted")
        plan = capsys.readouterr().out
        assert re.search(
            r"PartitionFilters: .*deal_ym.* = 2024\).*deal_ym.* = 03\)", plan
        )
    assert re.search(r"PushedFilters: .*In\(lawd_cd, \[11170", plan)


def test_names_are_normalised_after_deduplication(spark, small_dir, capsys):
    build_name_key_lookup(read_input(spark, small_dir, "apt_trade")).explain(
        "formatted"
    )
    pre_shuffle, _, post_shuffle = capsys.readouterr().out.rpartition("Exchange")
    assert "java_method" in post_shuffle and "java_method" not in pre_shuffle


def test_filtering_valid_records_does_not_reparse_them(spark, small_dir, capsys):
    plan = get_query_plan(
        get_valid_records(read_input(spark, small_dir, "raw_trades")), capsys
    )
    assert not re.search(r"Filter .*RLIKE", plan)
    assert "Exchange" not in plan and "Python" not in plan


def test_merge_shuffles_each_side_once(spark, small_dir, capsys):
    sales_df = read_input(spark, small_dir, "apt_trade")
    layout = MonthLayout.of(count_sales_per_month(sales_df), min_slots=4)
    changes_df = layout.deal(sales_df.where("floor = 1"))
    merged_df = merge_sales(layout.deal(sales_df), changes_df, key=(*SALE_KEY, SLOT))
    assert get_query_plan(merged_df, capsys).count("Exchange") == 2


def test_rank_mart_join_is_eliminated_when_rank_is_not_selected(
    spark, small_dir, capsys
):
    assert "Join" not in get_query_plan(
        jobs.price_rank(spark, small_dir).drop("rank_in_sgg"), capsys
    )


def test_top_overall_applies_partial_limit_before_shuffle(spark, small_dir, capsys):
    plan = get_query_plan(jobs.top_overall(spark, small_dir), capsys)
    assert re.search(r"WindowGroupLimit \[sgg_nm.*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        jobs.volume_trend,
        audits.fetch_coverage,
        market.dense_monthly_series,
        market.district_trend_correlation,
        market.comparable_sales,
        market.lease_gap,
        market.auction_appraisal_ratio,
    ],
)
def test_grid_and_range_queries_avoid_cartesian_and_nested_loop_joins(
    spark, small_dir, capsys, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_query_plan(query(spark, small_dir), capsys)
    )


AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


@pytest.mark.parametrize(
    "analyse",
    [
        comparable_sales,
        lambda sales_df: marts.build_price_rank(marts.build_trade_detail(sales_df)),
    ],
)
def test_join_back_to_sales_splits_skewed_partitions(spark, capsys, analyse):
    same_day_sales = [make_stored_sale(floor=floor) for floor in range(5000)]
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        result_df = analyse(
            make_input_df(spark, "apt_trade", same_day_sales).repartition(8)
        )
        assert len(result_df.collect()) == len(same_day_sales)
        assert "skew=true" in get_query_plan(result_df, capsys)


def test_rank_view_avoids_sort_merge_join_and_handles_price_skew(
    spark, tmp_path, capsys
):
    history_df = make_input_df(
        spark, "apt_trade", [make_stored_sale(floor=floor) for floor in range(50_000)]
    )
    Warehouse(spark, str(tmp_path), history_df).publish_views()
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        ranked_df = spark.table(RANK_VIEW).select("floor", "rank_in_sgg")
        assert sorted(ranked_df.collect()) == [(floor, 1) for floor in range(50_000)]
        plan = get_query_plan(ranked_df, capsys)
    assert "ShuffledHashJoin(skew=true)" in plan and "SortMergeJoin" not in plan


def test_month_partition_avoids_format_string(spark, capsys):
    month_variants = [("2025-01-05", "01"), ("2025-12-05", "12"), ("2025-01-05", "1")]
    sales_df = make_input_df(
        spark,
        "apt_trade",
        [make_stored_sale(day, deal_month=month) for day, month in month_variants],
    )
    partitions_df = sales_df.repartition(2).select(month_partition().alias("folder"))
    assert sorted(partitions_df.collect()) == [(-202501,), (202501,), (202512,)]
    assert "format_string" not in get_query_plan(partitions_df, capsys)


@pytest.mark.parametrize(
    "sales, slots", [(1, 12), (18_000_000, 12), (18_000_001, 24), (10**8, 72)]
)
def test_slot_count_rounds_up_to_multiple_of_min_slots(spark, sales, slots):
    assert MonthLayout.of({202501: sales}, min_slots=12).slots == slots
