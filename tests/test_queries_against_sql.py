"""Check that queries with a SQL equivalent match it exactly, on typical and edge-case data."""

import pytest

from flatledger.audits import queries as audits
from flatledger.audits import sql as audits_sql
from flatledger.market import queries as market
from flatledger.market import sql as market_sql
from flatledger.plans import queries as jobs
from flatledger.plans import sql as jobs_sql
from flatledger.steps import queries as steps
from flatledger.steps import sql as steps_sql
from flatledger.streaming import queries as streams
from flatledger.streaming import sql as streams_sql
from tests.support import assert_same_rows, run_sql

CASES = [
    (jobs.request_grid, jobs_sql.REQUEST_GRID_SQL),
    (jobs.json_staging, jobs_sql.JSON_STAGING_SQL),
    (jobs.union_batches, jobs_sql.UNION_BATCHES_SQL),
    (jobs.batch_profile, jobs_sql.BATCH_PROFILE_SQL),
    (jobs.region_counts, jobs_sql.REGION_COUNTS_SQL),
    (jobs.clean_trades, jobs_sql.CLEAN_TRADES_SQL),
    (jobs.rejected_trades, jobs_sql.REJECTED_TRADES_SQL),
    (jobs.table_bootstrap, jobs_sql.TABLE_BOOTSTRAP_SQL),
    (jobs.trade_upsert, jobs_sql.TRADE_UPSERT_SQL),
    (jobs.detail_feed_upsert, jobs_sql.DETAIL_FEED_UPSERT_SQL),
    (jobs.staged_batch_load, jobs_sql.STAGED_BATCH_LOAD_SQL),
    (jobs.strict_batch_load, jobs_sql.STRICT_BATCH_LOAD_SQL),
    (jobs.incremental_summary_refresh, jobs_sql.INCREMENTAL_SUMMARY_REFRESH_SQL),
    (jobs.publish_marts, jobs_sql.PUBLISH_MARTS_SQL),
    (jobs.lasting_marts, jobs_sql.LASTING_MARTS_SQL),
    (jobs.trade_detail, jobs_sql.TRADE_DETAIL_SQL),
    (jobs.monthly_summary, jobs_sql.MONTHLY_SUMMARY_SQL),
    (jobs.price_rank, jobs_sql.PRICE_RANK_SQL),
    (jobs.top_per_region, jobs_sql.TOP_PER_REGION_SQL),
    (jobs.dashboard_snapshot, jobs_sql.DASHBOARD_SNAPSHOT_SQL),
    (jobs.top_overall, jobs_sql.TOP_OVERALL_SQL),
    (jobs.recent_trades, jobs_sql.RECENT_TRADES_SQL),
    (jobs.volume_trend, jobs_sql.VOLUME_TREND_SQL),
    (jobs.unit_price_trend, jobs_sql.UNIT_PRICE_TREND_SQL),
    (jobs.distinct_regions, jobs_sql.DISTINCT_REGIONS_SQL),
    (steps.lookback_window, steps_sql.LOOKBACK_WINDOW_SQL),
    (steps.month_range, steps_sql.MONTH_RANGE_SQL),
    (steps.conform_schema, steps_sql.CONFORM_SCHEMA_SQL),
    (steps.zero_pad, steps_sql.ZERO_PAD_SQL),
    (steps.lenient_int, steps_sql.LENIENT_INT_SQL),
    (steps.lenient_double, steps_sql.LENIENT_DOUBLE_SQL),
    (steps.assemble_date, steps_sql.ASSEMBLE_DATE_SQL),
    (steps.key_check, steps_sql.KEY_CHECK_SQL),
    (steps.upsert_insert, steps_sql.UPSERT_INSERT_SQL),
    (steps.upsert_update, steps_sql.UPSERT_UPDATE_SQL),
    (steps.table_count, steps_sql.TABLE_COUNT_SQL),
    (steps.valid_trades, steps_sql.VALID_TRADES_SQL),
    (steps.region_name, steps_sql.REGION_NAME_SQL),
    (steps.price_eok, steps_sql.PRICE_EOK_SQL),
    (steps.area_pyeong, steps_sql.AREA_PYEONG_SQL),
    (steps.price_per_pyeong, steps_sql.PRICE_PER_PYEONG_SQL),
    (steps.building_age, steps_sql.BUILDING_AGE_SQL),
    (steps.year_month_label, steps_sql.YEAR_MONTH_LABEL_SQL),
    (steps.mart_scan, steps_sql.MART_SCAN_SQL),
    (steps.region_filter, steps_sql.REGION_FILTER_SQL),
    (steps.kpi_summary, steps_sql.KPI_SUMMARY_SQL),
    (steps.highest_trade, steps_sql.HIGHEST_TRADE_SQL),
    (audits.key_dedup, audits_sql.KEY_DEDUP_SQL),
    (audits.upsert_change_feed, audits_sql.UPSERT_CHANGE_FEED_SQL),
    (audits.load_reconciliation, audits_sql.LOAD_RECONCILIATION_SQL),
    (audits.attribute_history, audits_sql.ATTRIBUTE_HISTORY_SQL),
    (audits.reporting_lag, audits_sql.REPORTING_LAG_SQL),
    (audits.lookback_misses, audits_sql.LOOKBACK_MISSES_SQL),
    (audits.summary_vintages, audits_sql.SUMMARY_VINTAGES_SQL),
    (audits.volume_nowcast, audits_sql.VOLUME_NOWCAST_SQL),
    (audits.stored_quality_audit, audits_sql.STORED_QUALITY_AUDIT_SQL),
    (audits.price_correction_candidates, audits_sql.PRICE_CORRECTION_CANDIDATES_SQL),
    (audits.complex_identity_clusters, audits_sql.COMPLEX_IDENTITY_CLUSTERS_SQL),
    (market.monthly_change, market_sql.MONTHLY_CHANGE_SQL),
    (market.dense_monthly_series, market_sql.DENSE_MONTHLY_SERIES_SQL),
    (market.rolling_unit_price, market_sql.ROLLING_UNIT_PRICE_SQL),
    (market.villa_apartment_trend, market_sql.VILLA_APARTMENT_TREND_SQL),
    (market.district_trend_correlation, market_sql.DISTRICT_TREND_CORRELATION_SQL),
    (market.price_quartiles, market_sql.PRICE_QUARTILES_SQL),
    (market.price_outliers, market_sql.PRICE_OUTLIERS_SQL),
    (market.region_rollup, market_sql.REGION_ROLLUP_SQL),
    (market.size_age_profile, market_sql.SIZE_AGE_PROFILE_SQL),
    (market.deal_type_mix, market_sql.DEAL_TYPE_MIX_SQL),
    (market.broker_origin_flows, market_sql.BROKER_ORIGIN_FLOWS_SQL),
    (market.buyer_seller_flows, market_sql.BUYER_SELLER_FLOWS_SQL),
    (market.approx_busiest_dongs, market_sql.BUSIEST_DONGS_SQL),
    (market.complex_top_sale, market_sql.COMPLEX_TOP_SALE_SQL),
    (market.record_high_sales, market_sql.RECORD_HIGH_SALES_SQL),
    (market.peak_drawdown, market_sql.PEAK_DRAWDOWN_SQL),
    (market.repeat_sale_pairs, market_sql.REPEAT_SALE_PAIRS_SQL),
    (market.floor_premium, market_sql.FLOOR_PREMIUM_SQL),
    (market.comparable_sales, market_sql.COMPARABLE_SALES_SQL),
    (market.lease_gap, market_sql.LEASE_GAP_SQL),
    (market.lease_ratio_trend, market_sql.LEASE_RATIO_TREND_SQL),
    (market.gap_purchases, market_sql.GAP_PURCHASES_SQL),
    (market.deposit_shortfall, market_sql.DEPOSIT_SHORTFALL_SQL),
    (market.rent_conversion_rate, market_sql.RENT_CONVERSION_RATE_SQL),
    (market.auction_markdowns, market_sql.AUCTION_MARKDOWNS_SQL),
    (streams.stream_monthly_summary, streams_sql.ARRIVED_MONTHLY_SUMMARY_SQL),
    (streams.stream_top_per_region, streams_sql.ARRIVED_TOP_PER_REGION_SQL),
    (streams.stream_record_alerts, streams_sql.RECORD_ALERTS_SQL),
    (streams.stream_feed_match, streams_sql.FEED_MATCH_SQL),
    (streams.stream_failure_bursts, streams_sql.FAILURE_BURSTS_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_sql(spark, data_dir, query, sql):
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
