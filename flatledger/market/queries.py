"""Entry points that run the market analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.market import (
    auctions,
    clipping,
    comparables,
    complexes,
    composition,
    correlation,
    deposits,
    distribution,
    leases,
    mart,
    trends,
)
from flatledger.plans.warehouse import Warehouse
from flatledger.sources.inputs import read_input, read_inputs


def monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year changes per district."""
    return trends.compute_monthly_change(read_input(spark, data_dir, "apt_trade"))


def dense_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense monthly series per district, forward-filling missing unit prices."""
    trades, districts = read_inputs(spark, data_dir, "apt_trade", "districts")
    return trends.build_dense_monthly_series(trades, districts)


def rolling_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day and 90-day volume and mean unit price per district."""
    return trends.compute_rolling_unit_price(read_input(spark, data_dir, "apt_trade"))


def villa_apartment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare villas (low-rise flats) with apartments, per district and month."""
    villas, trades = read_inputs(spark, data_dir, "raw_villa_trades", "apt_trade")
    return trends.compute_villa_apartment_trend(villas, trades)


def district_trend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between districts' monthly unit prices."""
    return correlation.district_trend_correlation(
        read_input(spark, data_dir, "apt_trade")
    )


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly price quartiles per district."""
    return distribution.compute_price_quartiles(
        read_input(spark, data_dir, "apt_trade")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly price percentiles per district and nationwide, with bounded rank error."""
    return distribution.compute_approx_price_quantiles(
        read_input(spark, data_dir, "apt_trade")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose unit price is an outlier for their complex and year."""
    return distribution.price_outliers(read_input(spark, data_dir, "apt_trade"))


def clipped_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's yearly mean unit price, excluding outliers."""
    return clipping.clipped_unit_price(read_input(spark, data_dir, "apt_trade"))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly sales at the national, province, district and neighbourhood levels."""
    trades, districts = read_inputs(spark, data_dir, "apt_trade", "districts")
    return composition.region_rollup(trades, districts)


def size_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each district's yearly sales by flat size and building age."""
    return composition.size_age_profile(read_input(spark, data_dir, "apt_trade"))


def deal_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brokered and direct deals per district and month."""
    return composition.deal_type_mix(read_input(spark, data_dir, "apt_trade"))


def broker_origin_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each district's sales by broker office location."""
    trades, districts = read_inputs(spark, data_dir, "apt_trade", "districts")
    return composition.broker_origin_flows(trades, districts)


def buyer_seller_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net purchases by individuals, companies and foreigners, per district and year."""
    return composition.buyer_seller_flows(read_input(spark, data_dir, "apt_trade"))


def approx_active_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct complexes with sales per province, monthly and over twelve months."""
    trades, districts = read_inputs(spark, data_dir, "apt_trade", "districts")
    return composition.approx_active_complexes(trades, districts)


def approx_busiest_dongs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbourhoods that account for at least 0.5% of a year's sales."""
    return composition.busiest_dongs(read_input(spark, data_dir, "apt_trade"))


def complex_top_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each district's complexes by their highest sale price."""
    return complexes.complex_top_sale(read_input(spark, data_dir, "apt_trade"))


def record_high_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales that set a record price for their complex and flat size."""
    return complexes.record_high_sales(read_input(spark, data_dir, "apt_trade"))


def peak_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drawdown from the peak price for each complex and flat size."""
    return complexes.peak_drawdown(read_input(spark, data_dir, "apt_trade"))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive sales of the same flat, with holding period and price change."""
    return complexes.repeat_sale_pairs(read_input(spark, data_dir, "apt_trade"))


def floor_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price premium for higher floors among comparable flats."""
    return complexes.floor_premium(read_input(spark, data_dir, "apt_trade"))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every sale with recent sales of similar size in its neighbourhood."""
    return comparables.comparable_sales(read_input(spark, data_dir, "apt_trade"))


def lease_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deposit-only lease with the latest sale price of a comparable flat."""
    raw_leases, trades = read_inputs(spark, data_dir, "raw_leases", "apt_trade")
    return leases.compute_lease_gap(raw_leases, trades)


def lease_ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's monthly median ratio of lease deposit to sale price."""
    return leases.compute_lease_ratio_trend(lease_gap(spark, data_dir))


def gap_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deposit-only leases signed soon after the flat's sale, with the buyer's equity."""
    raw_leases, trades = read_inputs(spark, data_dir, "raw_leases", "apt_trade")
    return leases.find_gap_purchases(raw_leases, trades)


def deposit_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortfall where deposits on expiring leases exceed the market deposit."""
    return deposits.deposit_shortfall(read_input(spark, data_dir, "raw_leases"))


def rent_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's annual deposit-to-rent conversion rate."""
    return deposits.rent_conversion_rate(read_input(spark, data_dir, "raw_leases"))


def auction_appraisal_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each auction lot's appraisal and minimum bid with recent comparable sale prices."""
    lots, trades = read_inputs(spark, data_dir, "auction_lots", "apt_trade")
    return auctions.auction_appraisal_ratio(lots, trades)


def auction_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lots relisted after each auction round and compute their markdown."""
    return auctions.auction_markdowns(read_input(spark, data_dir, "auction_lots"))


def market_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the villa, lease and auction feeds and join them with monthly apartment sales."""
    trades = read_input(spark, data_dir, "apt_trade")
    feeds = read_inputs(
        spark, data_dir, "raw_villa_trades", "raw_leases", "auction_lots"
    )
    return mart.build_market_mart(Warehouse.temporary(spark), trades, *feeds)
