"""Build the detail, summary and rank marts from the sales table, and the reports based on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from flatledger.functions import housing
from flatledger.functions.numbers import round_half_up
from flatledger.operators.ordering import dense_rank_descending, get_top_distinct_values
from flatledger.sources.scratch import materialize

SUMMARY_KEY = ("deal_year", "deal_month", "sgg_nm")
TOP_RANKS = 3

# Output columns of the detail and rank marts.
DETAIL_MART_COLUMNS = (
    "lawd_cd",
    "sgg_nm",
    "dong",
    "apt_name",
    "deal_date",
    "deal_year",
    "deal_month",
    "price",
    "price_eok",
    "area",
    "area_pyeong",
    "price_per_pyeong",
    "floor",
    "build_year",
    "building_age",
    "req_gbn",
    "estate_agent_sgg_nm",
)
RANK_MART_COLUMNS = (
    "sgg_nm",
    "dong",
    "apt_name",
    "area_pyeong",
    "price_eok",
    "price_per_pyeong",
    "deal_date",
    "floor",
    "rank_in_sgg",
)


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep rows with a positive price and area. Others stay in the table but not in the marts."""
    return trades.where(housing.is_valid_sale())


def with_measures(trades: DataFrame) -> DataFrame:
    """Filter to valid sales and add the district name, plus price and area in local units."""
    return filter_valid_trades(trades).withColumns(
        {
            "sgg_nm": housing.region_name(),
            "price_eok": housing.price_eok(),
            "area_pyeong": housing.area_pyeong(),
            "price_per_pyeong": housing.price_per_pyeong(),
        }
    )


def build_trade_detail(trades: DataFrame) -> DataFrame:
    """Build the detail mart: every valid sale with its measures and building age."""
    age = housing.building_age().try_cast("int")
    return (
        with_measures(trades)
        .withColumn("building_age", age)
        .select(*DETAIL_MART_COLUMNS)
    )


def monthly_summary(detail: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build the summary mart: sale counts and prices per month and district. Supports streaming.

    The average unit price weights every sale equally, regardless of area.
    """
    return detail.groupBy(*SUMMARY_KEY).agg(
        count("*").alias("trade_count"),
        round_half_up(avg("price")).alias("avg_price"),
        round_half_up(avg("price_per_pyeong")).alias("avg_price_per_pyeong"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        *extra_aggs,
    )


def build_price_rank(detail: DataFrame) -> DataFrame:
    """Build the rank mart: every sale ranked by price within its district, across all dates."""
    return dense_rank_descending(detail, "sgg_nm", "price", "rank_in_sgg").select(
        *RANK_MART_COLUMNS
    )


def sort_summary(summary: DataFrame) -> DataFrame:
    """Sort the summary by year, month and district."""
    return summary.orderBy(*SUMMARY_KEY)


def get_top_prices(sales: DataFrame, top_n: int = TOP_RANKS) -> DataFrame:
    """Return each district's ``top_n`` highest distinct prices with their ``rank_in_sgg``."""
    return get_top_distinct_values(sales, "sgg_nm", "price", "rank_in_sgg", top_n)


def top_per_region(detail: DataFrame, top_n: int = TOP_RANKS) -> DataFrame:
    """Return sales matching :func:`get_top_prices`, including ties, sorted by district and rank.

    The small price table is materialized first so Spark knows its size and avoids shuffling sales.
    """
    top_prices = materialize(get_top_prices(detail, top_n), "prices")
    top_sales = detail.join(top_prices, ["sgg_nm", "price"]).select(
        "sgg_nm", "apt_name", "area_pyeong", "price_eok", "deal_date", "rank_in_sgg"
    )
    # A global sort samples its input; shuffle first so that sampling does not rescan all sales.
    return top_sales.hint("rebalance").orderBy(
        "sgg_nm", "rank_in_sgg", "deal_date", "apt_name"
    )
