"""Time series of sales volume and unit price per district.

Sales are pre-aggregated to one row per district and day or month, so window partition sizes are
bounded by the date range, regardless of how many sales a district has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    isnotnull,
    last,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from flatledger.functions.dates import month_label
from flatledger.functions.numbers import null_to_zero, round_half_up
from flatledger.market.sales import prepare_market_sales
from flatledger.operators.cleaning import get_valid_records
from flatledger.operators.ordering import cumulative_frame
from flatledger.schemas import SALE_KEY
from flatledger.sources.scratch import materialize


def aggregate_district_months(trades: DataFrame) -> DataFrame:
    """Compute ``trade_count`` and mean ``unit_price`` per district and ``month`` with sales."""
    return (
        prepare_market_sales(trades)
        .groupBy("lawd_cd", "month")
        .agg(F.count("*").alias("trade_count"), avg("unit_price").alias("unit_price"))
    )


def compute_monthly_change(trades: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year ratios of volume and unit price."""
    month_window = Window.partitionBy("lawd_cd").orderBy("month")

    def ratio_to_prior(measure: str, lag_months: int) -> Column:
        prior_value = F.max(measure).over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return try_divide(measure, prior_value)

    return aggregate_district_months(trades).select(
        "lawd_cd",
        month_label("month").alias("ym"),
        "trade_count",
        "unit_price",
        ratio_to_prior("trade_count", 1).alias("count_vs_month"),
        ratio_to_prior("unit_price", 1).alias("price_vs_month"),
        ratio_to_prior("trade_count", 12).alias("count_vs_year"),
        ratio_to_prior("unit_price", 12).alias("price_vs_year"),
    )


def build_dense_monthly_series(trades: DataFrame, districts: DataFrame) -> DataFrame:
    """Return a row per district and month from the first sale to the last, for gap-free charts.

    Months without sales get zero volume and a forward-filled unit price, whose age in months is
    ``months_stale``.
    """
    monthly = materialize(aggregate_district_months(trades), "months")
    month_range = monthly.agg(sequence(F.min("month"), F.max("month"))).scalar()
    district_codes = (
        districts.select("lawd_cd").union(monthly.select("lawd_cd")).distinct()
    )
    running_window = cumulative_frame(Window.partitionBy("lawd_cd").orderBy("month"))
    month_of_sale = when(isnotnull("trade_count"), col("month"))
    return (
        district_codes.withColumn("month", explode(month_range))
        .join(monthly, ["lawd_cd", "month"], "left")
        .select(
            "lawd_cd",
            month_label("month").alias("ym"),
            null_to_zero("trade_count").alias("trade_count"),
            last("unit_price", ignorenulls=True)
            .over(running_window)
            .alias("unit_price"),
            (col("month") - F.max(month_of_sale).over(running_window)).alias(
                "months_stale"
            ),
        )
    )


def compute_rolling_unit_price(
    trades: DataFrame, window_days: tuple[int, ...] = (30, 90)
) -> DataFrame:
    """Compute trailing-window volume and mean unit price for each district and day with sales."""
    daily = (
        prepare_market_sales(trades)
        .groupBy("lawd_cd", "deal_date")
        .agg(F.count("*").alias("day_count"), F.sum("unit_price").alias("day_total"))
        .withColumn("day", unix_date("deal_date"))
    )
    measures = []
    for days in window_days:
        window = Window.partitionBy("lawd_cd").orderBy("day").rangeBetween(1 - days, 0)
        count = F.sum("day_count").over(window)
        total = F.sum("day_total").over(window)
        measures += [
            count.alias(f"count_{days}d"),
            (total / count).alias(f"unit_price_{days}d"),
        ]
    return daily.select("lawd_cd", "deal_date", "day_count", *measures)


def compute_villa_apartment_trend(
    raw_villas: DataFrame, trades: DataFrame
) -> DataFrame:
    """Compare the monthly volume and unit price of villas (low-rise flats) and apartments."""
    villas = get_valid_records(raw_villas).select(*SALE_KEY).distinct()
    return compare_villas_to_apartments(villas, trades)


def compare_villas_to_apartments(villas: DataFrame, trades: DataFrame) -> DataFrame:
    """Like :func:`compute_villa_apartment_trend`, but take typed, deduplicated villa sales."""
    all_sales = villas.select(*SALE_KEY, lit(True).alias("is_villa")).unionByName(
        trades.select(*SALE_KEY, lit(False).alias("is_villa"))
    )
    is_villa = col("is_villa")
    unit_price = col("unit_price")
    return (
        prepare_market_sales(all_sales)
        .groupBy("lawd_cd", col("month").alias("ym"))
        .agg(
            count_if(~is_villa).alias("apt_count"),
            count_if(is_villa).alias("villa_count"),
            round_half_up(avg(when(~is_villa, unit_price))).alias("apt_unit_price"),
            round_half_up(avg(when(is_villa, unit_price))).alias("villa_unit_price"),
        )
        .withColumn("ym", month_label("ym"))
        .withColumn("villa_to_apt", try_divide("villa_unit_price", "apt_unit_price"))
    )
