"""Audits of late-arriving sales and their impact on refreshes and published metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    trunc,
    try_divide,
    when,
)

from flatledger.functions.dates import lookback_start, month_label, month_number
from flatledger.functions.numbers import sum_if
from flatledger.operators.marts import filter_valid_trades
from flatledger.operators.merge import find_first_arrivals
from flatledger.operators.ordering import cumulative_frame
from flatledger.operators.quantiles import value_at, with_positions
from flatledger.sources.scratch import materialize

LOOKBACK_DAYS = (30, 60, 90, 180, 365)


def reporting_lag(trades: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum days from contract to first load.

    Rows are pre-aggregated by lag in days, so the sort size is bounded by the date range.
    """
    group_cols = ["lawd_cd", "deal_year"]
    group_size = col("group_size")
    lags = trades.withColumn(
        "days", datediff(col("created_at").cast("date"), "deal_date")
    )
    return (
        with_positions(lags.groupBy(*group_cols, "days").count(), group_cols, "days")
        .groupBy(*group_cols)
        .agg(
            F.max(group_size).alias("row_count"),
            value_at("days", ceil(group_size / 2)).alias("median_days"),
            value_at("days", ceil(group_size * 9 / 10)).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def lookback_misses(
    raw: DataFrame, trades: DataFrame, lookbacks: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Count new sales that arrived after their month left each lookback window, per district."""
    window_start = lookback_start(col("load_ts"), col("lookback_days"))
    return (
        find_first_arrivals(trades, raw, "load_ts", "src_seq")
        .withColumn("lookback_days", explode(lit(list(lookbacks))))
        .groupBy("lawd_cd", "lookback_days")
        .agg(
            count("*").alias("new_sales"),
            count_if(month_number("deal_date") < window_start).alias("missed"),
        )
    )


def summary_vintages(trades: DataFrame) -> DataFrame:
    """Compute each district's monthly count and mean price as of each date that added sales."""
    month_window = Window.partitionBy("lawd_cd", "month")
    cumulative_window = cumulative_frame(month_window.orderBy("load_date"))
    cumulative_count = F.sum("added_trades").over(cumulative_window)
    return (
        filter_valid_trades(trades)
        .groupBy(
            "lawd_cd",
            month_number("deal_date").alias("month"),
            col("created_at").cast("date").alias("load_date"),
        )
        .agg(count("*").alias("added_trades"), F.sum("price").alias("added_price"))
        .select(
            "lawd_cd",
            month_label("month").alias("ym"),
            "load_date",
            "added_trades",
            cumulative_count.alias("trade_count"),
            (F.sum("added_price").over(cumulative_window) / cumulative_count).alias(
                "avg_price"
            ),
            (cumulative_count / F.sum("added_trades").over(month_window)).alias(
                "share_known"
            ),
        )
    )


def volume_nowcast(trades: DataFrame, maturity_days: int = 365) -> DataFrame:
    """Estimate each district's final sales count for recent months, allowing for late arrivals.

    A month is mature ``maturity_days`` after its first day. ``share_known`` is the fraction of
    sales in mature months that had been loaded by the age the recent month has at the latest load.
    Its denominator includes all sales in mature months, however late they arrived.
    """
    load_date = col("created_at").cast("date")
    arrivals = materialize(
        filter_valid_trades(trades)
        .groupBy(
            "lawd_cd",
            trunc("deal_date", "month").alias("start"),
            load_date.alias("loaded"),
        )
        .count(),
        "arrivals",
    )
    latest_load_date = arrivals.agg(F.max("loaded")).scalar()
    arrivals_with_age = arrivals.withColumn("age", datediff(latest_load_date, "start"))
    is_mature = col("age") >= maturity_days
    delay = datediff("loaded", "start")
    cumulative_count = F.sum("count").over(cumulative_frame(Window.orderBy("age")))
    total_count = F.sum("count").over(Window.partitionBy())
    # One row per age in days, covering mature months' load delays and recent months' current ages.
    completeness_by_age = (
        arrivals_with_age.groupBy(
            when(is_mature, delay).otherwise(col("age")).alias("age")
        )
        .agg(sum_if(is_mature, "count").alias("count"))
        .select("age", try_divide(cumulative_count, total_count).alias("share"))
    )
    return (
        arrivals_with_age.where(~is_mature)
        .groupBy("lawd_cd", "start", "age")
        .agg(F.sum("count").alias("trade_count"))
        .join(completeness_by_age, "age", "left")
        .select(
            "lawd_cd",
            month_label(month_number("start")).alias("ym"),
            "trade_count",
            col("share").alias("share_known"),
            try_divide("trade_count", "share").alias("expected_count"),
        )
    )
