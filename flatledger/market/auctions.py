"""Public auction analyses: appraisal-to-market ratios and minimum bid markdowns."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lit,
    struct,
    try_subtract,
    unix_date,
    when,
)

from flatledger.functions.housing import WON_PER_PRICE_UNIT, floored_area
from flatledger.functions.numbers import null_to_zero
from flatledger.functions.text import name_key, null_to_empty
from flatledger.market.sales import prepare_market_sales
from flatledger.operators.trailing import compute_trailing_medians
from flatledger.sources.scratch import materialize

_COMPARABLES_KEY = ("lawd_cd", "name_key", "area_m2")


def auction_appraisal_ratio(
    lots: DataFrame, trades: DataFrame, days: int = 365
) -> DataFrame:
    """Divide each lot's latest appraisal and minimum bid by the median price of its comparables.

    Comparables match the lot on district, normalized name and area in whole square metres, and
    sold 1 to ``days`` days before the bid date.
    """
    return with_market_prices(
        get_latest_rounds(lots.drop("notice")), trades, days
    ).select(
        "lot_id",
        "round_no",
        "comp_count",
        "market_price",
        "appraisal_ratio",
        "min_bid_ratio",
    )


def get_latest_rounds(lots: DataFrame) -> DataFrame:
    """Return the row with the highest ``round_no`` for each lot."""
    value_cols = lots.drop("lot_id", "round_no").columns
    latest = lots.groupBy("lot_id").agg(
        F.max(struct("round_no", *value_cols)).alias("latest")
    )
    return latest.select("lot_id", "latest.*")


def build_name_key_lookup(df: DataFrame) -> DataFrame:
    """Map each distinct ``apt_name`` to its ``name_key``, which is expensive to compute per row."""
    return df.select("apt_name").distinct().withColumn("name_key", name_key("apt_name"))


def with_market_prices(
    lots: DataFrame, trades: DataFrame, days: int = 365
) -> DataFrame:
    """Add the :func:`auction_appraisal_ratio` metrics to :func:`get_latest_rounds` output."""
    has_valid_area = (col("area") > 0) & (col("area") < math.inf)
    key_exprs = {
        "area_m2": when(has_valid_area, floored_area()),
        "day": unix_date("bid_date"),
    }
    lots = materialize(lots.drop("notice").withColumns(key_exprs), "lots")
    raw_names = trades.select("apt_name").union(lots.select("apt_name"))
    name_lookup = materialize(build_name_key_lookup(raw_names), "names")
    lots = lots.join(name_lookup, "apt_name", "left")
    sales = (
        prepare_market_sales(trades)
        .join(name_lookup.where(col("name_key") != ""), "apt_name")
        .withColumn("day", unix_date("deal_date"))
    )
    medians = compute_trailing_medians(
        lots.dropna(subset="day"), sales, _COMPARABLES_KEY, "price", days
    )

    def ratio_to_market(amount_col: str) -> Column:
        return when(
            col(amount_col) > 0, col(amount_col) / (WON_PER_PRICE_UNIT * col("median"))
        )

    return lots.join(medians, [*_COMPARABLES_KEY, "day"], "left").withColumns(
        {
            "comp_count": null_to_zero("group_size"),
            "market_price": col("median"),
            "appraisal_ratio": ratio_to_market("appraisal_won"),
            "min_bid_ratio": ratio_to_market("min_bid_won"),
        }
    )


def auction_markdowns(lots: DataFrame) -> DataFrame:
    """Count lots offered, and lots relisted in the next round, per district and ``round_no``.

    For relisted lots, ``next_bid_ratio`` is the mean ratio of the next minimum bid to the current
    one, and ``days_to_next`` is the mean number of days between the two rounds.
    """
    join_keys = ["lot_id", "round_no"]
    rounds = lots.select(
        *join_keys,
        null_to_empty("lawd_cd").alias("lawd_cd"),
        "bid_date",
        when(col("min_bid_won") > 0, col("min_bid_won")).alias("min_bid"),
    ).distinct()
    next_rounds = rounds.select(
        "lot_id",
        try_subtract("round_no", lit(1)).alias("round_no"),
        struct("bid_date", "min_bid").alias("next"),
    )
    return (
        rounds.join(next_rounds, join_keys, "left")
        .groupBy("lawd_cd", "round_no")
        .agg(
            count("*").alias("lot_count"),
            count("next").alias("relisted_count"),
            avg(col("next.min_bid") / col("min_bid")).alias("next_bid_ratio"),
            avg(datediff("next.bid_date", "bid_date")).alias("days_to_next"),
        )
    )
