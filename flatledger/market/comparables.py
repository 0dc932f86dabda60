"""Compare each sale with recent sales of similar size in its neighbourhood."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    lit,
    sequence,
    try_add,
    try_divide,
    unix_date,
)

from flatledger.functions.numbers import null_to_zero
from flatledger.functions.text import null_to_empty
from flatledger.market.sales import prepare_market_sales
from flatledger.schemas import SALE_KEY

_DONG_SIZE_KEY = ("lawd_cd", "dong", "area_m2")


def comparable_sales(
    trades: DataFrame, days: int = 180, size_margin: int = 5
) -> DataFrame:
    """Return each sale with the count and mean unit price of its comparables.

    Comparables sold 1 to ``days`` days earlier and are within ``size_margin`` whole square metres.
    To avoid a self-join of individual sales, daily totals are fanned out to the sizes within the
    margin, then summed over a trailing window for each size.
    """
    sales = prepare_market_sales(trades).withColumns(
        {"dong": null_to_empty("dong"), "day": unix_date("deal_date")}
    )
    offset = col("offset")
    sales_with_dong = sales.where(col("dong") != "")
    daily_totals = sales_with_dong.groupBy(*_DONG_SIZE_KEY, "day").agg(
        F.count("*").alias("sales"), F.sum("unit_price").alias("unit_prices")
    )
    size_mapping = (
        sales_with_dong.select("lawd_cd", "dong", col("area_m2").alias("credited_size"))
        .distinct()
        .withColumn("offset", explode(sequence(lit(-size_margin), lit(size_margin))))
        .withColumn("area_m2", try_add("credited_size", offset))
    )
    trailing_window = (
        Window.partitionBy(*_DONG_SIZE_KEY).orderBy("day").rangeBetween(-days, -1)
    )
    count = F.sum("sales").over(trailing_window)
    comparables = (
        daily_totals.join(size_mapping, list(_DONG_SIZE_KEY))
        .groupBy("lawd_cd", "dong", col("credited_size").alias("area_m2"), "day")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("unit_prices").alias("unit_prices"),
            bool_or(offset == 0).alias("has_sale"),
        )
        .withColumns(
            {
                "comp_count": count,
                "comp_unit_price": F.sum("unit_prices").over(trailing_window) / count,
            }
        )
        .where("has_sale")
    )
    return sales.join(comparables, [*_DONG_SIZE_KEY, "day"], "left").select(
        *SALE_KEY,
        null_to_zero("comp_count").alias("comp_count"),
        "comp_unit_price",
        try_divide("unit_price", "comp_unit_price").alias("price_to_comp"),
    )
