"""Price analyses within a complex: record highs, drawdowns, repeat sales and floor premiums.

Sales are pre-aggregated by day or floor band, so windows never run over individual sales.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from flatledger.functions.housing import floor_band
from flatledger.market.sales import (
    COMPLEX_KEY,
    FLAT_KEY,
    FLAT_TYPE_KEY,
    get_sales_with_complex,
)
from flatledger.operators.ordering import dense_rank_descending, cumulative_frame
from flatledger.schemas import SALE_KEY
from flatledger.sources.scratch import materialize


def complex_top_sale(trades: DataFrame) -> DataFrame:
    """Return each complex's highest-priced sale (earliest if tied), dense-ranked per district."""
    sort_key = struct(
        (-col("price")).alias("negated_price"), "deal_date", "area", "floor"
    )
    top_sales = materialize(
        get_sales_with_complex(trades)
        .groupBy(*COMPLEX_KEY)
        .agg(count("*").alias("trade_count"), F.min(sort_key).alias("top"))
        .select(
            *COMPLEX_KEY,
            "trade_count",
            (-col("top.negated_price")).alias("top_price"),
            "top.deal_date",
            "top.area",
            "top.floor",
        ),
        "tops",
    )
    ranked = dense_rank_descending(top_sales, "lawd_cd", "top_price", "complex_rank")
    return ranked.select(*top_sales.columns, "complex_rank")


def _daily_high_prices(sales: DataFrame) -> DataFrame:
    """Compute each flat type's daily maximum price and its ``previous_high`` over earlier days."""
    date_window = Window.partitionBy(*FLAT_TYPE_KEY).orderBy("deal_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_high = coalesce(col("day_price") > col("previous_high"), lit(True))
    return (
        sales.groupBy(*FLAT_TYPE_KEY, "deal_date")
        .agg(F.max("price").alias("day_price"))
        .withColumns(
            {
                "previous_high": F.max("day_price").over(preceding_window),
                "high": F.max("day_price").over(cumulative_frame(date_window)),
                "is_latest": lead("deal_date").over(date_window).isNull(),
            }
        )
        .withColumn("high_date", when(is_new_high, col("deal_date")))
        .withColumn("previous_high_date", F.max("high_date").over(preceding_window))
    )


def record_high_sales(trades: DataFrame) -> DataFrame:
    """Return sales priced above all sales on earlier days for the same complex and flat size."""
    sales = get_sales_with_complex(trades)
    new_high_days = (
        _daily_high_prices(sales)
        .where(col("day_price") > col("previous_high"))
        .select(*FLAT_TYPE_KEY, "deal_date", "previous_high", "previous_high_date")
    )
    return (
        sales.join(materialize(new_high_days, "records"), [*FLAT_TYPE_KEY, "deal_date"])
        .where(col("price") > col("previous_high"))
        .select(*SALE_KEY, "previous_high", "previous_high_date")
    )


def peak_drawdown(trades: DataFrame) -> DataFrame:
    """Compute each flat type's current and maximum drawdown as price-to-peak ratios."""
    latest_price = F.max(when(col("is_latest"), col("day_price")))
    return (
        _daily_high_prices(get_sales_with_complex(trades))
        .groupBy(*FLAT_TYPE_KEY)
        .agg(
            F.max("day_price").alias("peak_price"),
            F.max("high_date").alias("peak_date"),
            latest_price.alias("latest_price"),
            F.max("deal_date").alias("latest_date"),
            (latest_price / F.max("day_price")).alias("latest_to_peak"),
            F.min(col("day_price") / col("high")).alias("worst_to_peak"),
        )
    )


def repeat_sale_pairs(trades: DataFrame) -> DataFrame:
    """Return each likely resale of the same flat, with its holding period and price ratio."""
    date_window = Window.partitionBy(*FLAT_KEY).orderBy("deal_date")
    return (
        get_sales_with_complex(trades)
        .where(col("floor") != 0)
        .groupBy(*FLAT_KEY, "deal_date")
        .agg(avg("price").alias("day_price"))
        .withColumns(
            {
                "previous_date": lag("deal_date").over(date_window),
                "previous_price": lag("day_price").over(date_window),
            }
        )
        .where(isnotnull("previous_date"))
        .withColumn("held_days", datediff("deal_date", "previous_date"))
        .withColumn("price_ratio", col("day_price") / col("previous_price"))
    )


def floor_premium(trades: DataFrame) -> DataFrame:
    """Compute each floor band's mean price relative to flats of the same complex, size and year.

    Peer groups with fewer than two floor bands are excluded, as they cannot show a floor effect.
    """
    peer_window = Window.partitionBy(*FLAT_TYPE_KEY, "deal_year")
    peer_mean = F.sum("total_price").over(peer_window) / F.sum("sales").over(
        peer_window
    )
    return (
        get_sales_with_complex(trades)
        .where(col("floor") != 0)
        .groupBy(*FLAT_TYPE_KEY, "deal_year", floor_band().alias("floor_band"))
        .agg(count("*").alias("sales"), F.sum("price").alias("total_price"))
        .withColumns({"bands": count("*").over(peer_window), "peer_mean": peer_mean})
        .where(col("bands") >= 2)
        .withColumn("relative_prices", col("total_price") / col("peer_mean"))
        .groupBy("lawd_cd", "floor_band")
        .agg(
            F.sum("sales").alias("trade_count"),
            (F.sum("relative_prices") / F.sum("sales")).alias("relative_price"),
        )
    )
