"""Price distributions: exact and approximate quantiles, and outlier detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    grouping,
    lit,
    percentile_approx,
    when,
)

from flatledger.functions.dates import month_label
from flatledger.functions.text import null_to_empty
from flatledger.market.sales import (
    COMPLEX_KEY,
    prepare_market_sales,
    get_sales_with_complex,
)
from flatledger.operators.quantiles import (
    MAX_VALUES_PER_TASK,
    quantile,
    compute_value_positions,
)
from flatledger.schemas import SALE_KEY
from flatledger.sources.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)

_COMPLEX_YEAR_KEY = [*COMPLEX_KEY, "deal_year"]


def compute_price_quartiles(trades: DataFrame) -> DataFrame:
    """Compute exact price quartiles and the median unit price per district and month."""
    unpivoted = prepare_market_sales(trades).unpivot(
        ["lawd_cd", "month"], ["price", "unit_price"], "measure", "value"
    )
    measure_exprs = {
        name: when(col("measure") == name, col("value"))
        for name in ("price", "unit_price")
    }
    return (
        compute_value_positions(unpivoted, ["lawd_cd", "month", "measure"], "value")
        .withColumns(measure_exprs)
        .groupBy("lawd_cd", col("month").alias("ym"))
        .agg(
            F.max("group_size").alias("trade_count"),
            quantile("price", 0.25).alias("q1_price"),
            quantile("price", 0.5).alias("median_price"),
            quantile("price", 0.75).alias("q3_price"),
            quantile("unit_price", 0.5).alias("median_unit_price"),
        )
        .withColumn("ym", month_label("ym"))
    )


def compute_approx_price_quantiles(
    trades: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate yearly price percentiles per district and nationwide using bounded-size sketches.

    Each estimate is an observed price with a relative rank error of at most ``rank_error``.
    """
    fractions = [percent / 100 for percent in PERCENTILES]
    level = when(grouping("lawd_cd") == 1, "nation").otherwise("district")
    percentiles = (
        prepare_market_sales(trades)
        .groupingSets([["deal_year", "lawd_cd"], ["deal_year"]], "deal_year", "lawd_cd")
        .agg(
            level.alias("region_level"),
            count("*").alias("trade_count"),
            percentile_approx("price", fractions, int(1 / rank_error)).alias("price"),
        )
        .withColumn("percent", lit(list(PERCENTILES)))
        .withColumn("point", explode(arrays_zip("percent", "price")))
    )
    return percentiles.select(
        "region_level",
        "deal_year",
        null_to_empty("lawd_cd").alias("lawd_cd"),
        "point.percent",
        "trade_count",
        "point.price",
    )


def price_outliers(
    trades: DataFrame,
    min_sales: int = 5,
    max_mads: float = 5.0,
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Find unit price outliers per complex and year, which are likely typos or off-market deals.

    Distance from the median is measured in median absolute deviations (``mad``), a statistic robust
    to outliers. Both medians are computed in buckets of ``max_values`` prices, so a very large
    complex is split across tasks.
    """
    sales = get_sales_with_complex(trades)
    deviations = _compute_deviation_positions(sales, min_sales, max_values)
    threshold = max_mads * col("mad")
    groups_with_outliers = (
        deviations.groupBy(*_COMPLEX_YEAR_KEY, "median_unit_price")
        .agg(
            quantile("deviation", 0.5).alias("mad"), F.max("deviation").alias("widest")
        )
        .where((col("mad") > 0) & (col("widest") > threshold))
    )
    return (
        sales.join(materialize(groups_with_outliers, "medians"), _COMPLEX_YEAR_KEY)
        .where(_abs_deviation() > threshold)
        .select(*SALE_KEY, "unit_price", "median_unit_price", "mad")
    )


def _abs_deviation() -> Column:
    return F.abs(col("unit_price") - col("median_unit_price"))


def _compute_deviation_positions(
    sales: DataFrame, min_sales: int, max_values: int
) -> DataFrame:
    """Compute the sorted positions of each group's absolute deviations from its median."""
    medians = (
        compute_value_positions(sales, _COMPLEX_YEAR_KEY, "unit_price", max_values)
        .where(col("group_size") >= min_sales)
        .groupBy(*_COMPLEX_YEAR_KEY)
        .agg(quantile("unit_price", 0.5).alias("median_unit_price"))
    )
    sales_with_median = sales.join(materialize(medians, "medians"), _COMPLEX_YEAR_KEY)
    return compute_value_positions(
        sales_with_median.withColumn("deviation", _abs_deviation()),
        medians.columns,
        "deviation",
        max_values,
    )
