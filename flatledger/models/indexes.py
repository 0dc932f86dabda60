"""Price indexes that control for changes in the mix of properties sold."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exp,
    floor,
    format_string,
    lit,
    ln,
    struct,
)

from flatledger.functions.dates import month_label, month_number
from flatledger.functions.housing import log_price_per_m2
from flatledger.market.complexes import repeat_sale_pairs
from flatledger.market.sales import COMPLEX_KEY, get_sales_with_complex
from flatledger.operators.levels import fit_levels
from flatledger.runtime import ship_module_with_tasks

ship_module_with_tasks(__name__)

BASE_INDEX = 100


def fit_repeat_sales_index(trades: DataFrame) -> DataFrame:
    """Fit a quarterly repeat-sales index per district (Bailey, Muth and Nourse, 1963).

    The base period is the district's first quarter with a repeat-sale pair. Quarters that are not
    connected to it through a chain of pairs are omitted.
    """
    links = repeat_sale_pairs(trades).select(
        col("lawd_cd").alias("series"),
        floor(month_number("previous_date") / 3).alias("earlier"),
        floor(month_number("deal_date") / 3).alias("later"),
        lit(1.0).alias("weight"),
        ln("price_ratio").alias("rise"),
    )
    quarter = col("period")
    return fit_levels(links.where(col("earlier") != col("later"))).select(
        col("series").alias("lawd_cd"),
        format_string("%04d-Q%d", floor(quarter / 4), quarter % 4 + 1).alias(
            "deal_quarter"
        ),
        col("weight").cast("long").alias("pair_count"),
        (BASE_INDEX * exp("level")).alias("price_index"),
    )


def fit_mix_adjusted_index(trades: DataFrame) -> DataFrame:
    """Fit a national monthly index by least squares with complex and month fixed effects.

    Complex effects are eliminated locally from each complex's monthly totals, leaving a system of
    month effects that can be solved without iteration. The index is null for months that are not
    connected to the first month through shared complexes.
    """
    sales = get_sales_with_complex(trades)
    histories = (
        sales.groupBy(*COMPLEX_KEY, "month")
        .agg(count("*").alias("sales"), F.sum(log_price_per_m2()).alias("log_prices"))
        .groupBy(*COMPLEX_KEY)
        .agg(collect_list(struct("month", "sales", "log_prices")).alias("history"))
    )
    links = histories.select("history").mapInArrow(
        _compute_month_links, "earlier int, later int, weight double, rise double"
    )
    levels = fit_levels(links.withColumn("series", lit("nation")))
    counts = sales.groupBy(col("month").alias("period")).agg(
        count("*").alias("trade_count")
    )
    return counts.join(levels, "period", "left").select(
        month_label("period").alias("ym"),
        "trade_count",
        (BASE_INDEX * exp("level")).alias("price_index"),
    )


def _compute_month_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield weighted log price differences between months for each batch of complexes.

    A complex with ``n`` sales, ``a`` in one month and ``b`` in another, contributes the difference
    in mean log price with weight ``a b / n``. Two matrix products sum this over the batch.
    """
    for batch in batches:
        monthly_totals = batch["history"].flatten()
        row_idx = batch["history"].value_parent_indices().to_numpy()
        months, col_idx = np.unique(
            monthly_totals.field("month").to_numpy(), return_inverse=True
        )
        counts, log_prices = np.zeros((2, len(batch), len(months)))
        counts[row_idx, col_idx] = monthly_totals.field("sales").to_numpy()
        log_prices[row_idx, col_idx] = monthly_totals.field("log_prices").to_numpy()

        shares = counts / counts.sum(axis=1, keepdims=True)
        weights = shares.T @ counts
        products = shares.T @ log_prices
        earlier, later = np.nonzero(np.triu(weights))
        yield pa.record_batch(
            {
                "earlier": months[earlier],
                "later": months[later],
                "weight": weights[earlier, later],
                "rise": products[earlier, later] - products[later, earlier],
            }
        )
