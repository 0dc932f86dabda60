"""Compare deposit-only (jeonse) leases with sale prices.

The gap between a flat's sale price and its lease deposit is the equity a buyer must provide. As it
approaches zero, the tenant's deposit is at risk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, when

from flatledger.functions.dates import month_label, month_number
from flatledger.functions.housing import floored_area
from flatledger.functions.numbers import lenient_double, lenient_int
from flatledger.functions.text import null_to_empty
from flatledger.market.sales import FLAT_TYPE_KEY, get_sales_with_complex
from flatledger.operators.asof import asof_join_max
from flatledger.operators.cleaning import pushdown_barrier, raw_deal_date
from flatledger.operators.quantiles import compute_exact_median
from flatledger.sources.scratch import materialize


def parse_leases(raw_leases: DataFrame) -> DataFrame:
    """Cast leases with the same lenient rules as sales, drop invalid dates and deduplicate."""
    typed = raw_leases.select(
        "lease_id",
        "lawd_cd",
        null_to_empty("apt_name").alias("apt_name"),
        null_to_empty("dong").alias("dong"),
        lenient_int(col("floor")).alias("floor"),
        pushdown_barrier(
            lenient_double(col("area")).alias("area"),
            raw_deal_date().alias("deal_date"),
            lenient_int(col("deposit")).alias("deposit"),
            lenient_int(col("monthly_rent")).alias("monthly_rent"),
        ),
    )
    return typed.where(isnotnull("deal_date")).distinct()


def _with_area_m2(leases: DataFrame) -> DataFrame:
    return (
        leases.where(col("area") > 0)
        .withColumn("area_m2", floored_area())
        .drop("area", "dong")
    )


def clean_leases(raw_leases: DataFrame) -> DataFrame:
    """Parse leases and keep those with a positive area, floored to whole square metres."""
    return _with_area_m2(parse_leases(raw_leases))


def is_deposit_only() -> Column:
    """Return a predicate matching cleaned leases with a deposit and no monthly rent."""
    return (col("deposit") > 0) & (col("monthly_rent") == 0)


def _with_latest_sale(
    leases: DataFrame, trades: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add ``sale_date`` and ``sale_price`` from the latest matching sale as of each lease date."""
    matched = asof_join_max(
        materialize(leases, "leases"),
        get_sales_with_complex(trades),
        join_keys,
        "deal_date",
        "price",
    )
    sale_columns = {
        "sale_date": col("latest.deal_date"),
        "sale_price": col("latest.price"),
    }
    return matched.withColumns(sale_columns).withColumnRenamed(
        "deal_date", "lease_date"
    )


def compute_lease_gap(raw_leases: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute each deposit-only lease's gap and ratio to the latest sale price of its flat type."""
    return compute_gaps_to_latest_sale(parse_leases(raw_leases), trades)


def compute_gaps_to_latest_sale(
    parsed_leases: DataFrame, trades: DataFrame
) -> DataFrame:
    """Like :func:`compute_lease_gap`, but take the output of :func:`parse_leases`."""
    deposit = col("deposit")
    sale_price = col("sale_price")
    leases = _with_area_m2(parsed_leases).where(is_deposit_only())
    return _with_latest_sale(leases, trades, FLAT_TYPE_KEY).select(
        "lease_id",
        "lawd_cd",
        "lease_date",
        deposit,
        "sale_date",
        sale_price,
        (sale_price - deposit).alias("gap"),
        (deposit / sale_price).alias("deposit_ratio"),
    )


def find_gap_purchases(
    raw_leases: DataFrame, trades: DataFrame, max_days: int = 90
) -> DataFrame:
    """Find deposit-only leases signed up to ``max_days`` days after a sale of a matching flat.

    The tenant's deposit finances the purchase, so the buyer provides only ``own_money``. Flats are
    matched heuristically on complex, size and floor, so leases with an unknown floor are excluded.
    """
    join_keys = (*FLAT_TYPE_KEY, "floor")
    leases = clean_leases(raw_leases).where(is_deposit_only() & (col("floor") != 0))
    return (
        _with_latest_sale(leases, trades, join_keys)
        .where(datediff("lease_date", "sale_date") <= max_days)
        .select(
            "lease_id", *join_keys, "sale_date", "sale_price", "lease_date", "deposit"
        )
        .withColumn("own_money", col("sale_price") - col("deposit"))
    )


def compute_lease_ratio_trend(gaps: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_lease_gap` output into medians and counts per district and month."""
    group_keys = ["lawd_cd", "month"]
    leases = materialize(
        gaps.select(
            "lawd_cd", month_number("lease_date").alias("month"), "gap", "deposit_ratio"
        ),
        "gaps",
    )
    counts = leases.groupBy(*group_keys).agg(
        count("*").alias("lease_count"),
        count("gap").alias("matched_count"),
        count_if(col("gap") <= 0).alias("no_gap_count"),
    )

    def median_of(measure: str) -> Column:
        return F.max(when(col("measure") == measure, col("median")))

    unpivoted = leases.unpivot(
        group_keys, ["gap", "deposit_ratio"], "measure", "value"
    ).dropna()
    medians = (
        compute_exact_median(unpivoted, [*group_keys, "measure"], "value")
        .groupBy(*group_keys)
        .agg(
            median_of("gap").alias("median_gap"),
            median_of("deposit_ratio").alias("median_ratio"),
        )
    )
    return counts.join(medians, group_keys, "left").select(
        "lawd_cd",
        month_label("month").alias("ym"),
        "lease_count",
        "matched_count",
        "median_gap",
        "median_ratio",
        "no_gap_count",
    )
