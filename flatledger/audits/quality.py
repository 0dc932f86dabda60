"""Data quality checks for incomplete, implausible or double-counted stored rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from flatledger.functions.housing import is_valid_sale
from flatledger.functions.text import null_to_empty
from flatledger.market.sales import FLAT_KEY, get_sales_with_complex


def stored_quality_audit(trades: DataFrame) -> DataFrame:
    """Count the rows failing each quality check per district and year. A row may fail several."""
    failure_conditions = {
        "no_price": col("price") <= 0,
        "no_area": col("area") <= 0,
        "hidden": ~is_valid_sale(),
        "no_build_year": col("build_year") == 0,
        "negative_age": col("build_year") > col("deal_year"),
        "no_floor": col("floor") == 0,
        "no_name": col("apt_name") == "",
        "no_dong": null_to_empty("dong") == "",
        "no_deal_type": null_to_empty("req_gbn") == "",
    }
    return trades.groupBy("lawd_cd", "deal_year").agg(
        count("*").alias("stored_rows"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )


def price_correction_candidates(trades: DataFrame) -> DataFrame:
    """Find flats with multiple sale prices on the same day.

    Price is part of the sale key, so a correction inserts a new row alongside the original.
    ``loaded_apart`` suggests a correction rather than two similar flats sold on the same day.
    """
    price_version = struct("created_at", "price")
    earliest = F.min(price_version)
    latest = F.max(price_version)
    return (
        get_sales_with_complex(trades)
        .groupBy(*FLAT_KEY, "deal_date")
        .agg(
            count("*").alias("price_count"),
            earliest["price"].alias("first_price"),
            latest["price"].alias("last_price"),
            (earliest["created_at"] != latest["created_at"]).alias("loaded_apart"),
        )
        .where(col("price_count") > 1)
    )
