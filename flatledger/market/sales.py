"""Base sales DataFrames shared by the market analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flatledger.functions.dates import month_number
from flatledger.functions.housing import price_per_pyeong, floored_area
from flatledger.functions.text import null_to_empty
from flatledger.operators.marts import filter_valid_trades

# Keys identifying a complex, a flat size within it, and (heuristically) an individual flat.
COMPLEX_KEY = ("lawd_cd", "apt_name")
FLAT_TYPE_KEY = (*COMPLEX_KEY, "area_m2")
FLAT_KEY = (*COMPLEX_KEY, "area", "floor")


def prepare_market_sales(trades: DataFrame) -> DataFrame:
    """Filter to valid sales and add ``unit_price`` per pyeong, ``month`` number and ``area_m2``."""
    return filter_valid_trades(trades).withColumns(
        {
            "unit_price": price_per_pyeong(),
            "month": month_number("deal_date"),
            "area_m2": floored_area(),
        }
    )


def get_sales_with_complex(trades: DataFrame) -> DataFrame:
    """Return the rows of :func:`prepare_market_sales` that have a complex name."""
    return prepare_market_sales(trades).where(col("apt_name") != "")


def with_province(df: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``province_nm`` from the district lookup table, using ``''`` for unmatched codes."""
    joined = df.join(districts.select("lawd_cd", "province_nm"), "lawd_cd", "left")
    return joined.withColumn("province_nm", null_to_empty("province_nm"))
