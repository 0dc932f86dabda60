"""Units and metrics for the Korean housing market.

Prices are in units of 10,000 won and areas in square metres. Each function references the columns
of the sales table by name.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, ln, try_divide, when

from flatledger.functions.numbers import round_half_up
from flatledger.runtime import built_once

# Conversion factors for currency and floor area.
WON_PER_PRICE_UNIT = 10_000.0
PRICE_UNITS_PER_EOK = 10_000.0
SQUARE_METRES_PER_PYEONG = 3.3058

# District display names for reports; unmapped districts fall back to their code.
DISTRICT_NAMES = {"11110": "종로구", "11140": "중구", "11170": "용산구"}

# The deal types that the service reports in ``req_gbn``.
BROKERED_DEAL = "중개거래"
DIRECT_DEAL = "직거래"


def is_valid_sale() -> Column:
    """Check that price and area are positive; the loader stores 0 for unparseable values."""
    return (col("price") > 0) & (col("area") > 0)


def region_name(names: Mapping[str, str] = DISTRICT_NAMES) -> Column:
    """Look up the district name, falling back to the district code."""
    code = col("lawd_cd")
    return coalesce(*(when(code == key, name) for key, name in names.items()), code)


@built_once
def price_eok() -> Column:
    """Return the price in eok (100 million won), rounded to two decimal places."""
    return round_half_up(col("price") / PRICE_UNITS_PER_EOK, 2)


def exact_pyeong() -> Column:
    """Return the unrounded area in pyeong."""
    return col("area") / SQUARE_METRES_PER_PYEONG


@built_once
def area_pyeong() -> Column:
    """Return the area in pyeong, rounded to one decimal place."""
    return round_half_up(exact_pyeong(), 1)


@built_once
def price_per_pyeong() -> Column:
    """Return the price divided by the unrounded area in pyeong, rounded to a whole number."""
    return round_half_up(try_divide("price", exact_pyeong()))


def log_price_per_m2() -> Column:
    """Return the natural log of the price per square metre, finite for every valid sale."""
    return ln("price") - ln("area")


def floored_area() -> Column:
    """Return the area rounded down to whole square metres, used to group flats by size."""
    return F.floor("area")


def building_age() -> Column:
    """Return deal year minus build year as a long; negative for flats sold before completion."""
    return col("deal_year").cast("long") - col("build_year")


def floor_band() -> Column:
    """Bucket the floor into a band. Floor 0 means unknown and maps to null."""
    floor = col("floor")
    return (
        when(floor > 20, "21+")
        .when(floor > 10, "11-20")
        .when(floor > 5, "6-10")
        .when(floor > 1, "2-5")
        .when(floor == 1, "1")
        .when(floor < 0, "basement")
    )
