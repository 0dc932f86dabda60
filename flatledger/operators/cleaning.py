"""Cast raw records to the sales schema and split them into valid and rejected records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from flatledger.functions.dates import assemble_date
from flatledger.functions.numbers import lenient_double, lenient_int
from flatledger.functions.text import null_to_empty, zero_pad
from flatledger.runtime import built_once
from flatledger.schemas import LOADER_COLUMNS, SALES_SCHEMA

INTEGER_COLUMNS = ("price", "build_year", "deal_year", "floor")
CLEAN_COLUMNS = tuple(name for name in SALES_SCHEMA.names if name != "created_at")


def add_missing_columns(raw: DataFrame) -> DataFrame:
    """Add any loader columns missing from the feed, filled with ``''``."""
    missing_cols = [
        lit("").alias(name) for name in LOADER_COLUMNS if name not in raw.columns
    ]
    return raw.select("*", *missing_cols)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union one or more named feeds on the loader columns, leaving values unchanged."""
    return reduce(
        DataFrame.unionByName,
        (
            add_missing_columns(raw).select(
                lit(name).alias("feed"), "src_seq", *LOADER_COLUMNS
            )
            for name, raw in feeds.items()
        ),
    )


def pushdown_barrier(*columns: Column) -> Column:
    """Wrap named columns in a generator to block predicate pushdown.

    Spark pushes a filter below a plain projection by copying the expressions into it, which would
    parse every string twice. Filters on a generator's output are not pushed down.
    """
    return inline(array(struct(*columns)))


@built_once
def raw_deal_date() -> Column:
    """Parse the contract date from a raw record's year, month and day; null if invalid."""
    return assemble_date(
        lenient_int(col("deal_year")), col("deal_month"), col("deal_day")
    )


@built_once
def _typed_columns() -> tuple[Column, ...]:
    exprs = {name: null_to_empty(name) for name in LOADER_COLUMNS}
    exprs |= {name: lenient_int(col(name)) for name in INTEGER_COLUMNS}
    exprs |= {
        "area": lenient_double(col("area")),
        "deal_month": zero_pad("deal_month"),
        "deal_day": zero_pad("deal_day"),
        "deal_date": raw_deal_date(),
    }
    filter_cols = [
        exprs.pop(name).alias(name) for name in ("price", "area", "floor", "deal_date")
    ]
    return pushdown_barrier(*filter_cols), *(
        column.alias(name) for name, column in exprs.items()
    )


def clean_records(raw: DataFrame) -> DataFrame:
    """Cast raw records to the sales table's types without dropping any rows.

    Missing strings become ``''`` and unparseable numbers become 0. Only invalid dates and integers
    that overflow 32 bits become null. Columns outside the schema are preserved and placed first.
    """
    extra_cols = [name for name in raw.columns if name not in CLEAN_COLUMNS]
    return (
        add_missing_columns(raw)
        .select(*extra_cols, *_typed_columns())
        .select(*extra_cols, *CLEAN_COLUMNS)
    )


def has_complete_key() -> Column:
    """Check that a cleaned record's key has no nulls. The other key columns are never null."""
    return isnotnull("deal_date") & isnotnull("price") & isnotnull("floor")


def get_valid_records(raw: DataFrame) -> DataFrame:
    """Return the cleaned records with no null key columns."""
    return clean_records(raw).where(has_complete_key())


@built_once
def rejection_reason() -> Column:
    """Return a raw record's rejection reason: ``'bad_date'``, ``'overflow'`` or null if valid."""
    has_overflow = (
        lenient_int(col("price")).isNull() | lenient_int(col("floor")).isNull()
    )
    return when(raw_deal_date().isNull(), "bad_date").when(has_overflow, "overflow")


def get_rejected_records(raw: DataFrame) -> DataFrame:
    """Return the original records that :func:`get_valid_records` drops, with a ``reason``."""
    return raw.where(rejection_reason().isNotNull()).withColumn(
        "reason", rejection_reason()
    )
