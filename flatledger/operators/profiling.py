"""Data profiling for fetched batches and stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
)

from flatledger.functions.numbers import null_to_zero, sum_if
from flatledger.schemas import RAW_COLUMNS, REQUEST_KEY
from flatledger.sources.responses import is_accepted


def batch_profile(batch: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Return one row per column with its type and non-null count. ``''`` counts as non-null."""
    dtypes = dict(batch.dtypes)
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(dtypes[name]).alias("dtype"),
            count(name).alias("non_null"),
            count("*").alias("total_rows"),
        )
        for name in columns
    ]
    return batch.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def count_by_region(batch: DataFrame) -> DataFrame:
    """Rank districts by descending record count. The window only sorts one row per district."""
    rank_window = Window.orderBy(desc("record_count"), "lawd_cd")
    counts = batch.groupBy("lawd_cd").agg(count("*").alias("record_count"))
    return counts.withColumn("position", row_number().over(rank_window))


def fetch_profile(requests: DataFrame, unpacked: DataFrame) -> DataFrame:
    """Summarise request outcomes per run and district, ranked by descending record count.

    A request counts as failed unless its last call was accepted. Duplicate requests are counted
    separately. ``blank_cells`` is the number of empty strings in the records.
    """
    is_record = isnotnull("item_no")
    blank_count = sum((col(name) == "").cast("int") for name in RAW_COLUMNS)
    outcomes = unpacked.groupBy(*REQUEST_KEY).agg(
        max_by(is_accepted(), col("page_no") * 2**32 + col("attempt")).alias(
            "succeeded"
        ),
        count_if(~is_record | (col("item_no") == 1)).alias("calls"),
        count_if(is_record).alias("record_count"),
        sum_if(is_record, blank_count).alias("blank_cells"),
    )
    sum_cols = ("calls", "record_count", "blank_cells")
    rank_window = Window.partitionBy("run_id").orderBy(desc("record_count"), "lawd_cd")
    return (
        requests.join(outcomes, list(REQUEST_KEY), "left")
        .groupBy("run_id", "lawd_cd")
        .agg(
            count("*").alias("request_count"),
            (count("*") - count_if("succeeded")).alias("failed_requests"),
            *(null_to_zero(F.sum(name)).alias(name) for name in sum_cols),
        )
        .withColumn("position", row_number().over(rank_window))
    )


def summarise_stored_months(trades: DataFrame) -> DataFrame:
    """Return the row count, district count and total price per month, including hidden rows."""
    return trades.groupBy("deal_year", "deal_month").agg(
        count("*").alias("stored_rows"),
        count_distinct("lawd_cd").alias("district_count"),
        F.sum("price").alias("total_price"),
    )
