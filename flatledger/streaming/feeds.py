"""Stream-stream join of the basic and detail feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    floor,
    inline,
    lit,
    sequence,
    size,
    unix_date,
)

from flatledger.operators.cleaning import get_valid_records
from flatledger.schemas import SALE_KEY
from flatledger.streaming.combine import combine_rows_by_key
from flatledger.streaming.control import StreamingJobHandle, start

MAX_DAYS_APART = 7


def _chunk_rows_by_key(df: DataFrame, key: list[str], chunk_size: int) -> DataFrame:
    """Group rows by key into chunks of up to ``chunk_size``, with non-key columns as arrays."""
    value_cols = df.drop(*key).columns
    chunk_starts = explode(sequence(lit(1), size(value_cols[0]), lit(chunk_size)))
    slices = (
        F.slice(name, col("start"), chunk_size).alias(name) for name in value_cols
    )
    return (
        combine_rows_by_key(df, key)
        .withColumn("start", chunk_starts)
        .select(*key, *slices)
    )


def match_feeds(
    basic: DataFrame,
    detail: DataFrame,
    max_days_apart: int = MAX_DAYS_APART,
    bundle: int = 1024,
) -> DataFrame:
    """Join basic and detail records of the same sale loaded within ``max_days_apart`` days.

    Supports streaming and batch DataFrames. The window around a detail record overlaps exactly two
    time buckets of ``2 * max_days_apart`` days. Adding the bucket to the join key reduces skew from
    frequently repeated sales and avoids comparing records loaded far apart. The join matches chunks
    of up to ``bundle`` records, and the matched pairs are repartitioned before being exploded.
    """
    tolerance = lit(timedelta(days=max_days_apart))

    def time_bucket(timestamp: Column) -> Column:
        return floor(unix_date(timestamp.cast("date")) / (2 * max_days_apart))

    load_ts = col("load_ts")
    basic_df = get_valid_records(basic).select(
        *SALE_KEY,
        time_bucket(load_ts).alias("period"),
        col("src_seq").alias("basic_seq"),
        load_ts.alias("basic_loaded"),
        col("req_gbn").alias("basic_deal_type"),
    )
    detail_df = get_valid_records(detail).select(
        *SALE_KEY,
        explode(
            array(time_bucket(load_ts - tolerance), time_bucket(load_ts + tolerance))
        ).alias("period"),
        col("src_seq").alias("detail_seq"),
        load_ts,
        "req_gbn",
        "buyer_gbn",
        "seller_gbn",
    )
    join_key = [*SALE_KEY, "period"]
    basic_columns = basic_df.drop(*join_key).columns
    detail_columns = detail_df.drop(*join_key).columns
    return (
        _chunk_rows_by_key(basic_df, join_key, bundle)
        .join(_chunk_rows_by_key(detail_df, join_key, bundle), join_key)
        .repartition(col("basic_seq")[0], col("detail_seq")[0])
        .select(*detail_columns, inline(arrays_zip(*basic_columns)))
        .select(*basic_columns, inline(arrays_zip(*detail_columns)))
        .where(col("basic_loaded").between(load_ts - tolerance, load_ts + tolerance))
        .select(
            "basic_seq",
            "detail_seq",
            "buyer_gbn",
            "seller_gbn",
            (col("basic_deal_type") == col("req_gbn")).alias("same_deal_type"),
        )
    )


def live_feed_match(
    basic: DataFrame, detail: DataFrame, folder: str, interval: str | None = None
) -> StreamingJobHandle:
    """Append each :func:`match_feeds` pair to ``folder`` exactly once, after both sides arrive."""
    spark = basic.sparkSession
    path = f"{folder}/result"
    matched_df = match_feeds(basic, detail)
    query = start(
        spark,
        matched_df.writeStream.format("parquet").option("path", path),
        folder,
        interval,
    )
    return StreamingJobHandle(
        query, lambda: spark.read.schema(matched_df.schema).parquet(path)
    )
