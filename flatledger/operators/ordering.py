"""Ranks, row numbers and running totals that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    lag,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from flatledger.sources.scratch import materialize

# Sequence numbers that differ only in this many low-order bits belong to the same block.
BLOCK_BITS = 16


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to span from the partition start to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def get_top_distinct_values(
    df: DataFrame, group_col: str, value_col: str, output_col: str, top_n: int
) -> DataFrame:
    """Return each group's ``top_n`` highest distinct values with their rank.

    Spark also applies the limit before the shuffle, so a task emits up to ``top_n`` rows per group.
    """
    rank = dense_rank().over(Window.partitionBy(group_col).orderBy(desc(value_col)))
    ranked = (
        df.select(group_col, value_col)
        .distinct()
        .withColumn(output_col, rank.cast("long"))
    )
    return ranked.where(col(output_col) <= top_n)


def dense_rank_descending(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the descending dense rank of the integer ``value_col`` within each group.

    Distinct values are encoded in bitmaps, one per block of 64, and only the blocks are sorted.
    A row's rank is the number of set bits at or above its value. The optimizer removes the join if
    the rank is unused.
    """
    with_block = df.withColumn("_block", shiftright(value_col, 6))
    bit_count = F.bit_count("_bits")
    desc_window = Window.partitionBy(group_col).orderBy(desc("_block"))
    bitmaps = (
        with_block.groupBy(group_col, "_block")
        .agg(expr(f"bit_or(1L << ({value_col} & 63))").alias("_bits"))
        .withColumn(
            "_above", F.sum(bit_count).over(cumulative_frame(desc_window)) - bit_count
        )
    )
    rank = expr(f"_above + bit_count(_bits >>> ({value_col} & 63))")
    return with_block.join(bitmaps, [group_col, "_block"], "left").select(
        *df.columns, rank.alias(output_col)
    )


def _with_range_offsets(
    partitioned: DataFrame, total_agg: Column, *extra_aggs: Column
) -> DataFrame:
    """Add ``_offset``, the sum of ``total_agg`` over all preceding range partitions.

    Only one row per shuffle partition is sorted and broadcast.
    """
    totals = partitioned.groupBy("_range").agg(total_agg.alias("_amount"), *extra_aggs)
    offset = F.sum("_amount").over(cumulative_frame(Window.orderBy("_range"))) - col(
        "_amount"
    )
    return partitioned.join(broadcast(totals.withColumn("_offset", offset)), "_range")


def with_row_number(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number ordered by ``order_cols``.

    Rows are sorted into range partitions of similar size and materialized to fix the sampled
    bounds. A row's number is its position in its partition plus the sizes of preceding partitions.
    """
    id_cols = {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    partitioned = materialize(df.orderBy(*order_cols).withColumns(id_cols), "sorted")
    row_number = col("_offset") + col("_place") - col("_first_place") + 1
    return _with_range_offsets(
        partitioned, count("*"), F.min("_place").alias("_first_place")
    ).select(*df.columns, row_number.alias(output_col))


def with_running_total(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add a running total of ``value_col`` using range partitions. ``order_col`` must be unique."""
    partitioned = materialize(
        df.repartitionByRange(order_col).withColumn("_range", spark_partition_id()),
        "sorted",
    )
    local_total = F.sum(value_col).over(
        cumulative_frame(Window.partitionBy("_range").orderBy(order_col))
    )
    return _with_range_offsets(partitioned, F.sum(value_col)).select(
        *df.columns, (col("_offset") + local_total).alias(output_col)
    )


def with_previous_sequence(
    df: DataFrame,
    group_cols: Sequence[str],
    seq_col: str,
    output_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add the previous ``seq_col`` value in each group. Values must be unique within a group.

    Each block is sorted independently, and only the block maximums are compared across blocks.
    """
    with_block = df.withColumn("_block", shiftright(seq_col, block_bits))
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(seq_col)
    prev_block_max = (
        with_block.groupBy(*group_cols, "_block")
        .agg(F.max(seq_col).alias("_highest"))
        .select(
            *group_cols, "_block", lag("_highest").over(group_window).alias("_carried")
        )
    )
    prev_seq = coalesce(lag(seq_col).over(block_window), "_carried")
    return with_block.join(prev_block_max, [*group_cols, "_block"]).select(
        *df.columns, prev_seq.alias(output_col)
    )
