"""Build SCD Type 2 history: one version per run of deliveries with unchanged tracked values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from flatledger.operators.ordering import BLOCK_BITS, cumulative_frame
from flatledger.sources.scratch import materialize


def build_version_history(
    df: DataFrame,
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
    sequence_col: str,
    timestamp_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Return ``valid_from``, ``valid_to`` and ``deliveries`` for each key and ``version_no``.

    Each key's deliveries are sorted by the unique ``sequence_col`` in a single task. Hot keys, with
    more deliveries than fit in one block, are detected first and processed block by block instead.
    """
    deliveries = df.select(
        *key_cols,
        xxhash64(*key_cols).alias("key_hash"),
        shiftright(sequence_col, block_bits).alias("block"),
        col(sequence_col).alias("position"),
        col(timestamp_col).alias("valid_from"),
        struct(*tracked_cols).alias("state"),
    )
    key_counts = deliveries.groupBy("key_hash").count()
    hot_keys = materialize(key_counts.where(col("count") > 2**block_bits), "busy")
    non_skewed = deliveries.join(hot_keys, "key_hash", "left_anti").withColumn(
        "block", lit(0)
    )
    versions = _find_runs_within_blocks(non_skewed, key_cols).withColumnRenamed(
        "run_no", "version_no"
    )
    if not hot_keys.isEmpty():
        hot_key_versions = _build_versions_across_blocks(
            deliveries.join(hot_keys, "key_hash", "left_semi"), key_cols
        )
        versions = versions.select(hot_key_versions.columns).union(hot_key_versions)
    return versions.select(
        *key_cols,
        col("version_no").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
        "deliveries",
    )


def _build_versions_across_blocks(
    deliveries: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Build versions from per-block runs, grouping only each block's first and last run by key.

    These boundary runs may span blocks, and they provide the version offset for the interior runs.
    """
    runs = materialize(_find_runs_within_blocks(deliveries, key_cols), "runs")
    is_boundary = (col("run_no") == 1) | col("ends_block")
    boundary_runs = _number_boundary_runs(runs.where(is_boundary), key_cols)

    boundary_versions = boundary_runs.groupBy(*key_cols, "version_no", "state").agg(
        F.max(when(~col("continues"), col("valid_from"))).alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        F.sum("deliveries").alias("deliveries"),
    )
    block_offsets = boundary_runs.where(
        (col("run_no") == 1) & ~col("ends_block")
    ).select(*key_cols, "block", (col("version_no") - 1).alias("versions_before"))
    interior_versions = (
        runs.where(~is_boundary)
        .join(block_offsets, [*key_cols, "block"])
        .withColumn("version_no", col("versions_before") + col("run_no"))
    )
    return boundary_versions.union(interior_versions.select(boundary_versions.columns))


def _find_runs_within_blocks(
    deliveries: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Collapse each run of identical states to its first delivery, one block at a time."""
    window = Window.partitionBy(*key_cols, "block").orderBy("position")
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = deliveries.withColumns(
        {
            "place": row_number().over(window),
            "block_size": count("*").over(full_frame),
            "repeats": col("state").eqNullSafe(lag("state").over(window)),
        }
    ).where(~col("repeats"))
    next_run_start = lead("place").over(window)
    return run_starts.select(
        *key_cols,
        "block",
        "state",
        "valid_from",
        row_number().over(window).alias("run_no"),
        lead("valid_from").over(window).alias("valid_to"),
        next_run_start.isNull().alias("ends_block"),
        (coalesce(next_run_start, col("block_size") + 1) - col("place")).alias(
            "deliveries"
        ),
    )


def _number_boundary_runs(
    boundary_runs: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Assign ``version_no`` to each block's first and last run, shared when a run spans blocks."""
    window = Window.partitionBy(*key_cols).orderBy("block", "run_no")
    starts_block = col("run_no") == 1
    continues_previous = starts_block & col("state").eqNullSafe(
        lag("state").over(window)
    )
    matches_next = col("state").eqNullSafe(lead("state").over(window))
    next_valid_from = when(~matches_next, lead("valid_from").over(window))
    increment = (
        when(col("continues"), 0).when(starts_block, 1).otherwise(col("run_no") - 1)
    )
    return boundary_runs.withColumns(
        {
            "continues": continues_previous,
            "valid_to": when(col("ends_block"), next_valid_from).otherwise(
                col("valid_to")
            ),
        }
    ).withColumn("version_no", F.sum(increment).over(cumulative_frame(window)))
