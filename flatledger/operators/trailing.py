"""Exact medians over a trailing window of days, without a range join from dates to rows.

Values are first counted in narrow bands to locate the median band, then individually within that
band. Both counts are differences of running totals, so each date needs one row per band plus one
per distinct value in a single band, regardless of how many rows its window contains.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from flatledger.functions.numbers import null_to_zero
from flatledger.operators.quantiles import (
    log_band,
    compute_median_from_bands,
    find_median_bands,
)
from flatledger.sources.scratch import materialize


def compute_trailing_medians(
    targets: DataFrame,
    history: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    days: int,
    bands_per_e: int = 256,
) -> DataFrame:
    """For each target key and ``day``, compute the ``median`` of rows 1 to ``days`` days earlier.

    Both inputs must have a day number in ``day``, and ``value_col`` must hold positive integers.
    ``group_size`` is the window's row count. Targets with an empty window are omitted.
    """
    group_cols = [*key_cols, "day"]
    targets = targets.select(*group_cols).distinct()
    daily_counts = materialize(
        history.groupBy(*group_cols, value_col)
        .count()
        .join(targets, list(key_cols), "left_semi")
        .withColumn("band", log_band(value_col, bands_per_e)),
        "daily",
    )
    median_bands = find_median_bands(
        _compute_trailing_counts(targets, daily_counts, key_cols, "band", days),
        group_cols,
    )
    counts = _compute_trailing_counts(
        median_bands, daily_counts, [*key_cols, "band"], value_col, days
    )
    return compute_median_from_bands(counts, group_cols, value_col)


def _compute_trailing_counts(
    targets: DataFrame,
    daily_counts: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    days: int,
) -> DataFrame:
    """Return each target once per value in its key's trailing window, with its ``count``."""
    window = Window.partitionBy(*key_cols, value_col).orderBy("day")

    def running_total(days_back: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -days_back)
        return null_to_zero(F.sum("count").over(frame))

    target_values = targets.join(
        daily_counts.select(*key_cols, value_col).distinct(), list(key_cols)
    )
    return (
        target_values.unionByName(daily_counts, allowMissingColumns=True)
        .withColumn(
            "count", when(isnull("count"), running_total(1) - running_total(days + 1))
        )
        .where(col("count") > 0)
    )
