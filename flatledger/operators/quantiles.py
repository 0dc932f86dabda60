"""Exact quantiles computed from value counts, without collecting all rows of a group.

Each group is split into value ranges (bands). Bands are sorted independently, and only their totals
are combined in one task. For integer measures such as prices, rank the values with
:func:`compute_value_positions` and aggregate with :func:`quantile`. For high-cardinality measures,
use :func:`compute_exact_median`, which sorts only the band containing the median.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, ln, signum, when

from flatledger.functions.numbers import null_to_zero
from flatledger.operators.ordering import cumulative_frame
from flatledger.sources.scratch import materialize

# Maximum number of distinct values per group to sort in a single task.
MAX_VALUES_PER_TASK = 2**18

# Less than the natural logarithm of any positive double.
_LOG_LOWER_BOUND = -750.0


def with_positions(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``last_position`` (the cumulative ``count``) and ``group_size`` to value counts.

    Each group is sorted in a single task, so the caller must ensure it has few distinct values.
    """
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "last_position": F.sum("count").over(cumulative_frame(window)),
            "group_size": F.sum("count").over(full_frame),
        }
    )


def _compute_band_offsets(
    band_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    positions = with_positions(band_counts, group_cols, "band")
    return positions.withColumn("rows_before", col("last_position") - col("count"))


def _with_band_positions(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    running_count = F.sum("count").over(
        cumulative_frame(Window.partitionBy(*group_cols, "band").orderBy(value_col))
    )
    return counts.withColumn("last_position", col("rows_before") + running_count)


def compute_value_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    band_width: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return one row per group and distinct value, with the :func:`with_positions` columns."""
    band_key = [*group_cols, "band"]
    banded = df.withColumn("band", floor(col(value_col) / band_width))
    offsets = _compute_band_offsets(banded.groupBy(*band_key).count(), group_cols).drop(
        "count", "last_position"
    )
    counts = (
        banded.groupBy(*band_key, value_col).count().join(offsets, band_key, "left")
    )
    return _with_band_positions(counts, group_cols, value_col)


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate expression for the value at a 1-based position."""
    return F.min(when(col("last_position") >= position, col(value_col)))


def quantile(value_col: str, fraction: float) -> Column:
    """Return an aggregate expression for the ``fraction`` quantile, using linear interpolation."""
    index = (col("group_size") - 1) * fraction
    lower = value_at(value_col, floor(index) + 1).cast("double")
    upper = value_at(value_col, ceil(index) + 1).cast("double")
    weight = F.max(index - floor(index))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def log_band(value: Column | str, bands_per_e: int) -> Column:
    """Return the band index of a positive value on a logarithmic scale."""
    return floor(ln(value) * bands_per_e)


def find_median_bands(band_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Filter ``band`` and ``count`` rows to the one or two bands containing each group's median."""
    size = col("group_size")
    return (
        _compute_band_offsets(band_counts, group_cols)
        .where((col("rows_before") * 2 <= size) & (col("last_position") * 2 >= size))
        .select(*group_cols, "band", "rows_before", "group_size")
    )


def compute_median_from_bands(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``median`` and ``group_size`` per group from value counts joined to median bands."""
    return (
        _with_band_positions(counts, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            quantile(value_col, 0.5).alias("median"),
            F.max("group_size").alias("group_size"),
        )
    )


def compute_exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bands_per_e: int = 4096
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` and the ``group_size`` for each group.

    The first pass counts rows in narrow bands; the second sorts only the values in the median band.
    """
    band_key = [*group_cols, "band"]
    magnitude = log_band(F.abs(value_col), bands_per_e) - _LOG_LOWER_BOUND * bands_per_e
    banded = df.select(
        *group_cols,
        value_col,
        null_to_zero(signum(value_col) * magnitude).alias("band")
    )
    median_bands = materialize(
        find_median_bands(banded.groupBy(*band_key).count(), group_cols), "bands"
    )
    # Spark pushes the semi-join below the aggregation whenever it can broadcast the median bands.
    counts = (
        banded.groupBy(*band_key, value_col)
        .count()
        .join(median_bands, band_key, "left_semi")
    )
    return compute_median_from_bands(
        counts.join(median_bands, band_key), group_cols, value_col
    )
