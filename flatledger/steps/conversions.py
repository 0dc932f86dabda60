"""Profile conversions by listing each distinct input with its result and row count.

Loads parse leniently, so a new format in a feed shows up only as extra zeros. These summaries
identify the raw values responsible.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count


def summarize_derived_values(
    df: DataFrame, input_cols: Sequence[str], output_col: str, expr: Column
) -> DataFrame:
    """Count rows per distinct combination of ``input_cols`` and add ``expr`` as ``output_col``."""
    return (
        df.groupBy(*input_cols)
        .agg(count("*").alias("row_count"))
        .withColumn(output_col, expr)
    )


def summarize_conversions(
    df: DataFrame, columns: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Return the ``row_count`` and converted ``value`` per ``column_name`` and raw ``text``."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "text")
    return summarize_derived_values(
        unpivoted_df, ["column_name", "text"], "value", convert(col("text"))
    )
