"""An as-of join on dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, last, lit, struct, when

from flatledger.operators.ordering import cumulative_frame


def asof_join_max(
    df: DataFrame, events: DataFrame, key_cols: Sequence[str], date: str, value_col: str
) -> DataFrame:
    """Add ``latest``: the last event date on or before each row's date and that day's max value.

    ``latest`` is a struct of ``date`` and ``value_col``, or null if the key has no such event. Both
    sides are aggregated to one row per key and day before sorting, so the work per key is bounded
    by the number of days and each row joins to at most one event.
    """
    join_keys = [*key_cols, date]
    timeline = (
        events.select(*join_keys, value_col)
        .unionByName(
            df.select(*join_keys, lit(True).alias("asked")), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(F.max(value_col).alias(value_col), F.max("asked").alias("asked"))
    )
    event = when(isnotnull(value_col), struct(date, value_col))
    latest = last(event, ignorenulls=True).over(
        cumulative_frame(Window.partitionBy(*key_cols).orderBy(date))
    )
    lookup = (
        timeline.withColumn("latest", latest)
        .where("asked")
        .select(*join_keys, "latest")
    )
    return df.join(lookup, join_keys, "left")
