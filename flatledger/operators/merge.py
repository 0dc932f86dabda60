"""Upsert sales as if records were applied one at a time in arrival order.

The first record for a sale inserts it, and each later one overwrites its mutable columns, even
with ``''``. Replaying a load or splitting it into consecutive batches thus gives the same table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from flatledger.operators.cleaning import get_valid_records
from flatledger.schemas import INSERT_ONLY_COLUMNS, MUTABLE_COLUMNS, SALE_KEY

# The sale key with high-cardinality columns first, so that sorts rarely need to compare strings.
SORT_KEY = SALE_KEY[::-1]


def deduplicate_deliveries(
    raw: DataFrame,
    order_cols: Sequence[str] = ("src_seq",),
    load_ts_col: str = "load_ts",
) -> DataFrame:
    """Deduplicate raw records to one row per sale, equivalent to upserting into an empty table.

    ``order_cols`` defines the arrival order, and ``load_ts_col`` populates ``created_at``. The
    result has the table's columns, a ``deliveries`` count, and the ``first_arrival`` and
    ``last_arrival`` structs. Duplicates are partially aggregated before the shuffle.
    """
    arrival = struct(*order_cols)
    return (
        get_valid_records(raw)
        .withColumn("created_at", col(load_ts_col))
        .groupBy(*SORT_KEY)
        .agg(
            F.min(struct(arrival.alias("first_arrival"), *INSERT_ONLY_COLUMNS)).alias(
                "first"
            ),
            F.max(struct(arrival.alias("last_arrival"), *MUTABLE_COLUMNS)).alias(
                "last"
            ),
            count("*").alias("deliveries"),
        )
        .select(*SALE_KEY, "first.*", "last.*", "deliveries")
    )


def find_new_sales(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changes whose key is not in ``stored``."""
    # Force a sort-merge join: keys compress so well that Spark could try to broadcast a large table.
    new_sales = changes.join(stored.hint("merge"), list(SORT_KEY), "left_anti")
    return new_sales.select(changes.columns)


def find_first_arrivals(
    stored: DataFrame, raw: DataFrame, value_col: str, order_col: str
) -> DataFrame:
    """Return the key of each sale not in ``stored``, with ``value_col`` from its first record."""
    first_records = (
        get_valid_records(raw)
        .groupBy(*SORT_KEY)
        .agg(min_by(value_col, order_col).alias(value_col))
    )
    return find_new_sales(stored, first_records)


def join_old_and_new(
    stored: DataFrame, changes: DataFrame, how: str, key: Sequence[str] = SORT_KEY
) -> DataFrame:
    """Join the inputs as ``old`` and ``new``, each with a ``present`` flag, null if unmatched."""
    old = stored.withColumn("present", lit(True)).alias("old")
    new = changes.withColumn("present", lit(True)).alias("new")
    return old.join(new, list(key), how)


def with_arrival_flags(
    changes: DataFrame, marks: DataFrame, stored: DataFrame
) -> DataFrame:
    """Flag the deduplicated ``changes`` that hold the earliest or latest record seen for a sale.

    ``marks`` holds the key, ``first_arrival`` and ``last_arrival`` from previous results. Both
    arrival columns are updated, and ``is_first``, ``is_last`` and ``is_new_mark`` are added. If a
    sale was in ``stored`` before it had a mark, the stored row counts as the earliest and
    ``first_arrival`` stays null.
    """
    prior_marks = marks.groupBy(*SORT_KEY).agg(
        F.min("first_arrival").alias("first_mark"),
        F.max("last_arrival").alias("last_mark"),
    )
    stored_keys = _find_matching_rows(stored, changes).select(
        *SORT_KEY, lit(True).alias("was_stored")
    )
    is_first_tracked = isnotnull("first_mark") | isnull("was_stored")
    first_arrival = when(is_first_tracked, least("first_mark", "first_arrival"))
    last_arrival = greatest("last_mark", "last_arrival")
    arrival_cols = {
        "first_arrival": first_arrival,
        "last_arrival": last_arrival,
        "is_first": first_arrival.eqNullSafe(col("first_arrival")),
        "is_last": last_arrival == col("last_arrival"),
        "is_new_mark": struct(first_arrival, last_arrival)
        != struct("first_mark", "last_mark"),
    }
    joined = changes.join(prior_marks, list(SORT_KEY), "left").join(
        stored_keys, list(SORT_KEY), "left"
    )
    return joined.withColumns(arrival_cols).drop(
        "first_mark", "last_mark", "was_stored"
    )


def _find_matching_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return stored rows whose key is in ``changes``. Avoids a shuffle if ``changes`` is small."""
    return stored.join(changes.select(*SORT_KEY), list(SORT_KEY), "left_semi")


def _merged_column_sql(name: str, changes: DataFrame) -> str:
    """Build SQL for a column's merged value over the output of :func:`join_old_and_new`."""
    has_arrival_flags = "is_last" in changes.columns
    if name in MUTABLE_COLUMNS:
        update_condition = "new.is_last" if has_arrival_flags else "new.present"
    else:
        update_condition = "new.is_first" if has_arrival_flags else "false"
    return f"if(old.present IS NULL OR {update_condition}, new.{name}, old.{name})"


def _is_changed_sql(changes: DataFrame) -> str:
    """Build a SQL predicate for rows of :func:`join_old_and_new` that insert or modify a sale."""
    columns = (
        *MUTABLE_COLUMNS,
        *(INSERT_ONLY_COLUMNS if "is_first" in changes.columns else ()),
    )
    is_unchanged = " AND ".join(
        f"{_merged_column_sql(name, changes)} <=> old.{name}" for name in columns
    )
    return f"old.present IS NULL OR NOT ({is_unchanged})"


def merge_sales(
    stored: DataFrame,
    changes: DataFrame,
    insert: bool = True,
    key: Sequence[str] = SORT_KEY,
    place: str | None = None,
) -> DataFrame:
    """Upsert the deduplicated ``changes`` into ``stored``, or only update if ``insert`` is false.

    Changes are treated as newer than stored rows unless flagged by :func:`with_arrival_flags`.
    ``key`` may include extra columns that are derived from the sale key and partition both sides.
    ``place`` optionally names a column holding each stored row's location, null for new sales.
    When it is set, an additional ``is_effective`` column flags the inserted or modified rows.
    """
    joined = join_old_and_new(stored, changes, "full" if insert else "left", key)
    select_exprs = [
        (
            name
            if name in (*key, place)
            else f"{_merged_column_sql(name, changes)} AS {name}"
        )
        for name in stored.columns
    ]
    if place:
        select_exprs.append(f"{_is_changed_sql(changes)} AS is_effective")
    return joined.selectExpr(select_exprs)
