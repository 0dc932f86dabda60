"""Dry-run audits of how loading raw records would affect the sales table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    when,
)

from flatledger.functions.housing import is_valid_sale
from flatledger.functions.numbers import sum_if
from flatledger.operators.cleaning import (
    clean_records,
    has_complete_key,
    get_valid_records,
)
from flatledger.operators.merge import (
    SORT_KEY,
    deduplicate_deliveries,
    join_old_and_new,
)
from flatledger.operators.versions import build_version_history
from flatledger.schemas import MUTABLE_COLUMNS, SALE_KEY

# The mutable columns that the basic feed supplies.
_MUTABLE_ATTRIBUTES = ("req_gbn", "estate_agent_sgg_nm")


def key_dedup(raw: DataFrame) -> DataFrame:
    """Deduplicate by sale key, keeping the first immutable and the latest mutable values.

    ``deliveries`` counts the raw records for each sale.
    """
    return deduplicate_deliveries(raw).select(
        *SALE_KEY,
        "build_year",
        "dong",
        *_MUTABLE_ATTRIBUTES,
        "created_at",
        "deliveries",
    )


def upsert_change_feed(raw: DataFrame, trades: DataFrame) -> DataFrame:
    """Classify each incoming sale as insert, update or unchanged, and list its changed columns."""
    is_stored = isnotnull("old.present")
    changed_cols = (
        when(is_stored & ~equal_null(f"old.{name}", f"new.{name}"), name)
        for name in MUTABLE_COLUMNS
    )
    action = (
        when(~is_stored, "insert")
        .when(col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    last_seq = col("last_arrival.src_seq")
    return (
        join_old_and_new(trades.hint("merge"), deduplicate_deliveries(raw), "right")
        .withColumn("changed_columns", concat_ws(",", *changed_cols))
        .select(
            *SALE_KEY,
            action.alias("action"),
            "changed_columns",
            last_seq.alias("last_seq"),
        )
    )


def load_reconciliation(raw: DataFrame, trades: DataFrame) -> DataFrame:
    """Count each district's raw records by load outcome. The five counts sum to ``raw_rows``.

    A record is rejected, a duplicate, already stored, or new. New records are hidden from the
    marts if they lack a price or an area, and visible otherwise.
    """
    key_counts = (
        clean_records(raw).groupBy(*SORT_KEY).agg(count("*").alias("deliveries"))
    )
    stored_keys = trades.select(*SALE_KEY, lit(True).alias("is_stored"))
    is_new = has_complete_key() & isnull("is_stored")
    return (
        key_counts.join(stored_keys.hint("merge"), list(SORT_KEY), "left")
        .groupBy("lawd_cd")
        .agg(
            F.sum("deliveries").alias("raw_rows"),
            sum_if(~has_complete_key(), "deliveries").alias("rejected"),
            sum_if(has_complete_key(), col("deliveries") - 1).alias("repeated"),
            count("is_stored").alias("already_stored"),
            count_if(is_new & ~is_valid_sale()).alias("new_hidden"),
            count_if(is_new & is_valid_sale()).alias("new_visible"),
        )
    )


def attribute_history(raw: DataFrame) -> DataFrame:
    """Build the SCD2 history of each sale's deal type and broker location, which loads overwrite."""
    return build_version_history(
        get_valid_records(raw), SALE_KEY, _MUTABLE_ATTRIBUTES, "src_seq", "load_ts"
    )
