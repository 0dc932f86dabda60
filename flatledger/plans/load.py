"""Load stage: upsert raw records into the sales table. All jobs in this module are idempotent."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from flatledger.functions.numbers import null_to_zero
from flatledger.operators.cleaning import (
    get_rejected_records,
    rejection_reason,
    get_valid_records,
)
from flatledger.operators.merge import find_first_arrivals
from flatledger.operators.ordering import BLOCK_BITS, with_running_total
from flatledger.plans.extract import extracted_records
from flatledger.plans.warehouse import KeyConstraintError, Warehouse
from flatledger.runtime import run_concurrently, meanwhile
from flatledger.schemas import LONG, SALE_KEY, TEXT, make_schema
from flatledger.sources.scratch import materialize, scratch_scope
from flatledger.sources.staging import (
    ROW_ORDER,
    extract_payload_records,
    get_malformed_payloads,
)

log = logging.getLogger(__name__)

# The order in which extracted records are applied during an upsert.
RESPONSE_ORDER = ("run_id", "response_id", "item_no")


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: the raw records, the affected months and the post-load sales table."""

    warehouse: Warehouse
    raw: DataFrame
    months: set[int]
    sales: DataFrame
    stored_rows: int

    def touched_sales(self) -> DataFrame:
        """Return the currently stored rows for the sales that this load inserted or matched."""
        stored_df = self.warehouse.sales_in(self.months)
        keys_df = materialize(
            get_valid_records(self.raw).select(*SALE_KEY).distinct(), "keys"
        )
        return stored_df.join(keys_df, list(SALE_KEY), "left_semi").select(
            stored_df.columns
        )


def load_records(
    warehouse: Warehouse,
    run_name: str,
    raw_df: DataFrame,
    order_cols: Sequence[str] = ("src_seq",),
    load_ts_col: str = "load_ts",
) -> LoadResult:
    """Upsert raw records from either feed in ``order_cols`` order, quarantining keyless records."""
    rejected_df = get_rejected_records(raw_df)
    with meanwhile(
        warehouse.spark, lambda: warehouse.quarantine(run_name, "records", rejected_df)
    ):
        return _apply_load(warehouse, raw_df, order_cols, load_ts_col)


def _apply_load(
    warehouse: Warehouse, raw_df: DataFrame, order_cols: Sequence[str], load_ts_col: str
) -> LoadResult:
    months = warehouse.upsert(raw_df, order_cols, load_ts_col)
    sales_df = warehouse.sales()
    result = LoadResult(warehouse, raw_df, months, sales_df, sales_df.count())
    log.info("The sales table holds %d rows", result.stored_rows)
    return result


def load_responses(
    warehouse: Warehouse,
    run_name: str,
    responses_df: DataFrame,
    requests_df: DataFrame | None = None,
) -> LoadResult:
    """Upsert the records in ``responses_df``, using their fetch time as the load timestamp.

    ``requests_df``, if given, holds the requests that produced the responses.
    """
    with extracted_records(
        warehouse, run_name, responses_df, requests_df
    ) as records_df:
        return load_records(
            warehouse, run_name, records_df, RESPONSE_ORDER, "fetched_at"
        )


def load_payloads(
    warehouse: Warehouse, run_name: str, staged_df: DataFrame
) -> LoadResult:
    """Upsert batches staged as column-oriented JSON, quarantining malformed payloads."""
    malformed_df = get_malformed_payloads(staged_df)
    with meanwhile(
        warehouse.spark,
        lambda: warehouse.quarantine(run_name, "payloads", malformed_df),
    ):
        records_df = materialize(extract_payload_records(staged_df), "records")
        return load_records(
            warehouse, run_name, records_df, ("stage_id", *ROW_ORDER), "staged_at"
        )


def load_onto_history(
    warehouse: Warehouse, run_name: str, raw_df: DataFrame
) -> DataFrame:
    """Run the initial load of a warehouse with historical data and return a one-row report.

    If the history violates the key constraint, the report has status ``refused`` and no sales are
    stored. No exception is raised.
    """
    try:
        status, counts = "loaded", (
            0,
            0,
            load_records(warehouse, run_name, raw_df).stored_rows,
        )
    except KeyConstraintError as exc:
        status, counts = "refused", (exc.keyless_rows, exc.repeated_keys, 0)
    count_cols = ("offered_rows", "keyless_rows", "repeated_keys", "stored_rows")
    schema = make_schema(status=TEXT, **dict.fromkeys(count_cols, LONG))
    report_df = warehouse.spark.createDataFrame(
        [(status, warehouse.history.count(), *counts)], schema
    )
    return warehouse.save(f"reports/{run_name}/history", report_df)


def split_valid_and_rejected(
    warehouse: Warehouse, run_name: str, raw_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Stage the cleaned valid records, quarantine the rejected ones, and return both."""
    valid_df, rejected_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(
            f"staging/{run_name}/accepted", get_valid_records(raw_df)
        ),
        lambda: warehouse.quarantine(run_name, "records", get_rejected_records(raw_df)),
    )
    return valid_df, rejected_df


def _count_inserts_by_source(
    stored_df: DataFrame, raw_df: DataFrame, source_col: str, order_col: str
) -> DataFrame:
    """Count new sales per ``source_col`` value, attributing each to its earliest source."""
    first_arrivals_df = find_first_arrivals(stored_df, raw_df, source_col, order_col)
    return first_arrivals_df.groupBy(source_col).agg(count("*").alias("inserted"))


@scratch_scope()
def load_whole_batches(
    warehouse: Warehouse, run_name: str, raw_df: DataFrame
) -> DataFrame:
    """Upsert only the batches whose records are all valid, and return a per-batch report.

    Batches are validated and filtered per block to spread a very large batch over many tasks.
    """
    block_key = ["batch_id", "block"]
    with_block_df = raw_df.withColumn("block", shiftright("src_seq", BLOCK_BITS))
    block_stats_df = materialize(
        with_block_df.withColumn(
            "bad_seq", when(rejection_reason().isNotNull(), col("src_seq"))
        )
        .groupBy(*block_key)
        .agg(
            count("*").alias("record_count"),
            count("bad_seq").alias("bad_rows"),
            F.min("bad_seq").alias("first_bad_seq"),
        ),
        "checks",
    )
    batch_status_df = block_stats_df.groupBy("batch_id").agg(
        when(F.sum("bad_rows") > 0, "failed").otherwise("loaded").alias("status"),
        F.sum("record_count").alias("record_count"),
        F.sum("bad_rows").alias("bad_rows"),
        F.min("first_bad_seq").alias("first_bad_seq"),
    )
    excluded_blocks_df = block_stats_df.join(
        block_stats_df.where(col("bad_rows") > 0), "batch_id", "left_semi"
    )
    valid_df = with_block_df.join(excluded_blocks_df, block_key, "left_anti")
    insert_counts_df = _count_inserts_by_source(
        warehouse.sales_facing(valid_df), valid_df, "batch_id", "src_seq"
    )
    report_df = batch_status_df.join(insert_counts_df, "batch_id", "left").fillna(
        {"inserted": 0}
    )
    with meanwhile(
        warehouse.spark,
        lambda: _apply_load(warehouse, valid_df, ("src_seq",), "load_ts"),
    ):
        return warehouse.save(f"reports/{run_name}/batches", report_df)


@scratch_scope()
def load_and_tally_runs(
    warehouse: Warehouse, run_name: str, responses_df: DataFrame
) -> DataFrame:
    """Load a multi-run response log in one upsert and report counts as if loaded run by run.

    The final total is reconciled against the row count of the written table.
    """
    with extracted_records(warehouse, run_name, responses_df) as records_df:
        before_df = warehouse.sales()
        insert_counts_df = _count_inserts_by_source(
            warehouse.sales_facing(records_df), records_df, "run_id", "run_id"
        )
        result, report_df = run_concurrently(
            warehouse.spark,
            lambda: load_records(
                warehouse, run_name, records_df, RESPONSE_ORDER, "fetched_at"
            ),
            lambda: warehouse.save(
                f"reports/{run_name}/runs",
                _summarise_runs(before_df, responses_df, records_df, insert_counts_df),
            ),
        )
    (expected_rows,) = report_df.agg(F.max("stored_rows")).first()
    if expected_rows not in (None, result.stored_rows):
        raise RuntimeError(
            f"Runs account for {expected_rows} rows, but {result.stored_rows} are stored"
        )
    return report_df


def _summarise_runs(
    before_df: DataFrame,
    responses_df: DataFrame,
    records_df: DataFrame,
    insert_counts_df: DataFrame,
) -> DataFrame:
    extract_counts_df = records_df.groupBy("run_id").agg(
        count("*").alias("extracted"), count(rejection_reason()).alias("rejected")
    )
    counts_df = (
        responses_df.select("run_id")
        .unionByName(extract_counts_df, allowMissingColumns=True)
        .unionByName(insert_counts_df, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("extracted", "rejected", "inserted")
            )
        )
        .withColumn("matched", col("extracted") - col("rejected") - col("inserted"))
    )
    totals_df = with_running_total(counts_df, "run_id", "inserted", "stored_rows")
    return totals_df.withColumn("stored_rows", col("stored_rows") + before_df.count())
