"""The warehouse directory, which holds the sales table and all other job outputs::

apt_trade/              the sales table, partitioned by contract month
arrivals/               first and last arrival of each streamed sale
loads/                  log of the districts and months in each load
views/                  definitions of the published views
fetch_runs/             parameters of every extract run
api_responses.parquet/  log of sales API calls
staging/<run>/          raw batches staged between extract and load
quarantine/<run>/       failed requests, and rejected responses and records
reports/, dashboard/    user-facing outputs
"""

import logging
import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, when

from flatledger.operators.layout import (
    SLOT,
    MonthLayout,
    contract_month,
    get_month_partitions,
    key_hash,
    month_partition,
    count_records_per_month,
    count_sales_per_month,
)
from flatledger.operators.merge import (
    deduplicate_deliveries,
    with_arrival_flags,
    merge_sales,
)
from flatledger.operators.sieve import KeySieve
from flatledger.plans import views
from flatledger.runtime import run_concurrently, create_isolated_session
from flatledger.schemas import (
    LOADS_SCHEMA,
    MONTH_PARTITION,
    RESPONSES_SCHEMA,
    SALE_KEY,
    SALES_SCHEMA,
)
from flatledger.sources.filesystem import glob
from flatledger.sources.inputs import input_path, read_responses, get_warehouse_table
from flatledger.sources.scratch import materialize, create_scratch_dir, scratch_scope
from flatledger.sources.tables import Part, Table, create_empty_df, overwrite_table

log = logging.getLogger(__name__)


class KeyConstraintError(ValueError):
    """Raised when historical sales contain null or duplicate keys."""

    def __init__(self, null_key_count: int, duplicate_key_count: int):
        super().__init__(
            f"{null_key_count} keyless rows and {duplicate_key_count} repeated keys"
        )
        self.keyless_rows = null_key_count
        self.repeated_keys = duplicate_key_count


@dataclass(frozen=True)
class Warehouse:
    """Read and write access to the tables under ``root``.

    ``history`` holds historical sales. It is read in place of the sales table until the first
    write, which validates its keys and imports it. If a catalog ``database`` is given, the views
    and reports are also published there.
    """

    spark: SparkSession
    root: str
    history: DataFrame | None = None
    database: str | None = None

    @classmethod
    def temporary(
        cls, spark: SparkSession, history: DataFrame | None = None
    ) -> "Warehouse":
        """Create a warehouse on shared scratch storage that lasts until the application ends."""
        return cls(spark, create_scratch_dir(spark, "warehouse"), history)

    @property
    def sales_table(self) -> Table:
        """The sales table. Write to it only through :meth:`upsert`, which keeps the key unique."""
        return get_warehouse_table(self.spark, self.root, "apt_trade")

    @property
    def run_log(self) -> Table:
        """The table that records the parameters of each extract run."""
        return get_warehouse_table(self.spark, self.root, "fetch_runs")

    @property
    def response_log(self) -> str:
        """The directory to which live fetches append their API responses."""
        return input_path(self.root, "api_responses")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an auxiliary table with ``df`` and return the data read back from storage."""
        written_df = overwrite_table(df, self.path(name))
        log.info("Wrote %s", self.path(name))
        return written_df

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Save a user-facing table and, if a database is set, publish ``a/b`` as the view ``a_b``."""
        written_df = self.save(name, df)
        if self.database:
            table = Table(self.spark, self.path(name), df.schema)
            views.publish_table(table, self.database, name.replace("/", "_"))
        return written_df

    def quarantine(self, run_name: str, category: str, df: DataFrame) -> DataFrame:
        """Quarantine a run's rejected rows. A rerun overwrites its earlier entries."""
        path = self.path(f"quarantine/{run_name}/{category}")
        written_df = overwrite_table(df, path)
        if count := written_df.count():
            log.warning("Set aside %d %s in %s", count, category, path)
        return written_df

    def sales(self) -> DataFrame:
        """Return a snapshot of the current sales that is unaffected by later loads."""
        table = self.sales_table
        return (
            table.read()
            if self.history is None or table.exists()
            else self.history.to(SALES_SCHEMA)
        )

    def sales_in(self, months: Collection[int]) -> DataFrame:
        """Return :meth:`sales`, pruned to the partitions for ``months`` if the table exists."""
        table = self.sales_table
        return (
            table.read(get_month_partitions(months)) if table.exists() else self.sales()
        )

    def sales_facing(self, raw_df: DataFrame) -> DataFrame:
        """Return :meth:`sales_in` for the contract months present in ``raw_df``."""
        return (
            self.sales_in(count_records_per_month(raw_df))
            if self.sales_table.exists()
            else self.sales()
        )

    def load_times(self) -> DataFrame:
        """Return the latest ``loaded_at`` (local time) for each district and contract month."""
        if not glob(self.spark, self.path("loads")):
            return create_empty_df(self.spark, LOADS_SCHEMA)
        loads_df = self.spark.read.schema(LOADS_SCHEMA).parquet(self.path("loads"))
        return loads_df.groupBy("lawd_cd", MONTH_PARTITION).agg(
            F.max("loaded_at").alias("loaded_at")
        )

    def logged_responses(self) -> DataFrame:
        """Read the response log, or return an empty DataFrame if nothing has been logged yet."""
        if not glob(self.spark, self.response_log):
            return create_empty_df(self.spark, RESPONSES_SCHEMA)
        return read_responses(self.spark, self.root)

    def create_sales_table(self) -> None:
        """Create the sales table from ``history`` if it does not exist, validating the keys first."""
        table = self.sales_table
        with table.updating():
            if not table.exists():
                self._write(self._layout(self._checked_history()).deal(self.sales()))

    @scratch_scope()
    def upsert(
        self,
        raw_df: DataFrame,
        order_cols: Sequence[str] = ("src_seq",),
        loaded_at_col: str = "load_ts",
        in_any_order: bool = False,
    ) -> set[int]:
        """Upsert the valid raw records into the sales table, creating it if it does not exist.

        The contract date is part of the key, so only the incoming months are read; those months
        are returned. Inserts go to new files, and a district's month is rewritten only if one of
        its existing sales changes. With ``in_any_order``, an auxiliary table tracks each sale's
        first and last arrival so that out-of-order batches are merged correctly.
        """

        def prepare_changes() -> tuple[DataFrame, Counter[int]]:
            sales_df = deduplicate_deliveries(raw_df, order_cols, loaded_at_col)
            staged_df = materialize(
                sales_df if in_any_order else sales_df.select(SALES_SCHEMA.names),
                "changes",
            )
            return staged_df, count_sales_per_month(staged_df)

        table = self.sales_table
        with table.updating():
            (changes_df, incoming_counts), history_counts = run_concurrently(
                self.spark, prepare_changes, self._checked_history
            )
            if in_any_order and incoming_counts:
                changes_df = self._place_arrivals(changes_df, incoming_counts)
            if not table.exists():
                self._write(
                    self._merge(
                        self.sales(), changes_df, incoming_counts + history_counts
                    )
                )
            elif incoming_counts:
                self._write_changes(changes_df, incoming_counts)
        if incoming_counts:
            self._log_load(changes_df)
        return set(incoming_counts)

    def publish_views(self) -> None:
        """Publish the views to the warehouse, the session and any configured catalog database.

        The sales table is created first if it does not exist.
        """
        self.create_sales_table()
        self.sales_table.declare_schema()
        views.publish_to_warehouse(self.spark, self.root)
        views.attach(self.spark, self.root)
        if self.database:
            views.publish_to_catalog(self.spark, self.root, self.database)

    def _log_load(self, changes_df: DataFrame) -> None:
        loaded_df = changes_df.select(
            "lawd_cd", contract_month().alias(MONTH_PARTITION)
        ).distinct()
        now = lit(datetime.now().isoformat()).cast("timestamp_ntz")
        loaded_df.withColumn("loaded_at", now).write.parquet(
            self.path("loads"), mode="append"
        )

    def _checked_history(self) -> Counter[int]:
        """Validate the keys of any history not yet imported and return its row counts per month.

        Null or duplicate keys are quarantined and raise :class:`KeyConstraintError`. Only key
        hashes are shuffled at first; full keys are compared in months with a null key or a
        duplicate hash.
        """
        if self.history is None or self.sales_table.exists():
            return Counter()
        history_df = self.sales()
        has_null_key = greatest(*map(isnull, SALE_KEY))
        hashed_key = when(~has_null_key, key_hash())
        is_duplicate = col("count") > 1
        hash_counts_df = history_df.groupBy(
            contract_month().alias("month"), hashed_key.alias("hashed")
        ).count()
        agg_exprs = F.sum("count"), F.max(isnull("hashed") | is_duplicate)
        monthly_stats = hash_counts_df.groupBy("month").agg(*agg_exprs).collect()
        if suspect_months := [
            month for month, _, is_suspect in monthly_stats if is_suspect
        ]:
            key_groups = history_df.where(
                ~has_null_key & contract_month().isin(suspect_months)
            ).groupBy(*SALE_KEY)
            null_keys_df = history_df.where(has_null_key)
            duplicates_df = key_groups.count().where(is_duplicate)
            if not (null_keys_df.isEmpty() and duplicates_df.isEmpty()):
                raise KeyConstraintError(
                    self.quarantine("history", "keyless_rows", null_keys_df).count(),
                    self.quarantine("history", "repeated_keys", duplicates_df).count(),
                )
        return Counter({month: row_count for month, row_count, _ in monthly_stats})

    def _place_arrivals(
        self, changes_df: DataFrame, months: Collection[int]
    ) -> DataFrame:
        """Flag each change's order relative to earlier arrivals and record the new arrivals.

        The arrivals are written before the sales, so a rerun is safe.
        """
        schema = changes_df.select(*SALE_KEY, "first_arrival", "last_arrival").schema
        arrivals_table = Table(
            self.spark, self.path("arrivals"), schema, MONTH_PARTITION
        )
        flagged_df = with_arrival_flags(
            changes_df, arrivals_table.read(months), self.sales_in(months)
        )
        flagged_df = materialize(flagged_df, "placed")
        new_arrivals_df = flagged_df.where("is_new_mark").withColumn(
            MONTH_PARTITION, contract_month()
        )
        arrivals_table.write(
            new_arrivals_df.hint("rebalance", MONTH_PARTITION), replacing=()
        )
        return flagged_df

    def _write_changes(
        self, changes_df: DataFrame, incoming_counts: Counter[int]
    ) -> None:
        """Merge and write the changes, joining only the existing sales whose keys may match."""
        existing_df = self.sales_in(incoming_counts)
        key_filter, existing_counts = run_concurrently(
            self.spark,
            lambda: KeySieve.of(changes_df, incoming_counts.total()),
            lambda: count_sales_per_month(existing_df),
        )
        candidates_df, _ = key_filter.split(existing_df)
        candidates_df = candidates_df.withColumn(MONTH_PARTITION, month_partition())
        false_positive_counts = Counter(
            {
                month: math.ceil(existing_counts[month] * key_filter.stray_share)
                for month in existing_counts
            }
        )
        merged_df = self._merge(
            candidates_df,
            changes_df,
            incoming_counts + false_positive_counts,
            MONTH_PARTITION,
        )
        self._store_merged(
            merged_df, key_filter, self._layout(incoming_counts + existing_counts).slots
        )

    def _store_merged(
        self, merged_df: DataFrame, key_filter: KeySieve, num_partitions: int
    ) -> None:
        """Stage the merged rows, then append new sales and rewrite the parts that contain updates.

        The staged and existing files are already clustered by month. An isolated session reads
        each source in about ``num_partitions`` splits, because a default-sized split holds more
        rows than a task can sort in memory.
        """
        writer = replace(self, spark=create_isolated_session(self.spark))
        writer.spark.conf.set("spark.sql.files.minPartitionNum", num_partitions)
        table = writer.sales_table
        path = f"{create_scratch_dir(self.spark, 'merged')}/rows"
        merged_df.write.parquet(path)
        merged_df = writer.spark.read.schema(merged_df.schema).parquet(path)
        affected_df = (
            merged_df.where("is_effective")
            .select(MONTH_PARTITION, "lawd_cd")
            .distinct()
        )
        if affected_rows := affected_df.collect():
            updated_districts = {
                (partition, district)
                for partition, district in affected_rows
                if partition is not None
            }
            rewrite_parts = table.parts_to_rewrite(updated_districts)
            _, unmatched_df = key_filter.split(table.read(rewrite_parts))
            upserts_df = merged_df.where(
                isnull(MONTH_PARTITION) | table.is_in(rewrite_parts)
            )
            writer._write(
                unmatched_df.union(upserts_df.select(SALES_SCHEMA.names)), rewrite_parts
            )

    def _layout(self, monthly_counts: Mapping[int, int]) -> MonthLayout:
        return MonthLayout.of(
            monthly_counts, min_slots=self.spark.sparkContext.defaultParallelism
        )

    def _merge(
        self,
        existing_df: DataFrame,
        changes_df: DataFrame,
        monthly_counts: Mapping[int, int],
        partition_col: str | None = None,
    ) -> DataFrame:
        layout = self._layout(monthly_counts)
        build_side_df = layout.deal(changes_df).hint("shuffle_hash")
        return merge_sales(
            layout.deal(existing_df),
            build_side_df,
            key=(*SALE_KEY, SLOT),
            place=partition_col,
        )

    def _write(self, df: DataFrame, parts_to_replace: Collection[Part] = ()) -> None:
        output_df = df.withColumn(MONTH_PARTITION, month_partition())
        self.sales_table.write(
            output_df.sortWithinPartitions(MONTH_PARTITION, "lawd_cd"), parts_to_replace
        )
