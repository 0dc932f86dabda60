"""Streaming jobs over raw sale records. Sales are deduplicated, so each is counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, year
from pyspark.sql.types import StructType

from flatledger.functions.text import zero_pad
from flatledger.market.sales import FLAT_TYPE_KEY, get_sales_with_complex
from flatledger.operators import marts
from flatledger.operators.cleaning import get_valid_records
from flatledger.operators.layout import contract_month, count_sales_per_month
from flatledger.operators.merge import find_new_sales
from flatledger.runtime import persisted
from flatledger.schemas import (
    DOUBLE,
    INT,
    LONG,
    MONTH_PARTITION,
    SALE_KEY,
    SALES_SCHEMA,
    TEXT,
    make_schema,
)
from flatledger.sources.tables import Table
from flatledger.streaming.combine import combine_rows_by_key
from flatledger.streaming.control import (
    StreamingJobHandle,
    start_aggregate_upsert,
    start,
)

_KEY_FIELDS = [SALES_SCHEMA[name] for name in SALE_KEY]
_TOP_SALES_SCHEMA = StructType(
    [*_KEY_FIELDS, *make_schema(sgg_nm=TEXT, rank_in_sgg=LONG)]
)
_ALERTS_SCHEMA = StructType(
    [*_KEY_FIELDS, *make_schema(stored_high=INT, price_ratio=DOUBLE)]
)


def _select_valid_keys(raw: DataFrame) -> DataFrame:
    return marts.filter_valid_trades(get_valid_records(raw)).select(*SALE_KEY)


def live_monthly_summary(
    raw: DataFrame, folder: str, interval: str | None = None
) -> StreamingJobHandle:
    """Start a stream that upserts the monthly district summary of ``raw`` into ``folder``."""
    month_columns = {
        "deal_year": year("deal_date"),
        "deal_month": zero_pad(month("deal_date").cast("string")),
    }
    sales = (
        combine_rows_by_key(_select_valid_keys(raw), SALE_KEY)
        .dropDuplicates()
        .withColumns(month_columns)
    )
    summary = marts.monthly_summary(marts.with_measures(sales))
    return start_aggregate_upsert(summary, marts.SUMMARY_KEY, folder, interval)


def live_top_per_region(
    raw: DataFrame, folder: str, interval: str | None = None
) -> StreamingJobHandle:
    """Maintain the sales at each district's three highest prices in ``folder``.

    A sale that drops out of the top three can never re-enter, so the result is the only state.
    """
    table = Table(raw.sparkSession, f"{folder}/result", _TOP_SALES_SCHEMA)

    def update_top_sales(batch_df: DataFrame, _: int) -> None:
        candidates = marts.with_measures(
            batch_df.unionByName(table.read().select(*SALE_KEY))
        )
        # Cache the small top-prices table so Spark knows its size and avoids shuffling the sales.
        with (
            persisted(candidates.select(*SALE_KEY, "sgg_nm")) as sales,
            persisted(marts.get_top_prices(sales)) as top_prices,
        ):
            table.write(sales.join(top_prices, ["sgg_nm", "price"]).distinct())

    writer = _select_valid_keys(raw).writeStream.foreachBatch(update_top_sales)
    return StreamingJobHandle(
        start(raw.sparkSession, writer, folder, interval), table.read
    )


def live_record_alerts(
    raw: DataFrame, trades: DataFrame, folder: str, interval: str | None = None
) -> StreamingJobHandle:
    """Write one alert per incoming sale above the maximum price for its flat type in ``trades``.

    Maximum prices are snapshotted when the job first starts. Sales are deduplicated before the
    join. The join runs per micro-batch so Spark can split a skewed flat type across tasks, which it
    cannot do in a stateful plan. Existing alerts are read only for the months of the new ones.
    """
    spark = raw.sparkSession
    max_prices = (
        get_sales_with_complex(trades)
        .groupBy(*FLAT_TYPE_KEY)
        .agg(F.max("price").alias("stored_high"))
    )
    max_prices_table = Table(spark, f"{folder}/stored_highs", max_prices.schema)
    if not max_prices_table.exists():
        max_prices_table.write(max_prices)
    alerts_table = Table(spark, f"{folder}/result", _ALERTS_SCHEMA, MONTH_PARTITION)

    def write_alerts(batch_df: DataFrame, _: int) -> None:
        record_highs = (
            get_sales_with_complex(batch_df.distinct())
            .join(max_prices_table.read(), list(FLAT_TYPE_KEY))
            .where(col("price") > col("stored_high"))
            .select(*SALE_KEY, "stored_high")
        )
        ratio = col("price") / col("stored_high")
        with persisted(record_highs):
            new_alerts = find_new_sales(
                alerts_table.read(count_sales_per_month(record_highs)), record_highs
            )
            output_df = new_alerts.withColumns(
                {"price_ratio": ratio, MONTH_PARTITION: contract_month()}
            )
            alerts_table.write(
                output_df.hint("rebalance", MONTH_PARTITION), replacing=()
            )

    writer = _select_valid_keys(raw).writeStream.foreachBatch(write_alerts)
    return StreamingJobHandle(start(spark, writer, folder, interval), alerts_table.read)
