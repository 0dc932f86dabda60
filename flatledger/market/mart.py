"""Clean the villa (low-rise), lease and auction feeds and join them with apartment sales.

The job writes in layers, reading each one back before building the next from it::

    quarantine/market/   rejected records from each feed, with a rejection reason
    refined/             typed tables with one row per villa sale, lease and lot
    marts/market         one row per district and month
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull, lit, when

from flatledger.functions.dates import month_label, month_number
from flatledger.market import auctions, leases, trends
from flatledger.operators.cleaning import raw_deal_date, get_rejected_records
from flatledger.operators.merge import deduplicate_deliveries
from flatledger.operators.quantiles import compute_exact_median
from flatledger.plans.warehouse import Warehouse
from flatledger.runtime import run_concurrently, meanwhile
from flatledger.schemas import SALES_SCHEMA
from flatledger.sources.scratch import materialize, scratch_scope

_DISTRICT_MONTH_KEY = ["lawd_cd", "ym"]
_COUNT_COLUMNS = ["apt_count", "villa_count", "lease_count", "lot_count", "priced_lots"]


@scratch_scope()
def build_market_mart(
    output: Warehouse,
    trades: DataFrame,
    villas: DataFrame,
    raw_leases: DataFrame,
    lots: DataFrame,
) -> DataFrame:
    """Overwrite all layers in ``output`` and return the market mart.

    If a source has no rows for a district and month, its counts are 0 and its measures are null.
    """
    villas, parsed_leases, lots = write_clean_feeds(output, villas, raw_leases, lots)
    sales = trends.compare_villas_to_apartments(villas, trades)
    gaps, appraisals = run_concurrently(
        output.spark,
        lambda: leases.compute_lease_ratio_trend(
            leases.compute_gaps_to_latest_sale(parsed_leases, trades)
        ),
        lambda: _aggregate_monthly_appraisals(lots, trades),
    )
    mart = (
        sales.select(
            *_DISTRICT_MONTH_KEY,
            "apt_count",
            "apt_unit_price",
            "villa_count",
            "villa_unit_price",
        )
        .join(
            gaps.select(*_DISTRICT_MONTH_KEY, "lease_count", "median_gap"),
            _DISTRICT_MONTH_KEY,
            "full",
        )
        .join(appraisals, _DISTRICT_MONTH_KEY, "full")
    )
    return output.publish("marts/market", mart.fillna(0, _COUNT_COLUMNS))


def write_clean_feeds(
    output: Warehouse, villas: DataFrame, raw_leases: DataFrame, lots: DataFrame
) -> list[DataFrame]:
    """Write and return deduplicated villa sales, leases and each lot's latest auction round."""
    latest_rounds = auctions.get_latest_rounds(lots)
    reject_reason = when(isnull("lawd_cd"), "no_district").when(
        isnull("bid_date"), "bad_date"
    )
    undated_leases = raw_leases.where(raw_deal_date().isNull())
    rejected = {
        "villas": get_rejected_records(villas).distinct(),
        "leases": undated_leases.distinct().withColumn("reason", lit("bad_date")),
        "lots": latest_rounds.withColumn("reason", reject_reason).dropna(
            subset="reason"
        ),
    }
    refined = {
        "villas": deduplicate_deliveries(villas).select(SALES_SCHEMA.names),
        "leases": leases.parse_leases(raw_leases),
        "lots": latest_rounds.where(reject_reason.isNull()),
    }
    quarantine_tasks = (
        partial(output.quarantine, "market", *feed) for feed in rejected.items()
    )
    with meanwhile(output.spark, *quarantine_tasks):
        write_tasks = (
            partial(output.save, f"refined/{name}", df) for name, df in refined.items()
        )
        return run_concurrently(output.spark, *write_tasks)


def _aggregate_monthly_appraisals(lots: DataFrame, trades: DataFrame) -> DataFrame:
    month = month_label(month_number("bid_date")).alias("ym")
    ratios = auctions.with_market_prices(lots, trades).select(
        "lawd_cd", month, "appraisal_ratio"
    )
    ratios = materialize(ratios, "ratios")
    medians = compute_exact_median(
        ratios.dropna(), _DISTRICT_MONTH_KEY, "appraisal_ratio"
    )
    return (
        ratios.groupBy(*_DISTRICT_MONTH_KEY)
        .agg(
            count("*").alias("lot_count"), count("appraisal_ratio").alias("priced_lots")
        )
        .join(medians.drop("group_size"), _DISTRICT_MONTH_KEY, "left")
        .withColumnRenamed("median", "median_appraisal_ratio")
    )
