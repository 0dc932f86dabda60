"""Dashboard metrics, charts and lists, computed for all saved district filters at once.

Each filter is a row of ``choice_id`` and ``sgg_names``, where a null list selects every district.
Panels are pre-aggregated by district, so adding a filter does not require another scan of the
sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    struct,
    transform,
)

from flatledger.functions.dates import year_month_label
from flatledger.functions.housing import DISTRICT_NAMES
from flatledger.functions.numbers import null_to_zero
from flatledger.operators.ordering import with_row_number

TOP_SALES = 10
_SALT_BUCKETS = 256
_MAX_FILTER_REGIONS = 1000

_TOP_COLUMNS = ("sgg_nm", "apt_name", "area_pyeong", "price_eok", "deal_date")
_LIST_COLUMNS = (
    "deal_date",
    "sgg_nm",
    "dong",
    "apt_name",
    "area_pyeong",
    "floor",
    "price_eok",
)


def get_distinct_regions(mart: DataFrame) -> DataFrame:
    """Return the distinct district names available as filter options."""
    return mart.select("sgg_nm").distinct()


def get_selected_regions(choices: DataFrame) -> list[str] | None:
    """Return the districts selected by any filter, or ``None`` if all or too many are selected."""
    names = choices.select(explode(coalesce(array_compact("sgg_names"), lit([None]))))
    selected = [name for (name,) in names.distinct().take(_MAX_FILTER_REGIONS)]
    return (
        None
        if None in selected or len(selected) == _MAX_FILTER_REGIONS
        else sorted(selected)
    )


def filter_by_regions(mart: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Filter a mart by district name. ``None`` keeps all rows and an empty list keeps none.

    Also filters on district code when the mart has that column, to allow predicate pushdown.
    """
    if names is None:
        return mart
    filtered = mart.where(col("sgg_nm").isin(list(names)))
    codes = [code for code, name in DISTRICT_NAMES.items() if name in names] + list(
        names
    )
    return (
        filtered.where(col("lawd_cd").isin(codes))
        if "lawd_cd" in mart.columns
        else filtered
    )


def join_region_choices(mart: DataFrame, choices: DataFrame) -> DataFrame:
    """Return each mart row once per matching filter, with ``choice_id`` as the first column.

    Each row gets two join keys: its district name and a salt bucket. Filters that select all
    districts match every bucket, which keeps this an equi-join without a single hot key.
    """

    def join_key(name: Column | None, salt: Column | int) -> Column:
        return struct(lit(name).cast("string").alias("name"), lit(salt).alias("lane"))

    name_keys = transform(
        array_distinct(array_compact("sgg_names")), lambda name: join_key(name, 0)
    )
    salt_keys = transform(
        sequence(lit(0), lit(_SALT_BUCKETS - 1)), lambda salt: join_key(None, salt)
    )
    keyed_choices = choices.select(
        "choice_id", explode(coalesce(name_keys, salt_keys)).alias("scope")
    )
    row_keys = join_key(col("sgg_nm"), 0), join_key(
        None, pmod(F.hash("sgg_nm"), lit(_SALT_BUCKETS))
    )
    keyed_mart = mart.withColumn("scope", explode(array(*row_keys)))
    return keyed_mart.join(keyed_choices, "scope").select("choice_id", *mart.columns)


def compute_headline_metrics(detail: DataFrame, choices: DataFrame) -> DataFrame:
    """Compute the sale count, mean price, mean unit price and highest-priced sale per filter.

    Means use half-even rounding. Prices are summed as integer hundredths of an eok so that
    summation order cannot affect rounding. Filters with no sales get zeros and a null top sale.
    """
    price_desc_key = struct(
        (-col("price_eok")).alias("negated_price"), "apt_name", "sgg_nm"
    )
    district_totals = detail.groupBy("sgg_nm").agg(
        count("*").alias("sales"),
        F.sum(rint(col("price_eok") * 100).cast("long")).alias("hundredths"),
        F.sum("price_per_pyeong").alias("unit_prices"),
        F.min(price_desc_key).alias("top"),
    )
    choice_metrics = (
        join_region_choices(district_totals, choices)
        .groupBy("choice_id")
        .agg(
            F.sum("sales").alias("sales"),
            rint(F.sum("hundredths") / F.sum("sales")).alias("mean_hundredths"),
            rint(F.sum("unit_prices") / F.sum("sales")).alias("mean_unit_price"),
            F.min("top").alias("top"),
        )
    )
    return choices.join(choice_metrics, "choice_id", "left").select(
        "choice_id",
        null_to_zero("sales").alias("total_trades"),
        (null_to_zero("mean_hundredths") / 100).alias("avg_price_eok"),
        null_to_zero("mean_unit_price").alias("avg_pyeong_price"),
        (-col("top.negated_price")).alias("top_price_eok"),
        col("top.apt_name").alias("top_apt_name"),
        col("top.sgg_nm").alias("top_sgg_nm"),
    )


def _build_trend(summary: DataFrame, choices: DataFrame, measure: str) -> DataFrame:
    label = year_month_label(col("deal_year"), col("deal_month"))
    return join_region_choices(
        summary.select(label.alias("ym"), "sgg_nm", measure), choices
    )


def volume_trend(summary: DataFrame, choices: DataFrame) -> DataFrame:
    """Return the sale count by month and selected district for each filter."""
    return _build_trend(summary, choices, "trade_count")


def unit_price_trend(summary: DataFrame, choices: DataFrame) -> DataFrame:
    """Return the mean price per pyeong by month and selected district for each filter."""
    return _build_trend(summary, choices, "avg_price_per_pyeong")


def _get_top_by_price(sales: DataFrame, group_col: str, limit: int) -> DataFrame:
    window = Window.partitionBy(group_col).orderBy(
        desc("price_eok"), "sgg_nm", "apt_name", "area_pyeong", "deal_date"
    )
    ranked = sales.withColumn("position", row_number().over(window))
    return ranked.where(col("position") <= limit)


def top_overall(
    sales: DataFrame, choices: DataFrame, limit: int = TOP_SALES
) -> DataFrame:
    """Return the ``limit`` highest-priced sales across each filter's districts.

    Spark also applies the limit before the shuffle, so a task emits ``limit`` rows per district.
    """
    district_top = _get_top_by_price(sales.select(*_TOP_COLUMNS), "sgg_nm", limit).drop(
        "position"
    )
    top = _get_top_by_price(
        join_region_choices(district_top, choices), "choice_id", limit
    )
    return top.select("choice_id", "position", *_TOP_COLUMNS)


def recent_trades(detail: DataFrame) -> DataFrame:
    """Return all sales, numbered newest first for pagination."""
    # Area and price are tie-breakers, so range partitioning can split otherwise identical sales.
    trades = detail.select(*_LIST_COLUMNS, "area", "price")
    newest_first = [desc("deal_date"), *trades.columns[1:]]
    return with_row_number(trades, newest_first, "position").select(
        "position", *_LIST_COLUMNS
    )


def get_recent_trades_by_choice(detail: DataFrame, choices: DataFrame) -> DataFrame:
    """Return the sales matching each filter, with a ``position`` that sorts them newest first.

    Row numbers are assigned once for all filters, so positions within a filter have gaps.
    """
    return join_region_choices(recent_trades(detail), choices)
