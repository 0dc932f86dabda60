"""Market breakdowns by region, size, building age, deal type, broker and party type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    lit,
    posexplode,
    split,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from flatledger.functions.dates import month_label
from flatledger.functions.housing import (
    BROKERED_DEAL,
    DIRECT_DEAL,
    building_age,
    exact_pyeong,
)
from flatledger.functions.numbers import sum_if
from flatledger.functions.text import null_to_empty
from flatledger.market.sales import (
    COMPLEX_KEY,
    prepare_market_sales,
    get_sales_with_complex,
    with_province,
)
from flatledger.sources.scratch import materialize


def region_rollup(trades: DataFrame, districts: DataFrame) -> DataFrame:
    """Roll up yearly volume, value, complex count and unit price by region level.

    A complex belongs to one district but may span dongs (neighbourhoods). Distinct counts are
    therefore computed at those two levels; province and nation totals sum the district counts.
    """
    sales = prepare_market_sales(trades).withColumn("dong", null_to_empty("dong"))
    complex_totals = sales.groupBy("deal_year", "lawd_cd", "dong", "apt_name").agg(
        count("*").alias("trade_count"),
        F.sum("price").alias("total_price"),
        F.sum("unit_price").alias("unit_prices"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("trade_count", "total_price", "unit_prices")
    ]
    complex_name = when(col("apt_name") != "", col("apt_name"))
    district_keys = ["deal_year", "lawd_cd"]
    subtotals = complex_totals.groupingSets(
        [district_keys, [*district_keys, "dong"]], *district_keys, "dong"
    ).agg(*sum_exprs, count_distinct(complex_name).alias("complex_count"))

    level = col("region_level")
    rollup_levels = when(isnull("dong"), lit(["district", "province", "nation"]))
    return (
        with_province(subtotals, districts)
        .withColumn("region_level", explode(rollup_levels.otherwise(lit(["dong"]))))
        .groupBy(
            level,
            "deal_year",
            null_to_empty(when(level != "nation", col("province_nm"))).alias(
                "province_nm"
            ),
            null_to_empty(when(level.isin("district", "dong"), col("lawd_cd"))).alias(
                "lawd_cd"
            ),
            null_to_empty("dong").alias("dong"),
        )
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.sum("total_price").alias("total_price"),
            F.sum("complex_count").alias("complex_count"),
            (F.sum("unit_prices") / F.sum("trade_count")).alias("unit_price"),
        )
    )


def size_age_profile(trades: DataFrame) -> DataFrame:
    """Aggregate each district's yearly sales by 10-pyeong size band and building age band."""
    age = building_age()
    age_band = (
        when(coalesce(col("build_year") <= 0, lit(True)), "unknown")
        .when(age < 0, "unbuilt")
        .when(age < 10, "0-9")
        .when(age < 20, "10-19")
        .when(age < 30, "20-29")
        .otherwise("30+")
    )
    pyeong_band = (least(floor(exact_pyeong() / 10), lit(5)) * 10).cast("int")
    total_trades = F.sum("trade_count").over(Window.partitionBy("lawd_cd", "deal_year"))
    return (
        prepare_market_sales(trades)
        .withColumns({"pyeong_band": pyeong_band, "age_band": age_band})
        .groupBy("lawd_cd", "deal_year", "pyeong_band", "age_band")
        .agg(
            count("*").alias("trade_count"),
            avg("price").alias("avg_price"),
            avg("unit_price").alias("unit_price"),
        )
        .withColumn("trade_share", col("trade_count") / total_trades)
    )


def deal_type_mix(trades: DataFrame) -> DataFrame:
    """Compare brokered and direct deals by count and mean unit price, per district and month."""
    is_brokered = col("req_gbn") == BROKERED_DEAL
    is_direct = col("req_gbn") == DIRECT_DEAL
    known_count = count_if(is_brokered) + count_if(is_direct)
    return (
        prepare_market_sales(trades)
        .groupBy("lawd_cd", col("month").alias("ym"))
        .agg(
            count_if(is_brokered).alias("brokered_count"),
            count_if(is_direct).alias("direct_count"),
            (count("*") - known_count).alias("unknown_count"),
            try_divide(count_if(is_direct), known_count).alias("direct_share"),
            avg(when(is_brokered, col("unit_price"))).alias("brokered_unit_price"),
            avg(when(is_direct, col("unit_price"))).alias("direct_unit_price"),
        )
        .withColumn("ym", month_label("ym"))
    )


def broker_origin_flows(trades: DataFrame, districts: DataFrame) -> DataFrame:
    """Count each district's sales by broker office location, a proxy for non-local demand.

    A sale with two offices counts towards both, but only once in the ``trade_share`` denominator.
    """
    office_names = transform(split("estate_agent_sgg_nm", ","), lambda name: trim(name))
    offices = posexplode(array_remove(array_distinct(office_names), "")).alias(
        "index", "office"
    )
    flows = materialize(
        prepare_market_sales(trades)
        .groupBy("lawd_cd", "estate_agent_sgg_nm")
        .count()
        .select("lawd_cd", "count", offices)
        .groupBy("lawd_cd", "office")
        .agg(
            F.sum("count").alias("trade_count"),
            sum_if(col("index") == 0, "count").alias("named_first"),
        ),
        "offices",
    )
    totals = flows.groupBy("lawd_cd").agg(F.sum("named_first").alias("with_office"))
    return flows.join(totals.join(districts, "lawd_cd", "left"), "lawd_cd").select(
        "lawd_cd",
        "office",
        "trade_count",
        (col("trade_count") / col("with_office")).alias("trade_share"),
        (col("office") == col("agent_area_nm")).alias("is_local"),
    )


def buyer_seller_flows(trades: DataFrame) -> DataFrame:
    """Total buys and sells by party type (person, company, foreigner) where both are known."""
    is_buyer = col("side") == 0
    return (
        prepare_market_sales(trades)
        .where((col("buyer_gbn") != "") & (col("seller_gbn") != ""))
        .select(
            "*", posexplode(array("buyer_gbn", "seller_gbn")).alias("side", "party")
        )
        .groupBy("lawd_cd", "deal_year", "party")
        .agg(
            count_if(is_buyer).alias("bought"),
            count_if(~is_buyer).alias("sold"),
            (sum_if(is_buyer, "price") - sum_if(~is_buyer, "price")).alias("net_value"),
        )
    )


def approx_active_complexes(
    trades: DataFrame, districts: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the distinct complexes traded per province, monthly and over a trailing 12 months.

    The 12-month count merges the monthly HyperLogLog sketches, whose standard error is under 1%.
    """
    trailing_window = (
        Window.partitionBy("province_nm").orderBy("month").rangeBetween(-11, 0)
    )
    trailing_sketch = hll_union_agg("sketch").over(trailing_window)
    return (
        with_province(get_sales_with_complex(trades), districts)
        .groupBy("province_nm", "month")
        .agg(
            count("*").alias("trade_count"),
            hll_sketch_agg(xxhash64(*COMPLEX_KEY), sketch_bits).alias("sketch"),
        )
        .select(
            "province_nm",
            month_label("month").alias("ym"),
            "trade_count",
            hll_sketch_estimate("sketch").alias("complexes_month"),
            hll_sketch_estimate(trailing_sketch).alias("complexes_12m"),
        )
    )


def busiest_dongs(trades: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the neighbourhoods with at least ``1 / one_in`` of a year's nationwide sales.

    Counts are exact: partial aggregation before the shuffle costs no more than a sketch.
    """
    counts = materialize(
        prepare_market_sales(trades)
        .where(col("dong") != "")
        .groupBy("deal_year", "lawd_cd", "dong")
        .agg(count("*").alias("est_count")),
        "dongs",
    )
    totals = counts.groupBy("deal_year").agg(F.sum("est_count").alias("year_count"))
    is_heavy_hitter = col("est_count") * one_in >= col("year_count")
    return counts.join(totals, "deal_year").where(is_heavy_hitter).drop("year_count")
