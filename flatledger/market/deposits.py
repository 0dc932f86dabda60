"""Compare leases with the market deposit for their flat type.

The market deposit comes from a reference lease: the latest other deposit-only lease of that flat
type. There is no lookback limit, so results report the mean age of the reference leases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lag,
    row_number,
    struct,
    when,
    year,
)

from flatledger.functions.dates import month_label, month_number
from flatledger.functions.numbers import sum_if
from flatledger.market.leases import clean_leases, is_deposit_only
from flatledger.market.sales import FLAT_TYPE_KEY
from flatledger.operators.asof import asof_join_max
from flatledger.operators.quantiles import compute_exact_median
from flatledger.sources.scratch import materialize

LEASE_TERM_MONTHS = 24


def _with_market_deposit(df: DataFrame, leases: DataFrame) -> DataFrame:
    """Add the market deposit at ``as_of`` (``going_deposit``) and its age (``evidence_days``).

    Same-day ties go to the highest deposit. Each reference lease carries the next-best match as a
    fallback for when the as-of join matches a lease to itself.
    """
    lease = struct("deal_date", "deposit", "lease_id")
    rank_window = Window.partitionBy(*FLAT_TYPE_KEY, "deal_date").orderBy(lease.desc())
    fallback_lease = lag(lease).over(Window.partitionBy(*FLAT_TYPE_KEY).orderBy(lease))
    candidates = (
        leases.where(is_deposit_only() & (col("apt_name") != ""))
        .withColumn("place", row_number().over(rank_window))
        .where("place <= 2")
        .withColumn("pair", struct(lease.alias("best"), fallback_lease.alias("next")))
        .where("place = 1")
        .withColumnRenamed("deal_date", "as_of")
    )
    best_match = col("latest.pair.best")
    reference_lease = when(
        best_match["lease_id"] == col("lease_id"), col("latest.pair.next")
    ).otherwise(best_match)
    age_days = datediff("as_of", reference_lease["deal_date"])
    matched = asof_join_max(df, candidates, FLAT_TYPE_KEY, "as_of", "pair")
    return matched.withColumns(
        {"going_deposit": reference_lease["deposit"], "evidence_days": age_days}
    )


def deposit_shortfall(
    raw_leases: DataFrame, term_months: int = LEASE_TERM_MONTHS
) -> DataFrame:
    """Aggregate deposit-only leases that expired above the market deposit, by district and month.

    A landlord repays one tenant with the next one's deposit and must cover any shortfall. Leases
    expiring after the latest recorded deal date are treated as active and excluded.
    ``unpriced_count`` counts the expired leases with no market deposit.
    """
    leases = materialize(clean_leases(raw_leases).where(is_deposit_only()), "leases")
    max_deal_date = leases.agg(F.max("deal_date")).scalar()
    leases_at_expiry = leases.withColumn("as_of", add_months("deal_date", term_months))
    shortfall = col("deposit") - col("going_deposit")
    return (
        _with_market_deposit(
            leases_at_expiry.where(col("as_of") <= max_deal_date), leases
        )
        .groupBy("lawd_cd", month_number("as_of").alias("ym"))
        .agg(
            count("*").alias("ended_count"),
            count("going_deposit").alias("priced_count"),
            count_if(shortfall > 0).alias("short_count"),
            sum_if(shortfall > 0, shortfall).alias("total_shortfall"),
            count_if(isnull("going_deposit")).alias("unpriced_count"),
            avg("evidence_days").alias("mean_evidence_days"),
        )
        .withColumn("ym", month_label("ym"))
    )


def rent_conversion_rate(raw_leases: DataFrame) -> DataFrame:
    """Compute the median deposit-to-rent conversion rate per district and year.

    A lease's rate is ``annual rent / (market deposit - deposit)``. Each lease with rent is counted
    once: in ``lease_count`` if it has a rate, in ``unpriced_count`` if it has no market deposit,
    or in ``unspared_count`` if its deposit is at or above the market deposit.
    """
    leases = materialize(clean_leases(raw_leases), "leases")
    group_keys = ["lawd_cd", "deal_year"]
    rent_leases = leases.where((col("monthly_rent") > 0) & (col("deposit") >= 0))
    deposit_gap = col("going_deposit") - col("deposit")
    rates = _with_market_deposit(
        rent_leases.withColumn("as_of", col("deal_date")), leases
    ).select(
        "lawd_cd",
        year("deal_date").alias("deal_year"),
        deposit_gap.alias("spared"),
        when(deposit_gap > 0, 12.0 * col("monthly_rent") / deposit_gap).alias("rate"),
        when(deposit_gap > 0, col("evidence_days")).alias("evidence_days"),
    )
    rates = materialize(rates, "rates")
    counts = rates.groupBy(*group_keys).agg(
        count("rate").alias("lease_count"),
        count_if(isnull("spared")).alias("unpriced_count"),
        count_if(col("spared") <= 0).alias("unspared_count"),
        avg("evidence_days").alias("mean_evidence_days"),
    )
    medians = compute_exact_median(rates.dropna(subset="rate"), group_keys, "rate")
    return counts.join(medians, group_keys, "left").select(
        *group_keys,
        col("median").alias("median_rate"),
        *counts.columns[len(group_keys) :]
    )
