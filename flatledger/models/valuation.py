"""Estimate flat prices from historical sales.

A flat's log price per square metre is modelled as its district's log median plus a series of group
effects, each fitted to the residuals of the previous ones. Effects shrink toward 0 for groups with
few sales and are 0 for unseen groups, so a new complex falls back to its neighbourhood's estimate.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    struct,
    when,
)

from flatledger.functions.dates import month_number
from flatledger.functions.housing import floor_band, log_price_per_m2
from flatledger.functions.numbers import null_to_zero
from flatledger.functions.text import null_to_empty
from flatledger.market.sales import COMPLEX_KEY, prepare_market_sales
from flatledger.models.backtest import (
    BacktestResult,
    get_holdout_start_month,
    score_backtest,
)
from flatledger.operators.quantiles import compute_exact_median, log_band
from flatledger.runtime import run_concurrently
from flatledger.schemas import SALE_KEY
from flatledger.sources.scratch import materialize

# Grouping keys for each effect, in fitting order. Periods are counted back from the training
# cutoff, and sales after the cutoff use the most recent period's effects.
EFFECT_KEYS = (
    ("lawd_cd", "dong"),
    COMPLEX_KEY,
    ("period", "floor_band", "size_class"),
    ("lawd_cd", "period"),
)
MONTHS_PER_PERIOD = 6
SIZE_CLASSES_PER_LOG_UNIT = 3

# Shrinkage strength: the number of zero-residual pseudo-observations added to each group.
PRIOR_WEIGHT = 1.0
# Clip residuals to limit the influence of outliers, such as a price off by a factor of ten.
MAX_RESIDUAL = 0.7


@dataclass(frozen=True)
class Valuation:
    """A valuation model fitted to the sales before the month number ``until``."""

    until: int
    district_medians: DataFrame
    national_median: float | None
    effects: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, trades: DataFrame, cutoff_month: int) -> "Valuation":
        """Fit the model, pre-aggregating sales by feature group and period to reduce row count."""
        training = prepare_market_sales(trades).where(col("month") < cutoff_month)
        group_stats = (
            _with_features(training, cutoff_month)
            .groupBy(
                *{column: None for group_cols in EFFECT_KEYS for column in group_cols}
            )
            .agg(count("*").alias("sales"), avg(log_price_per_m2()).alias("observed"))
        )
        medians, group_stats = run_concurrently(
            trades.sparkSession,
            lambda: materialize(_compute_median_prices(training), "medians"),
            lambda: materialize(group_stats, "kinds"),
        )
        residual = col("observed") - ln("median") - col("premium")
        clipped_residual = greatest(
            least(residual, lit(MAX_RESIDUAL)), lit(-MAX_RESIDUAL)
        )
        effect = F.sum(clipped_residual * col("sales")) / (
            F.sum("sales") + PRIOR_WEIGHT
        )
        district_medians = medians.where(~col("is_nation")).select("lawd_cd", "median")
        national_row = medians.where("is_nation").first()
        model = cls(
            cutoff_month,
            district_medians,
            national_row["median"] if national_row else None,
        )
        for group_cols in EFFECT_KEYS:
            fitted = (
                model._explain(group_stats)
                .groupBy(*group_cols)
                .agg(effect.alias("effect"))
            )
            model = replace(
                model, effects=(*model.effects, materialize(fitted, "effect"))
            )
        return model

    def value(self, flats: DataFrame) -> DataFrame:
        """Add ``est_price`` and the median-only ``baseline_price``. Does not require ``price``."""
        baseline = col("area") * col("median")
        features_df = _with_features(flats.withColumn("flat", struct("*")), self.until)
        return self._explain(features_df).select(
            "flat.*",
            baseline.alias("baseline_price"),
            (baseline * exp("premium")).alias("est_price"),
        )

    def _explain(self, df: DataFrame) -> DataFrame:
        """Add the district ``median`` (national if missing) and ``premium``, the sum of effects."""
        df = df.join(self.district_medians, "lawd_cd", "left").withColumns(
            {
                "median": coalesce("median", lit(self.national_median)),
                "premium": lit(0.0),
            }
        )
        for group_cols, effects in zip(EFFECT_KEYS, self.effects):
            df = df.join(effects, list(group_cols), "left")
            df = df.withColumn("premium", col("premium") + null_to_zero("effect")).drop(
                "effect"
            )
        return df


def _with_features(flats: DataFrame, cutoff_month: int) -> DataFrame:
    months_back = greatest(cutoff_month - 1 - month_number("deal_date"), lit(0))
    return flats.withColumns(
        {
            "dong": null_to_empty("dong"),
            "size_class": log_band("area", SIZE_CLASSES_PER_LOG_UNIT),
            "floor_band": null_to_empty(floor_band()),
            "period": floor(months_back / MONTHS_PER_PERIOD),
        }
    )


def _compute_median_prices(training: DataFrame) -> DataFrame:
    """Compute the exact median price per square metre for each district and nationwide."""
    prices = (
        training.withColumn("per_m2", col("price") / col("area"))
        .withColumn("is_nation", explode(lit([False, True])))
        .withColumn("lawd_cd", when(col("is_nation"), "").otherwise(col("lawd_cd")))
    )
    return compute_exact_median(prices, ["is_nation", "lawd_cd"], "per_m2")


def backtest_valuation(trades: DataFrame) -> BacktestResult:
    """Backtest the model on a holdout of the latest months, training on all earlier sales.

    The error metric is the approximate median of the absolute log ratio of estimate to price.
    """
    sales = prepare_market_sales(trades)
    cutoff_month = get_holdout_start_month(sales)
    holdout = sales.where(col("month") >= cutoff_month).select(*SALE_KEY, "dong")
    predictions = Valuation.fit(trades, cutoff_month).value(holdout).drop("dong")

    def error(estimate_col: str) -> Column:
        return percentile_approx(F.abs(ln(col(estimate_col) / col("price"))), 0.5)

    return score_backtest(
        "valuation", predictions, error("est_price"), error("baseline_price")
    )
