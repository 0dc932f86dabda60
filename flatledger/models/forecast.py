"""Forecast each district's monthly sales volume.

District-level counts are too noisy to estimate seasonality or trend, so the forecast is top-down:
the national series is forecast with seasonal factors and a damped trend, then allocated by each
district's recent share.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, get, lit, posexplode

from flatledger.functions.dates import month_label
from flatledger.functions.numbers import sum_if
from flatledger.market.trends import aggregate_district_months
from flatledger.models.backtest import (
    HOLDOUT_MONTHS,
    BacktestResult,
    get_holdout_start_month,
    score_backtest,
)
from flatledger.sources.scratch import materialize

# Candidate monthly decay factors for a district's exponentially weighted share.
SHARE_DECAY_FACTORS = (1.0, 0.95, 0.85, 0.7, 0.4)

# Candidate smoothing factors for the national level and trend, and the trend damping factor.
LEVEL_SMOOTHING_FACTORS = (0.1, 0.3, 0.5, 0.8)
TREND_SMOOTHING_FACTORS = (0.0, 0.1, 0.3)
DAMPING = 0.85


def compute_monthly_volumes(trades: DataFrame) -> DataFrame:
    """Materialize ``trade_count`` per district and ``month`` number, the only forecast input."""
    return materialize(aggregate_district_months(trades).drop("unit_price"), "volumes")


def forecast_volume(
    volumes: DataFrame, start: int, horizon: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Return ``forecast_count`` for ``horizon`` months from ``start``, using only prior months."""
    history = volumes.where(col("month") < start)
    totals = dict(history.groupBy("month").agg(F.sum("trade_count")).collect())
    national = np.array(
        [totals.get(m, 0) for m in range(min(totals, default=start - 1), start)]
    )
    decay = _select_best_decay(history, national, start, horizon)
    national_forecast = posexplode(lit(forecast_series(national, horizon).tolist()))
    return (
        history.groupBy("lawd_cd")
        .agg(_weighted_share(national, start, decay).alias("share"))
        .select("*", national_forecast.alias("step", "national"))
        .select(
            "lawd_cd",
            (start + col("step")).alias("month"),
            _poisson_median(col("share") * col("national")).alias("forecast_count"),
        )
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, the point estimate that minimizes expected absolute error."""
    return floor(mean + 1 / 3).cast("double")


def _weighted_share(national: np.ndarray, end: int, decay: float) -> Column:
    """Aggregate a district's exponentially weighted share of ``national`` volume before ``end``."""
    age = end - 1 - col("month")
    national_total = float(national[::-1] @ decay ** np.arange(len(national)))
    district_total = sum_if(age >= 0, col("trade_count") * F.pow(lit(decay), age))
    return district_total / (national_total or 1.0)


def _select_best_decay(
    history: DataFrame, national: np.ndarray, end: int, horizon: int
) -> float:
    """Select the decay factor with the lowest allocation error over the last ``horizon`` months."""
    if len(national) <= horizon:
        return SHARE_DECAY_FACTORS[0]
    split = end - horizon
    train = national[:-horizon]
    validation = national[-horizon:]
    shares = array(
        *(_weighted_share(train, split, decay) for decay in SHARE_DECAY_FACTORS)
    )
    actual = array(
        *(sum_if(col("month") == m, "trade_count") for m in range(split, end))
    )
    predicted = col("share") * get(lit(validation.astype(float).tolist()), "step")
    errors = (
        history.groupBy("lawd_cd")
        .agg(shares.alias("shares"), actual.alias("actual"))
        .select("actual", posexplode("shares").alias("candidate", "share"))
        .select("candidate", "share", posexplode("actual").alias("step", "count"))
        .groupBy("candidate")
        .agg(F.sum(F.abs(predicted - col("count"))).alias("error"))
    )
    return SHARE_DECAY_FACTORS[
        errors.orderBy("error", "candidate").first()["candidate"]
    ]


def forecast_series(series: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast a monthly series using the smoothing factors with the lowest in-sample error."""
    seasonal_factors = _compute_seasonal_factors(series)[
        np.arange(len(series) + horizon) % 12
    ]
    adjusted = series / seasonal_factors[: len(series)]
    _, level, trend = min(
        _fit_damped_trend(adjusted, *params)
        for params in product(LEVEL_SMOOTHING_FACTORS, TREND_SMOOTHING_FACTORS)
    )
    trend_forecast = level + trend * np.cumsum(DAMPING ** np.arange(1, horizon + 1))
    return np.maximum(trend_forecast * seasonal_factors[len(series) :], 0.0)


def _compute_seasonal_factors(series: np.ndarray) -> np.ndarray:
    """Return monthly ratios to a centred 12-month moving average, or ones if under 24 months."""
    if len(series) < 24:
        return np.ones(12)
    moving_avg = np.convolve(series, np.r_[0.5, np.ones(11), 0.5] / 12, mode="valid")
    month = np.arange(6, len(series) - 6) % 12
    # Add-one smoothing keeps the factor positive for months without sales.
    return (np.bincount(month, series[6:-6]) + 1) / (np.bincount(month, moving_avg) + 1)


def _fit_damped_trend(
    series: np.ndarray, alpha: float, beta: float
) -> tuple[float, float, float]:
    """Fit damped-trend exponential smoothing with level factor ``alpha`` and trend factor ``beta``.

    Return the total absolute one-step-ahead error and the final level and trend.
    """
    total_error, level, trend = 0.0, series[0], 0.0
    for value in series[1:]:
        trend *= DAMPING
        error = value - level - trend
        total_error += abs(error)
        level += trend + alpha * error
        trend += alpha * beta * error
    return total_error, level, trend


def backtest_forecast(trades: DataFrame) -> BacktestResult:
    """Backtest on the latest months against a seasonal naive baseline (same month, prior year).

    The model is fitted on all earlier months. Both metrics are total absolute errors in the counts.
    """
    volumes = compute_monthly_volumes(trades)
    join_keys = ["lawd_cd", "month"]
    actual = volumes.withColumnRenamed("trade_count", "actual_count")
    baseline = volumes.select(
        "lawd_cd",
        (col("month") + 12).alias("month"),
        col("trade_count").alias("baseline_count"),
    )
    holdout = (
        forecast_volume(volumes, get_holdout_start_month(volumes))
        .join(actual, join_keys, "left")
        .join(baseline, join_keys, "left")
        .fillna(0)
        .select(
            "lawd_cd",
            month_label("month").alias("ym"),
            "actual_count",
            "baseline_count",
            "forecast_count",
        )
    )

    def sum_abs_error(prediction_col: str) -> Column:
        return F.sum(F.abs(col(prediction_col) - col("actual_count")))

    return score_backtest(
        "forecast",
        holdout,
        sum_abs_error("forecast_count"),
        sum_abs_error("baseline_count"),
    )
