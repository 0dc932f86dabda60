"""Backtest a model on a holdout set of the most recent months."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatledger.sources.scratch import materialize

log = logging.getLogger(__name__)

HOLDOUT_MONTHS = 6


@dataclass(frozen=True)
class BacktestResult:
    """Holdout rows and their error metrics, which are ``None`` if there is nothing to score."""

    rows: DataFrame
    model_error: float | None
    baseline_error: float | None


def get_holdout_start_month(df: DataFrame, holdout_months: int = HOLDOUT_MONTHS) -> int:
    """Return the first month of the holdout period ending at the latest ``month`` in ``df``."""
    (latest_month,) = df.agg(F.max("month")).first()
    return (latest_month or 0) - holdout_months + 1


def score_backtest(
    name: str, holdout: DataFrame, model_error: Column, baseline_error: Column
) -> BacktestResult:
    """Materialize the holdout rows, then aggregate and log the model and baseline errors."""
    holdout = materialize(holdout, name)
    result = BacktestResult(holdout, *holdout.agg(model_error, baseline_error).first())
    log.info(
        "Held-out error of the %s: %s; of its baseline: %s",
        name,
        result.model_error,
        result.baseline_error,
    )
    return result
