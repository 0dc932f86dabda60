"""Hedonic regression of price on size, floor and building age, with district-year fixed effects."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, ln

from flatledger.functions.housing import building_age
from flatledger.operators.marts import filter_valid_trades

PREDICTORS = ("ln_area", "floor", "building_age")

# Predictor variances and correlation matrix eigenvalues at or below these are numerical noise.
_VARIANCE_TOLERANCE = 1e-24
_COLLINEARITY_TOLERANCE = 1e-11


def hedonic_price_model(trades: DataFrame) -> DataFrame:
    """Fit an OLS regression of log price on the predictors, with district-year fixed effects.

    Within-group covariances absorb the fixed effects, so one pass over the sales yields the ten
    sums needed to solve the system. The coefficients are null if they are not identifiable.
    """
    variables = {
        "ln_area": ln("area"),
        "floor": col("floor"),
        "building_age": building_age(),
        "ln_price": ln("price"),
    }
    pairs = {
        f"{a}_by_{b}": (a, b) for a, b in combinations_with_replacement(variables, 2)
    }
    count, *cross_products = (
        filter_valid_trades(trades)
        .where((col("build_year") > 0) & (col("floor") != 0))
        .withColumns(variables)
        .groupBy("lawd_cd", "deal_year")
        .agg(
            F.count("*").alias("sales"),
            *(covar_pop(a, b).alias(name) for name, (a, b) in pairs.items()),
        )
        .agg(F.sum("sales"), *(F.sum(col(name) * col("sales")) for name in pairs))
        .first()
    )
    coefficients = (
        _solve_coefficients(np.array(cross_products) / count) if count else None
    )
    result = {
        "term": PREDICTORS,
        "coefficient": pa.array(coefficients or [None] * len(PREDICTORS), pa.float64()),
        "trade_count": pa.array([count or 0] * len(PREDICTORS), pa.int64()),
    }
    return trades.sparkSession.createDataFrame(pa.table(result))


def _solve_coefficients(upper_triangle: np.ndarray) -> list[float] | None:
    """Solve for the coefficients from the covariance matrix's upper triangle (response last)."""
    size = len(PREDICTORS) + 1
    covariance = np.zeros((size, size))
    covariance[np.triu_indices(size)] = upper_triangle
    covariance += np.triu(covariance, 1).T
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    if cov_xx.diagonal().min() <= _VARIANCE_TOLERANCE:
        return None
    scale = np.sqrt(cov_xx.diagonal())
    correlation = cov_xx / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation).min() <= _COLLINEARITY_TOLERANCE:
        return None
    return (np.linalg.solve(correlation, cov_xy / scale) / scale).tolist()
