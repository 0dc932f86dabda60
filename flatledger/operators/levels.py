"""Estimate the level of each period from noisy pairwise differences between periods."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatledger.runtime import ship_module_with_tasks

ship_module_with_tasks(__name__)


def fit_levels(links: DataFrame) -> DataFrame:
    """Fit one level per period of each series by weighted least squares.

    Each link has a string ``series``, integer periods ``earlier`` and ``later``, a ``weight``, and
    a ``rise``, which is the weight times the observed difference. The result has ``series``,
    ``period``, ``level`` and the total ``weight`` of the period's links to other periods. The first
    period of a series has level 0, and periods not reachable from it through links are omitted.

    Links are first summed per pair of periods, so the number of periods bounds each system's size.
    """
    return (
        links.groupBy("series", "earlier", "later")
        .agg(F.sum("weight").alias("weight"), F.sum("rise").alias("rise"))
        .groupBy("series")
        .applyInArrow(
            _solve_levels, "series string, period long, level double, weight double"
        )
    )


def _solve_levels(links: pa.Table) -> pa.Table:
    endpoints = np.stack(
        [links["earlier"].to_numpy(), links["later"].to_numpy()]
    ).astype(np.int64)
    periods = np.unique(endpoints)
    earlier, later = np.searchsorted(periods, endpoints)
    size = len(periods)
    weighted_diffs = links["rise"].to_numpy()

    weights = np.zeros((size, size))
    weights[earlier, later] = links["weight"].to_numpy()
    weights = weights + weights.T
    np.fill_diagonal(weights, 0)
    degrees = weights.sum(axis=1)
    net_diffs = np.bincount(later, weighted_diffs, size) - np.bincount(
        earlier, weighted_diffs, size
    )

    is_reachable = _find_reachable_from_first(weights > 0)
    free_idx = np.flatnonzero(is_reachable)[1:]
    levels = np.zeros(size)
    laplacian = np.diag(degrees) - weights
    levels[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], net_diffs[free_idx]
    )
    return pa.table(
        {
            "series": [links["series"][0].as_py()] * int(is_reachable.sum()),
            "period": periods[is_reachable],
            "level": levels[is_reachable],
            "weight": degrees[is_reachable],
        }
    )


def _find_reachable_from_first(adjacency: np.ndarray) -> np.ndarray:
    visited = np.arange(len(adjacency)) == 0
    frontier = visited
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return visited
