"""Compute pairwise correlations between district unit price series.

The correlation matrix is computed in tiles. Each district's series is collected into one row and
replicated to the tiles in its block's row and column, which avoids a cross join of districts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from flatledger.functions.numbers import round_half_up
from flatledger.market.trends import aggregate_district_months
from flatledger.runtime import ship_module_with_tasks

ship_module_with_tasks(__name__)

_PAIR_SCHEMA = (
    "lawd_cd_a string, lawd_cd_b string, shared_months long, correlation double"
)


def district_trend_correlation(
    trades: DataFrame, min_months: int = 12, num_blocks: int = 4
) -> DataFrame:
    """Compute the Pearson correlation of monthly unit prices for each pair of districts.

    Only overlapping months are used, and a pair needs at least ``min_months`` of them. The
    correlation is null if either series is constant over those months.
    """

    def correlate(tile: pa.Table) -> pa.Table:
        return _correlate_tile(tile, min_months)

    point = struct("month", round_half_up(col("unit_price")).alias("unit_price"))
    return (
        aggregate_district_months(trades)
        .groupBy("lawd_cd")
        .agg(collect_list(point).alias("series"))
        .withColumn("block", pmod(F.hash("lawd_cd"), lit(num_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("low", "high")
        .applyInArrow(correlate, _PAIR_SCHEMA)
    )


def _correlate_tile(tile: pa.Table, min_months: int) -> pa.Table:
    tile = tile.sort_by("lawd_cd").combine_chunks()
    prices = _build_price_matrix(tile["series"])
    block_ids = tile["block"].to_numpy()
    other_block_ids = tile["other"].to_numpy()
    results = []
    for index, series in enumerate(prices):
        candidates = np.flatnonzero(
            (block_ids == other_block_ids[index]) & (np.arange(len(prices)) > index)
        )
        overlap_mask = ~np.isnan(prices[candidates] + series)
        has_min_months = overlap_mask.sum(axis=1) >= min_months
        candidates = candidates[has_min_months]
        overlap_mask = overlap_mask[has_min_months]
        correlation = _pearson(
            np.broadcast_to(series, overlap_mask.shape),
            prices[candidates],
            overlap_mask,
        )
        pairs = {
            "lawd_cd_a": tile["lawd_cd"].take(np.full(len(candidates), index)),
            "lawd_cd_b": tile["lawd_cd"].take(candidates),
            "shared_months": overlap_mask.sum(axis=1, dtype=np.int64),
            "correlation": pa.array(correlation, mask=np.isnan(correlation)),
        }
        results.append(pa.table(pairs))
    return pa.concat_tables(results).combine_chunks()


def _build_price_matrix(series: pa.ChunkedArray) -> np.ndarray:
    """Build a district-by-month price matrix, with NaN where a district had no sales."""
    points = pc.list_flatten(series)
    months, col_indices = np.unique(
        pc.struct_field(points, "month").to_numpy(), return_inverse=True
    )
    prices = np.full((len(series), len(months)), np.nan)
    row_indices = pc.list_parent_indices(series).to_numpy()
    prices[row_indices, col_indices] = pc.struct_field(points, "unit_price").to_numpy()
    return prices


def _pearson(x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute row-wise correlation over cells selected by ``mask``; NaN where a row is constant."""
    dx = np.where(mask, x - x.mean(axis=1, where=mask, keepdims=True), 0)
    dy = np.where(mask, y - y.mean(axis=1, where=mask, keepdims=True), 0)
    denominator = np.sqrt((dx * dx).sum(axis=1) * (dy * dy).sum(axis=1))
    return np.clip(
        (dx * dy).sum(axis=1) / np.where(denominator > 0, denominator, np.nan), -1, 1
    )
