"""Tests for the models, using dense least-squares references or accuracy on held-out sales."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from flatledger.market.sql import REPEAT_SALE_PAIRS_SQL
from flatledger.models import queries as models
from flatledger.models.forecast import backtest_forecast, forecast_series
from flatledger.models.hedonic import PREDICTORS, hedonic_price_model
from flatledger.models.indexes import fit_mix_adjusted_index
from flatledger.models.segments import FEATURES, cluster_complexes
from flatledger.models.valuation import backtest_valuation
from flatledger.sources.inputs import read_input
from tests.by_hand import group_rows, get_sale_key, valid_sales
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_table,
    rows,
    run_sql,
    make_stored_sale,
    collect_tuples,
)


@pytest.fixture(params=["small", "awkward"])
def dense_dir(request):
    """Return a data directory small enough for a dense design matrix with one column per effect."""
    return request.getfixturevalue(f"{request.param}_dir")


def one_hot_encode(labels):
    categories = sorted(set(labels))
    return categories, np.array(
        [[label == category for category in categories] for label in labels], float
    )


def find_connected_labels(start, label_sets):
    """Return the connected component of ``start``, where labels in the same set are connected."""
    connected = {start}
    while (
        expanded := connected.union(
            *(labels for labels in label_sets if labels & connected)
        )
    ) != connected:
        connected = expanded
    return connected


def test_mix_adjusted_index(spark, dense_dir):
    sales = [
        sale
        for sale in valid_sales(read_table(dense_dir, "apt_trade"))
        if sale["apt_name"]
    ]
    months, month_dummies = one_hot_encode([sale["ym"] for sale in sales])
    _, complex_dummies = one_hot_encode(
        [(sale["lawd_cd"], sale["apt_name"]) for sale in sales]
    )
    log_unit_prices = [math.log(sale["price"] / sale["area"]) for sale in sales]
    effects = np.linalg.lstsq(
        np.hstack([month_dummies, complex_dummies]), log_unit_prices, rcond=1e-9
    )[0]
    month_sets = [
        {s["ym"] for s in group}
        for group in group_rows(sales, "lawd_cd", "apt_name").values()
    ]
    connected_months = find_connected_labels(months[0], month_sets)
    expected = [
        {
            "ym": ym,
            "trade_count": int(count),
            "price_index": (
                100 * math.exp(effect - effects[0]) if ym in connected_months else None
            ),
        }
        for ym, count, effect in zip(months, month_dummies.sum(axis=0), effects)
    ]
    assert_same_rows(
        models.mix_adjusted_index(spark, dense_dir), expected, tolerance=1e-9
    )


def test_mix_adjusted_index_is_null_for_months_disconnected_from_base(spark):
    isolated_sale = make_stored_sale("2025-01-01", apt_name="B")
    sales = [
        isolated_sale,
        make_stored_sale("2025-02-01"),
        make_stored_sale("2025-03-01"),
    ]
    index_df = fit_mix_adjusted_index(make_input_df(spark, "apt_trade", sales)).orderBy(
        "ym"
    )
    assert collect_tuples(index_df, "price_index") == [(100.0,), (None,), (None,)]


def test_repeat_sales_index(spark, data_dir):
    def format_quarter(day):
        return f"{day.year}-Q{(day.month + 2) // 3}"

    expected = []
    resales = rows(run_sql(data_dir, REPEAT_SALE_PAIRS_SQL))
    for (lawd_cd,), group in group_rows(resales, "lawd_cd").items():
        pairs = [
            (
                format_quarter(p["previous_date"]),
                format_quarter(p["deal_date"]),
                p["price_ratio"],
            )
            for p in group
        ]
        pairs = [pair for pair in pairs if pair[0] != pair[1]]
        if not pairs:
            continue
        quarters = sorted({quarter for pair in pairs for quarter in pair[:2]})
        design_matrix = np.array(
            [[(q == b) - (q == a) for q in quarters] for a, b, _ in pairs], float
        )
        effects = np.linalg.lstsq(
            design_matrix, [math.log(pair[2]) for pair in pairs], rcond=1e-9
        )[0]
        connected_quarters = find_connected_labels(
            quarters[0], [set(pair[:2]) for pair in pairs]
        )
        expected += [
            {
                "lawd_cd": lawd_cd,
                "deal_quarter": deal_quarter,
                "pair_count": int(count),
                "price_index": 100 * math.exp(effect - effects[0]),
            }
            for deal_quarter, count, effect in zip(
                quarters, abs(design_matrix).sum(axis=0), effects
            )
            if deal_quarter in connected_quarters
        ]
    assert_same_rows(
        models.repeat_sales_index(spark, data_dir), expected, tolerance=1e-9
    )


def test_hedonic_price_model(spark, dense_dir):
    sales = valid_sales(read_table(dense_dir, "apt_trade"))
    sales = [sale for sale in sales if sale["build_year"] > 0 and sale["floor"] != 0]
    features = [
        [math.log(s["area"]), s["floor"], s["deal_year"] - s["build_year"]]
        for s in sales
    ]
    _, intercepts = one_hot_encode(
        [(sale["lawd_cd"], sale["deal_year"]) for sale in sales]
    )
    log_prices = [math.log(sale["price"]) for sale in sales]
    coefficients = np.linalg.lstsq(np.hstack([features, intercepts]), log_prices)[0]
    expected = [
        {"term": term, "coefficient": float(coefficient), "trade_count": len(sales)}
        for term, coefficient in zip(PREDICTORS, coefficients)
    ]
    assert_same_rows(
        models.hedonic_price_model(spark, dense_dir), expected, tolerance=1e-8
    )


@pytest.mark.parametrize(
    "vary",
    [
        lambda n: {"floor": n, "build_year": 2000 + n * n % 7},
        lambda n: {"floor": n, "build_year": 2000 + 3 * n, "area": 50.0 + n * n % 7},
    ],
    ids=["constant_area", "age_follows_floor"],
)
def test_hedonic_coefficients_are_null_when_rank_deficient(spark, vary):
    sales = [make_stored_sale(price=50000 + 37 * n, **vary(n)) for n in range(1, 30)]
    coefficients_df = hedonic_price_model(
        make_input_df(spark, "apt_trade", sales).repartition(5)
    )
    assert (
        collect_tuples(coefficients_df, "coefficient", "trade_count")
        == [(None, 29)] * 3
    )


def test_valuation_baseline_uses_exact_median(spark, data_dir):
    sales = valid_sales(read_table(data_dir, "apt_trade"))
    holdout_start = max(sale["month"] for sale in sales) - 5
    training_sales = [sale for sale in sales if sale["month"] < holdout_start]
    medians = {
        district: statistics.median(sale["price"] / sale["area"] for sale in group)
        for district, group in {
            **group_rows(training_sales, "lawd_cd"),
            None: training_sales,
        }.items()
    }
    expected = {
        get_sale_key(sale): sale["area"]
        * medians.get((sale["lawd_cd"],), medians[None])
        for sale in sales
        if sale["month"] >= holdout_start
    }
    predictions = rows(models.sale_price_estimate(spark, data_dir))
    assert len(predictions) == len(expected)
    assert {get_sale_key(row): row["baseline_price"] for row in predictions} == expected
    assert all(0 < row["est_price"] < math.inf for row in predictions)


def test_valuation_beats_baseline_without_data_leakage(spark, small_dir):
    trades_df = read_input(spark, small_dir, "apt_trade")
    result = backtest_valuation(trades_df)
    predictions = rows(result.rows)

    def compute_error(column):
        return statistics.median(
            abs(math.log(row[column] / row["price"])) for row in predictions
        )

    assert compute_error("est_price") <= 0.5 * compute_error("baseline_price")
    assert result.model_error == pytest.approx(compute_error("est_price"), rel=0.05)

    is_held_out = col("deal_date") >= min(row["deal_date"] for row in predictions)
    perturbed_df = trades_df.withColumn(
        "price", col("price") * when(is_held_out, 2).otherwise(1)
    )
    assert_same_rows(
        backtest_valuation(perturbed_df).rows.drop("price"), result.rows.drop("price")
    )


def test_valuation_without_training_sales_is_null(spark):
    result = backtest_valuation(make_input_df(spark, "apt_trade", [make_stored_sale()]))
    assert collect_tuples(result.rows, "price", "baseline_price", "est_price") == [
        (150000, None, None)
    ]


def test_forecast_covers_every_district_and_held_out_month(spark, data_dir):
    sales = valid_sales(read_table(data_dir, "apt_trade"))
    counts = Counter((sale["lawd_cd"], sale["month"]) for sale in sales)
    holdout_start = max(sale["month"] for sale in sales) - 5
    expected = [
        {
            "lawd_cd": lawd_cd,
            "ym": f"{month // 12}-{month % 12 + 1:02d}",
            "actual_count": counts[lawd_cd, month],
            "baseline_count": counts[lawd_cd, month - 12],
        }
        for lawd_cd in {
            sale["lawd_cd"] for sale in sales if sale["month"] < holdout_start
        }
        for month in range(holdout_start, holdout_start + 6)
    ]
    forecast = rows(models.volume_forecast(spark, data_dir))
    assert all(0 <= row.pop("forecast_count") < math.inf for row in forecast)
    assert_same_rows(forecast, expected)


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, ordinary_dir
):
    trades_df = read_input(spark, ordinary_dir, "apt_trade")
    result = backtest_forecast(trades_df)
    forecast = rows(result.rows)
    error = sum(abs(row["forecast_count"] - row["actual_count"]) for row in forecast)
    assert result.model_error == pytest.approx(error)
    assert error < sum(
        abs(row["baseline_count"] - row["actual_count"]) for row in forecast
    )

    holdout_start = f"{min(row['ym'] for row in forecast)}-01"
    filtered_result = backtest_forecast(
        trades_df.where((col("deal_date") < holdout_start) | (col("floor") > 9))
    )
    assert_same_rows(
        filtered_result.rows.drop("actual_count"), result.rows.drop("actual_count")
    )


def test_forecast_series_captures_seasonality_and_trend():
    month = np.arange(54)
    series = (1000 + 5 * month) * (1 + 0.3 * np.sin(month * np.pi / 6))
    assert forecast_series(series[:48], 6) == pytest.approx(series[48:], rel=0.03)


@pytest.mark.parametrize("series", [[0], [7], [90, 50, 10, 0], [1] + [0] * 40])
def test_forecast_series_is_finite_and_non_negative_for_sparse_history(series):
    assert all(0 <= value < math.inf for value in forecast_series(np.array(series), 6))


def test_segments_are_compact_converged_and_ordered_by_price(spark, ordinary_dir):
    sales = valid_sales(read_table(ordinary_dir, "apt_trade"))
    eligible_sales = [
        sale for sale in sales if sale["apt_name"] and sale["build_year"] > 0
    ]
    sales_by_complex = group_rows(eligible_sales, "lawd_cd", "apt_name")
    actual = rows(models.complex_segments(spark, ordinary_dir))
    assert len(actual) == len(sales_by_complex)
    for row in actual:
        complex_sales = sales_by_complex[row["lawd_cd"], row["apt_name"]]
        features = [
            [math.log(s["price"] / s["area"]), s["area"], s["build_year"]]
            for s in complex_sales
        ]
        means = np.mean(features, axis=0)
        assert [row[name] for name in FEATURES] == pytest.approx(means, rel=1e-12)

    points = np.array(collect_tuples(actual, *FEATURES))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["segment"] for row in actual])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.95


def test_clustering_handles_few_complexes_with_constant_features(spark):
    prices = {"A": 90000, "B": 10000, "C": 90000}
    sales = [
        make_stored_sale(apt_name=name, price=price) for name, price in prices.items()
    ]
    segments_df = cluster_complexes(make_input_df(spark, "apt_trade", sales))
    assert dict(collect_tuples(segments_df, "apt_name", "segment")) == {
        "A": 1,
        "B": 0,
        "C": 1,
    }
