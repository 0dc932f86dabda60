"""Tests for analyses with no SQL equivalent, using brute-force references or error bounds."""

import math
import statistics
import unicodedata
from bisect import bisect_left, bisect_right
from collections import ChainMap, Counter

import pytest

from flatledger.audits import queries as audits
from flatledger.market import queries as market
from flatledger.market.clipping import clipped_unit_price
from flatledger.market.distribution import price_outliers
from flatledger.market.mart import build_market_mart
from flatledger.market.sql import LEASE_RATIO_TREND_SQL, VILLA_APARTMENT_TREND_SQL
from flatledger.sources.inputs import read_input, read_inputs
from flatledger.sources.tables import read_table_if_exists
from tests.by_hand import reference_clip, group_rows, valid_sales
from tests.support import assert_same_rows, read_table, rows, run_sql, collect_tuples


@pytest.fixture
def sales(data_dir):
    return valid_sales(read_table(data_dir, "apt_trade"))


def name_key(name):
    return "".join(unicodedata.normalize("NFKC", name or "").lower().split())


def test_clipped_unit_price(spark, data_dir, sales):
    expected = []
    for (lawd_cd, deal_year), group in group_rows(
        sales, "lawd_cd", "deal_year"
    ).items():
        inliers, clip_rounds = reference_clip([sale["unit_price"] for sale in group])
        expected.append(
            {
                "lawd_cd": lawd_cd,
                "deal_year": deal_year,
                "trade_count": len(group),
                "kept_count": len(inliers),
                "rounds": clip_rounds,
                "unit_price": sum(inliers) / len(inliers),
            }
        )
    assert max(row["rounds"] for row in expected) > 1
    assert_same_rows(market.clipped_unit_price(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("analyse", "max_values"), [(clipped_unit_price, 60), (price_outliers, 3)]
)
def test_groups_exceeding_max_values_produce_same_result(
    spark, awkward_dir, analyse, max_values
):
    trades_df = read_input(spark, awkward_dir, "apt_trade")
    groups = group_rows(valid_sales(rows(trades_df)), "lawd_cd", "deal_year").values()
    assert (
        max(len({sale["unit_price"] for sale in group}) for group in groups)
        > max_values
    )
    assert_same_rows(
        analyse(trades_df, max_values=max_values), analyse(trades_df), tolerance=0
    )


def test_complex_name_variants(spark, data_dir):
    trades = [
        t | {"key": name_key(t["apt_name"])} for t in read_table(data_dir, "apt_trade")
    ]
    expected = []
    for (lawd_cd, key), group in group_rows(trades, "lawd_cd", "key").items():
        spelling_counts = Counter(trade["apt_name"] for trade in group)
        main_name = min(
            spelling_counts, key=lambda name: (-spelling_counts[name], name)
        )
        if key and len(spelling_counts) > 1:
            expected.append(
                {
                    "lawd_cd": lawd_cd,
                    "name_key": key,
                    "spelling_count": len(spelling_counts),
                    "row_count": len(group),
                    "main_name": main_name,
                    "main_rows": spelling_counts[main_name],
                }
            )
    assert_same_rows(audits.complex_name_variants(spark, data_dir), expected)


def test_auction_appraisal_ratio(spark, data_dir, sales):
    def get_join_key(row):
        has_valid_area = row["area"] is not None and 0 < row["area"] < math.inf
        name = name_key(row["apt_name"])
        return (
            (row["lawd_cd"], name, math.floor(row["area"]))
            if name and has_valid_area
            else None
        )

    def compute_ratio(amount, price):
        return amount / (10_000 * price) if price and amount and amount > 0 else None

    comparables = group_rows(
        [sale | {"kind": get_join_key(sale)} for sale in sales if get_join_key(sale)],
        "kind",
    )
    expected = []
    for bid_rounds in group_rows(
        read_table(data_dir, "auction_lots"), "lot_id"
    ).values():
        lot = max(bid_rounds, key=lambda bid_round: bid_round["round_no"])
        prices = [
            sale["price"]
            for sale in comparables[(get_join_key(lot),)]
            if lot["bid_date"]
            and 1 <= (lot["bid_date"] - sale["deal_date"]).days <= 365
        ]
        median = float(statistics.median(prices)) if prices else None
        expected.append(
            {
                "lot_id": lot["lot_id"],
                "round_no": lot["round_no"],
                "comp_count": len(prices),
                "market_price": median,
                "appraisal_ratio": compute_ratio(lot["appraisal_won"], median),
                "min_bid_ratio": compute_ratio(lot["min_bid_won"], median),
            }
        )
    assert_same_rows(market.auction_appraisal_ratio(spark, data_dir), expected)


def test_approx_price_quantiles_are_within_rank_error_bound(spark, data_dir, sales):
    sales_with_level = [sale | {"region_level": "district"} for sale in sales]
    sales_with_level += [
        sale | {"region_level": "nation", "lawd_cd": ""} for sale in sales
    ]
    group_columns = ("region_level", "deal_year", "lawd_cd")
    groups = group_rows(sales_with_level, *group_columns)
    actual = group_rows(
        rows(market.approx_price_quantiles(spark, data_dir)), *group_columns
    )
    assert actual.keys() == groups.keys()
    for group_key, quantiles in actual.items():
        prices = sorted(sale["price"] for sale in groups[group_key])
        quantiles.sort(key=lambda row: row["percent"])
        assert [row["percent"] for row in quantiles] == [10, 25, 50, 75, 90, 99]
        assert [row["price"] for row in quantiles] == sorted(
            row["price"] for row in quantiles
        )
        for row in quantiles:
            min_rank = bisect_left(prices, row["price"]) + 1
            max_rank = bisect_right(prices, row["price"])
            target_rank = len(prices) * row["percent"] / 100
            tolerance = len(prices) / 1000 + 1
            assert row["trade_count"] == len(prices)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= target_rank <= max_rank + tolerance
            )


def test_approx_active_complexes_are_within_five_percent(spark, data_dir, sales):
    provinces = {
        row["lawd_cd"]: row["province_nm"] for row in read_table(data_dir, "districts")
    }
    named_sales = [
        s | {"province_nm": provinces.get(s["lawd_cd"], "")}
        for s in sales
        if s["apt_name"]
    ]
    by_province_month = group_rows(named_sales, "province_nm", "ym")
    by_province = group_rows(named_sales, "province_nm")
    actual = rows(market.approx_active_complexes(spark, data_dir))
    assert sorted((row["province_nm"], row["ym"]) for row in actual) == sorted(
        by_province_month
    )
    for row in actual:
        month_sales = by_province_month[row["province_nm"], row["ym"]]
        assert row["trade_count"] == len(month_sales)
        for column, window_months in (("complexes_month", 1), ("complexes_12m", 12)):
            complexes = {
                (sale["lawd_cd"], sale["apt_name"])
                for sale in by_province[(row["province_nm"],)]
                if 0 <= month_sales[0]["month"] - sale["month"] < window_months
            }
            assert abs(row[column] - len(complexes)) <= max(0.05 * len(complexes), 2)


def test_market_mart_joins_analyses_by_district_and_month(spark, data_dir):
    count_columns = (
        "apt_count",
        "villa_count",
        "lease_count",
        "lot_count",
        "priced_lots",
    )
    measure_columns = (
        "apt_unit_price",
        "villa_unit_price",
        "median_gap",
        "median_appraisal_ratio",
    )
    defaults = dict.fromkeys(count_columns, 0) | dict.fromkeys(
        ("lawd_cd", "ym", *measure_columns)
    )
    partial_rows = [*rows(run_sql(data_dir, VILLA_APARTMENT_TREND_SQL))]
    partial_rows += rows(run_sql(data_dir, LEASE_RATIO_TREND_SQL))

    appraisal_df = market.auction_appraisal_ratio(spark, data_dir)
    bid_rounds = group_rows(read_table(data_dir, "auction_lots"), "lot_id", "round_no")
    lots = [
        {
            "lawd_cd": lot["lawd_cd"],
            "ym": lot["bid_date"].isoformat()[:7],
            "ratio": ratio,
        }
        for *round_key, ratio in collect_tuples(
            appraisal_df, "lot_id", "round_no", "appraisal_ratio"
        )
        for lot in bid_rounds[tuple(round_key)][:1]
        if lot["lawd_cd"] is not None and lot["bid_date"]
    ]
    for group in group_rows(lots, "lawd_cd", "ym").values():
        ratios = [lot["ratio"] for lot in group if lot["ratio"] is not None]
        median = {
            "median_appraisal_ratio": statistics.median(ratios) if ratios else None
        }
        partial_rows.append(
            group[0] | {"lot_count": len(group), "priced_lots": len(ratios)} | median
        )

    merged = [
        ChainMap(*group, defaults)
        for group in group_rows(partial_rows, "lawd_cd", "ym").values()
    ]
    expected = [{name: row[name] for name in defaults} for row in merged]
    assert_same_rows(market.market_mart_build(spark, data_dir), expected)


def test_duplicated_feeds_leave_layers_unchanged(spark, awkward_dir, warehouse):
    trades_df = read_input(spark, awkward_dir, "apt_trade")
    feeds = read_inputs(
        spark, awkward_dir, "raw_villa_trades", "raw_leases", "auction_lots"
    )
    layers = ["marts/market"] + [
        f"{layer}/{feed}"
        for layer in ("refined", "quarantine/market")
        for feed in ("villas", "leases", "lots")
    ]
    build_market_mart(warehouse, trades_df, *feeds)
    snapshots = [
        rows(read_table_if_exists(spark, warehouse.path(layer))) for layer in layers
    ]
    build_market_mart(warehouse, trades_df, *(feed.union(feed) for feed in feeds))
    for layer, expected in zip(layers, snapshots):
        assert expected
        assert_same_rows(read_table_if_exists(spark, warehouse.path(layer)), expected)
