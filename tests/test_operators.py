"""Tests for the generic operators, with low thresholds to exercise the large-group code paths."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, desc

from flatledger.market.clipping import clip, build_prefix_sums
from flatledger.operators.components import connected_components
from flatledger.operators.layout import MonthLayout, count_sales_per_month
from flatledger.operators.ordering import (
    dense_rank_descending,
    with_row_number,
    with_running_total,
    with_previous_sequence,
)
from flatledger.operators.quantiles import (
    compute_exact_median,
    quantile,
    compute_value_positions,
)
from flatledger.operators.trailing import compute_trailing_medians
from flatledger.operators.versions import build_version_history
from tests.by_hand import reference_clip, group_rows
from tests.support import (
    make_input_df,
    rows,
    settings,
    make_stored_sale,
    collect_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_dense_rank_within_and_across_value_blocks(spark):
    values = [*range(-70, 200), 63, 64, 64, 5000, -(2**31), 2**31 - 1]
    pairs = [("a", value) for value in values] + [("b", 63), ("b", 0)]
    df = spark.createDataFrame(pairs, "name string, value int")
    actual = collect_tuples(
        dense_rank_descending(df, "name", "value", "rank"), "name", "value", "rank"
    )
    assert sorted(actual) == sorted(
        (
            name,
            value,
            len(
                {
                    other
                    for other_name, other in pairs
                    if other_name == name and other >= value
                }
            ),
        )
        for name, value in pairs
    )


def test_row_number_continues_across_range_partitions(spark):
    df = spark.range(5000).select((col("id") * col("id") % 701).alias("value"))
    with settings(spark, NO_COALESCE_CONF):
        numbered = sorted(
            collect_tuples(
                with_row_number(df, [desc("value")], "place"), "place", "value"
            )
        )
    assert numbered == list(
        enumerate(sorted((n * n % 701 for n in range(5000)), reverse=True), 1)
    )


def test_running_total_continues_across_range_partitions(spark):
    df = spark.range(3000).withColumn("value", col("id") % 7).repartition(5)
    with settings(spark, NO_COALESCE_CONF):
        totals = sorted(
            collect_tuples(
                with_running_total(df, "id", "value", "total"), "id", "total"
            )
        )
    assert totals == list(enumerate(accumulate(n % 7 for n in range(3000))))


def test_previous_sequence_crosses_block_boundaries(spark):
    numbers = sorted(random.Random(1).sample(range(-100, 100), 60))
    df = spark.createDataFrame(
        [("a", n) for n in numbers] + [("b", 5)], "name string, n long"
    )
    lagged_df = with_previous_sequence(df, ["name"], "n", "before", block_bits=2)
    actual = collect_tuples(lagged_df, "name", "n", "before")
    expected = [("a", n, previous) for previous, n in pairwise([None, *numbers])] + [
        ("b", 5, None)
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("block_bits", [0, 2, 4, 7, 20])
def test_version_history_is_independent_of_block_size(spark, block_bits):
    rng = random.Random(2)
    records = [
        (rng.choice("kkkm"), n, rng.choice("aaaabc"), rng.randrange(50))
        for n in range(400)
    ]
    expected = []
    for key in "km":
        key_records = [record for record in records if record[0] == key]
        runs = [list(run) for _, run in groupby(key_records, lambda record: record[2])]
        end_times = [run[0][3] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append((key, version, run[0][2], run[0][3], end_time, len(run)))

    df = spark.createDataFrame(records, "key string, n long, value string, time int")
    versions_df = build_version_history(df, ["key"], ["value"], "n", "time", block_bits)
    assert Counter(collect_tuples(versions_df, *versions_df.columns)) == Counter(
        expected
    )


@pytest.mark.parametrize("max_edges", [0, 40, 10_000])
def test_connected_components_on_long_chain_star_and_separate_graph(spark, max_edges):
    chain = [f"n{n * 53 % 151}" for n in range(151)]
    spokes = [f"s{n}" for n in range(50)]
    edges = [("g", a, b) for a, b in pairwise(chain)] + [
        ("g", "hub", spoke) for spoke in spokes
    ]
    edges += [("g", "alone", "alone"), ("h", "n0", "hub"), ("h", "hub", "n0")]
    edges_df = spark.createDataFrame(edges, "graph string, a string, b string")
    components = group_rows(
        rows(connected_components(edges_df, max_edges)), "graph", "component"
    )
    actual = sorted(
        (members[0]["graph"], sorted(r["node"] for r in members))
        for members in components.values()
    )
    assert actual == [
        ("g", sorted(["hub", *spokes])),
        ("g", sorted(chain)),
        ("h", ["hub", "n0"]),
    ]


@pytest.mark.parametrize("band_width", [1, 7, 1000])
def test_quartiles_are_independent_of_band_width(spark, band_width):
    rng = random.Random(5)
    groups = {n: [rng.randint(-30, 30) for _ in range(n)] for n in range(2, 40)}
    pairs = [(group, value) for group, values in groups.items() for value in values]
    positions_df = compute_value_positions(
        spark.createDataFrame(pairs, "n int, v int"), ["n"], "v", band_width
    )
    quartiles = array(*(quantile("v", fraction) for fraction in (0.25, 0.5, 0.75)))
    actual = dict(positions_df.groupBy("n").agg(quartiles).collect())
    assert actual == {
        n: statistics.quantiles(values, method="inclusive")
        for n, values in groups.items()
    }


@pytest.mark.parametrize("bands_per_e", [1, 4096])
def test_exact_median_within_and_across_bands(spark, bands_per_e):
    rng = random.Random(3)
    population = [-2.0, 0.0, 2.0, 2.0] * 20 + [1e-300, -1e-300]
    population += [rng.choice([-1, 1]) * rng.lognormvariate(0, 3) for _ in range(80)]
    groups = {n: rng.choices(population, k=n) for n in range(1, 40)}
    pairs = [(group, value) for group, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "n int, value double")
    medians = dict(
        collect_tuples(
            compute_exact_median(df, ["n"], "value", bands_per_e), "n", "median"
        )
    )
    assert medians == {
        group: statistics.median(values) for group, values in groups.items()
    }


@pytest.mark.parametrize("bands_per_e", [1, 256])
def test_trailing_medians_cover_exactly_the_preceding_days(spark, bands_per_e):
    rng = random.Random(4)
    observations = [
        (rng.choice("kkkm"), rng.randrange(60), rng.randint(1, 40)) for _ in range(150)
    ]
    lookups = [(key, day) for key in "kmx" for day in range(-2, 72)] * 2
    expected = {}
    for key, day in lookups:
        if window := [
            value
            for obs_key, obs_day, value in observations
            if obs_key == key and 1 <= day - obs_day <= 7
        ]:
            expected[key, day] = statistics.median(window), len(window)

    medians_df = compute_trailing_medians(
        spark.createDataFrame(lookups, "key string, day int"),
        spark.createDataFrame(observations, "key string, day int, value int"),
        ["key"],
        "value",
        days=7,
        bands_per_e=bands_per_e,
    )
    actual = collect_tuples(medians_df, "key", "day", "median", "group_size")
    assert sorted(actual) == sorted(
        (*lookup, *stats) for lookup, stats in expected.items()
    )


def clip_histogram(counts):
    histogram = {
        "unit_price": [float(value) for value in counts],
        "count": list(counts.values()),
    }
    return clip(build_prefix_sums(pa.table(histogram)))[:4]


WHOLE_DOUBLES = st.integers(0, 30) | st.integers(0, 10**20).map(float).map(int)


@given(st.dictionaries(WHOLE_DOUBLES, st.integers(1, 25), min_size=1))
def test_clip_matches_exact_arithmetic_reference(counts):
    values = list(Counter(counts).elements())
    inliers, removals = reference_clip(values)
    assert clip_histogram(counts) == (
        len(values),
        len(inliers),
        removals,
        sum(inliers) / len(inliers),
    )


def test_clip_keeps_value_at_exactly_three_standard_deviations():
    assert clip_histogram({0: 9, 7: 1})[:3] == (10, 10, 0)
    assert clip_histogram({0: 10, 7: 1})[:3] == (11, 10, 1)


def test_layout_balances_slots_and_colocates_small_months(spark):
    days = [date(2025, 6, 1)] * 3000 + [
        date(2024, 1, 1) + timedelta(n % 360) for n in range(1000)
    ]
    sales_df = make_input_df(
        spark,
        "apt_trade",
        [make_stored_sale(day, price=n) for n, day in enumerate(days)],
    )
    assigned_rows = rows(
        MonthLayout.of(count_sales_per_month(sales_df), min_slots=8).deal(sales_df)
    )
    slot_sizes = Counter(row["slot"] for row in assigned_rows)
    assert sorted(slot_sizes) == list(range(8)) and max(slot_sizes.values()) < 600
    assert len(group_rows(assigned_rows, "slot", "deal_year", "deal_month")) < 8 + 13


def test_layout_raises_on_unknown_month(spark):
    sales_df = make_input_df(spark, "apt_trade", [make_stored_sale("2025-02-01")])
    with pytest.raises(PySparkException):
        rows(MonthLayout.of({202501: 10}, min_slots=2).deal(sales_df))
