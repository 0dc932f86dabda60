"""Example-based and property-based tests for column expressions."""

import math
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, split, transform

from flatledger.functions import dates, housing, numbers, text
from tests import by_hand


def evaluate(spark, column_fn, values, data_type=pa.string()):
    input_df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return input_df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def assert_outputs(spark, column_fn, examples, data_type=pa.string()):
    assert (
        dict(zip(examples, evaluate(spark, column_fn, list(examples), data_type)))
        == examples
    )


def test_clean_text_strips_only_leading_and_trailing_unicode_whitespace(spark):
    examples = {
        None: "",
        " \t\n": "",
        "\xa0\u3000가 나\u2003\r": "가 나",
        "\u200bA": "\u200bA",
    }
    assert_outputs(spark, text.clean_text, examples)


def test_strip_thousands(spark):
    assert_outputs(
        spark, text.strip_thousands, {"1,234,500": "1234500", ",": "", None: None}
    )


def test_zero_pad_never_truncates(spark):
    assert_outputs(
        spark,
        text.zero_pad,
        {"5": "05", "": "00", None: "00", "123": "123", "가": "0가"},
    )


def test_name_key_normalizes_text_and_preserves_digits_and_brackets(spark):
    examples = {"Ｓｋｙ\u3000（１）": "sky(1)", "\u1112\u1161\u11ab 빛": "한빛"}
    assert_outputs(spark, text.name_key, examples | {"㎡": "m2", None: ""})


def test_lenient_int(spark):
    parseable = {"12.7": 12, "-1.9": -1, "1e3": 1000, " +4\t": 4, "007": 7}
    parseable["2147483647.9"] = 2**31 - 1
    unparseable = dict.fromkeys(
        [None, "", "B1", "12F", "NaN", "inf", "1,000", "1e999", "3\x00"], 0
    )
    out_of_range = dict.fromkeys(["2147483648", "-2147483649", "1e300"])
    assert_outputs(spark, numbers.lenient_int, parseable | unparseable | out_of_range)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.text("0123456789..++--eE \t\n\x0b\x1f\x85,fdx١", max_size=7), min_size=60
    )
)
def test_numeric_parsing_matches_reference_implementation(spark, texts):
    assert evaluate(spark, numbers.lenient_double, texts) == [
        by_hand.number(t) for t in texts
    ]
    assert evaluate(spark, numbers.lenient_int, texts) == [
        by_hand.parse_int(t) for t in texts
    ]


def test_round_half_up_is_exact_for_edge_cases(spark):
    below_half = math.nextafter(0.5, 0)
    large_odd = 2.0**52 + 1
    examples = {
        0.5: 1,
        2.5: 3,
        -2.5: -3,
        below_half: 0,
        large_odd: large_odd,
        1e300: 1e300,
    }
    assert_outputs(spark, numbers.round_half_up, examples, pa.float64())


def test_price_eok_matches_floating_point_rounding(spark):
    prices_df = spark.range(1, 100_001).select(col("id").alias("price"))
    actual = prices_df.select(housing.price_eok()).toArrow().column(0).to_pylist()
    assert actual == [
        by_hand.round_half_up(price / 1e4 * 100) / 100 for price in range(1, 100_001)
    ]
    assert actual[10_050 - 1] == 1.0


def test_region_name_accepts_custom_mapping(spark):
    codes_df = spark.createDataFrame([("03110",), ("11110",)], "lawd_cd string")
    names = codes_df.select(housing.region_name({"03110": "가구"})).collect()
    assert [name for (name,) in names] == ["가구", "11110"]


def test_assemble_date(spark):
    def parse_date(date_str):
        year, month, day = (split(date_str, "/")[index] for index in range(3))
        return dates.assemble_date(year.cast("int"), month, day)

    valid_dates = {"2024/2/29": date(2024, 2, 29), "1000/01/1": date(1000, 1, 1)}
    invalid_dates = [
        "2026/02/30",
        "2026//1",
        "999/1/1",
        "10000/1/1",
        "2026/001/1",
        "2026/1/1 ",
    ]
    assert_outputs(spark, parse_date, valid_dates | dict.fromkeys(invalid_dates))


def test_month_range(spark):
    def list_month_labels(bounds):
        first, last = (dates.parse_ymd(split(bounds, "-")[index]) for index in range(2))
        return transform(
            dates.month_range(first, last), lambda m: dates.month_label(m, "")
        )

    examples = {
        "202511-202601": ["202511", "202512", "202601"],
        "202601-202601": ["202601"],
        "202601-202511": [],
        "202500-202601": [],
    }
    assert_outputs(spark, list_month_labels, examples)


@pytest.mark.parametrize(
    ("as_of", "first"),
    [("2026-01-01", "2025-12"), ("2026-01-31", "2026-01"), ("2026-03-01", "2026-01")],
)
def test_lookback_counts_days_not_months(spark, as_of, first):
    def get_start_month(timestamp):
        return dates.month_label(dates.lookback_start(timestamp, 30))

    assert_outputs(
        spark,
        get_start_month,
        {datetime.fromisoformat(as_of): first},
        pa.timestamp("us"),
    )
