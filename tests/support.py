"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from flatledger.schemas import INPUT_SCHEMAS

LOADED_AT = datetime(2026, 2, 1, 6, 0, 0, 123456)


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def make_arrow_table(table_name, records):
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(INPUT_SCHEMAS[table_name])
    )


def make_input_df(spark, table_name, records):
    """Create a DataFrame from records using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), INPUT_SCHEMAS[table_name]
    )


def write_table(folder, table_name, records):
    path = Path(folder) / f"{table_name}.parquet"
    pq.write_table(make_arrow_table(table_name, records), path)
    return str(path)


def read_table(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def rows(result):
    """Convert a Spark DataFrame, Arrow table or iterable of records to a list of dicts."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def collect_tuples(result, *columns):
    """Collect the given columns as tuples, preserving row order."""
    return [tuple(row[name] for name in columns) for row in rows(result)]


def assert_same_rows(actual, expected, tolerance=1e-11):
    """Assert equal rows in any order; floats may differ by the relative ``tolerance``."""

    def sort_key(row):
        values = [value for _, value in sorted(row.items())]
        floats = [f"{value + 0.0:.7e}" for value in values if isinstance(value, float)]
        return [repr(value) for value in values if not isinstance(value, float)], floats

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(
                a, b, rel_tol=tolerance, abs_tol=tolerance / 10
            )
        return a == b

    actual = sorted(rows(actual), key=sort_key)
    expected = sorted(rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def make_raw_record(src_seq=1, day="2026-01-05", **overrides):
    """Build a valid raw record for the basic feed, with optional field overrides."""
    year, month, day_of_month = day.split("-")
    return {
        "src_seq": src_seq,
        "batch_id": 1,
        "load_ts": LOADED_AT,
        "lawd_cd": "11110",
        "apt_name": "A",
        "price": "150000",
        "build_year": "2017",
        "deal_year": year,
        "deal_month": month,
        "deal_day": day_of_month,
        "area": "84.835",
        "dong": "가동",
        "floor": "12",
        "req_gbn": "중개거래",
        "estate_agent_sgg_nm": "가도 가구",
    } | overrides


def make_stored_sale(day="2025-01-05", **overrides):
    """Build a valid sales table row, with optional field overrides."""
    deal_date = date.fromisoformat(day) if isinstance(day, str) else day
    return {
        "lawd_cd": "11110",
        "apt_name": "A",
        "price": 150000,
        "build_year": 2017,
        "deal_year": deal_date.year,
        "deal_month": f"{deal_date.month:02d}",
        "deal_day": f"{deal_date.day:02d}",
        "deal_date": deal_date,
        "area": 84.835,
        "dong": "가동",
        "floor": 12,
        "req_gbn": "중개거래",
        "estate_agent_sgg_nm": "가도 가구",
        **dict.fromkeys(("buyer_gbn", "seller_gbn", "apt_seq", "cno", "srg_mode"), ""),
        "created_at": datetime(2025, 2, 1, 6),
    } | overrides


def make_item_xml(**overrides):
    """Build a valid XML item, with optional tag overrides; ``None`` omits a tag."""
    defaults = {
        "aptNm": "A",
        "dealAmount": "150,000",
        "buildYear": "2017",
        "dealYear": "2026",
        "dealMonth": "1",
        "dealDay": "5",
        "excluUseAr": "84.835",
        "umdNm": "가동",
        "floor": "12",
        "reqGbn": "중개거래",
        "estateAgentSggNm": "가도 가구",
    }
    text_by_tag = defaults | overrides
    children = (
        f"<{tag}>{text}</{tag}>"
        for tag, text in text_by_tag.items()
        if text is not None
    )
    return f"<item>{''.join(children)}</item>"


def make_body_xml(items=(), code="000"):
    header = (
        f"<header><resultCode>{code}</resultCode><resultMsg>OK</resultMsg></header>"
    )
    return f"<response>{header}<body><items>{''.join(items)}</items></body></response>"


def make_response(response_id=1, items=(), **overrides):
    """Build a logged API response containing ``items``, with optional field overrides."""
    return {
        "response_id": response_id,
        "run_id": 1,
        "lawd_cd": "11110",
        "deal_ymd": "202601",
        "page_no": 1,
        "attempt": 1,
        "fetched_at": LOADED_AT,
        "http_status": 200,
        "error_kind": None,
        "body": make_body_xml(items),
    } | overrides
