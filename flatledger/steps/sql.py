"""DuckDB SQL equivalents of the individual pipeline steps, except those that parse XML."""

from collections.abc import Callable

from flatledger.operators.sql import (
    BASIC_FEED,
    DETAIL_COLUMNS,
    HAS_KEY,
    IS_REGION_SELECTED,
    RAW_COLUMNS,
    RAW_DATE,
    REGION_NAME,
    SALES,
    SUMMARY_COLUMNS,
    TABLE_COLUMNS,
    as_double,
    as_int,
    build_clean_sql,
    build_inserts_sql,
    padded,
    sales,
    build_update_sql,
    build_upsert_sql,
)
from flatledger.plans.sql import DASHBOARD_SNAPSHOT_SQL, MONTHLY_SUMMARY_SQL, RUN_MONTHS


def _conversion_summary_sql(columns: str, convert: Callable[[str], str]) -> str:
    return f"""
    SELECT column_name, text, count(*) AS row_count, {convert("text")} AS value
    FROM raw_trades UNPIVOT INCLUDE NULLS (text FOR column_name IN ({columns}))
    GROUP BY column_name, text
    """


def _derived_summary_sql(input_cols: str, expr: str, source: str = SALES) -> str:
    return (
        f"SELECT {input_cols}, count(*) AS row_count, {expr} FROM {source} GROUP BY ALL"
    )


LOOKBACK_WINDOW_SQL = """
SELECT run_id, started_at, strftime(started_at - INTERVAL 30 DAY, '%Y%m') AS start_ymd,
    strftime(started_at, '%Y%m') AS end_ymd
FROM fetch_runs WHERE run_kind = 'scheduled'
"""

MONTH_RANGE_SQL = f"SELECT run_id, deal_ymd FROM {RUN_MONTHS}"

CONFORM_SCHEMA_SQL = (
    f"SELECT src_seq, {RAW_COLUMNS}, {DETAIL_COLUMNS} FROM {BASIC_FEED}"
)

ZERO_PAD_SQL = _conversion_summary_sql("deal_month, deal_day", padded)

LENIENT_INT_SQL = _conversion_summary_sql("price, build_year, deal_year, floor", as_int)

LENIENT_DOUBLE_SQL = _conversion_summary_sql("area", as_double)

ASSEMBLE_DATE_SQL = _derived_summary_sql(
    "deal_year, deal_month, deal_day", f"{RAW_DATE} AS deal_date", "raw_trades"
)

KEY_CHECK_SQL = f"""
SELECT batch_id,
    CASE WHEN {HAS_KEY} THEN 'storable' WHEN deal_date IS NULL THEN 'bad_date' ELSE 'overflow'
    END AS verdict,
    count(*) AS record_count
FROM {build_clean_sql()} GROUP BY ALL
"""

UPSERT_INSERT_SQL = (
    f"SELECT {TABLE_COLUMNS} FROM {build_update_sql(build_inserts_sql())}"
)

UPSERT_UPDATE_SQL = f"SELECT {TABLE_COLUMNS} FROM {build_update_sql('apt_trade')}"

TABLE_COUNT_SQL = f"""
SELECT count(*) AS stored_rows, (SELECT count(*) FROM {SALES}) AS valid_rows FROM apt_trade
"""

VALID_TRADES_SQL = f"SELECT {TABLE_COLUMNS} FROM {SALES}"

REGION_NAME_SQL = _derived_summary_sql(
    "lawd_cd", f"{REGION_NAME} AS sgg_nm", "apt_trade"
)

PRICE_EOK_SQL = _derived_summary_sql("price", "price_eok")

AREA_PYEONG_SQL = _derived_summary_sql("area", "area_pyeong")

PRICE_PER_PYEONG_SQL = _derived_summary_sql(
    "price, area", "unit_price AS price_per_pyeong"
)

BUILDING_AGE_SQL = _derived_summary_sql(
    "deal_year, build_year", "deal_year::BIGINT - build_year AS building_age"
)

YEAR_MONTH_LABEL_SQL = _derived_summary_sql(
    "deal_year, deal_month",
    f"deal_year || '-' || {padded('deal_month')} AS ym",
    "apt_trade",
)

MART_SCAN_SQL = (
    f"SELECT {SUMMARY_COLUMNS} FROM {sales(build_upsert_sql())} GROUP BY ALL"
)

REGION_FILTER_SQL = f"""
SELECT * EXCLUDE (sgg_names) FROM region_choices JOIN ({MONTHLY_SUMMARY_SQL}) ON {IS_REGION_SELECTED}
"""

KPI_SUMMARY_SQL = f"""
SELECT choice_id, total_trades, avg_price_eok, avg_pyeong_price FROM ({DASHBOARD_SNAPSHOT_SQL})
"""

HIGHEST_TRADE_SQL = f"""
SELECT choice_id, top_price_eok, top_apt_name, top_sgg_nm
FROM ({DASHBOARD_SNAPSHOT_SQL}) WHERE total_trades > 0
"""
