"""Publish the sales table and the three marts as named views.

The views are stored as SQL that resolves the table's current files at query time. They therefore
reflect every load from any writer, and writers do not need to refresh them.
"""

from pyspark.sql import SparkSession

from flatledger.functions.housing import (
    DISTRICT_NAMES,
    PRICE_UNITS_PER_EOK,
    SQUARE_METRES_PER_PYEONG,
)
from flatledger.operators import marts
from flatledger.schemas import MONTH_PARTITION, SALES_SCHEMA
from flatledger.sources.filesystem import qualify_path
from flatledger.sources.inputs import input_path, get_warehouse_table
from flatledger.sources.journal import Journal
from flatledger.sources.tables import Table

# Published view names for the sales table and the marts.
SALES_VIEW = "apt_trade"
DETAIL_VIEW = "v_apt_trade_detail"
SUMMARY_VIEW = "v_monthly_region_summary"
RANK_VIEW = "v_top_ranked_apts"

_DISTRICT_NAME_PAIRS = ", ".join(
    f"'{code}', '{name}'" for code, name in DISTRICT_NAMES.items()
)

# Views are stored as SQL, so the mart logic is duplicated here. Tests check that both versions match.
_MART_QUERIES = {
    DETAIL_VIEW: f"""
        FROM {{prefix}}{SALES_VIEW}
        |> WHERE price > 0 AND area > 0
        |> EXTEND price / {PRICE_UNITS_PER_EOK}D AS eok,
            area / {SQUARE_METRES_PER_PYEONG}D AS pyeong
        |> EXTEND decode(lawd_cd, {_DISTRICT_NAME_PAIRS}, lawd_cd) AS sgg_nm,
            round(eok * 100) / 100 AS price_eok,
            round(pyeong * 10) / 10 AS area_pyeong,
            round(try_divide(price, pyeong)) AS price_per_pyeong,
            try_subtract(deal_year, build_year) AS building_age
        |> SELECT {", ".join(marts.DETAIL_MART_COLUMNS)}""",
    SUMMARY_VIEW: f"""
        FROM {{prefix}}{DETAIL_VIEW}
        |> AGGREGATE count(*) AS trade_count,
            round(avg(price)) AS avg_price,
            round(avg(price_per_pyeong)) AS avg_price_per_pyeong,
            max(price) AS max_price,
            min(price) AS min_price
            GROUP BY {", ".join(marts.SUMMARY_KEY)}""",
    RANK_VIEW: f"""
        WITH sales AS (FROM {{prefix}}{DETAIL_VIEW} |> EXTEND price >> 6 AS block)
        FROM sales
        |> AGGREGATE bit_or(1L << (price & 63)) AS bits GROUP BY sgg_nm, block
        |> EXTEND sum(bit_count(bits)) OVER (PARTITION BY sgg_nm ORDER BY block DESC)
            - bit_count(bits) AS above
        |> AS blocks
        |> RIGHT JOIN sales USING (sgg_nm, block)
        |> EXTEND above + bit_count(bits >>> (price & 63)) AS rank_in_sgg
        |> SELECT /*+ SHUFFLE_HASH(blocks) */ {", ".join(marts.RANK_MART_COLUMNS)}""",
}

_PARTITION_COLUMN_EXPRS = {
    "deal_year": f"int({MONTH_PARTITION} div 100) AS deal_year",
    "deal_month": f"lpad(string({MONTH_PARTITION} % 100), 2, '0') AS deal_month",
}
_EMPTY_SALES_SQL = (
    f"SELECT inline(CAST(array() AS array<{SALES_SCHEMA.simpleString()}>))"
)
_STATEMENT_SEPARATOR = ";\n\n"


def publish_to_session(spark: SparkSession, data_dir: str) -> None:
    """Create or replace the temporary views over a warehouse or a directory of input tables."""
    _run_script(spark, _build_views_script(spark, data_dir))


def publish_to_warehouse(spark: SparkSession, root: str) -> None:
    """Save the views to the warehouse as a SQL script for :func:`attach` or ``spark-sql -i``."""
    script = _build_views_script(spark, root)
    journal = _get_script_journal(spark, root)
    if journal.read() != script:
        journal.write(script)


def attach(spark: SparkSession, root: str) -> None:
    """Register a warehouse's published views in the session without writing to storage."""
    if not (script := _get_script_journal(spark, root).read()):
        raise FileNotFoundError(f"No views have been published in {root}")
    _run_script(spark, script)


def publish_to_catalog(spark: SparkSession, root: str, database: str) -> None:
    """Create or replace the views of a warehouse in a catalog database."""
    _create_view(spark, database, SALES_VIEW, _build_sales_query(spark, root))
    for name, query in _MART_QUERIES.items():
        _create_view(spark, database, name, query.format(prefix=f"{database}."))


def publish_table(table: Table, database: str, name: str) -> None:
    """Create or replace a view of an auxiliary table in a catalog database."""
    _create_view(table.spark, database, name, table.following_query())


def _build_sales_query(spark: SparkSession, data_dir: str) -> str:
    """Build the sales query, deriving year and month from the partition column to allow pruning."""
    table = get_warehouse_table(spark, data_dir, "apt_trade")
    columns = ", ".join(SALES_SCHEMA.names)
    if not table.exists():
        parquet_path = qualify_path(spark, input_path(data_dir, "apt_trade"))
        return f"SELECT {columns} FROM parquet.`{parquet_path}`"
    select_exprs = ", ".join(
        _PARTITION_COLUMN_EXPRS.get(name, name) for name in SALES_SCHEMA.names
    )
    return f"""
        WITH sales AS ({table.following_query()})
        SELECT {select_exprs} FROM sales WHERE {MONTH_PARTITION} > 0
        UNION ALL SELECT {columns} FROM sales WHERE {MONTH_PARTITION} <= 0"""


def _build_views_script(spark: SparkSession, data_dir: str) -> str:
    """Build the SQL script that creates the temporary views.

    Spark lists a view's files when creating it, so the marts are first defined over an empty sales
    view, which is then replaced.
    """
    definitions = [
        (SALES_VIEW, _EMPTY_SALES_SQL),
        *((name, query.format(prefix="")) for name, query in _MART_QUERIES.items()),
        (SALES_VIEW, _build_sales_query(spark, data_dir)),
    ]
    return "".join(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}{_STATEMENT_SEPARATOR}"
        for name, query in definitions
    )


def _get_script_journal(spark: SparkSession, root: str) -> Journal:
    return Journal(spark, f"{root}/views", "sql")


def _run_script(spark: SparkSession, script: str) -> None:
    for statement in filter(None, script.split(_STATEMENT_SEPARATOR)):
        spark.sql(statement)


def _create_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    # CREATE OR REPLACE drops the view first, so a concurrent reader could find it missing.
    command = "ALTER" if spark.catalog.tableExists(f"{database}.{name}") else "CREATE"
    spark.sql(f"{command} VIEW {database}.{name} AS {query}")
