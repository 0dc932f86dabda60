"""Composable DuckDB SQL fragments for the cleaning, upsert and mart rules.

The ``sql`` modules are reference implementations, written for clarity rather than scale.
They are used only in tests, to verify the output of the Spark jobs.
"""

KEY = "lawd_cd, apt_name, area, floor, deal_date, price"

RAW_COLUMNS = """lawd_cd, apt_name, price, build_year, deal_year, deal_month, deal_day, area, dong,
    floor, req_gbn, estate_agent_sgg_nm"""

DETAIL_COLUMNS = "buyer_gbn, seller_gbn, apt_seq, cno, srg_mode"

BASIC_FEED = """(
    SELECT *, '' AS buyer_gbn, '' AS seller_gbn, '' AS apt_seq, '' AS cno, '' AS srg_mode
    FROM raw_trades
)"""

HAS_KEY = "(deal_date IS NOT NULL AND price IS NOT NULL AND floor IS NOT NULL)"

REGION_NAME = """CASE lawd_cd
    WHEN '11110' THEN '종로구' WHEN '11140' THEN '중구' WHEN '11170' THEN '용산구'
    ELSE lawd_cd END"""

IS_REGION_SELECTED = "(sgg_names IS NULL OR list_contains(sgg_names, sgg_nm))"


def as_double(text: str) -> str:
    """Return SQL that parses a string as a finite double, defaulting to 0."""
    stripped = rf"regexp_replace({text}, '^[[:space:]]+|[[:space:]]+$', '', 'g')"
    return rf"""CASE
        WHEN regexp_full_match({stripped}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST({stripped} AS DOUBLE))
        THEN TRY_CAST({stripped} AS DOUBLE) ELSE 0 END"""


def as_int(text: str) -> str:
    """Return SQL that truncates :func:`as_double` toward zero, yielding null on 32-bit overflow."""
    return f"TRY_CAST(trunc({as_double(text)}) AS INTEGER)"


def padded(text: str) -> str:
    """Return SQL that left-pads a string with zeros to at least two characters."""
    return f"(repeat('0', 2 - length(coalesce({text}, ''))) || coalesce({text}, ''))"


RAW_DATE = f"""CASE
    WHEN {as_int("deal_year")} BETWEEN 1000 AND 9999
        AND regexp_full_match({padded("deal_month")} || {padded("deal_day")}, '[0-9]{{4}}')
    THEN TRY_CAST(
        concat_ws('-', {as_int("deal_year")}, {padded("deal_month")}, {padded("deal_day")}) AS DATE
    ) END"""


def build_clean_sql(feed: str = BASIC_FEED) -> str:
    """Return SQL that casts a feed to the sales table's column types."""
    return f"""(
        SELECT src_seq, batch_id, load_ts,
            coalesce(lawd_cd, '') AS lawd_cd, coalesce(apt_name, '') AS apt_name,
            {as_int("price")} AS price, {as_int("build_year")} AS build_year,
            {as_int("deal_year")} AS deal_year,
            {padded("deal_month")} AS deal_month, {padded("deal_day")} AS deal_day,
            {RAW_DATE} AS deal_date, {as_double("area")} AS area, coalesce(dong, '') AS dong,
            {as_int("floor")} AS floor, coalesce(req_gbn, '') AS req_gbn,
            coalesce(estate_agent_sgg_nm, '') AS estate_agent_sgg_nm,
            coalesce(buyer_gbn, '') AS buyer_gbn, coalesce(seller_gbn, '') AS seller_gbn,
            coalesce(apt_seq, '') AS apt_seq, coalesce(cno, '') AS cno,
            coalesce(srg_mode, '') AS srg_mode
        FROM {feed}
    )"""


def build_deliveries_sql(feed: str = BASIC_FEED) -> str:
    """Return SQL for feed records with a complete key, flagging the first and last per sale."""
    return f"""(
        SELECT *, src_seq = min(src_seq) OVER sale AS is_first,
            src_seq = max(src_seq) OVER sale AS is_last, count(*) OVER sale AS deliveries
        FROM {build_clean_sql(feed)} WHERE {HAS_KEY}
        WINDOW sale AS (PARTITION BY {KEY})
    )"""


def build_inserts_sql(feed: str = BASIC_FEED) -> str:
    """Return SQL for the first delivery of each sale not yet in the sales table."""
    return f"""(
        SELECT *, load_ts AS created_at
        FROM {build_deliveries_sql(feed)} ANTI JOIN apt_trade USING ({KEY}) WHERE is_first
    )"""


TABLE_COLUMNS = f"""lawd_cd, apt_name, price, build_year, deal_year, deal_month, deal_day,
    deal_date, area, dong, floor, req_gbn, estate_agent_sgg_nm, {DETAIL_COLUMNS}, created_at"""


def build_update_sql(relation: str, feed: str = BASIC_FEED) -> str:
    """Return SQL that updates mutable columns from each sale's last delivery and flags matches."""
    return f"""(
        SELECT kept.* REPLACE (
                coalesce(latest.req_gbn, kept.req_gbn) AS req_gbn,
                coalesce(latest.estate_agent_sgg_nm, kept.estate_agent_sgg_nm)
                    AS estate_agent_sgg_nm,
                coalesce(latest.buyer_gbn, kept.buyer_gbn) AS buyer_gbn,
                coalesce(latest.seller_gbn, kept.seller_gbn) AS seller_gbn,
                coalesce(latest.cno, kept.cno) AS cno,
                coalesce(latest.srg_mode, kept.srg_mode) AS srg_mode
            ),
            latest.src_seq IS NOT NULL AS touched
        FROM {relation} kept
        LEFT JOIN (FROM {build_deliveries_sql(feed)} WHERE is_last) latest USING ({KEY})
    )"""


def build_upsert_sql(feed: str = BASIC_FEED) -> str:
    """Return SQL for the sales table after upserting a feed."""
    return build_update_sql(
        f"(FROM apt_trade UNION ALL SELECT {TABLE_COLUMNS} FROM {build_inserts_sql(feed)})",
        feed,
    )


def sales(relation: str = "apt_trade") -> str:
    """Return SQL for the valid sales with all derived measures."""
    return f"""(
        SELECT *, {REGION_NAME} AS sgg_nm,
            round(price / 1e4 * 100) / 100 AS price_eok,
            round(area / 3.3058e0 * 10) / 10 AS area_pyeong,
            round(price / (area / 3.3058e0)) AS unit_price,
            strftime(deal_date, '%Y-%m') AS ym,
            year(deal_date) * 12 + month(deal_date) - 1 AS month_no,
            floor(area)::BIGINT AS area_m2
        FROM {relation} WHERE price > 0 AND area > 0
    )"""


SALES = sales()

SALES_WITH_COMPLEX = f"(FROM {SALES} WHERE apt_name <> '')"

SUMMARY_COLUMNS = """deal_year, deal_month, sgg_nm, count(*) AS trade_count,
    round(sum(price) / count(*)) AS avg_price,
    round(sum(unit_price) / count(*)) AS avg_price_per_pyeong,
    max(price) AS max_price, min(price) AS min_price"""

PRICE_RANK = "dense_rank() OVER (PARTITION BY sgg_nm ORDER BY price DESC)"
