"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from flatledger.operators.sql import (
    KEY,
    SALES_WITH_COMPLEX,
    PRICE_RANK,
    SUMMARY_COLUMNS,
    build_clean_sql,
    build_deliveries_sql,
    sales,
)

_ARRIVED_SALES = f"(FROM {sales(build_deliveries_sql())} WHERE is_first)"

ARRIVED_MONTHLY_SUMMARY_SQL = (
    f"SELECT {SUMMARY_COLUMNS} FROM {_ARRIVED_SALES} GROUP BY ALL"
)

ARRIVED_TOP_PER_REGION_SQL = f"""
SELECT {KEY}, sgg_nm, {PRICE_RANK} AS rank_in_sgg FROM {_ARRIVED_SALES} QUALIFY rank_in_sgg <= 3
"""

RECORD_ALERTS_SQL = f"""
SELECT {KEY}, stored_high, price / stored_high AS price_ratio
FROM {_ARRIVED_SALES}
JOIN (SELECT lawd_cd, apt_name, area_m2, max(price) AS stored_high FROM {SALES_WITH_COMPLEX} GROUP BY ALL)
    USING (lawd_cd, apt_name, area_m2)
WHERE price > stored_high
"""

FEED_MATCH_SQL = f"""
SELECT basic.src_seq AS basic_seq, detail.src_seq AS detail_seq, detail.buyer_gbn,
    detail.seller_gbn, basic.req_gbn = detail.req_gbn AS same_deal_type
FROM {build_clean_sql()} basic JOIN {build_clean_sql("raw_detail_trades")} detail USING ({KEY})
WHERE abs(epoch_us(basic.load_ts) - epoch_us(detail.load_ts)) <= epoch_us(INTERVAL 168 HOURS)
"""

FAILURE_BURSTS_SQL = """
WITH failed AS (
    SELECT *, coalesce(fetched_at > lag(fetched_at) OVER calls + INTERVAL 5 MINUTES, true) AS is_new
    FROM api_responses WHERE http_status IS DISTINCT FROM 200
    WINDOW calls AS (PARTITION BY lawd_cd ORDER BY fetched_at)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY lawd_cd ORDER BY fetched_at) AS burst FROM failed
)
SELECT lawd_cd, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS failures,
    count(*) FILTER (error_kind = 'timeout') AS timeouts
FROM numbered GROUP BY lawd_cd, burst
"""
