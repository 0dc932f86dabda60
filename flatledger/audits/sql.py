"""DuckDB SQL equivalents of the audits, except those that need XML or NFKC normalization."""

from flatledger.operators.sql import (
    HAS_KEY,
    KEY,
    SALES_WITH_COMPLEX,
    SALES,
    build_clean_sql,
    build_deliveries_sql,
    build_inserts_sql,
)

KEY_DEDUP_SQL = f"""
SELECT {KEY}, arg_min(build_year, src_seq) AS build_year, arg_min(dong, src_seq) AS dong,
    arg_max(req_gbn, src_seq) AS req_gbn,
    arg_max(estate_agent_sgg_nm, src_seq) AS estate_agent_sgg_nm,
    arg_min(load_ts, src_seq) AS created_at, count(*) AS deliveries
FROM {build_clean_sql()} WHERE {HAS_KEY} GROUP BY {KEY}
"""

UPSERT_CHANGE_FEED_SQL = f"""
WITH compared AS (
    SELECT {KEY}, src_seq AS last_seq, kept.created_at IS NULL AS is_new,
        concat_ws(',',
            if(kept.req_gbn IS DISTINCT FROM sent.req_gbn, 'req_gbn', NULL),
            if(kept.estate_agent_sgg_nm IS DISTINCT FROM sent.estate_agent_sgg_nm,
                'estate_agent_sgg_nm', NULL),
            if(kept.buyer_gbn IS DISTINCT FROM '', 'buyer_gbn', NULL),
            if(kept.seller_gbn IS DISTINCT FROM '', 'seller_gbn', NULL),
            if(kept.cno IS DISTINCT FROM '', 'cno', NULL),
            if(kept.srg_mode IS DISTINCT FROM '', 'srg_mode', NULL)
        ) AS differing
    FROM {build_deliveries_sql()} sent LEFT JOIN apt_trade kept USING ({KEY}) WHERE is_last
)
SELECT {KEY},
    CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS action,
    if(is_new, '', differing) AS changed_columns, last_seq
FROM compared
"""

LOAD_RECONCILIATION_SQL = f"""
WITH fates AS (
    SELECT lawd_cd,
        CASE WHEN NOT {HAS_KEY} THEN 'rejected'
            WHEN src_seq > min(src_seq) OVER (PARTITION BY {KEY}) THEN 'repeated'
            WHEN created_at IS NOT NULL THEN 'already_stored'
            WHEN price <= 0 OR area <= 0 THEN 'new_hidden'
            ELSE 'new_visible'
        END AS fate
    FROM {build_clean_sql()} LEFT JOIN apt_trade USING ({KEY})
)
SELECT lawd_cd, count(*) AS raw_rows,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'repeated') AS repeated,
    count(*) FILTER (fate = 'already_stored') AS already_stored,
    count(*) FILTER (fate = 'new_hidden') AS new_hidden,
    count(*) FILTER (fate = 'new_visible') AS new_visible
FROM fates GROUP BY lawd_cd
"""

ATTRIBUTE_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, lag(req_gbn) OVER sale IS DISTINCT FROM req_gbn
        OR lag(estate_agent_sgg_nm) OVER sale IS DISTINCT FROM estate_agent_sgg_nm AS is_change
    FROM {build_clean_sql()} WHERE {HAS_KEY} WINDOW sale AS (PARTITION BY {KEY} ORDER BY src_seq)
), numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY {KEY} ORDER BY src_seq)::INT AS version_no
    FROM marked
)
SELECT {KEY}, version_no, req_gbn, estate_agent_sgg_nm, arg_min(load_ts, src_seq) AS valid_from,
    lead(arg_min(load_ts, src_seq)) OVER (PARTITION BY {KEY} ORDER BY version_no) AS valid_to,
    count(*) AS deliveries
FROM numbered GROUP BY {KEY}, version_no, req_gbn, estate_agent_sgg_nm
"""

REPORTING_LAG_SQL = """
SELECT lawd_cd, deal_year, len(lags) AS row_count, lags[(len(lags) + 1) // 2] AS median_days,
    lags[(9 * len(lags) + 9) // 10] AS p90_days, lags[-1] AS max_days
FROM (
    SELECT lawd_cd, deal_year, list_sort(list((created_at::DATE - deal_date)::INT)) AS lags
    FROM apt_trade GROUP BY ALL
)
"""

LOOKBACK_MISSES_SQL = f"""
SELECT lawd_cd, lookback_days, count(*) AS new_sales,
    count(*) FILTER (deal_date < date_trunc('month', load_ts::DATE - lookback_days)) AS missed
FROM (SELECT *, unnest([30, 60, 90, 180, 365]) AS lookback_days FROM {build_inserts_sql()})
GROUP BY ALL
"""

SUMMARY_VINTAGES_SQL = f"""
SELECT DISTINCT lawd_cd, ym, created_at::DATE AS load_date,
    count(*) OVER (PARTITION BY lawd_cd, ym, created_at::DATE) AS added_trades,
    count(*) OVER known AS trade_count, avg(price) OVER known AS avg_price,
    count(*) OVER known / count(*) OVER (PARTITION BY lawd_cd, ym) AS share_known
FROM {SALES} WINDOW known AS (PARTITION BY lawd_cd, ym ORDER BY created_at::DATE)
"""

VOLUME_NOWCAST_SQL = f"""
WITH aged AS (
    SELECT lawd_cd, ym, created_at::DATE - date_trunc('month', deal_date)::DATE AS delay,
        max(created_at::DATE) OVER () - date_trunc('month', deal_date)::DATE AS age
    FROM {SALES}
), recent AS (
    SELECT lawd_cd, ym, age, count(*) AS trade_count FROM aged WHERE age < 365 GROUP BY ALL
), known AS (
    SELECT lawd_cd, ym, trade_count, (
        SELECT avg((delay <= recent.age)::INT) FROM aged WHERE aged.age >= 365
    ) AS share_known
    FROM recent
)
SELECT *, trade_count / nullif(share_known, 0) AS expected_count FROM known
"""

STORED_QUALITY_AUDIT_SQL = """
SELECT lawd_cd, deal_year, count(*) AS stored_rows,
    count(*) FILTER (price <= 0) AS no_price,
    count(*) FILTER (area <= 0) AS no_area,
    count(*) FILTER (price <= 0 OR area <= 0) AS hidden,
    count(*) FILTER (build_year = 0) AS no_build_year,
    count(*) FILTER (build_year > deal_year) AS negative_age,
    count(*) FILTER (floor = 0) AS no_floor,
    count(*) FILTER (apt_name = '') AS no_name,
    count(*) FILTER (dong IS NULL OR dong = '') AS no_dong,
    count(*) FILTER (req_gbn IS NULL OR req_gbn = '') AS no_deal_type
FROM apt_trade GROUP BY ALL
"""

PRICE_CORRECTION_CANDIDATES_SQL = f"""
SELECT lawd_cd, apt_name, area, floor, deal_date, count(*) AS price_count,
    first(price ORDER BY created_at, price) AS first_price,
    last(price ORDER BY created_at, price) AS last_price,
    count(DISTINCT created_at) > 1 AS loaded_apart
FROM {SALES_WITH_COMPLEX} GROUP BY ALL HAVING count(*) > 1
"""

COMPLEX_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT lawd_cd, apt_name, apt_seq FROM apt_trade WHERE apt_name <> ''
), reached(lawd_cd, apt_name, other) AS (
    SELECT DISTINCT lawd_cd, apt_name, apt_name FROM uses
    UNION
    SELECT reached.lawd_cd, reached.apt_name, there.apt_name
    FROM reached
    JOIN uses here ON here.lawd_cd = reached.lawd_cd AND here.apt_name = reached.other
    JOIN uses there ON there.lawd_cd = here.lawd_cd AND there.apt_seq = here.apt_seq
    WHERE here.apt_seq <> ''
)
SELECT lawd_cd, apt_name, min(other) AS cluster_name, count(*) AS name_count,
    sum(name_rows)::BIGINT AS row_count
FROM reached
JOIN (SELECT lawd_cd, apt_name AS other, count(*) AS name_rows FROM apt_trade GROUP BY ALL)
    USING (lawd_cd, other)
GROUP BY ALL
"""
