"""DuckDB SQL equivalents of the batch job and mart outputs, excluding jobs that parse XML."""

from flatledger.operators.sql import (
    BASIC_FEED,
    DETAIL_COLUMNS,
    HAS_KEY,
    IS_REGION_SELECTED,
    KEY,
    PRICE_RANK,
    RAW_COLUMNS,
    SALES,
    SUMMARY_COLUMNS,
    build_clean_sql,
    build_inserts_sql,
    sales,
    build_upsert_sql,
)
from flatledger.schemas import LOADER_COLUMNS

RUN_MONTHS = """(
    WITH bounds AS (
        SELECT *,
            CASE WHEN run_kind = 'scheduled' THEN date_trunc('month', started_at - INTERVAL 30 DAY)
                WHEN start_ymd SIMILAR TO '[1-9][0-9]{5}' THEN try_strptime(start_ymd, '%Y%m')
            END AS first_month,
            CASE WHEN run_kind = 'scheduled' THEN date_trunc('month', started_at)
                WHEN end_ymd SIMILAR TO '[1-9][0-9]{5}' THEN try_strptime(end_ymd, '%Y%m')
            END AS last_month
        FROM fetch_runs
    )
    SELECT run_id, lawd_cd_list,
        strftime(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)), '%Y%m')
            AS deal_ymd
    FROM bounds
)"""

REQUEST_GRID_SQL = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY place, deal_ymd)::INT AS request_no,
    lawd_cd, deal_ymd
FROM (
    SELECT *, unnest(lawd_cd_list) AS lawd_cd, generate_subscripts(lawd_cd_list, 1) AS place
    FROM {RUN_MONTHS}
)
WHERE lawd_cd IS NOT NULL
"""

JSON_STAGING_SQL = f"SELECT src_seq, {RAW_COLUMNS} FROM raw_trades"

UNION_BATCHES_SQL = f"""
SELECT 'basic' AS feed, src_seq, {RAW_COLUMNS}, {DETAIL_COLUMNS} FROM {BASIC_FEED}
UNION ALL
SELECT 'detail', src_seq, {RAW_COLUMNS}, {DETAIL_COLUMNS} FROM raw_detail_trades
"""

BATCH_PROFILE_SQL = f"""
SELECT column_name, 'string' AS dtype, non_null, total_rows
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM raw_trades)
UNPIVOT (non_null FOR column_name IN ({RAW_COLUMNS}))
"""

REGION_COUNTS_SQL = """
SELECT lawd_cd, count(*) AS record_count,
    row_number() OVER (ORDER BY count(*) DESC, lawd_cd)::INT AS position
FROM raw_trades GROUP BY lawd_cd
"""

CLEAN_TRADES_SQL = f"SELECT * EXCLUDE (batch_id, load_ts) FROM {build_clean_sql()}"

REJECTED_TRADES_SQL = f"""
SELECT src_seq, batch_id, reason, {RAW_COLUMNS}
FROM raw_trades
JOIN (
    SELECT src_seq, if(deal_date IS NULL, 'bad_date', 'overflow') AS reason
    FROM {build_clean_sql()} WHERE NOT {HAS_KEY}
) USING (src_seq)
"""

TABLE_BOOTSTRAP_SQL = """
SELECT deal_year, deal_month, count(*) AS stored_rows, count(DISTINCT lawd_cd) AS district_count,
    sum(price)::BIGINT AS total_price
FROM apt_trade GROUP BY ALL
"""

TRADE_UPSERT_SQL = f"SELECT * EXCLUDE (touched) FROM {build_upsert_sql()}"

DETAIL_FEED_UPSERT_SQL = f"""
SELECT * EXCLUDE (touched) FROM {build_upsert_sql("raw_detail_trades")} WHERE touched
"""

_STAGED_FEED = f"""(
    SELECT row_number() OVER (ORDER BY stage_id, cell.key::BIGINT) AS src_seq,
        stage_id AS batch_id, staged_at AS load_ts,
        {", ".join(
            f"max(cell.value ->> '$') FILTER (field.key = '{name}') AS {name}"
            for name in LOADER_COLUMNS
        )}
    FROM staged_batches,
        json_each(if(json_valid(payload), payload, NULL)) field,
        json_each(field.value) cell
    GROUP BY stage_id, staged_at, cell.key
)"""

STAGED_BATCH_LOAD_SQL = (
    f"SELECT * EXCLUDE (touched) FROM {build_upsert_sql(_STAGED_FEED)} WHERE touched"
)

STRICT_BATCH_LOAD_SQL = f"""
WITH verdicts AS (
    SELECT batch_id, if(bool_and({HAS_KEY}), 'loaded', 'failed') AS status,
        count(*) AS record_count, count(*) FILTER (NOT {HAS_KEY}) AS bad_rows,
        min(src_seq) FILTER (NOT {HAS_KEY}) AS first_bad_seq
    FROM {build_clean_sql()} GROUP BY batch_id
), sound AS (
    FROM {BASIC_FEED} WHERE batch_id IN (SELECT batch_id FROM verdicts WHERE status = 'loaded')
)
SELECT *, (SELECT count(*) FROM {build_inserts_sql("sound")} WHERE batch_id = verdicts.batch_id) AS inserted
FROM verdicts
"""

INCREMENTAL_SUMMARY_REFRESH_SQL = f"""
WITH merged AS (
    SELECT {KEY}, deal_year, deal_month, false AS is_new FROM apt_trade
    UNION ALL SELECT {KEY}, deal_year, deal_month, true FROM {build_inserts_sql()}
)
SELECT {SUMMARY_COLUMNS}, count(*) FILTER (is_new) AS added_trades
FROM {sales("merged")} GROUP BY ALL HAVING bool_or(is_new)
"""

LASTING_MARTS_SQL = f"""
SELECT stage, sgg_nm, count(*) AS detail_rows, count(*) FILTER (req_gbn = '직거래') AS direct_rows,
    count(DISTINCT (deal_year, deal_month)) AS summary_rows, count(*) AS summary_trades,
    count(DISTINCT price) AS last_rank
FROM (
    SELECT 'before' AS stage, * FROM {SALES}
    UNION ALL BY NAME SELECT 'after' AS stage, * FROM {sales(build_upsert_sql())}
) GROUP BY ALL
"""

PUBLISH_MARTS_SQL = f"""
WITH totals AS (
    SELECT sgg_nm, count(*) AS sale_count, count(DISTINCT (deal_year, deal_month)) AS month_count,
        count(DISTINCT price) AS price_count
    FROM {SALES} GROUP BY sgg_nm
)
SELECT 'v_apt_trade_detail' AS view_name, sgg_nm, sale_count AS row_count, sale_count,
    NULL::BIGINT AS last_rank
FROM totals
UNION ALL SELECT 'v_monthly_region_summary', sgg_nm, month_count, sale_count, NULL FROM totals
UNION ALL SELECT 'v_top_ranked_apts', sgg_nm, sale_count, sale_count, price_count FROM totals
"""

TRADE_DETAIL_SQL = f"""
SELECT lawd_cd, sgg_nm, dong, apt_name, deal_date, deal_year, deal_month, price, price_eok, area,
    area_pyeong, unit_price AS price_per_pyeong, floor, build_year,
    deal_year - build_year AS building_age, req_gbn, estate_agent_sgg_nm
FROM {SALES}
"""

MONTHLY_SUMMARY_SQL = f"SELECT {SUMMARY_COLUMNS} FROM {SALES} GROUP BY ALL"

PRICE_RANK_SQL = f"""
SELECT sgg_nm, dong, apt_name, area_pyeong, price_eok, unit_price AS price_per_pyeong, deal_date,
    floor, {PRICE_RANK} AS rank_in_sgg
FROM {SALES}
"""

TOP_PER_REGION_SQL = f"""
SELECT sgg_nm, apt_name, area_pyeong, price_eok, deal_date, {PRICE_RANK} AS rank_in_sgg
FROM {SALES} QUALIFY rank_in_sgg <= 3
"""

DASHBOARD_SNAPSHOT_SQL = f"""
SELECT choice_id, count(price) AS total_trades,
    coalesce(round_even(sum(round(price_eok * 100)) / nullif(count(price), 0), 0) / 100, 0)
        AS avg_price_eok,
    coalesce(round_even(sum(unit_price) / nullif(count(price), 0), 0), 0) AS avg_pyeong_price,
    max(price_eok) AS top_price_eok,
    first(apt_name ORDER BY price_eok DESC, apt_name, sgg_nm) AS top_apt_name,
    first(sgg_nm ORDER BY price_eok DESC, apt_name, sgg_nm) AS top_sgg_nm
FROM region_choices LEFT JOIN {SALES} ON {IS_REGION_SELECTED}
GROUP BY choice_id
"""

TOP_OVERALL_SQL = f"""
SELECT choice_id,
    row_number() OVER (
        PARTITION BY choice_id ORDER BY price_eok DESC, sgg_nm, apt_name, area_pyeong, deal_date
    )::INT AS position,
    sgg_nm, apt_name, area_pyeong, price_eok, deal_date
FROM region_choices JOIN {SALES} ON {IS_REGION_SELECTED}
QUALIFY position <= 10
"""

RECENT_TRADES_SQL = f"""
SELECT row_number() OVER (
        ORDER BY deal_date DESC, sgg_nm, dong NULLS FIRST, apt_name, area_pyeong, floor, price_eok
    ) AS position,
    deal_date, sgg_nm, dong, apt_name, area_pyeong, floor, price_eok
FROM {SALES}
"""

_CHART_POINTS = f"""(
    SELECT choice_id, deal_year || '-' || repeat('0', 2 - length(deal_month)) || deal_month AS ym,
        sgg_nm, count(*) AS trade_count, round(sum(unit_price) / count(*)) AS avg_price_per_pyeong
    FROM region_choices JOIN {SALES} ON {IS_REGION_SELECTED}
    GROUP BY 1, 2, 3
)"""

VOLUME_TREND_SQL = f"SELECT choice_id, ym, sgg_nm, trade_count FROM {_CHART_POINTS}"

UNIT_PRICE_TREND_SQL = (
    f"SELECT choice_id, ym, sgg_nm, avg_price_per_pyeong FROM {_CHART_POINTS}"
)

DISTINCT_REGIONS_SQL = f"SELECT DISTINCT sgg_nm FROM {SALES}"
