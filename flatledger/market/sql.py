"""DuckDB reference queries that define the expected results of the exact market analyses."""

from flatledger.operators.sql import (
    HAS_KEY,
    KEY,
    SALES_WITH_COMPLEX,
    RAW_DATE,
    SALES,
    as_double,
    as_int,
    sales,
)

_DISTRICT_MONTHS = f"""(
    SELECT lawd_cd, ym, month_no, count(*) AS trade_count, sum(unit_price) / count(*) AS unit_price
    FROM {SALES} GROUP BY ALL
)"""

MONTHLY_CHANGE_SQL = f"""
WITH series AS {_DISTRICT_MONTHS}
SELECT this.lawd_cd, this.ym, this.trade_count, this.unit_price,
    this.trade_count / month_ago.trade_count AS count_vs_month,
    this.unit_price / nullif(month_ago.unit_price, 0) AS price_vs_month,
    this.trade_count / year_ago.trade_count AS count_vs_year,
    this.unit_price / nullif(year_ago.unit_price, 0) AS price_vs_year
FROM series this
LEFT JOIN series month_ago
    ON month_ago.lawd_cd = this.lawd_cd AND month_ago.month_no = this.month_no - 1
LEFT JOIN series year_ago
    ON year_ago.lawd_cd = this.lawd_cd AND year_ago.month_no = this.month_no - 12
"""

DENSE_MONTHLY_SERIES_SQL = f"""
WITH series AS {_DISTRICT_MONTHS}, grid AS (
    SELECT lawd_cd,
        unnest((SELECT generate_series(min(month_no), max(month_no)) FROM series)) AS month_no
    FROM (SELECT lawd_cd FROM districts UNION SELECT lawd_cd FROM series)
)
SELECT grid.lawd_cd, printf('%04d-%02d', grid.month_no // 12, grid.month_no % 12 + 1) AS ym,
    if(series.month_no = grid.month_no, trade_count, 0) AS trade_count, unit_price,
    (grid.month_no - series.month_no)::INT AS months_stale
FROM grid ASOF LEFT JOIN series
    ON series.lawd_cd = grid.lawd_cd AND series.month_no <= grid.month_no
"""

ROLLING_UNIT_PRICE_SQL = f"""
SELECT DISTINCT lawd_cd, deal_date, count(*) OVER (PARTITION BY lawd_cd, deal_date) AS day_count,
    count(*) OVER brief AS count_30d,
    sum(unit_price) OVER brief / count(*) OVER brief AS unit_price_30d,
    count(*) OVER wide AS count_90d,
    sum(unit_price) OVER wide / count(*) OVER wide AS unit_price_90d
FROM {SALES}
WINDOW brief AS (PARTITION BY lawd_cd ORDER BY deal_date RANGE INTERVAL 29 DAYS PRECEDING),
    wide AS (PARTITION BY lawd_cd ORDER BY deal_date RANGE INTERVAL 89 DAYS PRECEDING)
"""

VILLA_APARTMENT_TREND_SQL = f"""
WITH typed AS (
    SELECT DISTINCT lawd_cd, coalesce(apt_name, '') AS apt_name, {as_double("area")} AS area,
        {as_int("floor")} AS floor, {RAW_DATE} AS deal_date, {as_int("price")} AS price
    FROM raw_villa_trades
), villas AS (
    SELECT lawd_cd, ym, count(*) AS villa_count,
        round(sum(unit_price) / count(*)) AS villa_unit_price
    FROM {sales("typed")} WHERE {HAS_KEY} GROUP BY ALL
)
SELECT lawd_cd, ym, coalesce(trade_count, 0) AS apt_count, coalesce(villa_count, 0) AS villa_count,
    round(unit_price) AS apt_unit_price, villa_unit_price,
    villa_unit_price / nullif(round(unit_price), 0) AS villa_to_apt
FROM {_DISTRICT_MONTHS} FULL JOIN villas USING (lawd_cd, ym)
"""

DISTRICT_TREND_CORRELATION_SQL = f"""
WITH series AS (SELECT lawd_cd, ym, round(unit_price) AS unit_price FROM {_DISTRICT_MONTHS})
SELECT a.lawd_cd AS lawd_cd_a, b.lawd_cd AS lawd_cd_b, count(*) AS shared_months,
    CASE WHEN min(a.unit_price) < max(a.unit_price) AND min(b.unit_price) < max(b.unit_price)
        THEN corr(a.unit_price, b.unit_price)
    END AS correlation
FROM series a JOIN series b ON a.ym = b.ym AND a.lawd_cd < b.lawd_cd
GROUP BY ALL HAVING count(*) >= 12
"""

PRICE_QUARTILES_SQL = f"""
SELECT lawd_cd, ym, count(*) AS trade_count, quantile_cont(price::DOUBLE, 0.25) AS q1_price,
    median(price::DOUBLE) AS median_price, quantile_cont(price::DOUBLE, 0.75) AS q3_price,
    median(unit_price) AS median_unit_price
FROM {SALES} GROUP BY ALL
"""

PRICE_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT *, median(unit_price) OVER peers AS median_unit_price
    FROM {SALES_WITH_COMPLEX} WINDOW peers AS (PARTITION BY lawd_cd, apt_name, deal_year)
    QUALIFY count(*) OVER peers >= 5
)
SELECT {KEY}, unit_price, median_unit_price,
    median(abs(unit_price - median_unit_price)) OVER (PARTITION BY lawd_cd, apt_name, deal_year)
        AS mad
FROM centred QUALIFY mad > 0 AND abs(unit_price - median_unit_price) > 5 * mad
"""

REGION_ROLLUP_SQL = f"""
WITH placed AS (
    SELECT deal_year, coalesce(province_nm, '') AS province, lawd_cd AS code,
        coalesce(dong, '') AS place, price, unit_price,
        if(apt_name <> '', (lawd_cd, apt_name), NULL) AS complex
    FROM {SALES} LEFT JOIN districts USING (lawd_cd)
)
SELECT CASE grouping(province, code, place)
        WHEN 0 THEN 'dong' WHEN 1 THEN 'district' WHEN 3 THEN 'province' ELSE 'nation'
    END AS region_level,
    deal_year, coalesce(province, '') AS province_nm, coalesce(code, '') AS lawd_cd,
    coalesce(place, '') AS dong, count(*) AS trade_count, sum(price)::BIGINT AS total_price,
    count(DISTINCT complex) AS complex_count, sum(unit_price) / count(*) AS unit_price
FROM placed GROUP BY deal_year, ROLLUP (province, code, place)
"""

SIZE_AGE_PROFILE_SQL = f"""
SELECT lawd_cd, deal_year, least(floor(area / 3.3058e0 / 10) * 10, 50)::INT AS pyeong_band,
    CASE WHEN build_year <= 0 THEN 'unknown' WHEN deal_year < build_year THEN 'unbuilt'
        ELSE ['0-9', '10-19', '20-29', '30+'][least((deal_year - build_year) // 10, 3) + 1]
    END AS age_band,
    count(*) AS trade_count, sum(price) / count(*) AS avg_price,
    sum(unit_price) / count(*) AS unit_price,
    count(*) / sum(count(*)) OVER (PARTITION BY lawd_cd, deal_year) AS trade_share
FROM {SALES} GROUP BY 1, 2, 3, 4
"""

DEAL_TYPE_MIX_SQL = f"""
SELECT lawd_cd, ym, count(*) FILTER (req_gbn = '중개거래') AS brokered_count,
    count(*) FILTER (req_gbn = '직거래') AS direct_count,
    count(*) - brokered_count - direct_count AS unknown_count,
    direct_count / nullif(brokered_count + direct_count, 0) AS direct_share,
    avg(unit_price) FILTER (req_gbn = '중개거래') AS brokered_unit_price,
    avg(unit_price) FILTER (req_gbn = '직거래') AS direct_unit_price
FROM {SALES} GROUP BY lawd_cd, ym
"""

BROKER_ORIGIN_FLOWS_SQL = f"""
WITH mentions AS (
    SELECT DISTINCT {KEY}, trim(piece, ' ') AS office
    FROM (SELECT *, unnest(string_split(estate_agent_sgg_nm, ',')) AS piece FROM {SALES})
    WHERE office <> ''
), totals AS (
    SELECT lawd_cd, count(DISTINCT ({KEY})) AS with_office FROM mentions GROUP BY lawd_cd
)
SELECT lawd_cd, office, count(*) AS trade_count, count(*) / with_office AS trade_share,
    office = agent_area_nm AS is_local
FROM mentions JOIN totals USING (lawd_cd) LEFT JOIN districts USING (lawd_cd)
GROUP BY lawd_cd, office, with_office, agent_area_nm
"""

BUYER_SELLER_FLOWS_SQL = f"""
SELECT lawd_cd, deal_year, party, count(*) FILTER (party = buyer_gbn) AS bought,
    count(*) FILTER (party = seller_gbn) AS sold,
    sum(price * ((party = buyer_gbn)::INT - (party = seller_gbn)::INT))::BIGINT AS net_value
FROM (SELECT *, unnest(list_distinct([buyer_gbn, seller_gbn])) AS party FROM {SALES})
WHERE buyer_gbn <> '' AND seller_gbn <> '' GROUP BY ALL
"""

BUSIEST_DONGS_SQL = f"""
SELECT deal_year, lawd_cd, dong, count(*) AS est_count
FROM {SALES} WHERE dong <> '' GROUP BY deal_year, lawd_cd, dong
QUALIFY count(*) * 200 >= sum(count(*)) OVER (PARTITION BY deal_year)
"""

COMPLEX_TOP_SALE_SQL = f"""
SELECT *, dense_rank() OVER (PARTITION BY lawd_cd ORDER BY top_price DESC) AS complex_rank
FROM (
    SELECT lawd_cd, apt_name, count(*) OVER (PARTITION BY lawd_cd, apt_name) AS trade_count,
        price AS top_price, deal_date, area, floor
    FROM {SALES_WITH_COMPLEX}
    QUALIFY row_number() OVER (
        PARTITION BY lawd_cd, apt_name ORDER BY price DESC, deal_date, area, floor
    ) = 1
)
"""

RECORD_HIGH_SALES_SQL = f"""
WITH records AS (
    SELECT *, max(price) OVER (
            PARTITION BY lawd_cd, apt_name, area_m2 ORDER BY deal_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS previous_high
    FROM {SALES_WITH_COMPLEX} QUALIFY price > previous_high
), first_paid AS (
    SELECT lawd_cd, apt_name, area_m2, price AS previous_high, min(deal_date) AS previous_high_date
    FROM {SALES_WITH_COMPLEX} GROUP BY ALL
)
SELECT {KEY}, previous_high, previous_high_date
FROM records JOIN first_paid USING (lawd_cd, apt_name, area_m2, previous_high)
"""

PEAK_DRAWDOWN_SQL = f"""
WITH daily AS (
    SELECT lawd_cd, apt_name, area_m2, deal_date, max(price) AS day_price,
        max(max(price)) OVER (PARTITION BY lawd_cd, apt_name, area_m2 ORDER BY deal_date) AS high
    FROM {SALES_WITH_COMPLEX} GROUP BY lawd_cd, apt_name, area_m2, deal_date
)
SELECT lawd_cd, apt_name, area_m2, max(day_price) AS peak_price,
    first(deal_date ORDER BY day_price DESC, deal_date) AS peak_date,
    arg_max(day_price, deal_date) AS latest_price, max(deal_date) AS latest_date,
    latest_price / peak_price AS latest_to_peak, min(day_price / high) AS worst_to_peak
FROM daily GROUP BY lawd_cd, apt_name, area_m2
"""

REPEAT_SALE_PAIRS_SQL = f"""
SELECT lawd_cd, apt_name, area, floor, deal_date, avg(price) AS day_price,
    lag(deal_date) OVER flat AS previous_date, lag(avg(price)) OVER flat AS previous_price,
    (deal_date - previous_date)::INT AS held_days, day_price / previous_price AS price_ratio
FROM {SALES_WITH_COMPLEX} WHERE floor <> 0 GROUP BY lawd_cd, apt_name, area, floor, deal_date
WINDOW flat AS (PARTITION BY lawd_cd, apt_name, area, floor ORDER BY deal_date)
QUALIFY previous_date IS NOT NULL
"""

FLOOR_PREMIUM_SQL = f"""
WITH banded AS (
    SELECT *,
        CASE WHEN floor < 0 THEN 'basement' WHEN floor = 1 THEN '1' WHEN floor <= 5 THEN '2-5'
            WHEN floor <= 10 THEN '6-10' WHEN floor <= 20 THEN '11-20' ELSE '21+'
        END AS floor_band
    FROM {SALES_WITH_COMPLEX} WHERE floor <> 0
), compared AS (
    SELECT lawd_cd, floor_band, price / avg(price) OVER peers AS relative_price
    FROM banded WINDOW peers AS (PARTITION BY lawd_cd, apt_name, deal_year, area_m2)
    QUALIFY count(DISTINCT floor_band) OVER peers >= 2
)
SELECT lawd_cd, floor_band, count(*) AS trade_count, avg(relative_price) AS relative_price
FROM compared GROUP BY ALL
"""

COMPARABLE_SALES_SQL = f"""
SELECT sale.lawd_cd, sale.apt_name, sale.area, sale.floor, sale.deal_date, sale.price,
    count(other.price) AS comp_count,
    sum(other.unit_price) / nullif(count(other.price), 0) AS comp_unit_price,
    any_value(sale.unit_price) / nullif(comp_unit_price, 0) AS price_to_comp
FROM {SALES} sale
LEFT JOIN (FROM {SALES} WHERE dong <> '') other
    ON other.lawd_cd = sale.lawd_cd AND other.dong = sale.dong
    AND other.deal_date BETWEEN sale.deal_date - 180 AND sale.deal_date - 1
    AND other.area_m2 BETWEEN sale.area_m2 - 5 AND sale.area_m2 + 5
GROUP BY 1, 2, 3, 4, 5, 6
"""

_LEASES = f"""(
    SELECT DISTINCT lease_id, lawd_cd, apt_name, floor({as_double("area")})::BIGINT AS area_m2,
        {as_int("floor")} AS floor, {RAW_DATE} AS lease_date, {as_int("deposit")} AS deposit,
        {as_int("monthly_rent")} AS monthly_rent
    FROM raw_leases WHERE {as_double("area")} > 0 AND lease_date IS NOT NULL
)"""

_DEPOSIT_ONLY_LEASES = f"(FROM {_LEASES} WHERE deposit > 0 AND monthly_rent = 0)"

LEASE_GAP_SQL = f"""
SELECT lease_id, leases.lawd_cd, lease_date, deposit, deal_date AS sale_date, price AS sale_price,
    price - deposit AS gap, deposit / price AS deposit_ratio
FROM {_DEPOSIT_ONLY_LEASES} leases LEFT JOIN {SALES_WITH_COMPLEX} sale
    ON sale.lawd_cd = leases.lawd_cd AND sale.apt_name = leases.apt_name
    AND sale.area_m2 = leases.area_m2 AND deal_date <= lease_date
QUALIFY row_number() OVER (PARTITION BY lease_id ORDER BY deal_date DESC, price DESC) = 1
"""

LEASE_RATIO_TREND_SQL = f"""
SELECT lawd_cd, strftime(lease_date, '%Y-%m') AS ym, count(*) AS lease_count,
    count(gap) AS matched_count, median(gap::DOUBLE) AS median_gap,
    median(deposit_ratio) AS median_ratio, count(*) FILTER (gap <= 0) AS no_gap_count
FROM ({LEASE_GAP_SQL}) GROUP BY ALL
"""

GAP_PURCHASES_SQL = f"""
SELECT lease_id, lawd_cd, apt_name, area_m2, floor, deal_date AS sale_date, price AS sale_price,
    lease_date, deposit, price - deposit AS own_money
FROM {_DEPOSIT_ONLY_LEASES} JOIN {SALES_WITH_COMPLEX} USING (lawd_cd, apt_name, area_m2, floor)
WHERE floor <> 0 AND lease_date - deal_date BETWEEN 0 AND 90
QUALIFY row_number() OVER (PARTITION BY lease_id ORDER BY deal_date DESC, price DESC) = 1
"""

_MARKET_DEPOSIT = f"""(
    SELECT first({{'deposit': other.deposit, 'age': own.asked_date - other.lease_date}}
        ORDER BY other.lease_date DESC, other.deposit DESC)
    FROM {_DEPOSIT_ONLY_LEASES} other
    WHERE other.lawd_cd = own.lawd_cd AND other.apt_name = own.apt_name AND other.apt_name <> ''
        AND other.area_m2 = own.area_m2 AND other.lease_date <= own.asked_date
        AND other.lease_id <> own.lease_id
)"""

DEPOSIT_SHORTFALL_SQL = f"""
WITH own AS (
    SELECT *, (lease_date + INTERVAL 24 MONTH)::DATE AS asked_date FROM {_DEPOSIT_ONLY_LEASES}
    QUALIFY asked_date <= max(lease_date) OVER ()
), priced AS (SELECT *, {_MARKET_DEPOSIT} AS going FROM own)
SELECT lawd_cd, strftime(asked_date, '%Y-%m') AS ym, count(*) AS ended_count,
    count(shortfall) AS priced_count, count(*) FILTER (shortfall > 0) AS short_count,
    sum(greatest(shortfall, 0))::BIGINT AS total_shortfall,
    count(*) - count(shortfall) AS unpriced_count, avg(going.age) AS mean_evidence_days
FROM (SELECT *, deposit - going.deposit AS shortfall FROM priced) GROUP BY ALL
"""

RENT_CONVERSION_RATE_SQL = f"""
WITH own AS (
    SELECT *, lease_date AS asked_date FROM {_LEASES} WHERE monthly_rent > 0 AND deposit >= 0
), priced AS (SELECT *, {_MARKET_DEPOSIT} AS going FROM own)
SELECT lawd_cd, year(lease_date)::INT AS deal_year,
    median(12e0 * monthly_rent / spared) FILTER (spared > 0) AS median_rate,
    count(*) FILTER (spared > 0) AS lease_count, count(*) - count(spared) AS unpriced_count,
    count(*) FILTER (spared <= 0) AS unspared_count,
    avg(going.age) FILTER (spared > 0) AS mean_evidence_days
FROM (SELECT *, going.deposit - deposit AS spared FROM priced) GROUP BY ALL
"""

AUCTION_MARKDOWNS_SQL = """
WITH offers AS (SELECT DISTINCT * FROM auction_lots)
SELECT coalesce(own.lawd_cd, '') AS lawd_cd, own.round_no, count(*) AS lot_count,
    count(later.lot_id) AS relisted_count,
    avg(later.min_bid_won / own.min_bid_won)
        FILTER (own.min_bid_won > 0 AND later.min_bid_won > 0) AS next_bid_ratio,
    avg(later.bid_date - own.bid_date) AS days_to_next
FROM offers own
LEFT JOIN offers later ON later.lot_id = own.lot_id AND later.round_no = own.round_no + 1
GROUP BY ALL
"""
