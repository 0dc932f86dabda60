"""Test lease, auction and late-reported sale analyses against hand-calculated results."""

from datetime import date, datetime

from flatledger.audits.collection import withdrawn_sales
from flatledger.audits.timeliness import volume_nowcast
from flatledger.market.auctions import auction_markdowns
from flatledger.market.deposits import deposit_shortfall, rent_conversion_rate
from flatledger.market.leases import find_gap_purchases
from tests.support import (
    make_input_df,
    make_item_xml,
    make_raw_record,
    make_response,
    make_stored_sale,
    collect_tuples,
)


def make_lease(day, deposit, monthly_rent=0, **overrides):
    return make_raw_record(
        day=day, deposit=str(deposit), monthly_rent=str(monthly_rent), **overrides
    )


def make_leases_df(spark, *records):
    return make_input_df(
        spark, "raw_leases", [row | {"lease_id": n} for n, row in enumerate(records)]
    )


def test_gap_purchase_requires_same_floor_lease_within_90_days(spark):
    sales_df = make_input_df(
        spark, "apt_trade", [make_stored_sale("2025-01-01", price=60000)]
    )
    leases_df = make_leases_df(
        spark,
        make_lease("2025-04-01", 55000),
        make_lease("2025-04-02", 55000),
        make_lease("2024-12-31", 55000),
        make_lease("2025-02-01", 55000, floor="3"),
        make_lease("2025-02-01", 55000, monthly_rent=10),
    )
    assert collect_tuples(
        find_gap_purchases(leases_df, sales_df), "lease_id", "own_money"
    ) == [(0, 5000)]


def test_reports_shortfall_when_market_deposit_drops_by_lease_expiry(spark):
    leases_df = make_leases_df(
        spark,
        make_lease("2023-03-10", 50000),
        make_lease("2023-03-20", 40000),
        make_lease("2023-03-20", 90000, apt_name="never let again"),
        make_lease("2025-03-01", 42000),
        make_lease("2025-03-25", 99000),
    )
    shortfalls_df = deposit_shortfall(leases_df)
    assert collect_tuples(shortfalls_df, *shortfalls_df.columns) == [
        ("11110", "2025-03", 3, 2, 1, 8000, 1, 14)
    ]


def test_comparable_lease_lookup_has_no_age_limit_and_excludes_self_matches(spark):
    leases_df = make_leases_df(
        spark,
        make_lease("2021-01-10", 20000),
        make_lease("2023-01-10", 45000),
        make_lease("2023-02-10", 70000),
        make_lease("2023-02-10", 60000),
        make_lease("2025-02-10", 1, apt_name="elsewhere"),
    )
    actual = collect_tuples(
        deposit_shortfall(leases_df), "ym", "total_shortfall", "mean_evidence_days"
    )
    assert sorted(actual) == [
        ("2023-01", 0, 0),
        ("2025-01", 0, 700),
        ("2025-02", 10000, 731),
    ]
    actual = collect_tuples(
        deposit_shortfall(leases_df.where("lease_id != 3")), "ym", "total_shortfall"
    )
    assert max(actual) == ("2025-02", 25000)


def test_conversion_rate_is_annual_rent_divided_by_deposit_reduction(spark):
    leases_df = make_leases_df(
        spark,
        make_lease("2025-01-01", 50000),
        make_lease("2025-02-01", 26000, monthly_rent=100),
        make_lease("2025-02-01", 50000, monthly_rent=100),
        make_lease("2025-12-01", 10000, monthly_rent=100),
        make_lease("2025-12-01", 10000, monthly_rent=100, apt_name="elsewhere"),
    )
    rates_df = rent_conversion_rate(leases_df)
    assert collect_tuples(rates_df, *rates_df.columns) == [
        ("11110", 2025, 0.04, 2, 1, 1, (31 + 334) / 2)
    ]


def test_markdown_compares_lot_with_its_next_auction_round(spark):
    columns = ("lot_id", "round_no", "bid_date", "min_bid_won")
    offers = [
        (1, 1, date(2025, 1, 1), 1000),
        (1, 2, date(2025, 1, 15), 750),
        (2, 1, None, 5),
    ]
    lots_df = make_input_df(
        spark, "auction_lots", [dict(zip(columns, offer)) for offer in offers * 2]
    )
    markdowns_df = auction_markdowns(lots_df)
    assert sorted(collect_tuples(markdowns_df, *markdowns_df.columns)) == [
        ("", 1, 2, 1, 0.75, 14),
        ("", 2, 1, 0, None, None),
    ]


def test_nowcast_scales_recent_month_by_historical_completeness(spark):
    load_times = [
        datetime(2023, 1, 20),
        *[datetime(2023, 1, 21)] * 2,
        datetime(2024, 9, 1),
    ]
    historical_sales = [
        make_stored_sale("2023-01-05", floor=n, created_at=loaded_at)
        for n, loaded_at in enumerate(load_times)
    ]
    recent_sale = make_stored_sale("2025-06-05", created_at=datetime(2025, 6, 20))
    nowcast_df = volume_nowcast(
        make_input_df(spark, "apt_trade", [*historical_sales, recent_sale])
    )
    assert collect_tuples(nowcast_df, "ym", "share_known", "expected_count") == [
        ("2025-06", 0.25, 4)
    ]


def test_withdrawn_sale_detection_requires_complete_fetch(spark):
    active_item = make_item_xml(aptNm="kept")
    withdrawn_item = make_item_xml(aptNm="dropped")
    responses = [
        make_response(1, [active_item, withdrawn_item]),
        make_response(2, [active_item], run_id=2),
        make_response(3, run_id=3, http_status=503),
        make_response(4, ["<item/>"] * 1000, run_id=4),
        make_response(
            5, run_id=5, body="<gateway><fault>ROUTE CLOSED</fault></gateway>"
        ),
    ]
    withdrawn_df = withdrawn_sales(make_input_df(spark, "api_responses", responses))
    actual = collect_tuples(
        withdrawn_df, "apt_name", "last_seen_run_id", "checked_run_id"
    )
    assert actual == [("dropped", 1, 2)]

    all_withdrawn_df = withdrawn_sales(
        make_input_df(spark, "api_responses", [*responses, make_response(6, run_id=6)])
    )
    assert sorted(collect_tuples(all_withdrawn_df, "apt_name", "checked_run_id")) == [
        ("dropped", 6),
        ("kept", 6),
    ]
