"""Small edge-case input tables with many ties, duplicates, nulls and boundary values.

All data is synthetic, including the deliberately malformed XML and JSON.
"""

import json
import math
import random
import unicodedata
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

from flatledger.schemas import LOADER_COLUMNS
from flatledger.sources.xml_reader import ITEM_TAGS
from tests.support import (
    make_body_xml,
    make_item_xml,
    make_response,
    make_stored_sale,
    write_table,
)

DISTRICT_CODES = ["11110", "11110", "11110", "11140", "11170", "03110", "99999"]
APT_NAMES = [
    *["Sky 1"] * 6,
    "sky1",
    "Ｓｋｙ\u3000１",
    "Sky 2",
    "한빛",
    unicodedata.normalize("NFD", "한빛"),
    "R&D <타워>",
    "ΟΔΟΣ",
    "\U00020000",
    "～",
    "긴" * 250,
    " ",
    "",
]
AREAS = [
    84.9,
    84.9,
    84.9,
    84.0,
    79.0,
    78.99,
    89.99,
    90.0,
    33.058,
    165.29,
    0.5,
    1e7,
    0.0,
    -59.9,
]
PRICES = [
    50000,
    50000,
    50050,
    50001,
    52000,
    61000,
    10050,
    300040,
    300000,
    5000,
    1,
    0,
    -500,
]
AGENT_LOCATIONS = [None, "", ",", "가도 가구", " 가도 가구 ,가도 가구"]
AGENT_LOCATIONS += ["가도 나구,가도 가구", "\u3000가도 가구"]
PARTY_TYPES = [None, "", "개인", "개인", "법인", "외국인"]
BAD_NUMBERS = [
    None,
    "",
    "N/A",
    "48,500",
    "6.2e4",
    "12F",
    "NaN",
    "inf",
    "99999999999",
    " 3",
    "+4",
]
BAD_NUMBERS += [
    ".5",
    "7.",
    "-1.5",
    "1e999",
    "１２",
    "12\u2028",
    "0x10",
    "1d",
    "-0",
    "2147483647.9",
]
BAD_DATE_PARTS = [None, "", "0", "2", "13", "30", "31", "123", " 1", "１", "-1"]

# 02:30 on this date falls in the DST gap of the test session's time zone, so it does not exist.
DST_TRANSITION = datetime(2026, 3, 8, 2, 30)


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    sales = list(
        {
            _get_sale_key(sale): sale for sale in (_make_sale(rng) for _ in range(1500))
        }.values()
    )
    stored_sales = sales[:-60] + _make_edge_case_sales()
    incoming_sales = sales[-100:]
    runs = _make_runs()
    tables = {
        "apt_trade": stored_sales,
        "raw_trades": _make_feed(rng, incoming_sales, 600),
        "raw_detail_trades": _make_feed(rng, incoming_sales, 150),
        "raw_villa_trades": _make_feed(rng, incoming_sales, 150),
        "raw_leases": _make_leases(rng, sales),
        "auction_lots": _make_lots(rng, sales),
        "staged_batches": _make_staged_batches(rng, incoming_sales),
        "fetch_runs": runs,
        "api_responses": _make_responses(rng, incoming_sales, runs),
        "districts": _make_districts(),
        "region_choices": _make_region_choices(),
    }
    for name, records in tables.items():
        write_table(folder, name, rng.sample(records, len(records)))


def _get_sale_key(sale):
    return tuple(
        sale[name]
        for name in ("lawd_cd", "apt_name", "area", "floor", "deal_date", "price")
    )


def _make_sale(rng):
    day = date(2023, 1, 1) + timedelta(5 * rng.randrange(220) + rng.choice([0, 0, 1]))
    return make_stored_sale(
        day,
        lawd_cd=rng.choice(DISTRICT_CODES),
        apt_name=rng.choice(APT_NAMES),
        price=rng.choice([*PRICES, *(rng.randrange(40000, 70000) for _ in range(6))]),
        build_year=rng.choice([0, -1, 1993, 1995, 2004, 2015, 2024, 2027]),
        area=rng.choice(AREAS),
        dong=rng.choice([None, "", " ", "가동", "가동", "가동", "나동"]),
        floor=rng.choice([-1, 0, 1, 2, 5, 5, 5, 6, 10, 11, 20, 21]),
        req_gbn=rng.choice([None, "", "중개거래", "직거래", "직거래 "]),
        estate_agent_sgg_nm=rng.choice(AGENT_LOCATIONS),
        buyer_gbn=rng.choice(PARTY_TYPES),
        seller_gbn=rng.choice(PARTY_TYPES),
        apt_seq=rng.choice([None, ""] * 30 + [f"n{rng.randrange(4)}"]),
        cno=rng.choice([None, "", "", "7"]),
        created_at=datetime(day.year, day.month, day.day, 23, 59)
        + timedelta(rng.randint(-3, 40)),
    )


def _make_edge_case_sales():
    """Build sales with a long rename chain, constant and extreme prices, and an unpadded month."""
    rename_chain = [
        make_stored_sale(
            lawd_cd="22110",
            apt_name=f"c{(link + offset) * 37 % 101}",
            floor=offset,
            apt_seq=f"s{link}",
        )
        for link in range(60)
        for offset in (0, 1)
    ]
    constant_price_sales = [
        make_stored_sale(date(2024, month, 3), lawd_cd="22140")
        for month in range(1, 13)
    ]
    return [
        *rename_chain,
        *constant_price_sales,
        make_stored_sale("2024-02-29", price=2**31 - 1),
        make_stored_sale("2024-02-29", price=2**31 - 2),
        make_stored_sale("2024-03-09", deal_month="3"),
        make_stored_sale("2026-02-01", lawd_cd="22170", apt_name="Alone"),
        make_stored_sale(lawd_cd="22200", price=0),
    ]


def _to_raw_record(rng, sale):
    record = {
        name: None if sale[name] is None else str(sale[name]) for name in LOADER_COLUMNS
    }
    record["area"] += rng.choice(["", "", "000"])
    record["deal_month"] = rng.choice(
        [sale["deal_month"], sale["deal_month"].lstrip("0")]
    )
    record["req_gbn"] = rng.choice([record["req_gbn"]] * 3 + [None, "직거래"])
    record["dong"] = rng.choice([record["dong"]] * 3 + ['다"동\\\n'])
    record["buyer_gbn"] = rng.choice(PARTY_TYPES)
    if rng.random() < 0.15:
        name = rng.choice(["price", "area", "floor", "build_year", "deal_year"])
        record[name] = rng.choice(BAD_NUMBERS)
    if rng.random() < 0.06:
        record[rng.choice(["deal_month", "deal_day"])] = rng.choice(BAD_DATE_PARTS)
    if rng.random() < 0.02:
        record["apt_name"] = None
    return record


def _make_feed(rng, sales, count):
    """Build a skewed feed with large ``src_seq`` gaps. A third of the rows duplicate one sale."""
    hot_key_sale = make_stored_sale("2025-12-31", apt_name="Sky 1", price=400000)
    return [
        {
            "src_seq": 2**53 + i // 25 * 100_000 + i,
            "batch_id": rng.randrange(count // 6),
            "load_ts": DST_TRANSITION
            + timedelta(hours=84 * rng.randrange(12), microseconds=i % 2),
            **_to_raw_record(rng, hot_key_sale if i % 3 == 0 else rng.choice(sales)),
        }
        for i in range(count)
    ]


def _make_leases(rng, sales):
    leases = []
    for lease_id in range(400):
        record = _to_raw_record(rng, rng.choice(sales))
        record["lawd_cd"] = rng.choice([record["lawd_cd"], "11110"])
        record["deposit"] = rng.choice(
            [record["price"], "50000", str(rng.randrange(60000))]
        )
        record["monthly_rent"] = rng.choice(
            [None, "", "0", "0", "0.9", "50", "-5", "99999999999"]
        )
        leases.append({"lease_id": lease_id, **record})
    return leases + leases[:40]


def _make_lots(rng, sales):
    lots = []
    for lot_id in range(200):
        sale = rng.choice(sales)
        for round_no in range(1, rng.randint(2, 4)):
            bid_date = sale["deal_date"] + timedelta(rng.choice([0, 1, 100, 365, 366]))
            lots.append(
                {
                    "lot_id": lot_id,
                    "round_no": round_no,
                    "bid_date": rng.choice([bid_date] * 12 + [None]),
                    "lawd_cd": rng.choice([sale["lawd_cd"]] * 12 + [None]),
                    "apt_name": rng.choice(
                        [sale["apt_name"]] * 6 + ["SKY\xa01", "οδος", None]
                    ),
                    "area": rng.choice(
                        [sale["area"]] * 12 + [None, math.nan, math.inf]
                    ),
                    "appraisal_won": rng.choice([None, 0, -1, 500_000_000, 6 * 10**12]),
                    "min_bid_won": rng.choice([None, 0, 350_000_000]),
                }
            )
    return lots + lots[:30]


def _make_staged_batches(rng, sales):
    payloads = [
        None,
        "",
        "{}",
        '{"price":{}}',
        '{"price":{"0":"410',
        '{"other":{"0":"x"}}',
    ]
    for _ in range(14):
        records = [
            _to_raw_record(rng, rng.choice(sales[:30])) | {"memo": "x"}
            for _ in range(13)
        ]
        columns = rng.sample([*LOADER_COLUMNS, "memo"], rng.choice([16, 17, 18, 18]))
        document = {
            name: {
                str(n): records[n][name]
                for n in rng.sample(range(13), rng.choice([12, 13, 13]))
            }
            for name in columns
        }
        payloads.append(json.dumps(document, indent=rng.choice([None, 1])))
    return [
        {
            "stage_id": stage_id,
            "staged_at": DST_TRANSITION - timedelta(stage_id),
            "payload": payload,
        }
        for stage_id, payload in enumerate(payloads)
    ]


def _make_runs():
    districts = ["11110", "03110"]
    runs = [
        (
            "backfill",
            DST_TRANSITION,
            ["11110", None, "03110", "11110"],
            "202512",
            "202602",
        ),
        ("backfill", DST_TRANSITION, districts, "202601", "202601"),
        ("scheduled", datetime(2026, 3, 1, 6, 0, 0, 2), districts, "junk", None),
        ("scheduled", datetime(2026, 3, 1, 6, 0, 0, 1), districts, None, None),
        ("scheduled", datetime(2026, 1, 31, 23, 59), districts, None, None),
        ("scheduled", DST_TRANSITION, districts, None, None),
        ("manual", DST_TRANSITION, ["11110", " 11110"], "202601", "202602"),
        ("scheduled", DST_TRANSITION, None, None, None),
        ("backfill", DST_TRANSITION, [], "202601", "202602"),
        ("backfill", DST_TRANSITION, districts, "202602", "202601"),
        ("backfill", DST_TRANSITION, districts, "202601", "202613"),
        ("backfill", DST_TRANSITION, districts, "099912", "100001"),
        ("backfill", DST_TRANSITION, districts, "202601\n", "202601"),
        ("backfill", DST_TRANSITION, districts, None, "202601"),
    ]
    columns = ("run_kind", "started_at", "lawd_cd_list", "start_ymd", "end_ymd")
    return [
        {"run_id": n * 30_000, **dict(zip(columns, run))} for n, run in enumerate(runs)
    ]


def _make_item(rng, sale):
    record = _to_raw_record(rng, sale)
    encoders = [escape] * 4 + [lambda text: f"<![CDATA[{text}]]>"]
    text_by_tag = {
        tag: None if record[name] is None else rng.choice(encoders)(record[name])
        for name, tag in ITEM_TAGS.items()
    }
    padded_tag = rng.choice(list(text_by_tag))
    text_by_tag[padded_tag] = f"\xa0\t{text_by_tag[padded_tag] or ''}\u3000\n"
    return make_item_xml(**text_by_tag, sggCd="00000")


def _make_response_fields(rng, sales):
    items = [
        _make_item(rng, rng.choice(sales[:25])) for _ in range(rng.choice([0, 1, 4, 9]))
    ]
    items_xml = "".join(items)
    valid_body = make_body_xml(items, rng.choice(["00", "000", "", " 000\n"]))
    bodies = [
        *[valid_body] * 12,
        f'<?xml version="1.0" encoding="EUC-KR"?><a><!-- <item/> --><b>{items_xml}</b>{items_xml}</a>',
        f"<item><item><floor>1</floor><floor>2</floor>{items_xml}</item><Item/></item>",
        make_body_xml(items, rng.choice(["0", "30"])),
        valid_body[:-5],
        rng.choice([None, "", "busy", "<a>&nbsp;</a>", "<a/><a/>"]),
    ]
    failures = [
        {"http_status": 503, "body": valid_body},
        *(
            {"http_status": None, "error_kind": kind, "body": None}
            for kind in ("timeout", "timeout", "connection", "other", None)
        ),
    ]
    return rng.choice(failures) if rng.random() < 0.3 else {"body": rng.choice(bodies)}


def _make_responses(rng, sales, runs):
    random_calls = [
        {
            "run_id": rng.choice(runs[:10])["run_id"],
            "lawd_cd": rng.choice(["11110", "11110", "03110", "99999"]),
            "deal_ymd": rng.choice(["202512", "202601", "202601", "202602"]),
            "page_no": rng.choice([1, 1, 1, 1, 2, 3]),
            "attempt": rng.choice([1, 1, 1, 2, 3, 4]),
            **_make_response_fields(rng, sales),
        }
        for _ in range(260)
    ]
    pages = [(0, 1, 1000), (0, 2, 1001), (0, 4, 1000), (1, 1, 999), (2, 1, 1000)]
    page_limit_calls = [
        {
            "run_id": runs[run_index]["run_id"],
            "page_no": page_no,
            "body": make_body_xml(["<item/>"] * size),
        }
        for run_index, page_no, size in pages
    ]
    return [
        make_response(
            response_id,
            fetched_at=DST_TRANSITION
            + timedelta(
                minutes=5 * rng.randint(-25, 25), microseconds=rng.choice([0, 0, 1])
            ),
            **call,
        )
        for response_id, call in enumerate(page_limit_calls + random_calls)
    ]


def _make_districts():
    rows = [
        ("11110", "가도", "가도 가구"),
        ("11140", "가도", "가도 나구"),
        ("11170", "나도", None),
        ("03110", "나도", "나도 다구"),
        ("55110", "다도", "다도 라구"),
    ]
    return [dict(zip(("lawd_cd", "province_nm", "agent_area_nm"), row)) for row in rows]


def _make_region_choices():
    choices = [None, [], [None], ["종로구"], ["중구", "중구", "03110", None]]
    choices += [["11110", "종로구 "], ["22170"]]
    return [{"choice_id": n, "sgg_names": names} for n, names in enumerate(choices)]
