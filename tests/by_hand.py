"""Pure-Python reference implementation of the extract and load rules, used to verify the jobs."""

import math
import re
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from flatledger.functions.housing import DISTRICT_NAMES
from flatledger.schemas import LOADER_COLUMNS, MUTABLE_COLUMNS, SALE_KEY
from flatledger.sources.xml_reader import ITEM_TAGS


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def round_half_up(value):
    return math.floor(Fraction(value) + Fraction(1, 2))


def _extract_text(elements):
    nodes = elements[0].childNodes if elements else []
    return "".join(
        node.data for node in nodes if isinstance(node, minidom.Text)
    ).strip()


def classify_response(response):
    """Return the response with its ``status`` and raw ``records`` added."""
    result = response | {
        "result_code": None,
        "result_msg": None,
        "item_count": 0,
        "records": [],
    }
    if response["http_status"] != 200:
        is_transport_error = response["http_status"] is None
        return result | {
            "status": "transport_error" if is_transport_error else "http_error"
        }
    try:
        root = minidom.parseString(response["body"] or "").documentElement
    except ExpatError:
        return result | {"status": "malformed"}
    result["result_code"] = _extract_text(root.getElementsByTagName("resultCode"))
    result["result_msg"] = _extract_text(root.getElementsByTagName("resultMsg"))
    if result["result_code"] not in ("", "00", "000"):
        return result | {"status": "api_error"}
    items = enumerate(root.getElementsByTagName("item"), 1)
    records = [_parse_record(response, item_no, item) for item_no, item in items]
    return result | {
        "status": "accepted",
        "item_count": len(records),
        "records": records,
    }


def _parse_record(response, item_no, item):
    record = {
        name: _extract_text(
            [child for child in item.childNodes if child.nodeName == tag]
        )
        for name, tag in ITEM_TAGS.items()
    }
    return record | {
        "response_id": response["response_id"],
        "item_no": item_no,
        "lawd_cd": response["lawd_cd"],
        "price": record["price"].replace(",", ""),
        "deal_month": record["deal_month"].rjust(2, "0"),
        "deal_day": record["deal_day"].rjust(2, "0"),
    }


def number(text):
    if not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text or "", re.ASCII
    ):
        return 0.0
    return float(text) if math.isfinite(float(text)) else 0.0


def parse_int(text):
    value = int(number(text))
    return value if -(2**31) <= value < 2**31 else None


def clean(record):
    sale = {name: record.get(name) or "" for name in LOADER_COLUMNS}
    sale |= {
        name: parse_int(sale[name])
        for name in ("price", "build_year", "deal_year", "floor")
    }
    sale |= {name: sale[name].rjust(2, "0") for name in ("deal_month", "deal_day")}
    date_str = f"{sale['deal_year']}-{sale['deal_month']}-{sale['deal_day']}"
    try:
        is_iso_format = re.fullmatch(r"\d{4}-\d\d-\d\d", date_str, re.ASCII)
        deal_date = date.fromisoformat(date_str) if is_iso_format else None
    except ValueError:
        deal_date = None
    return sale | {"area": number(sale["area"]), "deal_date": deal_date}


def get_sale_key(sale):
    return tuple(sale[name] for name in SALE_KEY)


class ReferenceSalesTable(dict):
    """An in-memory sales table that upserts one record at a time by sale key."""

    def __init__(self, sales=()):
        super().__init__((get_sale_key(sale), dict(sale)) for sale in sales)

    def load(self, record, loaded_at):
        sale = clean(record)
        key = get_sale_key(sale)
        if None in key:
            return "rejected"
        if key in self:
            self[key].update({name: sale[name] for name in MUTABLE_COLUMNS})
            return "matched"
        self[key] = sale | {"created_at": loaded_at}
        return "inserted"

    def load_response(self, response, loaded_at=None):
        load_ts = loaded_at or response["fetched_at"]
        return [
            self.load(record, load_ts)
            for record in classify_response(response)["records"]
        ]


def valid_sales(trades):
    """Return sales with a positive price and area, adding the derived fields used in analyses."""
    return [
        sale
        | {
            "sgg_nm": DISTRICT_NAMES.get(sale["lawd_cd"], sale["lawd_cd"]),
            "unit_price": round_half_up(sale["price"] / (sale["area"] / 3.3058)),
            "ym": f"{sale['deal_date']:%Y-%m}",
            "month": sale["deal_date"].year * 12 + sale["deal_date"].month - 1,
        }
        for sale in trades
        if sale["price"] > 0 and sale["area"] > 0
    ]


def monthly_summary(trades):
    key_columns = ("deal_year", "deal_month", "sgg_nm")
    for group_key, sales in group_rows(valid_sales(trades), *key_columns).items():
        prices, unit_prices = (
            [sale[name] for sale in sales] for name in ("price", "unit_price")
        )
        yield dict(zip(key_columns, group_key)) | {
            "trade_count": len(sales),
            "avg_price": float(round_half_up(Fraction(sum(prices), len(sales)))),
            "avg_price_per_pyeong": float(
                round_half_up(Fraction(sum(unit_prices), len(sales)))
            ),
            "max_price": max(prices),
            "min_price": min(prices),
        }


def get_run_requests(run):
    """Return the distinct (run ID, district, month) requests for a run."""
    start_month, end_month = run["start_ymd"] or "", run["end_ymd"] or ""
    if run["run_kind"] == "scheduled":
        start_month, end_month = (
            f"{run['started_at'] - timedelta(days):%Y%m}" for days in (30, 0)
        )
    if not all(
        re.fullmatch(r"[1-9]\d{3}(0[1-9]|1[012])", bound)
        for bound in (start_month, end_month)
    ):
        return set()
    months = [
        str(month)
        for month in range(int(start_month), int(end_month) + 1)
        if 1 <= month % 100 <= 12
    ]
    codes = [code for code in run["lawd_cd_list"] or [] if code is not None]
    return {(run["run_id"], code, month) for code in codes for month in months}


def request_of(response):
    return response["run_id"], response["lawd_cd"], response["deal_ymd"]


def reference_clip(values):
    """Return the inliers after iterative 3-sigma clipping and how many passes removed outliers."""
    num_passes = 0
    while True:
        mean = Fraction(sum(values), len(values))
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            return values, num_passes
        values, num_passes = inliers, num_passes + 1
