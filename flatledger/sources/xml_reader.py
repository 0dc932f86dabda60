"""Classify and parse individual sales service responses. This code runs in executor tasks.

Spark's ``from_xml`` needs the path to the items, which differs between the service's envelopes,
and its ``xpath`` functions fail the job on a malformed body. Bodies are therefore parsed with
ElementTree, one Arrow batch at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa

from flatledger.runtime import ship_module_with_tasks

ship_module_with_tasks(__name__)

ACCEPTED = "accepted"
API_ERROR = "api_error"
MALFORMED = "malformed"
HTTP_ERROR = "http_error"
TRANSPORT_ERROR = "transport_error"

HTTP_OK = 200

# Result codes that indicate success; some envelopes omit the code.
SUCCESS_CODES = ("", "00", "000")

# Maps each raw column to its XML tag within an item.
ITEM_TAGS = {
    "apt_name": "aptNm",
    "price": "dealAmount",
    "build_year": "buildYear",
    "deal_year": "dealYear",
    "deal_month": "dealMonth",
    "deal_day": "dealDay",
    "area": "excluUseAr",
    "dong": "umdNm",
    "floor": "floor",
    "req_gbn": "reqGbn",
    "estate_agent_sgg_nm": "estateAgentSggNm",
}


class ParsedResponse(NamedTuple):
    """The status and contents of a response. Only accepted responses have items."""

    status: str
    result_code: str | None = None
    result_msg: str | None = None
    items: tuple[ElementTree.Element, ...] = ()


def parse_response(http_status: int | None, body: str | None) -> ParsedResponse:
    """Parse a response and classify it by the first check that fails, if any."""
    if http_status is None:
        return ParsedResponse(TRANSPORT_ERROR)
    if http_status != HTTP_OK:
        return ParsedResponse(HTTP_ERROR)
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return ParsedResponse(MALFORMED)
    code = root.findtext(".//resultCode", "").strip()
    message = root.findtext(".//resultMsg", "").strip()
    if code not in SUCCESS_CODES:
        return ParsedResponse(API_ERROR, code, message)
    return ParsedResponse(ACCEPTED, code, message, tuple(root.iterfind(".//item")))


def read_answers(
    batches: Iterator[pa.RecordBatch], unpack: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each batch's ``body`` with parsed status columns, plus ``items`` if ``unpack``."""
    for batch in batches:
        statuses = []
        codes = []
        messages = []
        counts = []
        offsets = [0]
        values_by_tag = {tag: [] for tag in ITEM_TAGS.values()} if unpack else {}
        for http_status, body in zip(batch["http_status"].to_pylist(), batch["body"]):
            response = parse_response(http_status, body.as_py())
            statuses.append(response.status)
            codes.append(response.result_code)
            messages.append(response.result_msg)
            counts.append(len(response.items))
            offsets.append(offsets[-1] + len(response.items))
            for tag, column in values_by_tag.items():
                column.extend([item.findtext(tag) for item in response.items])

        parsed_batch = (
            batch.drop_columns("body")
            .append_column("status", pa.array(statuses, pa.string()))
            .append_column("result_code", pa.array(codes, pa.string()))
            .append_column("result_msg", pa.array(messages, pa.string()))
            .append_column("item_count", pa.array(counts, pa.int32()))
        )
        if unpack:
            fields = [
                pa.array(column, pa.string()) for column in values_by_tag.values()
            ]
            items = pa.StructArray.from_arrays(fields, names=list(ITEM_TAGS))
            parsed_batch = parsed_batch.append_column(
                "items", pa.ListArray.from_arrays(offsets, items)
            )
        yield parsed_batch
