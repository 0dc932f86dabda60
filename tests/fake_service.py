"""A fake sales API for offline tests. The URL and service key are dummy values."""

import io
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

from flatledger.runtime import ship_module_with_tasks
from flatledger.sources.paging import Endpoint
from tests import support

ship_module_with_tasks(__name__)
ship_module_with_tasks(support.__name__)

SERVICE_KEY = "made/up+key=="


class FakeResponse(io.BytesIO):
    status = 200


def healthy(request, timeout):
    """Serve five sales per district and month as paginated responses."""
    query = dict(parse_qsl(urlsplit(request.full_url).query))
    assert query["serviceKey"] == SERVICE_KEY and timeout == 15
    month = query["DEAL_YMD"]
    page_size = int(query["numOfRows"])
    date_fields = {"dealYear": month[:4], "dealMonth": month[4:]}
    items = [support.make_item_xml(**date_fields, floor=floor) for floor in range(1, 6)]
    page = items[(int(query["pageNo"]) - 1) * page_size :][:page_size]
    return FakeResponse(support.make_body_xml(page).encode())


def flaky(request, timeout):
    """Like :func:`healthy`, but some districts fail with errors that leak the URL and key."""
    url = request.full_url
    errors_by_district = {
        "00500": HTTPError(url, 500, url, None, None),
        "00408": URLError(TimeoutError(url)),
        "00104": ConnectionResetError(url),
        "00400": ValueError(url),
    }
    district = dict(parse_qsl(urlsplit(url).query))["LAWD_CD"]
    if district in errors_by_district:
        raise errors_by_district[district]
    if district == "00030":
        return FakeResponse(
            f"<r><resultCode>30</resultCode>{SERVICE_KEY}<![CDATA[{url}]]></r>".encode()
        )
    return healthy(request, timeout)


def make_endpoint(handler):
    return Endpoint("https://sales.example/api", SERVICE_KEY, open_url=handler)
