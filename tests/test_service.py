"""Tests for pagination, retries, backoff and keeping the API key out of logs."""

from flatledger.sources.paging import ApiResponse, ScanPolicy, paginate
from flatledger.sources.scratch import materialize
from flatledger.sources.service import summarize_page_outcomes, scan_live
from flatledger.sources.xml_reader import parse_response
from tests import fake_service
from tests.support import make_body_xml, make_item_xml, rows, collect_tuples

NO_WAIT_POLICY = ScanPolicy(
    page_size=2, pause=0, wait_after_bad_status=0, wait_after_no_answer=0
)


def make_requests_df(spark, *district_codes):
    requests = [(1, code, "202601") for code in district_codes]
    return spark.createDataFrame(
        requests, "run_id long, lawd_cd string, deal_ymd string"
    )


def test_delay_depends_on_response_outcome():
    stub_responses = {
        (1, 1): ApiResponse(http_status=500),
        (1, 2): ApiResponse(error_kind="connection"),
        (1, 3): ApiResponse(http_status=200, item_count=1000),
        (2, 1): ApiResponse(http_status=200, item_count=999),
    }
    delays = []
    calls = list(
        paginate(lambda *args: stub_responses[args], ScanPolicy(), sleep=delays.append)
    )
    assert collect_tuples(calls, "page_no", "attempt") == list(stub_responses)
    assert [call["is_final"] for call in calls] == [False, False, True, True]
    assert delays == [1.0, 1.5, 0.2, 0.2]


def test_pagination_continues_while_pages_are_full():
    def fetch_page(page_no, attempt):
        return ApiResponse(http_status=200, item_count=1000 if page_no < 5000 else 0)

    calls = paginate(fetch_page, ScanPolicy(pause=0), first_page=4)
    assert [call["page_no"] for call in calls] == list(range(4, 5001))


def test_body_encoding_is_detected_and_corrupt_bytes_are_malformed():
    def fetch_response(body_bytes):
        endpoint = fake_service.make_endpoint(
            lambda *_, timeout: fake_service.FakeResponse(body_bytes)
        )
        return endpoint.caller(
            {"lawd_cd": "11110", "deal_ymd": "202601"}, NO_WAIT_POLICY
        )(1, 1)

    body = make_body_xml([make_item_xml(aptNm="한강")])
    euc_kr_body = f'<?xml version="1.0" encoding="EUC-KR"?>{body}'.encode("euc-kr")
    for body_bytes in (
        body.encode(),
        body.encode("utf-8-sig"),
        body.encode("utf-16"),
        euc_kr_body,
    ):
        assert (
            fetch_response(body_bytes).status == "accepted"
            and "한강" in fetch_response(body_bytes).body
        )
    # Corrupt the body by dropping the last byte of a multibyte character in the name.
    corrupt_response = fetch_response(
        body.encode().replace("강".encode(), "강".encode()[:2])
    )
    assert (corrupt_response.status, corrupt_response.item_count) == ("malformed", 0)
    assert parse_response(200, corrupt_response.body).status == "malformed"


def test_live_scan_paginates_and_retries_without_leaking_api_key(spark):
    endpoint = fake_service.make_endpoint(fake_service.flaky)
    requests_df = make_requests_df(
        spark, "11110", "11110", "00030", "00104", "00400", "00408", "00500"
    )
    calls_df = materialize(scan_live(requests_df, endpoint, NO_WAIT_POLICY), "calls")
    columns = ("lawd_cd", "page_no", "attempts", "status", "item_count")
    outcomes = collect_tuples(summarize_page_outcomes(calls_df), *columns)
    assert sorted(outcomes) == [
        ("00030", 1, 1, "api_error", 0),
        ("00104", 1, 3, "transport_error", 0),
        ("00400", 1, 1, "transport_error", 0),
        ("00408", 1, 3, "transport_error", 0),
        ("00500", 1, 3, "http_error", 0),
        ("11110", 1, 1, "accepted", 2),
        ("11110", 2, 1, "accepted", 2),
        ("11110", 3, 1, "accepted", 1),
    ]
    call_log = rows(calls_df)
    error_kinds = {
        call["lawd_cd"]: call["error_kind"] for call in call_log if call["error_kind"]
    }
    assert error_kinds == {"00104": "connection", "00400": "other", "00408": "timeout"}
    assert len({call["response_id"] for call in call_log}) == len(call_log) == 14
    assert "made" not in f"{call_log} {endpoint}"


def test_live_scan_resumes_from_next_page(spark):
    pending_df = make_requests_df(spark, "11110").selectExpr("*", "3 AS next_page")
    calls_df = scan_live(
        pending_df, fake_service.make_endpoint(fake_service.healthy), NO_WAIT_POLICY
    )
    assert collect_tuples(calls_df, "page_no", "item_count") == [(3, 1)]
