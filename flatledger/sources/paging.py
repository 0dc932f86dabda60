"""Sales API pagination and retries for one district and month. Runs in executor tasks."""

import codecs
import http.client
import itertools
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext

from flatledger.runtime import ship_module_with_tasks
from flatledger.sources.xml_reader import HTTP_OK, TRANSPORT_ERROR, parse_response

ship_module_with_tasks(__name__)

PAGE_SIZE = 1000
MAX_CONNECTIONS = 1024

_TRANSIENT_ERRORS = ("timeout", "connection")
_MAX_BATCH_CHARS = 2**24
_XML_ENCODING_PATTERN = re.compile(rb"""<\?xml[^>]*\sencoding\s*=\s*["']([\w.-]+)""")


@dataclass(frozen=True)
class ScanPolicy:
    """Page size, retry limit and delays (in seconds) for API calls."""

    page_size: int = PAGE_SIZE
    max_attempts: int = 3
    pause: float = 0.2
    wait_after_bad_status: float = 1.0
    wait_after_no_answer: float = 1.5


class ApiResponse(NamedTuple):
    """The result of one API call. The defaults represent a timeout."""

    response_id: int | None = None
    http_status: int | None = None
    error_kind: str | None = "timeout"
    status: str = TRANSPORT_ERROR
    item_count: int = 0
    fetched_at: datetime | None = None
    body: str | None = None

    def is_worth_retrying(self) -> bool:
        """Return whether the call is retryable. An error in an HTTP 200 body would only recur."""
        if self.http_status is None:
            return self.error_kind in _TRANSIENT_ERRORS
        return self.http_status != HTTP_OK


# Fetches one page of a request, given the page number and attempt number.
PageFetcher = Callable[[int, int], ApiResponse]


def recorded_caller(request: dict, policy: ScanPolicy) -> PageFetcher:
    """Return a fetcher that replays the request's ``recording``. Unrecorded calls time out."""
    responses = {
        (page["page"], attempt): ApiResponse(**response)
        for page in request["recording"] or ()
        for attempt, response in enumerate(page["answers"], 1)
        if response
    }
    return lambda page_no, attempt: responses.get((page_no, attempt), ApiResponse())


@dataclass(frozen=True)
class Endpoint:
    """A live API endpoint. The service key is kept out of responses, errors and the ``repr``."""

    url: str
    service_key: str = field(repr=False)
    timeout: float = 15.0
    open_url: Callable = field(default=urllib.request.urlopen, repr=False)

    def caller(self, request: dict, policy: ScanPolicy) -> PageFetcher:
        """Return a fetcher that calls the live API."""

        def fetch_page(page_no: int, attempt: int) -> ApiResponse:
            # The query parameters that the API expects.
            params = {
                "serviceKey": self.service_key,
                "LAWD_CD": request["lawd_cd"],
                "DEAL_YMD": request["deal_ymd"],
                "numOfRows": policy.page_size,
                "pageNo": page_no,
            }
            http_status, error_kind, body = self._get(params)
            parsed = parse_response(http_status, body)
            return ApiResponse(
                response_id=_new_response_id(),
                http_status=http_status,
                error_kind=error_kind,
                status=parsed.status,
                item_count=len(parsed.items),
                fetched_at=datetime.now(),
                body=body,
            )

        return fetch_page

    def _get(self, params: dict) -> tuple[int | None, str | None, str | None]:
        """Send a GET request and return the HTTP status, error kind and body.

        Error messages are discarded because they may contain the service key.
        """
        try:
            http_request = urllib.request.Request(
                f"{self.url}?{urllib.parse.urlencode(params)}",
                headers={"User-Agent": "Mozilla/5.0 (compatible; flatledger)"},
            )
            with self.open_url(http_request, timeout=self.timeout) as response:
                return response.status, None, self._redact(decode_body(response.read()))
        except urllib.error.HTTPError as http_error:
            return http_error.code, None, None
        except (OSError, http.client.HTTPException, ValueError) as error:
            return None, _classify_error(error), None

    def _redact(self, body: str) -> str:
        for key_variant in {
            self.service_key,
            urllib.parse.quote_plus(self.service_key),
        } - {""}:
            body = body.replace(key_variant, "REDACTED")
        return body


def decode_body(data: bytes) -> str:
    """Decode a response body using its declared encoding or BOM, defaulting to UTF-8.

    Undecodable bytes would corrupt names and so create spurious sales. Such a body is prefixed with
    NUL, which XML forbids, so it fails to parse both now and when it is read from the log.
    """
    encoding_match = _XML_ENCODING_PATTERN.match(data)
    has_utf16_bom = data.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    try:
        return data.decode(
            encoding_match[1].decode()
            if encoding_match
            else "utf-16" if has_utf16_bom else "utf-8"
        )
    except (UnicodeError, LookupError):
        return "\0" + data.decode(errors="backslashreplace")


def _classify_error(error: Exception) -> str:
    cause = error.reason if isinstance(error, urllib.error.URLError) else error
    if isinstance(cause, TimeoutError):
        return "timeout"
    return (
        "connection"
        if isinstance(cause, (OSError, http.client.IncompleteRead))
        else "other"
    )


def _new_response_id() -> int:
    """Generate a time-ordered ID that is unique across the tasks of a scan."""
    task_context = TaskContext.get()
    return time.time_ns() // 1000 * MAX_CONNECTIONS + (
        task_context.partitionId() if task_context else 0
    )


def paginate(
    fetch_page: PageFetcher,
    policy: ScanPolicy,
    first_page: int = 1,
    sleep: Callable[[float], None] = time.sleep,
) -> Iterator[dict]:
    """Fetch pages until one is not full, yielding a record for every attempt.

    ``is_final`` marks the last attempt for each page.
    """
    for page_no in itertools.count(first_page):
        for attempt in itertools.count(1):
            response = fetch_page(page_no, attempt)
            is_final = (
                attempt >= policy.max_attempts or not response.is_worth_retrying()
            )
            yield {
                "page_no": page_no,
                "attempt": attempt,
                "is_final": is_final,
                **response._asdict(),
            }
            if delay := _get_retry_delay(response, policy):
                sleep(delay)
            if is_final:
                break
        if response.item_count < policy.page_size:
            return


def _get_retry_delay(response: ApiResponse, policy: ScanPolicy) -> float:
    if not response.is_worth_retrying():
        return policy.pause
    is_transport_error = response.http_status is None
    delay = (
        policy.wait_after_no_answer
        if is_transport_error
        else policy.wait_after_bad_status
    )
    return max(policy.pause, delay)


def scan_batches(
    batches: Iterator[pa.RecordBatch],
    connect: Callable[[dict, ScanPolicy], PageFetcher],
    policy: ScanPolicy,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Paginate every request, flushing buffered responses as Arrow batches to limit memory use."""
    for batch in batches:
        buffer, buffered_chars = [], 0
        for request in batch.to_pylist():
            for response in paginate(
                connect(request, policy), policy, request["next_page"]
            ):
                buffer.append(request | response)
                buffered_chars += len(response["body"] or "")
                if buffered_chars > _MAX_BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)
