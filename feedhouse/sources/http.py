"""Per-task HTTP client that paginates a live endpoint and yields every response.

Responses are parsed only as needed to build the next request. Response validation and record extraction
run in Spark, in :mod:`feedhouse.sources.paging`. This module imports nothing else
from the library, so it can be shipped to executors that do not have the package installed.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, NamedTuple
from urllib.parse import parse_qs, urlsplit

import requests

# Maps each pagination mode to its position column in the response log and its initial position.
PAGINATION_POSITIONS = {
    "none": (None, None),
    "offset": ("req_offset", 0),
    "page": ("req_page", 1),
    "cursor": ("req_cursor", None),
    "link": ("req_url", None),
}
# Modes in which a page can be requested without fetching the previous one.
RANDOM_ACCESS_MODES = ("offset", "page")

# Retryable HTTP status codes and the default retry limit.
RETRY_STATUSES = (429, 500, 502, 503, 504)
MAX_RETRIES = 3

CURSOR_KEY = "next_cursor"
TOTAL_KEY = "total"
# Response keys that link pagination checks for records, in priority order.
LINK_RESULTS_KEYS = ("results", "data")

# Captures the rel=next URL of a Link header (RFC 8288). Compatible with both Python and Java regex syntax.
NEXT_LINK_PATTERN = (
    r"""(?i)<([^>]+)>(?:\s*;\s*(?!rel\s*=)[^\s;,="]+(?:\s*=\s*(?:"[^"]*"|[^\s;,"]*))?)*"""
    r"""\s*;\s*rel\s*=\s*(?:'?next'?(?![^\s;,])|"(?:[^"]*\s)?next(?:\s[^"]*)?")"""
)


class Scan(NamedTuple):
    """A paginated scan of an endpoint, or one of the parallel ``lanes`` that split its pages round-robin.

    ``query`` holds additional URL-encoded query parameters. The next cursor is read from ``cursor_key`` in the
    response body. It must be a string or, if ``numeric_cursors`` is set, may also be a nonzero integer.
    """

    scan_id: int
    pagination_type: str
    base_url: str
    endpoint: str
    results_key: str = "results"
    page_size: int = 100
    query: str = ""
    cursor_key: str = CURSOR_KEY
    numeric_cursors: bool = False
    lane: int = 0
    lanes: int = 1


@dataclass(frozen=True)
class HttpOptions:
    """HTTP client configuration for an API.

    Attributes:
        api_key: Bearer token. Like ``headers``, it is only sent to the origin of a scan's base URL.
        rate_limit: Maximum requests per second across all ``workers``, including retries.
        lanes: Number of parallel tasks per offset or page-number scan. Each requests one page past the end.
            Offset scans can only be parallelized if the server never returns more records than requested.
        backoff: Initial retry delay in seconds. Doubles on each retry; a longer ``Retry-After`` takes precedence.
        session: Factory for each task's ``requests`` session, e.g. to configure proxies or certificates.
    """

    api_key: str | None = field(default=None, repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 30
    rate_limit: float = 10
    workers: int = 8
    lanes: int = 1
    max_retries: int = MAX_RETRIES
    backoff: float = 1
    session: Callable[[], requests.Session] = requests.Session
    sleep: Callable[[float], None] = time.sleep


def validate_pagination_mode(mode: str) -> str:
    """Return ``mode`` if it is a supported pagination mode; otherwise raise ``ValueError``."""
    if mode not in PAGINATION_POSITIONS:
        raise ValueError(
            f"unknown pagination type {mode!r}; choose from {tuple(PAGINATION_POSITIONS)}"
        )
    return mode


def _origin(url: str) -> tuple[str, str | None, int | None]:
    parts = urlsplit(url)
    return (
        parts.scheme,
        parts.hostname,
        parts.port or {"http": 80, "https": 443}.get(parts.scheme),
    )


def _paging_parameters(scan: Scan, position: Any) -> dict[str, Any]:
    # After a partial page, request only the remainder of this lane's range to avoid overlapping the next lane.
    received_count = (
        position % scan.page_size
        if scan.pagination_type == "offset" and scan.lanes > 1
        else 0
    )
    return {
        "none": {},
        "offset": {"offset": position, "limit": scan.page_size - received_count},
        "page": {"page": position, "per_page": scan.page_size},
        "cursor": {"cursor": position, "limit": scan.page_size},
        "link": {"per_page": scan.page_size},
    }[scan.pagination_type]


def _build_url(scan: Scan, position: Any) -> str:
    def prepend_base_url(path: str) -> str:
        return f"{scan.base_url.rstrip('/')}/{path.lstrip('/')}"

    if scan.pagination_type == "link" and position is not None:
        return (
            position
            if re.match(r"(?i)https?://", position)
            else prepend_base_url(position)
        )
    parameters = parse_qs(scan.query, keep_blank_values=True) | _paging_parameters(
        scan, position
    )
    return (
        requests.Request("GET", prepend_base_url(scan.endpoint), params=parameters)
        .prepare()
        .url
    )


def _next_position(scan: Scan, position: Any, response: requests.Response) -> Any:
    """Return the next offset, page number, cursor or URL, or ``None`` at the end of the scan."""
    try:
        body = json.loads(response.content)
    except ValueError:
        return None
    if scan.pagination_type == "link":
        link_match = re.search(NEXT_LINK_PATTERN, response.headers.get("Link", ""))
        return link_match and link_match[1]
    envelope = body if isinstance(body, dict) else {}
    records = envelope.get(scan.results_key, body)
    if not isinstance(records, list) or not records:
        return None
    if scan.pagination_type == "page":
        return position + scan.lanes
    if scan.pagination_type == "cursor" and (cursor := envelope.get(scan.cursor_key)):
        return (
            str(cursor)
            if type(cursor) is str or scan.numeric_cursors and type(cursor) is int
            else None
        )
    if scan.pagination_type == "offset" and envelope:
        offset = position + len(records)
        total = envelope.get(TOTAL_KEY)
        if scan.lanes > 1 and offset % scan.page_size == 0:
            offset += (scan.lanes - 1) * scan.page_size
        return None if type(total) in (int, float) and offset >= total else offset
    return None


class Fetcher:
    """HTTP client for a single task, throttled to an equal share of the overall rate limit."""

    def __init__(self, options: HttpOptions, worker_index: int = 0) -> None:
        self._options = options
        self._session = options.session()
        self._interval = options.workers / options.rate_limit
        # Stagger workers by one rate limit slot to avoid an initial burst of requests.
        self._next_slot = time.monotonic() + worker_index / options.rate_limit

    def close(self) -> None:
        """Close the HTTP session."""
        self._session.close()

    def walk(self, scan: Scan) -> Iterator[dict[str, Any]]:
        """Paginate through a scan, yielding each response as a response log row."""
        position_column, position = PAGINATION_POSITIONS[
            validate_pagination_mode(scan.pagination_type)
        ]
        if scan.lane:
            position += scan.lane * (
                scan.page_size if scan.pagination_type == "offset" else 1
            )
        seen_positions = set()
        while position not in seen_positions:
            seen_positions.add(position)
            request = {
                **scan._asdict(),
                **({position_column: position} if position_column else {}),
            }
            for response in self._attempts(scan, position):
                yield {
                    **request,
                    **_response_to_dict(response),
                    "received_at": datetime.now(UTC),
                }
            if response is None or response.status_code != 200:
                return
            position = _next_position(scan, position, response)
            if position is None:
                return

    def _attempts(
        self, scan: Scan, position: Any
    ) -> Iterator[requests.Response | None]:
        """Send a request with retries, yielding each response. Yield ``None`` only if the final attempt gets none."""
        for attempt in range(self._options.max_retries):
            response = self._get(scan, position)
            if response is not None:
                yield response
                if response.status_code not in RETRY_STATUSES:
                    return
            retry_after = (
                "" if response is None else response.headers.get("Retry-After", "")
            )
            self._options.sleep(
                max(
                    self._options.backoff * 2**attempt,
                    int(retry_after) if retry_after.isdecimal() else 0,
                )
            )
        yield self._get(scan, position)

    def _get(self, scan: Scan, position: Any) -> requests.Response | None:
        """Attempt one GET, following redirects manually to rate-limit each hop and keep credentials same-origin."""
        options = self._options
        credentials = {
            **options.headers,
            **(
                {"Authorization": f"Bearer {options.api_key}"}
                if options.api_key
                else {}
            ),
        }
        try:
            url = _build_url(scan, position)
            for _ in range(self._session.max_redirects):
                options.sleep(max(self._next_slot - time.monotonic(), 0))
                self._next_slot = time.monotonic() + self._interval
                # Check the origin of the normalized URL that will be sent, not the raw URL from the server.
                url = requests.Request("GET", url).prepare().url
                headers = credentials if _origin(url) == _origin(scan.base_url) else {}
                response = self._session.get(
                    url, headers=headers, timeout=options.timeout, allow_redirects=False
                )
                if not response.is_redirect:
                    return response
                url = response.next.url
        except (requests.RequestException, ValueError):
            pass
        return None


def _response_to_dict(response: requests.Response | None) -> dict[str, Any]:
    if response is None:
        return {}
    body = response.content.decode("utf-8-sig", errors="replace")
    return {
        "http_status": response.status_code,
        "link_header": response.headers.get("Link"),
        "body": body,
    }
