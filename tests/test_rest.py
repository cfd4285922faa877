"""Tests for REST fetching against a mock API and pagination over response logs. All tokens and hosts are fake."""

import json
from dataclasses import replace
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedhouse import files
from feedhouse.plans.extract import (
    ExtractionError,
    extract,
    land_pages,
    quarantine_failed_scans,
)
from feedhouse.plans.feeds import get_feed
from feedhouse.plans.ingest import ingest
from feedhouse.session import stage
from feedhouse.sources import http
from feedhouse.sources.http import Fetcher, HttpOptions, Scan
from feedhouse.sources.paging import replay_scans
from feedhouse.sources.rest import (
    RESPONSE_LOG_SCHEMA,
    RestSource,
    fetch_responses,
    create_scans_df,
)
from feedhouse.warehouse import ledger
from feedhouse.warehouse.tables import BOOKS, RAW_PAGES, get_rejects_table
from tests.scripted_api import BASE_URL, TIMEOUT, ScriptedApi, make_response
from tests.support import collect_sorted_tuples

A, B, C = ({"id": name} for name in "abc")

ALL_MODES = {
    "/none": [make_response({"results": [A, B, C]})],
    "/offset?offset=0&limit=5": [
        make_response(status=429),
        make_response({"results": [A, B], "total": 3}),
    ],
    "/offset?offset=2&limit=5": [make_response({"results": [C], "total": 3})],
    "/page?page=1&per_page=5": [TIMEOUT, make_response([A])],
    "/page?page=2&per_page=5": [make_response({"results": [B, C], "total": 1})],
    "/page?page=3&per_page=5": [make_response([])],
    "/cursor?limit=5": [make_response({"results": [A], "next_cursor": "x y"})],
    "/cursor?cursor=x+y&limit=5": [
        make_response({"results": [B, C], "next_cursor": "x y"})
    ],
    "/link?per_page=5": [
        make_response([A], Link='</link?f=a,b>; title="rel=last, or not"; rel=next')
    ],
    "/link?f=a,b": [
        make_response(
            [],
            Link='</z>; rel="next-archive", <https://mirror.example/link>; rel="last next"',
        )
    ],
    "https://mirror.example/link": [make_response({"data": [B, C]})],
}


def _options(api, **overrides):
    return HttpOptions(
        **{"session": api.session, "sleep": lambda seconds: None, **overrides}
    )


def _make_scan(mode, **overrides):
    return Scan(
        list(http.PAGINATION_POSITIONS).index(mode),
        mode,
        BASE_URL + "/",
        f"/{mode}",
        page_size=5,
    )._replace(**overrides)


@pytest.fixture
def clock(monkeypatch):
    """Provide a fake clock that advances only when the fetcher sleeps."""
    clock = SimpleNamespace(now=0.0)
    clock.sleep = lambda seconds: setattr(clock, "now", clock.now + seconds)
    monkeypatch.setattr(http, "time", SimpleNamespace(monotonic=lambda: clock.now))
    return clock


def test_all_pagination_modes_fetch_same_records_on_executors(spark):
    scans_df = create_scans_df(
        spark,
        [
            *map(_make_scan, http.PAGINATION_POSITIONS),
            _make_scan("none", scan_id=9, endpoint="/gone"),
        ],
    )
    replay = replay_scans(
        stage(fetch_responses(scans_df, _options(ScriptedApi(ALL_MODES), workers=3)))
    )
    actual = collect_sorted_tuples(
        replay.records(), "scan_id", "page_no", "pos", "record_id"
    )
    assert [record_id for *_, record_id in actual] == ["a", "b", "c"] * 5
    assert collect_sorted_tuples(
        replay.outcomes(), "scan_id", "requests_made", "reason"
    ) == [
        *(
            (scan_id, page_count, None)
            for scan_id, page_count in enumerate([1, 2, 3, 2, 3])
        ),
        (9, 0, "the first request ended in status 404"),
    ]


def test_parallel_pagination_fetches_each_record_once_in_order(spark):
    source_records = [{"id": f"{i:02d}"} for i in range(23)]
    page_responses = {
        f"/page?page={page + 1}&per_page=5": [
            make_response(source_records[5 * page :][:5])
        ]
        for page in range(9)
    }
    # The server caps responses at three records, so each five-record range needs a second request.
    offset_responses = {
        f"/offset?offset={offset}&limit={limit}": [
            make_response(
                {"results": source_records[offset:][: min(limit, 3)], "total": 23}
            )
        ]
        for offset in range(23)
        for limit in (5, 2)
    }
    options = _options(ScriptedApi(page_responses | offset_responses), lanes=3)
    replay = replay_scans(
        stage(
            fetch_responses(
                create_scans_df(spark, [_make_scan("offset"), _make_scan("page")]),
                options,
            )
        )
    )
    actual = collect_sorted_tuples(
        replay.records(), "scan_id", "page_no", "pos", "record_id"
    )
    assert [record_id for *_, record_id in actual] == [
        record["id"] for record in source_records
    ] * 2


@pytest.mark.parametrize(("numeric_cursors", "expected"), [(True, "abc"), (False, "a")])
def test_supports_integer_cursors_with_custom_cursor_key(
    spark, numeric_cursors, expected
):
    responses = {
        "/cursor?limit=5": [
            make_response(
                {"results": [A], "page.next": 2**53 + 1, "next_cursor": "decoy"}
            )
        ],
        f"/cursor?cursor={2**53 + 1}&limit=5": [
            make_response({"results": [B], "page.next": -(10**40)})
        ],
        f"/cursor?cursor={-(10**40)}&limit=5": [
            make_response({"results": [C], "page.next": 5.0})
        ],
    }
    scans_df = create_scans_df(
        spark,
        [_make_scan("cursor", cursor_key="page.next", numeric_cursors=numeric_cursors)],
    )
    replay = replay_scans(
        stage(fetch_responses(scans_df, _options(ScriptedApi(responses), workers=1)))
    )
    assert collect_sorted_tuples(replay.records(), "record_id") == list(zip(expected))


def test_interrupted_landing_leaves_no_visible_pages(spark, warehouse, monkeypatch):
    def simulate_crash(*_):
        raise OSError("power cut")

    table = warehouse.table(RAW_PAGES)
    replay = replay_scans(
        _create_response_log(spark, (1, "none", [A], {}), (2, "none", [B], {}))
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", simulate_crash)
        land_pages(warehouse, replay)
    assert table.read().isEmpty() and warehouse.read(RAW_PAGES.label).isEmpty()
    assert (
        land_pages(warehouse, replay)
        == table.read().count()
        == warehouse.read(RAW_PAGES.label).count()
        == 2
    )


def test_rest_source_accepts_pagination_options(spark):
    api = ScriptedApi(
        {f"/{name}?vs=usd": [make_response({"coins": [{"id": name}]})] for name in "ab"}
    )

    class ScriptedSource(RestSource):
        defaults = _options(api)

    spark.dataSource.register(ScriptedSource)
    options = {"base_url": BASE_URL, "endpoints": "/a /b", "query": "vs=usd"}
    options |= {"pagination_type": "none", "results_key": "coins"}
    responses_df = stage(spark.read.format("rest").options(**options).load())
    assert collect_sorted_tuples(
        replay_scans(responses_df).records(), "endpoint", "record_id"
    ) == [("/a", "a"), ("/b", "b")]


def test_unknown_pagination_type_raises_before_any_request(spark):
    with pytest.raises(ValueError, match="unknown pagination type 'keyset'"):
        create_scans_df(spark, [Scan(1, "keyset", BASE_URL, "/x")])


@pytest.mark.parametrize(
    "elsewhere",
    [
        "https://mirror.example/x",
        "http://api.example/x",
        "https://api.example:8443/x",
        "https://api.example.test/x",
    ],
)
@pytest.mark.parametrize("way", ["link", "redirect"])
def test_credentials_are_not_sent_cross_origin(elsewhere, way):
    first_response = (
        make_response([A], Link=f"<{elsewhere}>; rel=next")
        if way == "link"
        else make_response(status=302, Location=elsewhere)
    )
    api = ScriptedApi(
        {"/link?per_page=5": [first_response], elsewhere: [make_response([B])]}
    )
    list(
        Fetcher(_options(api, api_key="made-up", headers={"X-Key": "made-up"})).walk(
            _make_scan("link")
        )
    )
    sent = [
        (
            request.headers.get("Authorization"),
            request.headers.get("X-Key"),
            request.timeout,
        )
        for request in api.requests
    ]
    assert sent == [("Bearer made-up", "made-up", 30), (None, None, 30)]


def test_pagination_params_override_caller_query_params():
    api = ScriptedApi({})
    list(
        Fetcher(_options(api)).walk(
            _make_scan("offset", query="limit=99&tag=a&tag=&q=x+y")
        )
    )
    assert [request.url for request in api.requests] == [
        f"{BASE_URL}/offset?limit=5&tag=a&tag=&q=x+y&offset=0"
    ]


def test_retries_with_backoff_until_retry_limit(clock):
    api = ScriptedApi(
        {
            "/none": [
                make_response(status=503),
                TIMEOUT,
                make_response(status=429, Retry_After="60"),
                make_response(status=500),
            ]
        }
    )
    fetcher = Fetcher(_options(api, sleep=clock.sleep, workers=1))
    status_times = [
        (response["http_status"], clock.now)
        for response in fetcher.walk(_make_scan("none"))
    ]
    assert status_times == [(503, 0), (429, 1 + 2), (500, 1 + 2 + 60)]


def test_workers_share_one_rate_limit(clock):
    request_times = []
    for worker in range(4):
        clock.now = 0.0
        fetcher = Fetcher(
            _options(ScriptedApi(ALL_MODES), sleep=clock.sleep, workers=4), worker
        )
        request_times += [clock.now for _ in fetcher.walk(_make_scan("link"))]
    assert [
        later - earlier for earlier, later in pairwise(sorted(request_times))
    ] == pytest.approx([0.1] * 11)


def _create_response_log(spark, *responses):
    defaults = {
        "base_url": BASE_URL,
        "endpoint": "/x",
        "results_key": "results",
        "http_status": 200,
    }
    rows = [
        dict(
            defaults,
            response_id=response_id,
            scan_id=scan_id,
            pagination_type=mode,
            body=json.dumps(body),
        )
        | overrides
        for response_id, (scan_id, mode, body, overrides) in enumerate(responses)
    ]
    return spark.createDataFrame(rows, from_arrow_schema(RESPONSE_LOG_SCHEMA))


def test_unpaginated_scan_accepts_any_json_shape(spark):
    bodies = [
        [A, None, "b"],
        {"results": B},
        C,
        42,
        None,
        {"results": None},
        {"results": "text"},
        [],
    ]
    replay = replay_scans(
        _create_response_log(
            spark, *((scan_id, "none", body, {}) for scan_id, body in enumerate(bodies))
        )
    )
    actual = collect_sorted_tuples(replay.records(), "scan_id", "pos", "record")
    assert [json.loads(record) for *_, record in actual] == [
        A,
        None,
        "b",
        B,
        C,
        42,
        None,
    ]
    assert [
        count
        for _, count in collect_sorted_tuples(
            replay.outcomes(), "scan_id", "records_extracted"
        )
    ] == [3, 1, 1, 1, 1, 0, 0, 0]


def test_failed_scans_report_reason_and_land_no_pages(spark, warehouse, at_any_size):
    unavailable = {"http_status": 503}
    replay = replay_scans(
        _create_response_log(
            spark,
            *[(1, "none", None, unavailable)] * 3,
            (1, "none", [A], {}),
            (1, "none", [B], {}),
            *[(2, "none", None, unavailable)] * 4,
            (2, "none", [A], {}),
            (3, "none", None, {"http_status": None}),
            (3, "none", [A], {}),
            (4, "page", [A], {"req_page": 1}),
            (4, "page", [], {"req_page": 3}),
            (5, "cursor", 42, {}),
            (6, "offset", [A], {}),
            (7, "link", None, {"body": "[1"}),
            (8, "Offset", [A], {"req_offset": 0}),
            (9, "page", [], {"req_page": 2}),
            (9, "page", [C], {"req_page": 1}),
        )
    )
    assert collect_sorted_tuples(replay.failures(), "scan_id", "reason") == [
        (2, "the first request ended in status 503"),
        (3, "the first request got no response in time"),
        (4, "page 2 was never answered"),
        (5, "the first request got a bare JSON value"),
        (6, "the first request was never answered"),
        (7, "the first request got malformed JSON"),
        (8, "there is no pagination type 'Offset'"),
    ]
    assert (
        land_pages(warehouse, replay),
        quarantine_failed_scans(warehouse, replay),
    ) == (3, 7)
    landed_pages = collect_sorted_tuples(
        warehouse.table(RAW_PAGES).read(), "id", "raw_payload"
    )
    assert [json.loads(payload) for _, payload in landed_pages] == [[A], [C], []]
    assert (
        warehouse.table(get_rejects_table(RAW_PAGES))
        .read()
        .where(F.col("reason").contains("503"))
        .count()
        == 1
    )


def test_feed_extraction_is_atomic(warehouse):
    feed = get_feed("subject_books", fan_out=["art", "law"])
    subject_responses = [make_response({"works": [{"key": "w", "title": "T"}]})]
    responses = {
        f"/subjects/{subject}.json?limit=50": subject_responses
        for subject in feed.fan_out
    }
    options = _options(ScriptedApi(responses))
    with pytest.raises(
        ExtractionError,
        match="/subjects/gone.json: the first request ended in status 404",
    ):
        extract(warehouse, replace(feed, fan_out=["art", "gone"]), BASE_URL, options)
    assert extract(warehouse, feed, BASE_URL, options) == 2
    ingest(warehouse, warehouse.table(RAW_PAGES).read(), feed)
    assert collect_sorted_tuples(warehouse.table(BOOKS).read(), "olid", "subject") == [
        ("w", "art"),
        ("w", "law"),
    ]
    assert collect_sorted_tuples(
        ledger.entries(warehouse), "job_name", "status", "records_extracted"
    ) == [
        ("extract_subject_books", "failed", 0),
        ("extract_subject_books", "success", 2),
        ("subject_books", "success", 2),
    ]
