"""Test the live fetcher on every recorded scan. Recorded responses replace network calls, and sleeps are skipped."""

import sys
from collections import defaultdict, deque
from functools import partial
from io import BytesIO
from urllib.parse import parse_qs, urlsplit

import pyarrow.dataset as ds
import requests
from pyspark import cloudpickle
from pyspark.sql import functions as F

from feedhouse.session import scratch_folder, stage
from feedhouse.sources.datasets import read_table
from feedhouse.sources.http import PAGINATION_POSITIONS, HttpOptions
from feedhouse.sources.paging import SCAN_KEYS, replay_scans
from feedhouse.sources.rest import fetch_responses
from tests import brute_force
from tests.support import assert_same_rows, read_input_rows, records

# Dummy token for tests; not valid for any service.
TOKEN = "recorded-token"


def _parse_page_position(mode: str, url: str) -> object:
    """Return the pagination position a URL requests. Only URLs built by the fetcher have a ``scan`` parameter."""
    query = {name: values[0] for name, values in parse_qs(urlsplit(url).query).items()}
    if mode == "link":
        return None if "scan" in query else url
    return query.get(mode)


def _recorded_position(row: dict) -> object:
    position = row.get(PAGINATION_POSITIONS[row["pagination_type"]][0])
    if position is None or row["pagination_type"] != "link":
        return None if position is None else str(position)
    absolute_url = (
        position
        if "://" in position
        else f"{row['base_url'].rstrip('/')}/{position.lstrip('/')}"
    )
    return requests.Request("GET", absolute_url).prepare().url


class RecordedTransport(requests.adapters.BaseAdapter):
    """Transport adapter that returns the next recorded response for each request, or times out if there is none."""

    def __init__(self, recording: str) -> None:
        super().__init__()
        self.recording = ds.dataset(recording)
        self.scan = None
        self.answers = defaultdict(deque)

    def _turn_to(self, scan_key: tuple[int, str]) -> None:
        self.scan, self.answers = scan_key, defaultdict(deque)
        scan_filter = (ds.field("scan_id") == scan_key[0]) & (
            ds.field("pagination_type") == scan_key[1]
        )
        for row in (
            self.recording.to_table(filter=scan_filter, use_threads=False)
            .sort_by("response_id")
            .to_pylist()
        ):
            self.answers[_recorded_position(row)].append(row)

    def send(self, request, **_):
        query = parse_qs(urlsplit(request.url).query)
        if (
            "scan" in query
            and (scan_key := (int(query["scan"][0]), query["mode"][0])) != self.scan
        ):
            self._turn_to(scan_key)
        response_queue = self.answers[_parse_page_position(self.scan[1], request.url)]
        row = response_queue.popleft() if response_queue else None
        if row is None or row["http_status"] is None:
            raise requests.Timeout(request.url)
        response = requests.Response()
        response.status_code, response.url, response.request = (
            row["http_status"],
            request.url,
            request,
        )
        response.raw = BytesIO((row["body"] or "").encode())
        if row["link_header"]:
            response.headers["Link"] = row["link_header"]
        return response

    def close(self) -> None:
        self.answers.clear()


def _session(recording: str) -> requests.Session:
    session = requests.Session()
    session.trust_env = False
    transport = RecordedTransport(recording)
    for scheme in ("http://", "https://"):
        session.mount(scheme, transport)
    return session


def test_successful_scans_match_brute_force_replay(spark, data_dir):
    responses_df = read_table(spark, data_dir, "api_responses").filter(
        F.col("pagination_type").isin(*PAGINATION_POSITIONS)
    )
    recording = scratch_folder(spark, "recording")
    responses_df.orderBy("scan_id", "response_id").write.option(
        "parquet.block.size", 1 << 16
    ).parquet(recording)
    settings = F.min_by(
        F.struct("base_url", "endpoint", "results_key", "page_size"), "response_id"
    )
    query = F.format_string("scan=%d&mode=%s", *SCAN_KEYS).alias("query")
    scans_df = (
        responses_df.groupBy(*SCAN_KEYS)
        .agg(settings.alias("settings"))
        .select(*SCAN_KEYS, "settings.*", query)
    )
    options = HttpOptions(
        TOKEN,
        {"Accept": "application/json"},
        session=partial(_session, recording),
        sleep=lambda seconds: None,
    )
    outcomes_df = replay_scans(stage(fetch_responses(scans_df, options))).outcomes()
    # The live fetcher retries on timeout, so recorded timeouts do not end a scan here.
    response_rows = [
        row
        for row in read_input_rows(data_dir, "api_responses")
        if row["http_status"] is not None
    ]
    expected = [
        scan
        for scan in brute_force.scan_outcomes(response_rows)
        if scan["outcome"] == "success"
    ]
    assert_same_rows(
        records(outcomes_df.filter("outcome = 'success'").drop("reason")), expected
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
