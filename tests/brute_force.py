"""Row-by-row Python reference implementations for validating Spark jobs that cannot be expressed in SQL."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    NumericType,
    StringType,
    TimestampType,
)

from feedhouse.warehouse import tables

MALFORMED = object()
NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
TIME = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?", re.ASCII
)


class InvalidDataError(Exception):
    """Raised when an invalid page or value fails its run or scan."""


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MALFORMED


def is_json_number(value):
    return type(value) in (int, float)


def to_time(text):
    if not isinstance(text, str) or not TIME.fullmatch(text.strip(" ")):
        return None
    try:
        timestamp = datetime.fromisoformat(text.strip(" "))
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_epoch_seconds(value):
    return (
        datetime.fromtimestamp(int(value), UTC)
        if is_json_number(value) and 1e9 < value < 1e11
        else None
    )


def cast_number(value, data_type):
    if (
        isinstance(value, bool)
        or not NUMBER_PATTERN.fullmatch(str(value))
        or abs(Decimal(str(value))) > 10**30
    ):
        raise InvalidDataError(value)
    scale = getattr(data_type, "scale", 0)
    number = Decimal(str(value)).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(60)
    )
    if isinstance(data_type, DecimalType):
        if abs(number) >= 10 ** (data_type.precision - scale):
            raise InvalidDataError(value)
        return number
    limit = 2**31 if data_type == IntegerType() else 2**63
    if not -limit <= number < limit:
        raise InvalidDataError(value)
    return int(number)


def cast_to_field_type(value, field):
    if value is None:
        if field.required:
            raise InvalidDataError(field.name)
        return None
    if isinstance(field.data_type, NumericType):
        return cast_number(value, field.data_type)
    if field.data_type == TimestampType():
        return to_time(value)
    if field.data_type == BooleanType() and not isinstance(value, bool):
        raise InvalidDataError(value)
    if field.max_length and len(value) > field.max_length:
        raise InvalidDataError(value)
    return value


def _content_fields(table):
    return [
        field
        for field in table.fields
        if field.name not in ("id", "_extracted_at", "_loaded_at")
    ]


def _load_runs(pages, endpoint_pattern, load):
    """Yield ``(extracted_at, load result)`` for each run in chronological order; the result is ``None`` on failure."""
    pages_by_run = defaultdict(list)
    for page in sorted(pages, key=lambda page: page["id"]):
        if re.fullmatch(endpoint_pattern, page["endpoint"]):
            pages_by_run[page["extracted_at"]].append(
                (page["endpoint"], parse_json(page["raw_payload"]))
            )
    for extracted_at in sorted(pages_by_run, key=lambda ts: (ts is not None, ts)):
        try:
            yield extracted_at, load(pages_by_run[extracted_at])
        except InvalidDataError:
            yield extracted_at, None


def _top_level_objects(body):
    if not isinstance(body, list) or not all(
        isinstance(record, dict) for record in body
    ):
        raise InvalidDataError(body)
    return body


def _listed(body, key):
    if not isinstance(body, dict):
        raise InvalidDataError(body)
    return body[key] if isinstance(body.get(key), list) else []


def _filter_objects(values):
    return [value for value in values if isinstance(value, dict)]


def _trending_items(body):
    return [
        coin["item"] if isinstance(coin.get("item"), dict) else coin
        for coin in _filter_objects(_listed(body, "coins"))
    ]


def _deduplicate(records):
    return list(
        {json.dumps(record, sort_keys=True): record for record in records}.values()
    )


_COIN_FEEDS = {
    "/coins/markets": (_top_level_objects, tables.COIN_SNAPSHOTS),
    "/coins/list": (_top_level_objects, tables.COIN_LIST),
    "/search/trending": (_trending_items, tables.TRENDING_SNAPSHOTS),
}


def coin_runs(pages, endpoint, target=None, check_sparse=False):
    """Return the rows, deduplicated rows and dropped columns for each run."""
    extract_records, table = _COIN_FEEDS[endpoint]
    fields = {
        "id" if field.name == "coin_id" else field.name: field
        for field in _content_fields(target or table)
    }

    def get_fill_value(key):
        if key not in fields or fields[key].holds_json:
            return None
        return 0 if isinstance(fields[key].data_type, NumericType) else ""

    def cast_record(record):
        return {
            field.name: cast_to_field_type(record.get(key), field)
            for key, field in fields.items()
        }

    def load(run_pages):
        records = [record for _, body in run_pages for record in extract_records(body)]
        keys = {key for record in records for key in record}
        for record, key in product(records if check_sparse else [], fields):
            if record.get(key) is not None:
                cast_to_field_type(record[key], fields[key])
        retained_keys = [
            key
            for key in keys
            if 100 * sum(record.get(key) is None for record in records)
            <= 95 * len(records)
        ]
        filled = [
            {
                key: get_fill_value(key) if record.get(key) is None else record[key]
                for key in retained_keys
            }
            for record in records
        ]
        dropped_columns = {
            field.name for key, field in fields.items() if key not in retained_keys
        }
        return (
            [cast_record(record) for record in filled],
            [cast_record(record) for record in _deduplicate(filled)],
            dropped_columns,
        )

    return _load_runs(pages, endpoint, load)


def appended_coins(pages, endpoint, target=None):
    return [
        {**row, "_extracted_at": extracted_at}
        for extracted_at, run in coin_runs(pages, endpoint, target)
        if run
        for row in run[1]
    ]


def upserted_coins(pages, endpoint, existing_rows=()):
    coins_by_id = {row["coin_id"]: dict(row) for row in existing_rows}
    for extracted_at, run in coin_runs(pages, endpoint):
        rows, _, dropped_columns = run or ([], [], [])
        for row in rows:
            updates = {
                name: value
                for name, value in row.items()
                if name not in dropped_columns
            }
            coins_by_id.setdefault(row["coin_id"], row).update(
                updates, _extracted_at=extracted_at
            )
    return coins_by_id


def global_rows(pages):
    metric_paths = {
        "active_cryptocurrencies": ["active_cryptocurrencies"],
        "markets": ["markets"],
        "total_market_cap_usd": ["total_market_cap", "usd"],
        "total_volume_usd": ["total_volume", "usd"],
        "bitcoin_dominance_pct": ["market_cap_percentage", "btc"],
        "ethereum_dominance_pct": ["market_cap_percentage", "eth"],
        "market_cap_change_pct_24h": ["market_cap_change_percentage_24h_usd"],
    }

    def extract_metric(node, name):
        for key in metric_paths[name]:
            node = node.get(key) if isinstance(node, dict) else None
        if node is not None and not is_json_number(node):
            raise InvalidDataError(node)
        return cast_to_field_type(node, tables.GLOBAL_SNAPSHOTS.field(name))

    def load(run_pages):
        if not all(isinstance(body, dict) for _, body in run_pages):
            raise InvalidDataError(run_pages)
        return [
            {
                **{name: extract_metric(record, name) for name in metric_paths},
                "updated_at": parse_epoch_seconds(record.get("updated_at")),
            }
            for record in _deduplicate(
                _filter_objects(body.get("data", body) for _, body in run_pages)
            )
        ]

    return [
        {**row, "_extracted_at": extracted_at}
        for extracted_at, rows in _load_runs(pages, "/global", load)
        for row in rows or []
    ]


def book_rows(pages):
    def build_row(work, endpoint):
        work = {
            **work,
            "olid": work.get("key"),
            "subject": endpoint.removeprefix("/subjects/").removesuffix(".json"),
        }
        book = {
            field.name: cast_to_field_type(work.get(field.name), field)
            for field in _content_fields(tables.BOOKS)
        }
        cover_id = book["cover_id"]
        return {
            **book,
            "cover_url": (
                None
                if cover_id is None
                else f"https://covers.books.example/b/id/{cover_id}-L.jpg"
            ),
        }

    def load(run_pages):
        return [
            build_row(work, endpoint)
            for endpoint, body in run_pages
            for work in _filter_objects(_listed(body, "works"))
        ]

    runs = _load_runs(pages, r"/subjects/.*\.json", load)
    return [
        {**row, "_extracted_at": extracted_at}
        for extracted_at, rows in runs
        for row in rows or []
    ]


def extract_nested_records(records, path):
    for key in path.split("."):
        children = [
            record[key] if isinstance(record, dict) and key in record else record
            for record in records
        ]
        records = [
            record
            for child in children
            for record in (child if isinstance(child, list) else [child])
        ]
    return records


def entity_rows(pages):
    def flatten(record, prefix=""):
        for key, value in record.items():
            if isinstance(value, dict):
                yield from flatten(value, f"{prefix}{key}_")
            else:
                yield "_".join(re.findall("[a-z0-9]+", (prefix + key).lower())), value

    def load(run_pages):
        entries = (
            record
            for _, body in run_pages
            for record in extract_nested_records(
                _listed(body, "results"), "batch.entries"
            )
        )
        return [dict(flatten(record)) for record in _filter_objects(entries)]

    entities_by_id = {}
    string_columns = [
        field.name
        for field in tables.ENTITIES.fields
        if field.data_type == StringType()
    ]
    for extracted_at, records in _load_runs(pages, "/entities", load):
        for record in records or []:
            row = {name: record.get(name) or "" for name in string_columns}
            timestamps = {
                "created_at": parse_epoch_seconds(record.get("created_at")),
                "updated_at": to_time(record.get("updated_at")),
            }
            entities_by_id[row["external_id"]] = {
                **row,
                **timestamps,
                "_extracted_at": extracted_at,
            }
    return list(entities_by_id.values())


def _find_response(responses, column, position):
    attempts = [row for row in responses if column is None or row[column] == position][
        :4
    ]
    response = next(
        (
            row
            for row in attempts
            if row["http_status"] not in (429, 500, 502, 503, 504)
        ),
        None,
    )
    if (
        response is None
        or response["http_status"] != 200
        or parse_json(response["body"]) is MALFORMED
    ):
        raise InvalidDataError(position)
    return response, parse_json(response["body"])


def _read_single_page(responses):
    response, body = _find_response(responses, None, None)
    if not isinstance(body, dict) or response["results_key"] not in body:
        return body if isinstance(body, list) else [body]
    results = body[response["results_key"]]
    return results if isinstance(results, list) else _filter_objects([results])


def _follow_pagination(responses, mode):
    column = {
        "offset": "req_offset",
        "page": "req_page",
        "cursor": "req_cursor",
        "link": "req_url",
    }[mode]
    position = {"offset": 0, "page": 1}.get(mode)
    visited = []
    while position not in visited:
        visited.append(position)
        response, body = _find_response(responses, column, position)
        results_key = response["results_key"]
        if mode == "link":
            results_key = (
                "results" if isinstance(body, dict) and "results" in body else "data"
            )
        records = body if isinstance(body, list) else _listed(body, results_key)
        yield records
        if mode == "link":
            next_link = re.search(
                r'<([^>]*)>; *rel="?next"?(,|$)', response["link_header"] or ""
            )
            position = next_link and next_link[1]
        elif mode == "page" and records:
            position += 1
        elif not records or isinstance(body, list):
            return
        elif mode == "cursor":
            cursor = body.get(response.get("cursor_key") or "next_cursor")
            cursor_types = (str, int) if response.get("numeric_cursors") else (str,)
            position = str(cursor) if cursor and type(cursor) in cursor_types else None
        elif (
            not is_json_number(body.get("total"))
            or position + len(records) < body["total"]
        ):
            position += len(records)


def scans(responses):
    """Map each ``(scan_id, mode)`` to its outcome and its records grouped by page."""
    responses_by_scan = defaultdict(list)
    for row in sorted(responses, key=lambda row: row["response_id"]):
        responses_by_scan[row["scan_id"], row["pagination_type"]].append(row)

    def replay_scan(mode, rows):
        if mode not in ("none", "offset", "page", "cursor", "link"):
            return "invalid_mode", []
        try:
            return "success", (
                [_read_single_page(rows)]
                if mode == "none"
                else list(_follow_pagination(rows, mode))
            )
        except InvalidDataError:
            return "failed", []

    return {
        scan_key: replay_scan(scan_key[1], rows)
        for scan_key, rows in responses_by_scan.items()
    }


def triggered_runs(runs, responses):
    """Yield each run with its records by endpoint, or with ``None`` if a fetch fails or a record is not an object."""
    response_log = defaultdict(list)
    for row in responses:
        response_log[row["run_id"], row["endpoint"]].append(row)

    def fetch(run, endpoint):
        scan_responses = [
            {**run, **row, "scan_id": 0, "numeric_cursors": True}
            for row in response_log[run["run_id"], endpoint]
        ]
        outcome, pages = scans(scan_responses).get(
            (0, run["pagination_type"]), ("failed", [])
        )
        return _top_level_objects(
            [record for page in pages for record in page]
            if outcome == "success"
            else None
        )

    for run in runs:
        endpoints = [run["endpoint"]]
        if "{subject}" in run["endpoint"]:
            run = {**run, "pagination_type": "none", "results_key": "works"}
            default_subjects = [
                "fiction",
                "science",
                "history",
                "technology",
                "philosophy",
            ]
            subjects = {
                *(default_subjects if run["subjects"] is None else run["subjects"])
            } - {None}
            endpoints = [f"/subjects/{subject}.json" for subject in subjects]
        try:
            yield run, {endpoint: fetch(run, endpoint) for endpoint in endpoints}
        except InvalidDataError:
            yield run, None


def loaded_rows(records_by_endpoint):
    """Return the staging rows for one run's fetched records, or ``None`` if any value fails validation."""
    rows = []
    for endpoint, records in records_by_endpoint.items():
        bodies_by_endpoint = {
            "/coins/markets": [records],
            "/global": [{"data": record} for record in records],
        }
        pages = [
            {
                "id": 0,
                "endpoint": endpoint,
                "raw_payload": json.dumps(body),
                "extracted_at": None,
            }
            for body in bodies_by_endpoint.get(
                endpoint, [{"coins": records, "works": records}]
            )
        ]
        endpoint_rows = (
            appended_coins(pages, endpoint)
            if endpoint in _COIN_FEEDS
            else global_rows(pages) + book_rows(pages)
        )
        if records and not endpoint_rows:
            return None
        rows += endpoint_rows
    return rows


def get_string_field(record, key):
    return (
        record[key]
        if isinstance(record, dict) and isinstance(record.get(key), str)
        else None
    )


def scan_records(responses):
    return [
        {
            "scan_id": scan_id,
            "pagination_type": mode,
            "page_no": page_no,
            "pos": pos,
            "record_id": get_string_field(record, "id"),
            "record": record,
        }
        for (scan_id, mode), (_, pages) in scans(responses).items()
        for page_no, page in enumerate(pages, start=1)
        for pos, record in enumerate(page, start=1)
    ]


def scan_outcomes(responses):
    return [
        {
            "scan_id": scan_id,
            "pagination_type": mode,
            "outcome": outcome,
            "requests_made": len(pages),
            "records_extracted": sum(map(len, pages)),
        }
        for (scan_id, mode), (outcome, pages) in scans(responses).items()
    ]


def is_missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


def infer_column_type(texts):
    """Return a string column's inferred type and converted values, or ``(None, texts)`` if no type fits."""
    non_null_count = sum(text is not None for text in texts)
    timestamps = [to_time(text) for text in texts]
    if 5 * sum(timestamp is not None for timestamp in timestamps) > 4 * non_null_count:
        return "timestamp", timestamps
    numbers = [
        Decimal(text) if text is not None and NUMBER_PATTERN.fullmatch(text) else None
        for text in texts
    ]
    valid_numbers = [number for number in numbers if number is not None]
    if 5 * len(valid_numbers) > 4 * non_null_count:
        fits_bigint = all(
            number == number.to_integral_value() and -(2**63) <= number < 2**63
            for number in valid_numbers
        )
        return "bigint" if fits_bigint else "double", [
            None if number is None else float(number) for number in numbers
        ]
    return None, texts
