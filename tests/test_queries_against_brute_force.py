"""Compare jobs that cannot be expressed in SQL with pure Python reference implementations over full tables."""

import json
import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from contextlib import suppress
from datetime import datetime

import numpy as np
import pytest

from feedhouse.plans.market import DAILY_CHANGE_COLUMN
from feedhouse.queries import cleaning, database, market, scans, statistics, streams
from feedhouse.queries import records as record_queries
from feedhouse.queries.common import LATEST_SNAPSHOTS_SQL, MERGED_COINS_SQL
from feedhouse.sources.datasets import read_table
from feedhouse.streaming.pages import MARKET_QUOTES
from tests import brute_force
from tests.support import assert_same_rows, run_duckdb_query, read_input_rows, records


@pytest.fixture
def pages(data_dir):
    return read_input_rows(data_dir, "raw_pages")


@pytest.fixture
def entities(data_dir):
    return read_input_rows(data_dir, "entity_records")


def _parse_payloads(pages, endpoint):
    return [
        (page, brute_force.parse_json(page["raw_payload"]))
        for page in pages
        if page["endpoint"] == endpoint
    ]


def test_market_pages_are_upserted_into_a_database(spark, data_dir, pages):
    existing_rows = []
    for row in sorted(
        read_input_rows(data_dir, "coin_snapshots"), key=lambda row: row["id"]
    ):
        del row["_loaded_at"]
        if (
            len(row["coin_id"]) <= 100
            and len(row["symbol"]) <= 20
            and len(row["name"]) <= 255
        ):
            existing_rows.append(
                {
                    "stored_id": row.pop("id"),
                    **row,
                    "roi": row["roi"] and json.loads(row["roi"]),
                }
            )
    upserted_rows = brute_force.upserted_coins(
        pages, "/coins/markets", existing_rows
    ).values()
    actual = records(database.ingest_to_database(spark, data_dir))
    assert_same_rows(
        actual, [{"stored_id": None, **row} for row in upserted_rows], ["roi"]
    )


def _upserted_catalogue(data_dir, pages):
    incoming = brute_force.upserted_coins(pages, "/coins/list")
    existing = read_input_rows(data_dir, "coin_list")
    new_ids = incoming.keys() - {row["coin_id"] for row in existing}
    rows = [{**row, **incoming.get(row["coin_id"], {})} for row in existing] + [
        incoming[coin_id] for coin_id in new_ids
    ]
    columns = ("coin_id", "symbol", "name", "_extracted_at")
    return [
        {"stored_id": row.get("id"), **{name: row[name] for name in columns}}
        for row in rows
    ]


def test_streamed_pages_are_loaded_independently(spark, data_dir, pages):
    def try_cast_field(record, field):
        with suppress(brute_force.InvalidDataError):
            return brute_force.cast_to_field_type(record.get(field.name), field)

    expected = [
        {
            **{
                field.name: try_cast_field(record, field)
                for field in MARKET_QUOTES.fields
                if field.name != "_loaded_at"
            },
            "page_id": page["id"],
            "pos": pos,
            "coin_id": brute_force.get_string_field(record, "id"),
            "_extracted_at": page["extracted_at"],
        }
        for page, body in _parse_payloads(pages, "/coins/markets")
        if isinstance(body, list)
        for pos, record in enumerate(body, start=1)
        if isinstance(record, dict)
    ]
    assert_same_rows(records(streams.stream_page_load(spark, data_dir)), expected)


def test_streamed_dimension_matches_batch_merge_except_for_new_ids(spark, data_dir):
    actual = records(streams.stream_coin_dimension(spark, data_dir))
    expected = run_duckdb_query(
        data_dir, f"SELECT * EXCLUDE outcome FROM ({MERGED_COINS_SQL})"
    ).to_pylist()
    existing_coin_ids = {
        row["coin_id"] for row in read_input_rows(data_dir, "dim_coins")
    }

    def mask_new_ids(rows):
        return [
            row if row["coin_id"] in existing_coin_ids else {**row, "id": None}
            for row in rows
        ]

    assert len({row["id"] for row in actual} - {None}) == len(actual)
    assert_same_rows(mask_new_ids(actual), mask_new_ids(expected))


@pytest.mark.parametrize(
    ("mode", "job"),
    [
        ("none", scans.rest_single),
        ("offset", scans.rest_offset),
        ("page", scans.rest_page_number),
        ("cursor", scans.rest_cursor),
        ("link", scans.rest_link_header),
    ],
)
def test_extracts_records_for_each_pagination_mode(spark, data_dir, mode, job):
    actual_df = job(spark, data_dir)
    all_rows = brute_force.scan_records(read_input_rows(data_dir, "api_responses"))
    expected = [
        {name: row[name] for name in actual_df.columns}
        for row in all_rows
        if row["pagination_type"] == mode
    ]
    assert_same_rows(records(actual_df), expected, ["record"])


def test_reports_outcome_of_every_scan(spark, data_dir):
    expected = brute_force.scan_outcomes(read_input_rows(data_dir, "api_responses"))
    assert_same_rows(records(scans.rest_scan_all_modes(spark, data_dir)), expected)


def test_extracts_records_at_nested_path(spark, data_dir, pages):
    expected = [
        {
            "page_id": page["id"],
            "pos": pos,
            "is_object": isinstance(record, dict),
            "external_id": brute_force.get_string_field(record, "External ID"),
            "record": record,
        }
        for page, body in _parse_payloads(pages, "/entities")
        if isinstance(body, dict) and isinstance(body.get("results"), list)
        for pos, record in enumerate(
            brute_force.extract_nested_records(body["results"], "batch.entries"),
            start=1,
        )
    ]
    assert_same_rows(
        records(record_queries.descend_record_path(spark, data_dir)),
        expected,
        ["record"],
    )


def test_extracts_global_metrics(spark, data_dir, pages):
    def to_float(value):
        return float(value) if brute_force.is_json_number(value) else None

    def get_amount(amounts, currency):
        return (
            to_float(amounts.get(currency, 0))
            if isinstance(amounts, dict) and amounts
            else None
        )

    page_records = [
        (page, body.get("data", body))
        for page, body in _parse_payloads(pages, "/global")
        if isinstance(body, dict)
    ]
    expected = [
        {
            "page_id": page["id"],
            "active_cryptocurrencies": to_float(record.get("active_cryptocurrencies")),
            "markets": to_float(record.get("markets")),
            "market_cap_usd": get_amount(record.get("total_market_cap"), "usd"),
            "market_cap_btc": get_amount(record.get("total_market_cap"), "btc"),
            "btc_dominance": get_amount(record.get("market_cap_percentage"), "btc"),
            "eth_dominance": get_amount(record.get("market_cap_percentage"), "eth"),
            "change_24h": to_float(record.get("market_cap_change_percentage_24h_usd")),
            "updated_at": brute_force.parse_epoch_seconds(record.get("updated_at")),
        }
        for page, record in page_records
        if isinstance(record, dict)
    ]
    assert_same_rows(records(market.global_market_metrics(spark, data_dir)), expected)


def test_infers_column_types(spark, data_dir, entities):
    expected = []
    for name, dtype in read_table(spark, data_dir, "entity_records").dtypes:
        inferred_type, values = (
            brute_force.infer_column_type([row[name] for row in entities])
            if dtype == "string"
            else (None, [])
        )
        for row, value in zip(entities, values if inferred_type else []):
            time_value, number_value = (
                (value, None) if inferred_type == "timestamp" else (None, value)
            )
            cell = {
                "inferred_type": inferred_type,
                "time_value": time_value,
                "number_value": number_value,
            }
            expected.append(
                {"record_no": row["record_no"], "column_name": name, **cell}
            )
    assert_same_rows(records(cleaning.infer_types(spark, data_dir)), expected)


def test_cleaning_pipeline_end_to_end(spark, data_dir, entities):
    distinct_rows = list({row["record_no"]: row for row in entities}.values())
    columns = (
        {"_extracted_at": ("timestamp", [cleaning.EXTRACTED_AT] * len(distinct_rows))}
        if entities
        else {}
    )
    for name, dtype in read_table(spark, data_dir, "entity_records").dtypes:
        values = [row[name] for row in distinct_rows]
        if 100 * sum(brute_force.is_missing(row[name]) for row in entities) > 95 * len(
            entities
        ):
            continue
        if dtype == "string":
            inferred_type, values = brute_force.infer_column_type(
                [value or "" for value in values]
            )
            columns[name] = (
                {None: "text", "timestamp": "timestamp"}.get(inferred_type, "number"),
                values,
            )
        elif dtype in ("bigint", "double"):
            columns[name] = (
                "number",
                [0 if brute_force.is_missing(value) else value for value in values],
            )
        else:
            columns[name] = ("boolean" if dtype == "boolean" else "text", values)

    def profile_column(name, kind, values):
        non_null_values = [value for value in values if value is not None]
        to_numeric = {"number": float, "timestamp": datetime.timestamp}.get(kind)
        numeric_values = list(map(to_numeric, non_null_values)) if to_numeric else []
        return {
            "column_name": name,
            "kind": kind,
            "total_rows": len(values),
            "non_null": len(non_null_values),
            "blanks": (
                0
                if kind == "boolean"
                else sum(value in (0, "") for value in non_null_values)
            ),
            "smallest": min(numeric_values, default=None),
            "largest": max(numeric_values, default=None),
        }

    expected = [profile_column(name, *column) for name, column in columns.items()]
    assert_same_rows(records(cleaning.clean_records(spark, data_dir)), expected)


def test_conforms_records_to_target_schema(spark, data_dir, entities):
    expected = []
    for row in entities:
        with suppress(brute_force.InvalidDataError):
            source_row = {
                name: None if brute_force.is_missing(value) else value
                for name, value in row.items()
            }
            fields = cleaning.ENTITY_OFFERS.fields
            typed_row = {
                field.name: brute_force.cast_to_field_type(
                    source_row.get(field.name), field
                )
                for field in fields
            }
            expected.append({**typed_row, "metric_count": 1})
    assert_same_rows(records(cleaning.conform_to_table(spark, data_dir)), expected)


def _decode_json_columns(rows, *columns):
    """Return rows with the given JSON columns decoded, so the encoding can be verified with a round trip."""

    def parse_timestamps(fields):
        return {
            key: brute_force.to_time(value) if key == "occurred_at" else value
            for key, value in fields.items()
        }

    def decode_json(text):
        return text and json.loads(text, object_hook=parse_timestamps)

    return [
        {**row, **{name: decode_json(row[name]) for name in columns}} for row in rows
    ]


def _to_json_safe(value):
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_to_json_safe(item) for item in value]
    return (
        json.dumps(value)
        if isinstance(value, float) and not math.isfinite(value)
        else value
    )


@pytest.mark.parametrize(
    ("job", "distinct"),
    [(cleaning.encode_nested_json, False), (cleaning.drop_duplicate_rows, True)],
)
def test_nested_values_round_trip_through_json(
    spark, data_dir, entities, job, distinct
):
    actual_df = job(spark, data_dir)
    rows = (
        {row["record_no"]: row for row in entities}.values() if distinct else entities
    )
    expected = [
        {name: _to_json_safe(row[name]) for name in actual_df.columns} for row in rows
    ]
    assert_same_rows(
        _decode_json_columns(records(actual_df), "address", "tags", "activity"),
        expected,
    )


def test_flattens_nested_columns(spark, data_dir, entities):
    def flatten_row(row):
        address = row["address"] or {}
        return {
            "record_no": row["record_no"],
            "external_id": row["external_id"],
            **{f"address_{name}": address.get(name) for name in ("city", "zip")},
            **{
                f"address_geo_{name}": (address.get("geo") or {}).get(name)
                for name in ("lat", "lon")
            },
            "tag_count": None if row["tags"] is None else len(row["tags"]),
            "activity": _to_json_safe(row["activity"]),
        }

    assert_same_rows(
        _decode_json_columns(
            records(cleaning.flatten_nested(spark, data_dir)), "activity"
        ),
        list(map(flatten_row, entities)),
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in read_input_rows(data_dir, "coin_snapshots"):
        for name in ("current_price", "market_cap", "total_volume"):
            if row["last_updated"] and row[name] is not None:
                values_by_group[row["last_updated"].date(), name].append(
                    float(row[name])
                )
    estimates = records(statistics.approx_snapshot_quartiles(spark, data_dir))
    assert sorted(
        (row["full_date"], row["column_name"], row["pct"]) for row in estimates
    ) == sorted((*group, pct) for group in values_by_group for pct in (25, 50, 75))
    for row in estimates:
        sorted_values = sorted(values_by_group[row["full_date"], row["column_name"]])
        min_rank = bisect_left(sorted_values, row["estimate"]) + 1
        max_rank = bisect_right(sorted_values, row["estimate"])
        tolerance = 0.001 * len(sorted_values) + 1
        assert row["n"] == len(sorted_values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(sorted_values) * row["pct"] / 100
            <= max_rank + tolerance
        )


def test_approx_distinct_coin_counts_are_within_tolerance(spark, data_dir):
    coin_ids_by_group = defaultdict(list)
    for table in ("coin_snapshots", "coin_list", "trending_snapshots"):
        rows = read_input_rows(data_dir, table)
        coin_ids_by_group[table, "all"] = [row["coin_id"] for row in rows]
        for row in rows:
            if row["_extracted_at"]:
                coin_ids_by_group[
                    table, row["_extracted_at"].date().isoformat()
                ].append(row["coin_id"])
    estimates = records(statistics.approx_distinct_coins(spark, data_dir))
    assert sorted((row["table_name"], row["period"]) for row in estimates) == sorted(
        coin_ids_by_group
    )
    for row in estimates:
        coin_ids = coin_ids_by_group[row["table_name"], row["period"]]
        assert row["total_rows"] == len(coin_ids)
        assert row["coins"] == pytest.approx(len(set(coin_ids)), rel=0.05, abs=2)


def test_regression_matches_numpy_least_squares(spark, data_dir):
    samples = [
        (
            1,
            math.log(row["market_cap"]),
            math.log1p(abs(row[DAILY_CHANGE_COLUMN])),
            math.log(row["total_volume"]),
        )
        for row in read_input_rows(data_dir, "coin_snapshots")
        if (row["market_cap"] or 0) > 0
        and (row["total_volume"] or 0) > 0
        and row[DAILY_CHANGE_COLUMN] is not None
    ]
    design_matrix = np.array(samples)[:, :3]
    target = np.array(samples)[:, 3]
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, target)
    expected = (
        len(samples),
        *coefficients,
        math.sqrt(rss / len(samples)),
        1 - rss / (target.var() * len(samples)),
    )
    assert tuple(
        statistics.volume_regression(spark, data_dir).first()
    ) == pytest.approx(expected, rel=1e-8)


def test_coin_segment_clustering_converges(spark, data_dir):
    coins = records(statistics.coin_segments(spark, data_dir))
    eligible_coins_sql = f"""
        SELECT coin_id, log10(market_cap) AS log_cap, log10(total_volume) AS log_volume
        FROM ({LATEST_SNAPSHOTS_SQL}) WHERE market_cap > 0 AND total_volume > 0
    """
    expected = run_duckdb_query(data_dir, eligible_coins_sql)
    assert_same_rows(
        [{name: coin[name] for name in expected.column_names} for coin in coins],
        expected.to_pylist(),
    )
    points = np.array([(coin["log_cap"], coin["log_volume"]) for coin in coins])
    labels = np.array([coin["segment"] - 1 for coin in coins])
    segments = sorted(
        {(coin["centre_cap"], coin["centre_volume"], coin["segment"]) for coin in coins}
    )
    assert [segment_id for *_, segment_id in segments] == [1, 2, 3, 4, 5]
    centroids = np.array(segments)[:, :2]
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert np.allclose(
        [points[labels == label].mean(axis=0) for label in range(5)],
        centroids,
        rtol=0,
        atol=0.02,
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= points.var(axis=0).sum() * len(points) / 2
    )
