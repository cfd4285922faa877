"""Feed definitions: the declarative configuration of each ingestion job."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from feedhouse.model import Field, TableDef
from feedhouse.operators.cleaning import NULL_THRESHOLD
from feedhouse.sources.http import CURSOR_KEY, validate_pagination_mode
from feedhouse.warehouse import tables

PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}")
LOAD_TIMESTAMP_COLUMNS = ("_extracted_at", "_loaded_at")
DEDUP_STRATEGIES = ("keep", "same_record", "same_row")


@dataclass(frozen=True)
class Feed:
    """Configuration for extracting an endpoint's records, cleaning them and loading them into a target table.

    Attributes:
        endpoint: Path with at most one ``{column}`` placeholder. Each ``fan_out`` value fills it and that column.
        rate_limit: Maximum requests per second allowed by the API.
        lanes: Number of parallel fetch tasks per endpoint, for page-number or offset pagination.
        cursor_key: Key of each page's next cursor. Cursors are strings; ``numeric_cursors`` also allows integers.
        results_key: Key of the records in each page; ``None`` if pages are top-level arrays of objects.
        any_shape: Whether to accept both top-level arrays and envelopes, as pagination does. Records must be objects.
        single_record: Whether the key holds one object instead of an array. If absent, the page itself is the record.
        record_path: Dotted path from each result to the records. Missing levels are tolerated.
        wrapper: Key of a nested object to unwrap and use as the record, when present.
        flatten: Whether to flatten nested objects into parent_child fields.
        standardize_names: Whether to normalize field names. A resulting name collision fails the run.
        null_threshold: Fields missing from more than this fraction of a run's records are dropped for that run.
        check_sparse: Whether an invalid value fails the run even if its field is dropped as sparse.
        fill_nulls: Whether to fill missing numbers with 0 and missing strings with ''.
        duplicates: Deduplication strategy within a run: compare all source fields ('same_record'),
            compare the resulting target rows ('same_row'), or keep duplicates ('keep').
        quoted_numbers: Whether to accept numbers encoded as JSON strings.
        nested_text: Whether to serialize objects and arrays as JSON in plain text columns instead of failing the run.
        field_names: Mapping from column name to source field name or nested key path, where they differ.
        page_columns: Columns copied from the record's source page.
        epoch_columns: Timestamp columns received as epoch seconds instead of ISO 8601 strings.
        templates: Columns derived from strings with ``{column}`` placeholders; null if any referenced column is null.
        conflict_columns: The upsert key. If empty, records are appended.
    """

    name: str
    source_api: str
    endpoint: str
    target: TableDef

    pagination_type: str = "offset"
    page_size: int = 250
    query_params: Mapping[str, Any] = field(default_factory=dict)
    fan_out: Sequence[str] = ()
    rate_limit: float = 10
    lanes: int = 1
    cursor_key: str = CURSOR_KEY
    numeric_cursors: bool = False

    results_key: str | None = "results"
    any_shape: bool = False
    single_record: bool = False
    record_path: str | None = None
    wrapper: str | None = None
    flatten: bool = False

    standardize_names: bool = True
    null_threshold: float = NULL_THRESHOLD
    check_sparse: bool = False
    fill_nulls: bool = True
    duplicates: str = "same_record"
    quoted_numbers: bool = True
    nested_text: bool = True

    field_names: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    page_columns: Sequence[str] = ()
    epoch_columns: Sequence[str] = ()
    templates: Mapping[str, str] = field(default_factory=dict)
    conflict_columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        validate_pagination_mode(self.pagination_type)
        if self.duplicates not in DEDUP_STRATEGIES:
            raise ValueError(
                f"unknown rule for duplicates {self.duplicates!r}; choose from {DEDUP_STRATEGIES}"
            )
        referenced = {
            *self.field_names,
            *self.page_columns,
            *self.epoch_columns,
            *self.templates,
            *self.conflict_columns,
        }
        if missing := {
            "_extracted_at",
            *referenced,
            *PLACEHOLDER_PATTERN.findall(self.endpoint),
        } - set(self.target.columns):
            raise ValueError(f"{self.target.label} has no columns {sorted(missing)}")

    @property
    def endpoint_column(self) -> str | None:
        """The column populated by the endpoint placeholder, if any."""
        return next(iter(PLACEHOLDER_PATTERN.findall(self.endpoint)), None)

    @property
    def endpoints(self) -> list[str]:
        """The endpoint paths requested in each run."""
        if self.endpoint_column is None:
            return [self.endpoint]
        return [
            self.endpoint.format_map({self.endpoint_column: value})
            for value in self.fan_out
        ]

    @property
    def drops_sparse_fields(self) -> bool:
        """Whether ``null_threshold`` allows sparse fields to be dropped."""
        return self.null_threshold < 1

    @property
    def record_fields(self) -> dict[Field, str]:
        """The endpoint's schema: target columns populated from records, mapped to their source field names.

        The primary key and '_'-prefixed columns are warehouse-managed and excluded unless the feed references them.
        """
        managed = {
            self.target.primary_key,
            *(name for name in self.target.columns if name.startswith("_")),
        }
        excluded = (managed - {*self.conflict_columns, *self.field_names}) | {
            *self.templates,
            self.endpoint_column,
        }
        mapped = (
            column
            for column in self.target.fields
            if column.name not in {*excluded, *self.page_columns}
        )
        return {column: self.key_path(column)[0] for column in mapped}

    def key_path(self, column: Field) -> Sequence[str]:
        """Return the key path to a column's value within a record."""
        path = self.field_names.get(column.name, column.name)
        return (path,) if isinstance(path, str) else path


COIN_MARKETS = Feed(
    "coin_markets",
    "coin_api",
    "/coins/markets",
    tables.COIN_SNAPSHOTS,
    pagination_type="page",
    query_params={"vs_currency": "usd"},
    lanes=4,
    results_key=None,
    standardize_names=False,
    field_names={"coin_id": "id"},
)

COIN_LIST = Feed(
    "coin_list",
    "coin_api",
    "/coins/list",
    tables.COIN_LIST,
    pagination_type="none",
    results_key=None,
    standardize_names=False,
    field_names={"coin_id": "id"},
    conflict_columns=("coin_id",),
)

GLOBAL_MARKET = Feed(
    "global_market",
    "coin_api",
    "/global",
    tables.GLOBAL_SNAPSHOTS,
    pagination_type="none",
    results_key="data",
    single_record=True,
    standardize_names=False,
    null_threshold=1,
    fill_nulls=False,
    quoted_numbers=False,
    field_names={
        "total_market_cap_usd": ("total_market_cap", "usd"),
        "total_volume_usd": ("total_volume", "usd"),
        "bitcoin_dominance_pct": ("market_cap_percentage", "btc"),
        "ethereum_dominance_pct": ("market_cap_percentage", "eth"),
        "market_cap_change_pct_24h": ("market_cap_change_percentage_24h_usd",),
    },
    epoch_columns=("updated_at",),
)

TRENDING_COINS = Feed(
    "trending_coins",
    "coin_api",
    "/search/trending",
    tables.TRENDING_SNAPSHOTS,
    pagination_type="none",
    results_key="coins",
    wrapper="item",
    standardize_names=False,
    nested_text=False,
    field_names={"coin_id": "id"},
)

SUBJECT_BOOKS = Feed(
    "subject_books",
    "book_api",
    "/subjects/{subject}.json",
    tables.BOOKS,
    pagination_type="none",
    query_params={"limit": 50},
    fan_out=("fiction", "science", "history", "technology", "philosophy"),
    rate_limit=1,
    results_key="works",
    standardize_names=False,
    null_threshold=1,
    fill_nulls=False,
    duplicates="keep",
    nested_text=False,
    field_names={"olid": "key"},
    templates={"cover_url": "https://covers.books.example/b/id/{cover_id}-L.jpg"},
)

ENTITIES = Feed(
    "entities",
    "registry_api",
    "/entities",
    tables.ENTITIES,
    record_path="batch.entries",
    flatten=True,
    null_threshold=1,
    epoch_columns=("created_at",),
    conflict_columns=("external_id",),
)

FEEDS = {
    feed.name: feed
    for feed in (
        COIN_MARKETS,
        COIN_LIST,
        GLOBAL_MARKET,
        TRENDING_COINS,
        SUBJECT_BOOKS,
        ENTITIES,
    )
}


def get_feed(name: str, /, **overrides: Any) -> Feed:
    """Return the named feed with overrides applied. JSON columns remain JSON if the target is overridden."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}; choose from {sorted(FEEDS)}")
    feed = replace(FEEDS[name], **overrides)
    json_columns = {
        column.name for column in FEEDS[name].target.fields if column.holds_json
    }
    fields = (
        replace(column, holds_json=True) if column.name in json_columns else column
        for column in feed.target.fields
    )
    return replace(feed, target=replace(feed.target, fields=tuple(fields)))
