"""Spark data source for live REST endpoints. Requests run on the executors and produce a response log.

Pass the log to :func:`feedhouse.sources.paging.replay_scans` to get pages and records. Scans run in parallel, and
page- or offset-based scans are further split into parallel lanes. Cursor and link pagination must run sequentially.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import replace
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from feedhouse.session import create_literal_df
from feedhouse.sources import http
from feedhouse.sources.http import (
    RANDOM_ACCESS_MODES,
    Fetcher,
    HttpOptions,
    Scan,
    validate_pagination_mode,
)

SCAN_SCHEMA = (
    "scan_id bigint, pagination_type string, base_url string, endpoint string, results_key string, "
    "page_size int, query string, cursor_key string, numeric_cursors boolean, lane int, lanes int"
)

RESPONSE_LOG_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "scan_id": pa.int64(),
        "pagination_type": pa.string(),
        "base_url": pa.string(),
        "endpoint": pa.string(),
        "results_key": pa.string(),
        "page_size": pa.int32(),
        "cursor_key": pa.string(),
        "numeric_cursors": pa.bool_(),
        "req_offset": pa.int64(),
        "req_page": pa.int64(),
        "req_cursor": pa.string(),
        "req_url": pa.string(),
        "http_status": pa.int32(),
        "link_header": pa.string(),
        "body": pa.string(),
        "received_at": pa.timestamp("us", "UTC"),
    }
)

# Maximum number of response bodies a task buffers before yielding them to Spark.
RESPONSES_PER_BATCH = 32
_IDS_PER_WORKER = 1 << 40


def _fetch_batches(
    scans: Iterable[Scan], options: HttpOptions, worker_id: int
) -> Iterator[pa.RecordBatch]:
    with closing(Fetcher(options, worker_id)) as fetcher:
        responses = (response for scan in scans for response in fetcher.walk(scan))
        for batch in batched(
            enumerate(responses, start=worker_id * _IDS_PER_WORKER), RESPONSES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(
                [{**row, "response_id": response_id} for response_id, row in batch],
                RESPONSE_LOG_SCHEMA,
            )


def create_scans_df(spark: SparkSession, scans: Iterable[Scan]) -> DataFrame:
    """Build the input DataFrame for :func:`fetch_responses` from a small collection of scans."""
    validated_scans = [
        scan._replace(pagination_type=validate_pagination_mode(scan.pagination_type))
        for scan in scans
    ]
    # Start from a single partition so that round-robin repartitioning distributes the scans evenly across workers.
    return create_literal_df(spark, validated_scans, SCAN_SCHEMA).coalesce(1)


def fetch_responses(
    scans: DataFrame, options: HttpOptions = HttpOptions()
) -> DataFrame:
    """Fetch the response log for any number of scans, given as rows with the fields of :class:`Scan`.

    Null values fall back to the field's default. Every action on the result repeats the HTTP requests, so
    checkpoint or write it first.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        partition_scans = (
            Scan(**{name: value for name, value in row.items() if value is not None})
            for row in rows
        )
        return _fetch_batches(partition_scans, options, TaskContext.get().partitionId())

    lanes_df = (
        scans.select(*(name for name in Scan._fields if name in scans.columns))
        .withColumn(
            "lanes",
            F.when(
                F.col("pagination_type").isin(*RANDOM_ACCESS_MODES), options.lanes
            ).otherwise(1),
        )
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    )
    return lanes_df.repartition(options.workers).mapInArrow(
        fetch_partition, from_arrow_schema(RESPONSE_LOG_SCHEMA)
    )


class RestSource(DataSource):
    """Data source for ``spark.read.format("rest")``. Register it with ``spark.dataSource.register(RestSource)``.

    Options: ``base_url``; whitespace-separated ``endpoints``; ``pagination_type`` (default 'offset'),
    ``page_size``, ``results_key``, ``query``, ``cursor_key`` and ``numeric_cursors`` as in :class:`Scan`;
    ``headers`` (a JSON object), ``timeout``, ``rate_limit``, ``max_retries`` and ``lanes`` as in
    :class:`HttpOptions`; and the API key as ``token``, an option name whose value Spark redacts from its logs.
    """

    defaults = HttpOptions()

    @classmethod
    def name(cls) -> str:
        return "rest"

    def schema(self) -> StructType:
        return from_arrow_schema(RESPONSE_LOG_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        mode = validate_pagination_mode(self.options.get("pagination_type", "offset"))
        scan_kwargs = self._given(
            results_key=str,
            page_size=int,
            query=str,
            cursor_key=str,
            numeric_cursors=json.loads,
        )
        http_overrides = self._given(
            headers=json.loads,
            timeout=float,
            rate_limit=float,
            max_retries=int,
            lanes=int,
        )
        options = replace(
            self.defaults, api_key=self.options.get("token"), **http_overrides
        )
        num_lanes = options.lanes if mode in RANDOM_ACCESS_MODES else 1
        scans = [
            Scan(
                scan_id,
                mode,
                self.options["base_url"],
                endpoint,
                lane=lane,
                lanes=num_lanes,
                **scan_kwargs,
            )
            for scan_id, endpoint in enumerate(
                self.options["endpoints"].split(), start=1
            )
            for lane in range(num_lanes)
        ]
        return _RestReader(
            scans, replace(options, workers=min(options.workers, len(scans)))
        )

    def _given(self, **parsers) -> dict:
        return {
            name: parse(self.options[name])
            for name, parse in parsers.items()
            if name in self.options
        }


class _RestReader(DataSourceReader):
    def __init__(self, scans: list[Scan], options: HttpOptions) -> None:
        self.scans = scans
        self.options = options

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(worker_id) for worker_id in range(self.options.workers)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _fetch_batches(
            self.scans[partition.value :: self.options.workers],
            self.options,
            partition.value,
        )


# Pickle the fetcher code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(http)
cloudpickle.register_pickle_by_value(sys.modules[__name__])
