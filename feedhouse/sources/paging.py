"""Reconstruct each scan's pages and records from an HTTP response log, for all five pagination modes.

The modes differ only in how a response identifies the next request. With that extracted into a column, a scan
is a linked list of requests. Response bodies are excluded from the traversal shuffles and joined back at the end.

========  =========================================  ====================================================
mode      next request                               stop condition
========  =========================================  ====================================================
none      --                                         after one response
offset    offset plus the records received           on an empty page, a bare array or the body's total
page      the next page number                       on an empty page
cursor    the body's value under ``cursor_key``      on an empty page, or a missing or repeated cursor
link      the Link header's ``rel=next``             on a missing or repeated link
========  =========================================  ====================================================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions import json_values
from feedhouse.functions.columns import let
from feedhouse.operators.chains import traverse_chains
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.ranking import first_per_key
from feedhouse.operators.sizing import repartition_if_needed
from feedhouse.session import stage
from feedhouse.sources.http import (
    CURSOR_KEY,
    LINK_RESULTS_KEYS,
    MAX_RETRIES,
    NEXT_LINK_PATTERN,
    PAGINATION_POSITIONS,
    RETRY_STATUSES,
    TOTAL_KEY,
)

SCAN_KEYS = ("scan_id", "pagination_type")

_FIRST_REQUEST = "the first request"
_UNREACHABLE_REQUEST = "a request that no scan makes"
_NONZERO_INTEGER_PATTERN = r"^-?[1-9]\d*\z"


def _in_mode(*modes: str) -> Column:
    return F.col("pagination_type").isin(*modes)


def _is_retryable() -> Column:
    return F.coalesce(F.col("http_status").isin(*RETRY_STATUSES), F.lit(False))


def _parsed_body() -> Column:
    return json_values.parse(F.when(F.col("http_status") == 200, F.col("body")))


def _length(tree: Column) -> Column:
    return F.coalesce(json_values.length(tree), F.lit(0))


def _format_request_key(position: Column) -> Column:
    """Build a request key from the pagination type and position, such as 'offset 20'."""
    return F.concat("pagination_type", F.lit(" "), position.cast("string"))


def _current_request_key() -> Column:
    """Return the key of the request that produced the response."""
    request_key = F.when(_in_mode("none"), _FIRST_REQUEST)
    for mode, (position_col, initial_value) in PAGINATION_POSITIONS.items():
        if position_col:
            mode_key = F.when(
                F.col(position_col).eqNullSafe(initial_value), _FIRST_REQUEST
            ).otherwise(_format_request_key(F.col(position_col)))
            request_key = request_key.when(_in_mode(mode), mode_key)
    return F.coalesce(request_key, F.lit(_UNREACHABLE_REQUEST))


def _next_cursor(body: Column) -> Column:
    cursor_key = F.coalesce("cursor_key", F.lit(CURSOR_KEY))
    # Read numbers from the raw text: parsing loses precision on very large integers and drops the decimal point of 5.0.
    raw_cursor = json_values.child(
        F.struct(body.alias("tree"), F.col("body").alias("text")), cursor_key
    )["text"]
    return let(
        json_values.member(body, cursor_key),
        lambda cursor: F.when(
            F.col("numeric_cursors") & (json_values.kind(cursor) == "number"),
            F.regexp_extract(raw_cursor, _NONZERO_INTEGER_PATTERN, 0),
        ).otherwise(json_values.string(cursor)),
    )


def _next_request_key(body: Column, record_count: Column) -> Column:
    next_offset = F.col("req_offset").cast("bigint") + record_count
    total = json_values.number_text(json_values.member(body, TOTAL_KEY)).cast("double")
    next_link = F.regexp_extract("link_header", NEXT_LINK_PATTERN, 1)
    has_more = json_values.is_object(body) & F.coalesce(
        next_offset < total, F.lit(True)
    )
    next_position = (
        F.when(_in_mode("link"), next_link)
        .when(record_count == 0, None)
        .when(_in_mode("cursor"), _next_cursor(body))
        .when(_in_mode("page"), (F.col("req_page").cast("bigint") + 1).cast("string"))
        .when(_in_mode("offset") & has_more, next_offset.cast("string"))
    )
    return let(
        next_position,
        lambda position: F.when(position != "", _format_request_key(position)),
    )


def _results_key(body: Column) -> Column:
    preferred, fallback = LINK_RESULTS_KEYS
    link_results_key = F.when(
        json_values.member(body, preferred).isNotNull(), preferred
    ).otherwise(fallback)
    return F.when(_in_mode("link"), link_results_key).otherwise(F.col("results_key"))


def extract_results(body: Column) -> Column:
    """Extract the results from a response envelope, using the row's ``pagination_type`` and ``results_key``."""
    return json_values.member(body, _results_key(body))


def extract_record_trees(body: Column) -> Column:
    """Extract a page's parsed records from a bare array or an envelope. Return null if the page is malformed."""
    return let(
        extract_results(body),
        lambda results: F.when(
            body.isNull() | json_values.is_array(body), json_values.items(body)
        )
        .when(
            _in_mode("none") & (results.isNull() | json_values.is_object(results)),
            F.array(F.nvl(results, body)),
        )
        .otherwise(F.coalesce(json_values.items(results), F.array())),
    )


def _record_count(body: Column) -> Column:
    """Count the records that :func:`extract_record_trees` would return, without the cost of copying them."""
    return let(
        extract_results(body),
        lambda results: F.when(json_values.is_array(body), _length(body))
        .when(_in_mode("none") & (results.isNull() | json_values.is_object(results)), 1)
        .otherwise(_length(results)),
    )


def _extract_record_nodes(body: Column) -> Column:
    """Extract a page's records as JSON nodes. Only unpaginated scans treat a single value as a record."""
    return let(
        json_values.child(body, _results_key(body["tree"])),
        lambda results: F.when(
            json_values.is_array(body["tree"]), json_values.elements(body)
        )
        .when(_in_mode("none") & results.isNull(), F.array(body))
        .when(
            _in_mode("none") & json_values.is_object(results["tree"]), F.array(results)
        )
        .otherwise(json_values.elements(results)),
    )


def _parse_response(body: Column, objects_only: bool) -> Column:
    """Parse a response into a struct of the ``next`` request key and a ``payload`` of page metadata."""
    status = F.col("http_status")
    error = (
        F.when(status.isNull(), "got no response in time")
        .when(status != 200, F.format_string("ended in status %d", status))
        .when(body.isNull(), "got malformed JSON")
        .when(
            ~(
                _in_mode("none")
                | json_values.is_object(body)
                | json_values.is_array(body)
            ),
            "got a bare JSON value",
        )
    )
    if objects_only:
        error = error.when(
            ~F.forall(extract_record_trees(body), json_values.is_object),
            "got a record that is no object",
        )
    return let(
        _record_count(body),
        lambda record_count: F.struct(
            F.when(error.isNull(), _next_request_key(body, record_count)).alias("next"),
            F.struct(
                "response_id",
                "received_at",
                record_count.alias("records"),
                error.alias("problem"),
            ).alias("payload"),
        ),
    )


@dataclass(frozen=True)
class ReplayResult:
    """The result of replaying a response log. ``requests`` has one row per request made by a scan."""

    responses: DataFrame
    requests: DataFrame

    def outcomes(self) -> DataFrame:
        """Return each scan's outcome ('success', 'failed' or 'invalid_mode'), counts and failure ``reason``."""
        reason = F.max("problem")
        outcome = (
            F.when(reason.isNull(), "success")
            .when(_in_mode(*PAGINATION_POSITIONS), "failed")
            .otherwise("invalid_mode")
        )
        return self.requests.groupBy(*SCAN_KEYS).agg(
            outcome.alias("outcome"),
            F.when(reason.isNull(), F.count("*")).otherwise(0).alias("requests_made"),
            F.when(reason.isNull(), F.sum("records"))
            .otherwise(0)
            .alias("records_extracted"),
            reason.alias("reason"),
        )

    def failures(self) -> DataFrame:
        """Return the failed scans with their ``reason``. A failed scan stops at its first error and yields no pages."""
        return self.requests.filter(F.col("problem").isNotNull()).select(
            *SCAN_KEYS, F.col("problem").alias("reason")
        )

    def accepted(self) -> DataFrame:
        """Return the requests of successful scans, with 1-based ``page_no``, ``response_id`` and ``received_at``."""
        successful_df = lookup_join(
            self.requests, self.failures().select(*SCAN_KEYS), SCAN_KEYS, "left_anti"
        )
        return successful_df.select(*SCAN_KEYS, "page_no", "response_id", "received_at")

    def records(self) -> DataFrame:
        """Return the records of successful scans, with ``page_no``, 1-based ``pos``, ``record_id`` and raw JSON."""
        page_numbers_df = self.accepted().select("response_id", "page_no")
        pages_df = repartition_if_needed(self.responses, "response_id").join(
            page_numbers_df, "response_id"
        )
        nodes = let(json_values.parse_document(F.col("body")), _extract_record_nodes)
        return pages_df.select(
            *SCAN_KEYS, "endpoint", "page_no", F.posexplode(nodes).alias("pos", "node")
        ).select(
            *SCAN_KEYS,
            "endpoint",
            "page_no",
            (F.col("pos") + 1).alias("pos"),
            json_values.string(json_values.member(F.col("node.tree"), "id")).alias(
                "record_id"
            ),
            F.col("node.text").alias("record"),
        )


def replay_scans(
    responses_df: DataFrame, max_retries: int = MAX_RETRIES, objects_only: bool = False
) -> ReplayResult:
    """Replay every scan in a response log from its first request, ignoring unreachable responses.

    A request's attempts are processed in ``response_id`` order, skipping up to ``max_retries`` retryable statuses.
    The whole scan fails if a request then has no parseable status 200 response or, with ``objects_only``, returns
    a non-object record. The ``cursor_key`` and ``numeric_cursors`` columns are optional.
    """
    defaults = {"cursor_key": F.lit(CURSOR_KEY), "numeric_cursors": F.lit(False)}
    responses_df = responses_df.withColumns(
        {name: defaults[name] for name in defaults if name not in responses_df.columns}
    )
    request_keys = [*SCAN_KEYS, "node"]
    parsed_df = repartition_if_needed(responses_df, "response_id").select(
        *SCAN_KEYS,
        _current_request_key().alias("node"),
        "response_id",
        _is_retryable().alias("retried"),
        let(_parsed_body(), lambda body: _parse_response(body, objects_only)).alias(
            "link"
        ),
    )
    attempt_number = F.row_number().over(
        Window.partitionBy(*request_keys).orderBy("response_id")
    )
    attempts_df = parsed_df.withColumn("attempt", attempt_number).filter(
        F.col("attempt") <= max_retries + 1
    )
    selected_attempts_df = first_per_key(
        attempts_df, request_keys, ["retried", "attempt"]
    )
    error = (
        F.when(
            ~_in_mode(*PAGINATION_POSITIONS),
            F.format_string("there is no pagination type '%s'", "pagination_type"),
        )
        .when(F.col("payload").isNull(), F.concat("node", F.lit(" was never answered")))
        .otherwise(F.concat("node", F.lit(" "), "payload.problem"))
    )
    requests_df = traverse_chains(
        selected_attempts_df.select(*request_keys, "link.*"), SCAN_KEYS, _FIRST_REQUEST
    ).select(
        *SCAN_KEYS,
        F.col("step").cast("int").alias("page_no"),
        "payload.response_id",
        "payload.received_at",
        "payload.records",
        error.alias("problem"),
    )
    return ReplayResult(responses_df, stage(requests_df))


def endpoint_usage(responses_df: DataFrame) -> DataFrame:
    """Count scans, requests, retries, errors and records per base URL and endpoint, without replaying the scans."""

    def count_records(body: Column) -> Column:
        results = F.coalesce(
            json_values.member(body, F.col("results_key")),
            json_values.member(body, "data"),
            body,
        )
        return F.when(body.isNotNull(), _length(results))

    response_stats_df = repartition_if_needed(responses_df, "response_id").select(
        "base_url",
        "endpoint",
        "scan_id",
        _is_retryable().alias("retried"),
        let(_parsed_body(), count_records).alias("records"),
    )
    scan_stats_df = response_stats_df.groupBy("base_url", "endpoint", "scan_id").agg(
        F.count_if(~F.col("retried")).alias("requests_made"),
        F.count_if("retried").alias("retries"),
        F.count_if(~F.col("retried") & F.col("records").isNull()).alias("errors"),
        F.sum(F.coalesce("records", F.lit(0))).alias("records_extracted"),
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("requests_made", "retries", "errors", "records_extracted")
    )
    return scan_stats_df.groupBy("base_url", "endpoint").agg(
        F.count("*").alias("scans"), *sum_exprs
    )
