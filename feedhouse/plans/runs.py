"""Transform a feed's landed pages into cleaned, typed rows, processing multiple runs in one batch.

Sparse field detection and validation apply at the run level. They use a single aggregation over all records
and a join back, which avoids looping over runs or collecting a run into a single task.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedhouse.functions import json_values
from feedhouse.functions.columns import exceeds_fraction, let, standard_name_of
from feedhouse.functions.dates import from_epoch_seconds
from feedhouse.functions.json_values import is_object, member
from feedhouse.functions.parsing import parse_number, parse_text
from feedhouse.model import Field
from feedhouse.operators.cleaning import default_fill_value
from feedhouse.operators.joins import lookup_join
from feedhouse.plans.feeds import PLACEHOLDER_PATTERN, Feed
from feedhouse.sources.paging import extract_record_trees, extract_results
from feedhouse.warehouse.tables import NOW

PAGE_OPTIONS = ("pagination_type", "results_key")


def filter_feed_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return the landed pages that match the feed's endpoint."""
    endpoint = F.col("endpoint")
    if feed.endpoint_column is None:
        return pages.filter(endpoint == feed.endpoint)
    prefix = PLACEHOLDER_PATTERN.split(feed.endpoint)[0]
    return pages.filter(
        endpoint.startswith(prefix) & endpoint.rlike(_endpoint_pattern(feed))
    )


def extract_endpoint_parameter(feed: Feed) -> Column:
    """Extract the value of the feed's placeholder from a page's ``endpoint``."""
    return F.regexp_extract("endpoint", _endpoint_pattern(feed), 1)


def _endpoint_pattern(feed: Feed) -> str:
    prefix, _, suffix = PLACEHOLDER_PATTERN.split(feed.endpoint)
    return rf"(?s)^{re.escape(prefix)}(.*){re.escape(suffix)}\z"


def _extract_records(page: Column, feed: Feed) -> Column:
    """Extract a page's records as JSON trees, or null if the page does not match the feed's structure."""

    def unwrap(record: Column) -> Column:
        return let(
            member(record, feed.wrapper),
            lambda inner: F.when(is_object(inner), inner).otherwise(record),
        )

    if feed.any_shape or feed.results_key is None:
        items = (
            extract_record_trees(page) if feed.any_shape else json_values.items(page)
        )
        results = let(items, lambda trees: F.when(F.forall(trees, is_object), trees))
    elif feed.single_record:
        results = F.when(
            is_object(page), F.array(F.coalesce(member(page, feed.results_key), page))
        )
    else:
        items = json_values.items(
            F.coalesce(member(page, feed.results_key), extract_results(page))
        )
        results = F.when(is_object(page), F.coalesce(items, F.array()))
    records = F.filter(
        json_values.traverse_path(results, feed.record_path, as_nodes=False), is_object
    )
    return F.transform(records, unwrap) if feed.wrapper else records


def explode_records(pages: DataFrame, feed: Feed) -> DataFrame:
    """Parse each page once and explode it into rows with a ``record`` JSON tree and a zero-based ``pos``.

    A malformed page yields one row with a position and a null record; for an empty page, both are null. Pages may
    override the feed's ``pagination_type`` and ``results_key``.
    """
    options = {
        name: F.lit(getattr(feed, name)).cast("string")
        for name in PAGE_OPTIONS
        if name not in pages.columns
    }
    records = let(
        json_values.parse(F.col("raw_payload")),
        lambda page: _extract_records(page, feed),
    )
    exploded = F.posexplode_outer(F.coalesce(records, F.array(F.lit(None)))).alias(
        "pos", "record"
    )
    return (
        pages.withColumns(options)
        .withColumnRenamed("id", "page_id")
        .select("*", exploded)
        .drop("raw_payload")
    )


def _known_field_names(feed: Feed) -> list[str]:
    return list(dict.fromkeys(feed.record_fields.values()))


def _normalize_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Normalize the keys of each ``record`` and collect unknown or potentially colliding fields in ``others``."""
    record = F.col("record")
    entry_type = "array<struct<path string, name string, text string>>"
    if not (feed.flatten or feed.standardize_names):
        # Almost no value casts to this type, so the keys are extracted without copying the values.
        keys = F.map_keys(record.try_cast("map<string,array<boolean>>"))
        unknown = F.array_except(keys, _string_array_literal(_known_field_names(feed)))
        others = let(
            record.try_cast("map<string,string>"),
            lambda texts: F.transform(
                "unknown", lambda key: F.struct(key, key, texts[key])
            ).cast(entry_type),
        )
        return records.withColumn("unknown", unknown).withColumn(
            "others", F.when(F.size("unknown") > 0, others)
        )
    entries = (
        json_values.flatten_object(record)
        if feed.flatten
        else F.map_entries(json_values.members(record))
    )
    paths = F.col("entries.key")
    trees = F.col("entries.value")
    names = F.transform(paths, standard_name_of) if feed.standardize_names else paths
    # A name collision fails the run, so it does not matter which duplicate is kept.
    unique = F.filter(
        F.arrays_zip("names", trees),
        lambda entry, i: F.array_position("names", entry["names"]) == i + 1,
    )
    named = records.withColumn("entries", entries).withColumns(
        {"paths": paths, "names": names}
    )
    others = F.arrays_zip("paths", "names", trees.cast("array<string>")).cast(
        entry_type
    )
    return named.withColumns(
        {"others": others, "record": F.to_variant_object(F.map_from_entries(unique))}
    )


def _extract_field_tree(target: Field, feed: Feed) -> Column:
    return reduce(member, feed.key_path(target), F.col("record"))


def _extract_field_text(target: Field, feed: Feed) -> Column:
    """Extract a field's value as a string for type conversion, or null if it is missing."""
    name, *subpath = feed.key_path(target)
    text = (
        _extract_field_tree(target, feed).cast("string")
        if subpath
        else F.col("sent")[name]
    )
    is_numeric = (
        isinstance(target.data_type, NumericType) or target.name in feed.epoch_columns
    )
    if not target.holds_json and (feed.quoted_numbers or not is_numeric):
        return text
    return F.when(text.isNotNull(), F.to_json(_extract_field_tree(target, feed)))


def _with_typed_row(records: DataFrame, feed: Feed) -> DataFrame:
    """Add two structs with one field per column: ``text`` for raw strings and ``row`` for typed values.

    Columns of the same type share one conversion, which keeps the query plan and generated code small.
    """

    def convert(target: Field, text: Column) -> Column:
        if target.name in feed.epoch_columns:
            return from_epoch_seconds(parse_number(text, DoubleType()))
        return parse_text(text, target.data_type)

    schema = StructType(
        [StructField(name, StringType()) for name in _known_field_names(feed)]
    )
    texts = {target: _extract_field_text(target, feed) for target in feed.record_fields}
    if feed.endpoint_column:
        texts[feed.target.field(feed.endpoint_column)] = extract_endpoint_parameter(
            feed
        )
    targets_by_type = defaultdict(list)
    converted = {}
    values = {}
    for target in texts:
        targets_by_type[target.data_type, target.name in feed.epoch_columns].append(
            target
        )
    for group_id, targets in enumerate(targets_by_type.values()):
        text_array = F.array(*(F.col("text")[target.name] for target in targets))
        converted[f"converted_{group_id}"] = F.transform(
            text_array, partial(convert, targets[0])
        )
        values |= {
            target: F.col(f"converted_{group_id}")[i].alias(target.name)
            for i, target in enumerate(targets)
        }
    return (
        records.withColumn("sent", F.col("record").try_cast(schema))
        .withColumn(
            "text",
            F.struct(*(text.alias(target.name) for target, text in texts.items())),
        )
        .withColumns(converted)
        .withColumn("row", F.struct(*map(values.get, texts), *feed.page_columns))
    )


def _is_invalid_value(target: Field, feed: Feed) -> Column:
    """Check whether a value is invalid for its column. Unparseable optional timestamps just become null."""
    text = F.col("text")[target.name]
    value = F.col("row")[target.name]
    if isinstance(target.data_type, TimestampType) and not target.required:
        return F.lit(False)
    if not isinstance(target.data_type, StringType):
        return text.isNotNull() & value.isNull()
    is_too_long = F.length(value) > F.lit(target.max_length)
    if feed.nested_text or target.holds_json or target.name == feed.endpoint_column:
        return is_too_long
    return (
        is_too_long
        | text.rlike(r"^[\[{]")
        & json_values.string(_extract_field_tree(target, feed)).isNull()
    )


def _page_error(feed: Feed) -> Column:
    error = F.when(F.col("record").isNull(), "is not the JSON that was expected")
    if feed.flatten:
        duplicate_paths = F.filter(
            "paths", lambda path, index: F.array_position("paths", path) <= index
        )
        error = F.coalesce(
            error,
            F.concat(F.lit("has fields that collide as "), F.get(duplicate_paths, 0)),
        )
    if feed.endpoint_column:
        is_invalid = _is_invalid_value(feed.target.field(feed.endpoint_column), feed)
        error = F.coalesce(
            error,
            F.when(
                is_invalid, f"has an endpoint that does not fit {feed.endpoint_column}"
            ),
        )
    return F.when(
        F.col("pos").isNotNull(), F.concat(F.lit("page "), "page_id", F.lit(" "), error)
    )


def read_records(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record, plus one per page without records. Pages must include their run's ``job_id``.

    ``row`` holds the values cast to the target's types. ``missing`` and ``unfit`` list the known fields that are
    missing or invalid, and ``marks`` has a hash for every known field, in order. ``others`` holds the ``path``,
    ``name`` and hash (``mark``) of the remaining fields. A hash is null for a missing value, and 0 if the value
    equals a null fill value or another field is renamed to replace this one.
    """
    known = _known_field_names(feed)
    fill_values = ["", "0"] if feed.fill_nulls else []
    replaced = [
        column
        for column, name in feed.field_names.items()
        if isinstance(name, str) and column not in known
    ]

    def hash_field(name: Column, text: Column) -> Column:
        return F.when(text.isin(fill_values) | name.isin(replaced), 0).when(
            text.isNotNull(), F.xxhash64(name, text)
        )

    def replace_text_with_hash(entry: Column) -> Column:
        return entry.withField(
            "mark", hash_field(entry["name"], entry["text"])
        ).dropFields("text")

    raw_values = F.array(*(F.col("sent")[name] for name in known))
    invalid = F.array(
        *(
            F.when(_is_invalid_value(target, feed), name)
            for target, name in feed.record_fields.items()
        )
    )
    parsed = _with_typed_row(
        _normalize_fields(explode_records(pages, feed), feed), feed
    ).select(
        "job_id",
        "extracted_at",
        "page_id",
        "pos",
        "row",
        F.zip_with(_string_array_literal(known), raw_values, hash_field).alias("marks"),
        F.transform("others", replace_text_with_hash).alias("others"),
        F.array_compact(invalid).alias("unfit"),
        _page_error(feed).alias("page_problem"),
    )
    return parsed.withColumn(
        "missing",
        F.filter(_string_array_literal(known), lambda _, i: F.col("marks")[i].isNull()),
    )


def compute_field_usage(records: DataFrame, feed: Feed) -> DataFrame:
    """Compute the non-null count (``present``) and any ``collision`` or ``misfit`` error per run and field ``name``.

    Known fields are pre-aggregated over records with the same missing and invalid fields.
    """
    counts = records.groupBy("job_id", "missing", "unfit").agg(
        F.count("*").alias("n"), F.min("page_id").alias("page")
    )
    name = F.col("name")
    known = counts.withColumn(
        "name", F.explode(_string_array_literal(_known_field_names(feed)))
    ).select(
        "job_id",
        "name",
        F.when(F.array_contains("missing", name), 0)
        .otherwise(F.col("n"))
        .alias("present"),
        F.when(F.array_contains("unfit", name), F.col("page")).alias("unfit_page"),
    )
    is_present = F.col("mark").isNotNull() & ~name.isin(_known_field_names(feed))
    others = records.select("job_id", F.inline("others")).withColumn(
        "present", is_present.cast("bigint")
    )
    first, last = F.min("path"), F.max("path")
    return (
        known.unionByName(others, allowMissingColumns=True)
        .groupBy("job_id", "name")
        .agg(
            F.sum("present").alias("present"),
            F.when(
                first < last,
                F.format_string("fields '%s' and '%s' collide", first, last),
            ).alias("collision"),
            F.concat(
                "name", F.lit(" does not fit its column on page "), F.min("unfit_page")
            ).alias("misfit"),
        )
    )


def validate_runs(records: DataFrame, usage: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per run with its ``records`` count, any validation ``error`` and its field sparsity results.

    ``dropped`` lists the known fields that are too sparse, and ``extras`` the unknown fields dense enough to keep.
    ``extras`` stays small however much the records' schemas vary, as each must occur in a fixed fraction of records.
    """
    known = _known_field_names(feed)
    is_known = F.col("name").isin(known)
    count = F.col("records")
    present = F.col("present")
    is_dense = ~exceeds_fraction(count - present, count, feed.null_threshold)
    should_validate = is_dense | feed.check_sparse
    totals = records.groupBy("job_id").agg(
        F.count("pos").alias("records"), F.min("page_problem").alias("page_problem")
    )
    runs = (
        totals.join(usage, "job_id", "left")
        .groupBy(*totals.columns)
        .agg(
            F.collect_list(F.when(is_known & is_dense, F.col("name"))).alias("dense"),
            F.collect_list(F.when(is_known & (present == count), F.col("name"))).alias(
                "complete"
            ),
            F.collect_list(
                F.when(~is_known & is_dense & feed.drops_sparse_fields, F.col("name"))
            ).alias("extras"),
            F.coalesce(
                F.min("collision"), F.min(F.when(should_validate, F.col("misfit")))
            ).alias("field_problem"),
        )
        .withColumn(
            "dropped",
            F.array_except(
                _string_array_literal(known if feed.drops_sparse_fields else []),
                "dense",
            ),
        )
    )

    def has_unfilled_nulls(target: Field, name: str) -> Column:
        if _null_fill_value(target, feed) is None:
            return ~F.array_contains("complete", name)
        return F.array_contains("dropped", name)

    required_field_errors = [
        F.when(
            (count > 0) & has_unfilled_nulls(target, name),
            f"{name} is required but missing",
        )
        for target, name in feed.record_fields.items()
        if target.required
    ]
    error = F.coalesce("page_problem", "field_problem", *required_field_errors)
    return runs.select("job_id", "records", "dropped", "extras", error.alias("error"))


def _string_array_literal(values: list[str]) -> Column:
    """Build a string array literal in a single call instead of one per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def _null_fill_value(target: Field, feed: Feed) -> Column | None:
    return (
        default_fill_value(target.data_type)
        if feed.fill_nulls and not target.holds_json
        else None
    )


def _default_value(target: Field) -> Column:
    """Return a column's default, using the run's extraction timestamp for ``NOW``.

    This lets a resumed load rebuild identical rows and recognize those it already wrote.
    """
    return (
        F.col("extracted_at")
        if target.default == NOW
        else F.expr(target.default or "NULL").cast(target.data_type)
    )


def _render_template(template: str, values: dict[str, Column]) -> Column:
    tokens = PLACEHOLDER_PATTERN.split(template)
    parts = (
        values[token].cast("string") if index % 2 else F.lit(token)
        for index, token in enumerate(tokens)
    )
    return F.concat(*parts)


def _fingerprint(feed: Feed) -> Column:
    """Build an order-independent hash of the retained fields' raw values, to distinguish records with equal rows."""
    if feed.duplicates != "same_record":
        return F.lit(0)
    known = _string_array_literal(_known_field_names(feed))

    def is_extra(entry: Column) -> Column:
        name = entry["name"]
        return (
            F.array_contains("extras", name)
            if feed.drops_sparse_fields
            else ~F.array_contains(known, name)
        )

    # Include the dropped fields' hashes a second time so that they cancel out under XOR.
    dropped = F.transform(
        "dropped",
        lambda name: F.element_at("marks", F.array_position(known, name).cast("int")),
    )
    hashes = F.concat(
        "marks", dropped, F.coalesce(F.filter("others", is_extra)["mark"], F.array())
    )
    return F.aggregate(
        hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(F.zeroifnull(x))
    )


def clean_records(
    records: DataFrame, validation_results: DataFrame, feed: Feed
) -> DataFrame:
    """Return the records of valid runs, each with its final target ``row`` and a ``fingerprint``."""
    values = {name: F.col("row")[name] for name in records.schema["row"].dataType.names}
    for target, name in feed.record_fields.items():
        fill_value = _null_fill_value(target, feed)
        filled = (
            values[target.name]
            if fill_value is None
            else F.coalesce(values[target.name], fill_value)
        )
        values[target.name] = F.when(
            F.array_contains("dropped", name), _default_value(target)
        ).otherwise(filled)
    values |= {
        name: _render_template(template, values)
        for name, template in feed.templates.items()
    }
    values["_extracted_at"] = F.col("extracted_at")
    valid_runs = validation_results.filter(F.col("error").isNull()).select(
        "job_id", "dropped", "extras"
    )
    return lookup_join(
        records.filter(F.col("pos").isNotNull()), valid_runs, ["job_id"]
    ).select(
        "job_id",
        "page_id",
        "pos",
        "dropped",
        F.struct(*(value.alias(name) for name, value in values.items())).alias("row"),
        _fingerprint(feed).alias("fingerprint"),
    )


def deduplicate_records(cleaned: DataFrame, feed: Feed) -> DataFrame:
    """Apply the feed's deduplication policy and return each remaining record's ``job_id`` and ``row``."""
    records = cleaned.select("job_id", "fingerprint", "row")
    return (records if feed.duplicates == "keep" else records.distinct()).drop(
        "fingerprint"
    )


def get_latest_per_key(cleaned: DataFrame, feed: Feed) -> DataFrame:
    """Return one ``row`` per conflict key, equivalent to upserting the records sequentially.

    Each column comes from the key's latest record whose run retained the field. ``dropped`` lists the fields
    dropped by all of the key's runs. Records with a null key column are never merged.
    """
    row = F.col("row")
    key = [row[name].alias(name) for name in feed.conflict_columns]
    arrival_order = F.struct(row["_extracted_at"], "page_id", "pos")
    null_key_id = F.coalesce(
        *(F.when(row[name].isNull(), arrival_order) for name in feed.conflict_columns)
    )
    droppable = {
        target.name: name
        for target, name in feed.record_fields.items()
        if feed.drops_sparse_fields
    }

    def get_latest_value(column: str) -> Column:
        is_retained = (
            ~F.array_contains("dropped", droppable[column])
            if column in droppable
            else F.lit(True)
        )
        return F.max_by(row[column], F.struct(is_retained, arrival_order)).alias(column)

    always_dropped = (
        F.when(F.bool_and(F.array_contains("dropped", name)), name)
        for name in droppable.values()
    )
    return cleaned.groupBy(F.struct(*key, null_key_id).alias("key")).agg(
        F.struct(*map(get_latest_value, cleaned.schema["row"].dataType.names)).alias(
            "row"
        ),
        F.array_compact(F.array(*always_dropped).cast("array<string>")).alias(
            "dropped"
        ),
    )
