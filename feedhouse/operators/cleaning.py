"""Schema-agnostic cleaning of raw tables.

Steps whose output schema depends on the data profile all columns in a single aggregation, then build a
projection from the per-column statistics. No step runs a job per column.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from feedhouse.functions.columns import (
    column,
    exceeds_fraction,
    is_missing,
    check_name_collisions,
    standard_name,
)
from feedhouse.functions.dates import (
    MAX_EPOCH_SECONDS,
    MIN_EPOCH_SECONDS,
    from_epoch_seconds,
)
from feedhouse.functions.json_values import encode
from feedhouse.functions.parsing import (
    is_number,
    is_whole_number,
    parse_number,
    parse_time,
)
from feedhouse.operators.nested import encode_nested
from feedhouse.session import checkpoint

NULL_THRESHOLD = 0.95
PARSE_THRESHOLD = 0.8
EXTRACTED_AT_COLUMN = "_extracted_at"


class ColumnSparsity(NamedTuple):
    """A column's missing-value count, and whether it is low enough to keep the column."""

    column_name: str
    total_rows: int
    missing: int
    kept: bool


def _fields(
    df: DataFrame, type_class: type[DataType], skip: Collection[str]
) -> list[StructField]:
    return [
        field
        for field in df.schema
        if isinstance(field.dataType, type_class) and field.name not in skip
    ]


def standardize_names(df: DataFrame) -> DataFrame:
    """Rename all columns to snake_case, raising an error if the new names collide."""
    names = [standard_name(name) for name in df.columns]
    check_name_collisions(zip(df.columns, names))
    return df.toDF(*names)


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring any that are absent. A renamed column replaces an existing one with the target name."""
    applicable_renames = {old: new for old, new in renames.items() if old in df.columns}
    retained_columns = [
        name
        for name in df.columns
        if name in applicable_renames or name not in applicable_renames.values()
    ]
    return df.select(
        *(
            column(name).alias(applicable_renames.get(name, name))
            for name in retained_columns
        )
    )


def measure_sparsity(
    df: DataFrame, threshold: float = NULL_THRESHOLD
) -> list[ColumnSparsity]:
    """Count each column's null or NaN values, marking it as kept unless their fraction exceeds ``threshold``."""
    total_rows, *missing_counts = df.agg(
        F.count("*"), *(F.count_if(is_missing(field)) for field in df.schema)
    ).first()
    return [
        ColumnSparsity(
            name, total_rows, count, not exceeds_fraction(count, total_rows, threshold)
        )
        for name, count in zip(df.columns, missing_counts)
    ]


def select_retained_columns(
    df: DataFrame, sparsity_stats: list[ColumnSparsity]
) -> DataFrame:
    """Select the columns that :func:`measure_sparsity` marked as kept."""
    return df.select(
        *(column(stats.column_name) for stats in sparsity_stats if stats.kept)
    )


def drop_sparse_columns(df: DataFrame, threshold: float = NULL_THRESHOLD) -> DataFrame:
    """Drop the columns that are null or NaN in strictly more than ``threshold`` of the rows."""
    return select_retained_columns(df, measure_sparsity(df, threshold))


def default_fill_value(data_type: DataType) -> Column | None:
    """Return the fill value for a type: 0 for numbers, '' for strings and None for other types."""
    if isinstance(data_type, NumericType):
        return F.lit(0).cast(data_type)
    return F.lit("") if isinstance(data_type, StringType) else None


def fill_nulls(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Fill missing top-level numbers with 0 and missing strings with ''. Other types are unchanged."""
    fillable_fields = _fields(df, NumericType, skip) + _fields(df, StringType, skip)
    return df.withColumns(
        {
            field.name: F.when(
                is_missing(field), default_fill_value(field.dataType)
            ).otherwise(column(field.name))
            for field in fillable_fields
        }
    )


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _with_sorted_maps(value: Column, data_type: DataType) -> Column:
    if _is_comparable(data_type) or isinstance(data_type, VariantType):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _with_sorted_maps(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        keys = F.array_sort(F.map_keys(value))
        values = F.transform(
            keys, lambda key: _with_sorted_maps(value[key], data_type.valueType)
        )
        return F.map_from_arrays(keys, values)
    fields = (
        _with_sorted_maps(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return F.when(value.isNotNull(), F.struct(*fields))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows and encode nested values as JSON strings.

    Spark cannot compare maps and variants, so those are encoded first, with sorted keys. All other columns
    are compared by value and only encoded after deduplication.
    """
    json_columns = {
        field.name: encode(_with_sorted_maps(column(field.name), field.dataType))
        for field in df.schema
        if not _is_comparable(field.dataType)
    }
    return encode_nested(df.withColumns(json_columns).distinct())


def drop_reloaded_rows(
    df: DataFrame, key: str = "id", ignored_columns: Collection[str] = ("_loaded_at",)
) -> DataFrame:
    """Deduplicate rows that differ only in their unique ``key`` and ``ignored_columns``, keeping the lowest key.

    Adds ``copies``, the number of rows in each duplicate group, including the retained row.
    """
    dedup_columns = [
        column(name)
        for name in df.columns
        if name != key and name not in ignored_columns
    ]
    deduplicated_df = df.groupBy(*dedup_columns).agg(
        F.min(column(key)).alias(key),
        *(F.min_by(column(name), column(key)).alias(name) for name in ignored_columns),
        F.count("*").alias("copies"),
    )
    return deduplicated_df.select(*map(column, df.columns), "copies")


def detect_column_types(
    df: DataFrame, threshold: float = PARSE_THRESHOLD, skip: Collection[str] = ()
) -> dict[str, DataType]:
    """Infer timestamp or numeric types for string columns, trying timestamps first.

    A type is inferred if strictly more than ``threshold`` of the non-null values parse as that type.
    """
    names = [field.name for field in _fields(df, StringType, skip)]
    text = F.col("text")
    parse_counts = (
        df.select(
            F.posexplode(F.array(*map(column, names)).cast("array<string>")).alias(
                "position", "text"
            )
        )
        .filter(text.isNotNull())
        .groupBy("position")
        .agg(
            F.count("*").alias("texts"),
            F.count(parse_time(text, short_forms=False)).alias("times"),
            F.count_if(is_number(text)).alias("numbers"),
            F.count_if(is_whole_number(text)).alias("whole"),
        )
    )
    inferred_types: dict[str, DataType] = {}
    for counts in parse_counts.collect():
        if exceeds_fraction(counts.times, counts.texts, threshold):
            inferred_types[names[counts.position]] = TimestampType()
        elif exceeds_fraction(counts.numbers, counts.texts, threshold):
            inferred_types[names[counts.position]] = (
                LongType() if counts.whole == counts.numbers else DoubleType()
            )
    return inferred_types


def cast_inferred_types(
    df: DataFrame, threshold: float = PARSE_THRESHOLD, skip: Collection[str] = ()
) -> DataFrame:
    """Cast columns to the types inferred by :func:`detect_column_types`. Unparseable values become null."""

    def parse_as(text: Column, target_type: DataType) -> Column:
        return (
            parse_time(text, short_forms=False)
            if target_type == TimestampType()
            else parse_number(text, target_type)
        )

    inferred_types = detect_column_types(df, threshold, skip)
    return df.withColumns(
        {
            name: parse_as(column(name), target_type)
            for name, target_type in inferred_types.items()
        }
    )


def convert_epoch_columns(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Convert numeric columns to timestamps if they have non-missing values and all are plausible epoch seconds."""

    def all_in_epoch_range(field: StructField) -> Column:
        value = column(field.name)
        return F.bool_and(
            F.when(
                ~is_missing(field),
                (value > MIN_EPOCH_SECONDS) & (value < MAX_EPOCH_SECONDS),
            )
        )

    numeric_fields = _fields(df, NumericType, skip)
    epoch_flags = (
        df.agg(*map(all_in_epoch_range, numeric_fields)).first()
        if numeric_fields
        else ()
    )
    epoch_columns = [
        field.name for field, is_epoch in zip(numeric_fields, epoch_flags) if is_epoch
    ]
    return df.withColumns(
        {name: from_epoch_seconds(column(name)) for name in epoch_columns}
    )


def add_extraction_timestamp(
    df: DataFrame,
    extracted_at: datetime | None = None,
    timestamp_column: str = EXTRACTED_AT_COLUMN,
) -> DataFrame:
    """Add or overwrite the extraction timestamp (default: now). The value is constant across rows and actions."""
    return df.withColumn(timestamp_column, F.lit(extracted_at or datetime.now(UTC)))


def clean(
    df: DataFrame,
    drop_duplicates: bool = True,
    null_threshold: float = NULL_THRESHOLD,
    extracted_at: datetime | None = None,
    timestamp_column: str = EXTRACTED_AT_COLUMN,
) -> DataFrame:
    """Standardise names, drop sparse columns, fill nulls, deduplicate, infer types and add a timestamp, in that order.

    An empty DataFrame is returned unchanged.
    """
    if df.isEmpty():
        return df
    cleaned_df = fill_nulls(drop_sparse_columns(standardize_names(df), null_threshold))
    non_string_columns = [
        field.name
        for field in cleaned_df.schema
        if not isinstance(field.dataType, StringType)
    ]
    if drop_duplicates:
        cleaned_df = checkpoint(drop_duplicate_rows(cleaned_df))
    return add_extraction_timestamp(
        cast_inferred_types(cleaned_df, skip=non_string_columns),
        extracted_at,
        timestamp_column,
    )
