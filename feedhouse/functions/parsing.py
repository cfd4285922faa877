"""Strict type conversions that return null for invalid input instead of coercing it or raising.

Spark's built-in casts are too lenient for dirty feeds: they accept '2024' and '12:30' as timestamps and '1d' and
'NaN' as numbers. Strings are therefore validated by regex before casting. Leading and trailing spaces are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from feedhouse.functions.dates import from_epoch_seconds, utc_day
from feedhouse.functions.json_values import NESTED_TYPES, encode

_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_SHORT_INTEGER_PATTERN = r"^ *[+-]?\d{1,18} *\z"
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
_DATETIME_MINUTES_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d"
_DATETIME_SECONDS_PATTERN = _DATETIME_MINUTES_PATTERN + r":\d\d(?:\.\d+)?"
_TZ_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_SHORT_TZ_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def is_number(text: Column) -> Column:
    """Return whether a string is a decimal number with an optional sign, fractional part and exponent."""
    return text.rlike(_NUMBER_PATTERN)


def is_whole_number(text: Column) -> Column:
    """Return whether a string represents an integer that fits in 64 bits, such as '007', '2.0' or '1.5e3'."""
    fraction = F.regexp_extract(text, r"\.(\d*)", 1)
    digits = F.concat(F.regexp_extract(text, r"^ *[+-]?(\d*)", 1), fraction)
    trimmed_length = F.length(F.rtrim(digits, F.lit("0")))
    exponent = F.coalesce(
        F.regexp_extract(text, r"[eE](\S+)", 1).try_cast("double"), F.lit(0)
    )
    is_integral = (trimmed_length == 0) | (
        exponent + F.length(digits) - trimmed_length >= F.length(fraction)
    )
    double_value = text.try_cast("double")
    return (
        F.when(~is_number(text), False)
        .when(text.rlike(_SHORT_INTEGER_PATTERN), True)
        .when(F.rint(double_value) != double_value, False)
        .otherwise(
            is_integral
            & _cast_exact(text, DecimalType(20, 0)).try_cast("bigint").isNotNull()
        )
    )


def _cast_exact(text: Column, target_type: DecimalType) -> Column:
    # Handle zero first, because rescaling a value like 1e-999999999 digit by digit would hang.
    return (
        F.when(text.try_cast("double") == 0, F.lit("0"))
        .otherwise(text)
        .try_cast(target_type)
    )


def cast_number(number: Column, target_type: DataType) -> Column:
    """Cast a number, rounding half away from zero to the target scale. Returns null on overflow."""
    if isinstance(target_type, IntegralType):
        number = number.try_cast(DecimalType(20, 0))
    return number.try_cast(target_type)


def parse_number(text: Column, target_type: DataType) -> Column:
    """Parse a number at full precision and round half away from zero. Returns null on invalid input or overflow."""
    if isinstance(target_type, DecimalType):
        number = _cast_exact(text, target_type)
    elif isinstance(target_type, IntegralType):
        number = _cast_exact(text, DecimalType(20, 0)).try_cast(target_type)
    else:
        number = text.try_cast(target_type)
    return F.when(is_number(text), number)


def parse_time(text: Column, short_forms: bool = True) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, assuming UTC if it has no offset. Returns null if invalid.

    ``short_forms`` also accepts times without seconds and offsets like +02 or +0200.
    """
    text = F.trim(text)
    offset_pattern = _SHORT_TZ_OFFSET_PATTERN if short_forms else _TZ_OFFSET_PATTERN
    iso_text = (
        F.when(text.rlike(_DATETIME_SECONDS_PATTERN + offset_pattern + r"\z"), text)
        .when(text.rlike(_DATETIME_SECONDS_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(_DATE_PATTERN + r"\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    if short_forms:
        minutes_tz_pattern = f"({_DATETIME_MINUTES_PATTERN})({offset_pattern})\\z"
        iso_text = iso_text.when(
            text.rlike(_DATETIME_MINUTES_PATTERN + r"\z"), F.concat(text, F.lit(":00Z"))
        )
        iso_text = iso_text.when(
            text.rlike(minutes_tz_pattern),
            F.regexp_replace(text, minutes_tz_pattern, "$1:00$2"),
        )
    return iso_text.try_cast(TimestampType())


def parse_text(text: Column, target_type: DataType) -> Column:
    """Parse a string as the target type, or return null if it is invalid."""
    if isinstance(target_type, NumericType):
        return parse_number(text, target_type)
    if isinstance(target_type, TimestampType):
        return parse_time(text)
    if isinstance(target_type, DateType):
        return utc_day(parse_time(text))
    if isinstance(target_type, BooleanType):
        return F.when(
            text.rlike(r"(?i)^ *(?:true|false) *\z"), text.try_cast(target_type)
        )
    if isinstance(target_type, NESTED_TYPES):
        return F.from_json(text, target_type)
    return text.try_cast(target_type)


def cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value for loading into a column of the target type, or return null if it cannot be converted."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        return parse_text(value, target_type)
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return cast_number(value, target_type)
    if isinstance(source_type, NumericType) and isinstance(target_type, TimestampType):
        return from_epoch_seconds(value)
    if isinstance(source_type, (DateType, TimestampNTZType)) and isinstance(
        target_type, TimestampType
    ):
        return parse_time(value.cast("string"))
    if isinstance(source_type, TimestampType) and isinstance(target_type, DateType):
        return utc_day(value)
    if isinstance(source_type, NESTED_TYPES) and isinstance(target_type, StringType):
        return encode(value)
    return value.try_cast(target_type)
