"""Helpers for columns whose names and types are only known at run time."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from fractions import Fraction
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

Count = TypeVar("Count", int, Column)

_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]+"


def quote(name: str) -> str:
    """Quote a name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if the name contains dots."""
    return F.col(quote(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def is_missing(field: StructField) -> Column:
    """Return whether a top-level column is null or, for floating-point types, NaN."""
    value = column(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def exceeds_fraction(count: Count, total: Count, threshold: float) -> bool | Column:
    """Check ``count > total * threshold`` using integer arithmetic, so that 19 of 20 does not exceed 95%."""
    ratio = Fraction(threshold).limit_denominator(100_000)
    return count * ratio.denominator > total * ratio.numerator


def standard_name(name: str) -> str:
    """Lowercase a name, replace each run of characters outside a-z and 0-9 with '_', and strip outer underscores."""
    return re.sub(_NON_ALPHANUMERIC_PATTERN, "_", name.lower()).strip("_")


def standard_name_of(name: Column) -> Column:
    """Apply the :func:`standard_name` normalisation to a column of names, such as JSON keys."""
    return F.btrim(
        F.regexp_replace(F.lower(name), _NON_ALPHANUMERIC_PATTERN, "_"), F.lit("_")
    )


def check_name_collisions(renames: Iterable[tuple[str, str]]) -> None:
    """Raise ``ValueError`` if two ``(old, new)`` pairs have the same new name, ignoring case as Spark does."""
    source_names = defaultdict(list)
    for old, new in renames:
        source_names[new.lower()].append(old)
    collisions = [
        f"{old_names} would all be {new!r}"
        for new, old_names in source_names.items()
        if len(old_names) > 1
    ]
    if collisions:
        raise ValueError("column names collide: " + "; ".join(collisions))
