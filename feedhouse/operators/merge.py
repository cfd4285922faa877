"""Upsert logic as transformations of the target and source DataFrames. Nothing here writes data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.columns import column
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.ranking import Order, first_per_key

_INCOMING_COLUMN = "__incoming"


def incoming_column(name: str) -> Column:
    """Reference a source column in an update expression or condition. Unqualified names refer to the target."""
    return F.col(_INCOMING_COLUMN)[name]


def overwrite(columns: Iterable[str]) -> dict[str, Column]:
    """Build updates that overwrite the given columns with their source values, including nulls."""
    return {name: incoming_column(name) for name in columns}


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Check that all key columns are non-null. As in SQL, a key containing a null never matches another."""
    return reduce(and_, (column(key).isNotNull() for key in keys))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Keep the first row per key in the given order. Rows with a null in any key column are all kept."""
    return first_per_key(df.filter(has_non_null_key(keys)), keys, order_by).unionByName(
        df.filter(~has_non_null_key(keys))
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once, with their number of ``occurrences``."""
    counts_df = (
        df.filter(has_non_null_key(keys))
        .groupBy(*map(column, keys))
        .agg(F.count("*").alias("occurrences"))
    )
    return counts_df.filter(F.col("occurrences") > 1)


def update_matches(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    updates: Mapping[str, Column],
    condition: Column | None = None,
) -> DataFrame:
    """Return all target rows, with ``updates`` applied to matched rows. ``source_df`` must have one row per key."""
    incoming_df = source_df.select(
        *map(column, keys), F.struct("*").alias(_INCOMING_COLUMN)
    )
    should_update = F.col(_INCOMING_COLUMN).isNotNull()
    if condition is not None:
        should_update &= condition
    updated_columns = {
        name: F.when(should_update, value).otherwise(column(name))
        for name, value in updates.items()
    }
    return lookup_join(target_df, incoming_df, keys, "left").select(
        *(
            updated_columns.get(name, column(name)).alias(name)
            for name in target_df.columns
        )
    )
