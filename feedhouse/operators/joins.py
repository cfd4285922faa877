"""Many-to-one joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from feedhouse.functions.columns import column
from feedhouse.operators.sizing import fits_broadcast

# Keys with at least this fraction of the rows are salted. Adaptive query execution handles the remaining skew.
HOT_KEY_FRACTION = 0.01
# A sketch of this size overestimates a key's fraction by at most HOT_KEY_FRACTION / 3, so every hot key is reported.
TRACKED_KEYS, REPORTED_KEYS = 750, 200
# Salt buckets are hashed to partitions, so an even distribution needs more buckets than partitions.
SALT_BUCKETS_PER_PARTITION = 4
MIN_SALT_BUCKETS = 256

_SALT_COLUMN = "__salt"


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key."""
    return max(
        SALT_BUCKETS_PER_PARTITION
        * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MIN_SALT_BUCKETS,
    )


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    return not isinstance(data_type, (ArrayType, MapType, VariantType))


def _find_hot_keys(df: DataFrame, key: Column) -> list[int]:
    """Find keys with roughly ``HOT_KEY_FRACTION`` of the rows or more, in one pass with a fixed-size sketch."""
    sketch = F.expr(f"approx_top_k(key, {REPORTED_KEYS}, {TRACKED_KEYS})")
    top_keys, total_rows = df.select(key.alias("key")).agg(sketch, F.count("*")).first()
    return [
        value for value, count in top_keys if count >= HOT_KEY_FRACTION * total_rows
    ]


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys on both sides of a join, and return both DataFrames and the join keys.

    The inputs are unchanged if either can be broadcast or ``df`` has no hot keys, which preserves any existing
    partitioning by the keys. Rows with hot keys are salted across all shuffle partitions, and only their matches in
    ``lookup_df`` are replicated per salt. The salt is a hash of the row, so it is deterministic across task retries.
    """
    if fits_broadcast(lookup_df) or fits_broadcast(df):
        return df, lookup_df, list(keys)
    key_hash = F.xxhash64(
        *(column(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    if not (hot_keys := _find_hot_keys(df, key_hash)):
        return df, lookup_df, list(keys)
    is_hot = key_hash.isin(hot_keys)
    num_buckets = get_salt_bucket_count(df.sparkSession)
    hashable_columns = [
        column(field.name) for field in df.schema if _is_hashable(field.dataType)
    ]
    salt = F.when(
        is_hot, F.pmod(F.hash(key_hash, *hashable_columns), F.lit(num_buckets))
    ).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    )
    return (
        df.withColumn(_SALT_COLUMN, salt),
        lookup_df.withColumn(_SALT_COLUMN, exploded_salts),
        [*keys, _SALT_COLUMN],
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'."""
    df, lookup_df, join_keys = salt_hot_keys(df, lookup_df, keys)
    return df.join(lookup_df, join_keys, how).drop(_SALT_COLUMN)


def _filter_by_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    other_df = other_df.select(*(column(key).alias(f"__other_{key}") for key in keys))
    key_pairs = [(column(key), column(f"__other_{key}")) for key in keys]
    return df.join(
        other_df,
        [
            left.eqNullSafe(right) if nulls_match else left == right
            for left, right in key_pairs
        ],
        how,
    )


def anti_join(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. Null keys only match if ``nulls_match`` is set.

    If ``df`` is small and ``existing_df`` is large, a broadcast semi join runs first to avoid shuffling the large side.
    """
    existing_keys = existing_df.select(*map(column, keys))
    if not fits_broadcast(existing_keys) and fits_broadcast(
        df.select(*map(column, keys))
    ):
        existing_keys = _filter_by_join(
            existing_keys, df, keys, "left_semi", nulls_match
        )
    df, existing_keys, join_keys = salt_hot_keys(df, existing_keys.distinct(), keys)
    return _filter_by_join(df, existing_keys, join_keys, "left_anti", nulls_match).drop(
        _SALT_COLUMN
    )
