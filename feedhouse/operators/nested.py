"""Flatten, explode and serialize nested columns for flat tables. None of these operations shuffle."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from feedhouse.functions.columns import column, quote, check_name_collisions
from feedhouse.functions.json_values import NESTED_TYPES, encode

Path = tuple[str, ...]


def encode_nested(df: DataFrame) -> DataFrame:
    """Serialize every struct, array, map and variant column to a JSON string, preserving nulls."""
    return df.withColumns(
        {
            field.name: encode(column(field.name))
            for field in df.schema
            if isinstance(field.dataType, NESTED_TYPES)
        }
    )


def _iter_leaf_fields(
    data_type: DataType, path: Path = ()
) -> Iterator[tuple[Path, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(field.dataType, (*path, field.name))
    else:
        yield path, data_type


def _column_at_path(path: Path) -> Column:
    return F.col(".".join(map(quote, path)))


def _is_object_array(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, (StructType, MapType)
    )


def flatten(df: DataFrame, separator: str = "_", prefix: str = "") -> DataFrame:
    """Recursively flatten structs into one column per leaf field, named by its path with an optional ``prefix``.

    Arrays of structs or maps become JSON strings; other arrays are unchanged. Raises if column names collide.
    """
    leaf_types = dict(_iter_leaf_fields(df.schema))
    names = {
        path: separator.join((prefix, *path) if prefix else path) for path in leaf_types
    }
    check_name_collisions((".".join(path), name) for path, name in names.items())
    values = {
        path: (
            encode(_column_at_path(path))
            if _is_object_array(leaf_types[path])
            else _column_at_path(path)
        )
        for path in leaf_types
    }
    return df.select(*(values[path].alias(names[path]) for path in leaf_types))


def normalize_array(
    df: DataFrame, key: str, array_col: str, separator: str = "_"
) -> DataFrame:
    """Explode an array column into a child table with the parent key and each element's flattened fields.

    An empty or null array produces one row with null fields, so every parent key is preserved.
    """
    exploded_df = df.select(
        column(key), F.explode_outer(column(array_col)).alias(array_col)
    )
    paths = [
        path
        for path, _ in _iter_leaf_fields(
            exploded_df.schema[array_col].dataType, (array_col,)
        )
    ]
    names = {path: separator.join(path[1:]) or array_col for path in paths}
    check_name_collisions(
        [(key, key), *((".".join(path), name) for path, name in names.items())]
    )
    return exploded_df.select(
        column(key),
        *(_column_at_path(path).alias(name) for path, name in names.items()),
    )
