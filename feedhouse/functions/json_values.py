"""Helpers for reading semi-structured JSON without a schema.

A *tree* is a Spark variant. Unlike a struct, it distinguishes a missing key (SQL null) from a JSON null and a
numeric string from a number, but it does not preserve key order or number formatting. When the raw JSON text
is also needed, a *node* holds both: ``struct<tree variant, text string>``.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from feedhouse.functions.columns import let

NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)

_END_SENTINEL = "feedhouse_end_of_document"
_TO_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode(value: Column) -> Column:
    """Serialise a nested value to compact JSON, preserving null fields and microsecond precision."""
    return F.to_json(value, _TO_JSON_OPTIONS)


def parse(text: Column, as_type: str = "variant", path: str = "") -> Column:
    """Parse a JSON document, optionally extract a ``path`` like '[0]', and cast to ``as_type``; null if malformed.

    Spark's parser stops after the first value and ignores trailing content. To detect that content, the text
    is parsed as the first element of an array, with a sentinel as the second.
    """

    def unwrap(wrapped: Column) -> Column:
        has_sentinel = F.try_variant_get(
            wrapped, f"$[1].{_END_SENTINEL}", "variant"
        ).isNotNull()
        return F.when(has_sentinel, F.try_variant_get(wrapped, f"$[0]{path}", as_type))

    return let(
        F.try_parse_json(
            F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":0}}]'))
        ),
        unwrap,
    )


def is_object(tree: Column) -> Column:
    """Return whether a variant is a JSON object. The result is never null."""
    return tree.try_cast("struct<>").isNotNull()


def length(tree: Column) -> Column:
    """Return the length of a JSON array, or null for any other type."""
    # Almost no element can be cast to this type, which avoids copying the elements.
    return F.array_size(tree.try_cast("array<array<boolean>>"))


def is_array(tree: Column) -> Column:
    """Return whether a variant is a JSON array. The result is never null."""
    return length(tree).isNotNull()


def kind(tree: Column) -> Column:
    """Return 'object', 'array', 'string', 'boolean' or 'number', or null for a JSON null or missing value."""
    return (
        F.when(tree.isNull() | F.is_variant_null(tree), None)
        .when(is_object(tree), "object")
        .when(is_array(tree), "array")
        .when(F.schema_of_variant(tree) == "STRING", "string")
        .when(F.schema_of_variant(tree) == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def items(tree: Column) -> Column:
    """Return the elements of a JSON array as variants, or null for any other type."""
    return tree.try_cast("array<variant>")


def members(tree: Column) -> Column:
    """Return a JSON object as a map from key to variant, or null for any other type."""
    return tree.try_cast("map<string,variant>")


def member(tree: Column, key: Column | str) -> Column:
    """Look up a variant by exact key. Returns null if the key is missing or the input is not an object."""
    if isinstance(key, str) and re.fullmatch(r"[\w -]+", key):
        return F.try_variant_get(tree, f'$["{key}"]', "variant")
    return F.try_element_at(members(tree), F.lit(key))


def string(tree: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return let(
        tree,
        lambda value: F.when(
            F.schema_of_variant(value) == "STRING", value.cast("string")
        ),
    )


def number_text(tree: Column) -> Column:
    """Return an unquoted JSON number as a string, or null for any other type."""
    return let(
        tree, lambda value: F.when(kind(value) == "number", value.cast("string"))
    )


def flatten_object(tree: Column) -> Column:
    """Flatten an object of any depth into ``(key, value)`` structs, joining nested keys as parent_child."""

    def expand_entry(entry: Column) -> Column:
        return F.transform(
            F.map_entries(members(entry["value"])),
            lambda child_entry: child_entry.withField(
                "key", F.concat_ws("_", entry["key"], child_entry["key"])
            ),
        )

    def split_entries(entries: Column, flattened: Column) -> Column:
        nested = F.filter(entries, lambda entry: is_object(entry["value"]))
        leaves = F.filter(entries, lambda entry: ~is_object(entry["value"]))
        return F.array(nested, F.concat(flattened, leaves)).cast(
            "array<array<struct<key string, value variant>>>"
        )

    def flatten_level(acc: Column, _: Column) -> Column:
        next_acc = let(
            F.flatten(F.transform(acc[0], expand_entry)),
            lambda entries: split_entries(entries, acc[1]),
        )
        return F.when(F.size(acc[0]) > 0, next_acc).otherwise(acc)

    initial_acc = let(
        F.map_entries(members(tree)), lambda entries: split_entries(entries, F.array())
    )
    # The number of opening braces is an upper bound on the nesting depth.
    return F.aggregate(
        F.regexp_extract_all(F.to_json(tree), F.lit(r"\{"), 0),
        initial_acc,
        flatten_level,
    )[1]


def _make_node(tree: Column, text: Column) -> Column:
    return F.when(tree.isNotNull(), F.struct(tree.alias("tree"), text.alias("text")))


def _make_child_node(tree: Column, text: Column) -> Column:
    # from_json strips the quotes from strings and returns SQL null for a JSON null.
    return _make_node(
        tree,
        F.when(kind(tree) == "string", F.to_json(tree)).otherwise(
            F.coalesce(text, F.lit("null"))
        ),
    )


def parse_document(text: Column) -> Column:
    """Parse a JSON document into a node, or return null if it is malformed."""
    return let(parse(text), lambda tree: _make_node(tree, text))


def elements(node: Column) -> Column:
    """Return the elements of a JSON array as nodes, or null for any other type."""
    return let(
        node,
        lambda array: F.zip_with(
            items(array["tree"]),
            F.from_json(array["text"], "array<string>"),
            _make_child_node,
        ),
    )


def child(node: Column, key: Column | str) -> Column:
    """Return the child node for a key, or null for a missing key or non-object. Duplicate keys use the last value."""

    def extract_child(parent: Column) -> Column:
        entries = F.map_entries(F.from_json(parent["text"], "map<string,string>"))
        last_match = F.try_element_at(
            F.filter(entries, lambda entry: entry["key"] == key), F.lit(-1)
        )
        return let(
            member(parent["tree"], key),
            lambda tree: _make_child_node(tree, last_match["value"]),
        )

    return let(node, extract_child)


def traverse_path(values: Column, path: str | None, as_nodes: bool = True) -> Column:
    """Follow a dotted path from each node in an array (or variant, if ``as_nodes`` is false), in document order.

    A value without the key is passed through, so missing levels are tolerated. After each key, arrays are
    flattened into their elements.
    """
    get_child, get_elements = (child, elements) if as_nodes else (member, items)

    def traverse_key(key: str, value: Column) -> Column:
        return let(
            F.coalesce(get_child(value, key), value),
            lambda resolved: F.coalesce(get_elements(resolved), F.array(resolved)),
        )

    for key in path.split(".") if path else ():
        values = F.flatten(F.transform(values, partial(traverse_key, key)))
    return values


def set_object_key(tree: Column, key: str, value: Column) -> Column:
    """Return the object with ``key`` set to ``value``, adding or overwriting the key as needed."""
    other_members = F.map_filter(members(tree), lambda name, _: name != key)
    return F.to_variant_object(
        F.map_concat(other_members, F.create_map(F.lit(key), value.cast("variant")))
    )
