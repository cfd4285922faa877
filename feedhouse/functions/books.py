"""Derived columns for book records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedhouse.functions import json_values
from feedhouse.functions.columns import let

UNKNOWN_AUTHOR = "Unknown"


def primary_author(authors: Column) -> Column:
    """Return the name of the first author in a JSON array.

    Returns 'Unknown' if the author has no ``name`` key, and null in any other case where there is no string name.
    """

    def extract_name(author: Column) -> Column:
        is_name_missing = author.isNotNull() & author["name"].isNull()
        return F.when(is_name_missing, UNKNOWN_AUTHOR).otherwise(
            json_values.string(author["name"])
        )

    return let(json_values.parse(authors, "struct<name variant>", "[0]"), extract_name)


def author_keys(authors: Column) -> Column:
    """Extract the ``key`` of each author in a JSON array, with null for elements that have no key."""
    parsed_authors = json_values.parse(authors, "array<struct<key variant>>")
    return F.transform(parsed_authors, lambda author: json_values.string(author["key"]))


def valid_year_or_null(year: Column) -> Column:
    """Return the publication year, or null for zero and negative values, which are placeholders for an unknown year."""
    return F.when(year > 0, year)
