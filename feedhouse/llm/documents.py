"""Tokenization and document identity helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.columns import column
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.ranking import first_per_key

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD)).cast("bigint")


def identity(*extra_cols: str) -> Column:
    """Build a compact, non-null ``identity`` key that distinguishes documents even with null or duplicate ids."""
    return F.struct(
        "doc_id", F.xxhash64(sanitize_text()).alias("text_hash"), *extra_cols
    ).alias("identity")


def fetch_full_rows(
    documents: DataFrame, selected: DataFrame, may_repeat: bool = False
) -> DataFrame:
    """Join ``selected`` to ``documents`` on ``identity``, adding the full document as a ``row`` struct.

    Documents are deterministically deduplicated by identity before they are shuffled for the join. Set
    ``may_repeat`` if a document can be selected any number of times, to spread hot keys across all tasks.
    """
    # A join key type mismatch, even in nullability alone, would prevent reuse of the upstream partitioning.
    key_type = selected.schema["identity"].dataType
    join_key = identity(*key_type.names[2:]).cast(key_type).alias("identity")
    tiebreaker = F.struct(
        *(column(name) for name in documents.columns if name != "text")
    ).cast("string")
    rows = documents.select(
        join_key, F.struct("*").alias("row"), tiebreaker.alias("others")
    )
    deduplicated = first_per_key(
        rows, ["identity"], ["others", F.isnull("row.text")]
    ).drop("others")
    return (
        lookup_join(selected, deduplicated, ["identity"])
        if may_repeat
        else deduplicated.join(selected, "identity")
    )
