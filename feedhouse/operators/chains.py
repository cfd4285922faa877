"""Traversal of linked lists, such as chains of pagination cursors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.columns import let
from feedhouse.operators.joins import lookup_join
from feedhouse.session import checkpoint, stage, stage_with_metrics

# A chain with at most this many links is aggregated into a single row and traversed within that row.
MAX_SHORT_CHAIN_LENGTH = 1_000


def _traverse_short_chains(
    links: DataFrame, chain_keys: Sequence[str], start_node: str
) -> DataFrame:
    """Traverse chains that are known to be short, using a single shuffle."""

    def get_link(node: Column) -> Column:
        return F.try_element_at("links", node)

    def extend_path(path: Column, _: Column) -> Column:
        return let(
            get_link(F.element_at(path, -1))["next"],
            lambda node: F.when(
                ~F.array_contains(path, node), F.array_append(path, node)
            ).otherwise(path),
        )

    entries = F.collect_list(F.struct("node", F.struct("next", "payload")))
    grouped_df = links.groupBy(*chain_keys).agg(
        F.map_from_entries(entries).alias("links")
    )
    path = F.aggregate(
        F.map_keys("links"),
        F.array(F.lit(start_node)).cast("array<string>"),
        extend_path,
    )
    visits = F.transform(
        path,
        lambda node, index: F.struct(
            node.alias("node"),
            (index + 1).cast("bigint").alias("step"),
            get_link(node)["payload"].alias("payload"),
        ),
    )
    return grouped_df.select(*chain_keys, F.inline(visits))


def _traverse_by_pointer_doubling(
    links: DataFrame, chain_keys: Sequence[str], start_node: str
) -> DataFrame:
    """Traverse chains of any length in about log2(length) iterations of joins.

    At the start of each iteration, the first ``stride`` steps are known and every node points ``stride`` steps
    ahead, so one join doubles the number of known steps.
    """
    node_key = [*chain_keys, "node"]
    visits = links.select(
        *chain_keys,
        F.lit(start_node).alias("node"),
        F.lit(1).cast("bigint").alias("step"),
    ).distinct()
    pointers = links.select(*node_key, "next").filter(F.col("next").isNotNull())
    stride = 1
    while True:
        next_visits = (
            visits.join(pointers, node_key)
            .select(*chain_keys, "next", F.col("step") + stride)
            .toDF(*node_key, "step")
        )
        first_visits = (
            visits.unionByName(next_visits)
            .groupBy(*node_key)
            .agg(F.min("step").alias("step"))
        )
        visits, metrics = stage_with_metrics(first_visits, step=F.max("step"))
        stride *= 2
        if metrics["step"] < stride:
            return visits.join(links.select(*node_key, "payload"), node_key, "left")
        doubled_pointers = lookup_join(
            pointers,
            pointers.toDF(*chain_keys, "next", "beyond"),
            [*chain_keys, "next"],
        )
        pointers = stage(
            doubled_pointers.select(*node_key, F.col("beyond").alias("next"))
        )


def traverse_chains(
    links: DataFrame,
    chain_keys: Sequence[str],
    start_node: str,
    max_short_length: int = MAX_SHORT_CHAIN_LENGTH,
) -> DataFrame:
    """Traverse each chain from ``start_node`` until there is no next node or a cycle is detected.

    ``links`` has the non-null ``chain_keys`` columns, a string ``node`` that is unique within its chain, the ``next``
    node and a ``payload``. The result has one row per visited node: the chain keys, ``node``, a 1-based ``step`` and
    ``payload``. A node that is referenced but missing is visited last, with a null payload.
    """
    links = checkpoint(links)
    long_chains = (
        links.groupBy(*chain_keys)
        .count()
        .filter(F.col("count") > max_short_length)
        .select(*chain_keys)
    )
    if long_chains.isEmpty():
        return _traverse_short_chains(links, chain_keys, start_node)
    long_chains = stage(long_chains)
    short_chain_visits = _traverse_short_chains(
        lookup_join(links, long_chains, chain_keys, "left_anti"), chain_keys, start_node
    )
    return short_chain_visits.unionByName(
        _traverse_by_pointer_doubling(
            stage(lookup_join(links, long_chains, chain_keys, "left_semi")),
            chain_keys,
            start_node,
        )
    )
