"""Operators for parent-child hierarchies of any depth, including those with cycles and missing parents.

Both operators use pointer doubling: in each iteration, a node replaces its ancestor with that ancestor's ancestor.
A depth of d takes about log2(d) iterations, and there is never more than one row per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import lookup_join
from feedhouse.session import stage_with_metrics


def _with_ancestor(nodes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``above`` struct with the given columns of each node's ancestor, or null if it has none."""
    ancestors = nodes.select(
        F.col("node").alias("ancestor"), F.struct(*columns).alias("above")
    )
    joined_df = lookup_join(
        nodes.filter(F.col("ancestor").isNotNull()), ancestors, ["ancestor"], "left"
    )
    return joined_df.unionByName(
        nodes.filter(F.col("ancestor").isNull()), allowMissingColumns=True
    )


def compute_levels(df: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return each ``key`` with its 1-based ``level`` and its ``root_id``. Both are null if no root is reachable."""
    nodes = df.select(
        F.col(key).alias("node"),
        F.col(parent_key).alias("ancestor"),
        F.lit(1).cast("bigint").alias("level"),
        F.when(F.col(parent_key).isNull(), F.col(key)).alias("root_id"),
    )
    prev_rooted_count = None
    while True:
        updated_nodes = _with_ancestor(nodes, ["ancestor", "level", "root_id"]).select(
            "node",
            F.col("above.ancestor").alias("ancestor"),
            (F.col("level") + F.coalesce("above.level", F.lit(0))).alias("level"),
            F.coalesce("root_id", "above.root_id").alias("root_id"),
        )
        nodes, counts = stage_with_metrics(
            updated_nodes, rooted=F.count("root_id"), climbing=F.count("ancestor")
        )
        # If no new node reached a root in this iteration, the rest never will (e.g. because of a cycle).
        if counts["climbing"] == 0 or counts["rooted"] == prev_rooted_count:
            break
        prev_rooted_count = counts["rooted"]
    level = F.when(F.col("root_id").isNotNull(), F.col("level")).cast("int")
    return nodes.select(F.col("node").alias(key), level.alias("level"), "root_id")


def _propagate_sums_to_ancestors(
    nodes: DataFrame, weight_columns: Sequence[str]
) -> DataFrame:
    """Run one iteration: add each node's sums to its current ancestor, then double the pointer distance."""
    incoming_sums = nodes.groupBy(F.col("ancestor").alias("node")).agg(
        F.struct(
            *(F.sum(F.col("sums")[name]).alias(name) for name in weight_columns)
        ).alias("received")
    )
    sums = (
        (F.col("sums")[name] + F.coalesce(F.col("received")[name], F.lit(0))).alias(
            name
        )
        for name in weight_columns
    )
    return (
        _with_ancestor(nodes, ["ancestor", "lowest"])
        .join(incoming_sums, "node", "left")
        .select(
            "node",
            F.col("above.ancestor").alias("ancestor"),
            F.least("lowest", "above.lowest").alias("lowest"),
            (F.col("above.lowest") < F.col("lowest")).alias("lowered"),
            F.col("received").isNotNull().alias("pointed_at"),
            "own",
            F.struct(*sums).alias("sums"),
        )
    )


def _compute_cycle_sums(nodes: DataFrame, weight_columns: Sequence[str]) -> DataFrame:
    """Assign each cycle member the sums over all nodes in or below its cycle, identified by its minimum key."""
    total = F.struct(
        *(F.sum(F.col("own")[name]).alias(name) for name in weight_columns)
    )
    cycle_members = nodes.filter("pointed_at").select("node", "lowest")
    member_sums = nodes.groupBy(F.col("ancestor").alias("node")).agg(total.alias("own"))
    cycle_sums = (
        cycle_members.join(member_sums, "node")
        .groupBy("lowest")
        .agg(total.alias("sums"))
    )
    return lookup_join(cycle_members, cycle_sums, ["lowest"]).select("node", "sums")


def compute_subtree_sums(
    df: DataFrame, key: str, parent_key: str, weight_columns: Sequence[str]
) -> DataFrame:
    """Return each ``key`` with the sums of the non-null ``weight_columns`` over itself and all its descendants.

    Members of a cycle are treated as descendants of each other, and each is counted once.
    """
    nodes = df.select(
        F.col(key).alias("node"),
        F.col(parent_key).alias("ancestor"),
        F.col(key).alias("lowest"),
        F.struct(*weight_columns).alias("own"),
        F.struct(*weight_columns).alias("sums"),
    )
    prev_referenced_count = None
    while True:
        nodes, counts = stage_with_metrics(
            _propagate_sums_to_ancestors(nodes, weight_columns),
            pointed_at=F.count_if("pointed_at"),
            unnamed=F.count_if(F.col("pointed_at") & F.col("lowered")),
        )
        # Once the pointer distance exceeds the longest branch, only cycle members are still referenced.
        if (
            counts["pointed_at"] in (0, prev_referenced_count)
            and counts["unnamed"] == 0
        ):
            break
        prev_referenced_count = counts["pointed_at"]
    subtree_sums = (
        nodes.filter(~F.col("pointed_at"))
        .select("node", "sums")
        .unionByName(_compute_cycle_sums(nodes, weight_columns))
    )
    return subtree_sums.select(F.col("node").alias(key), "sums.*")
