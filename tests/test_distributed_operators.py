"""Tests for join, ranking, chain and hierarchy operators: correctness at any data size and handling of key skew."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from feedhouse.operators import hierarchy
from feedhouse.operators.chains import traverse_chains
from feedhouse.operators.joins import anti_join, lookup_join
from feedhouse.operators.ranking import (
    first_per_key,
    number_rows,
    rank_rows,
    top_n,
    with_exclusive_prefix_sum,
)
from feedhouse.session import stage
from tests.support import largest_task_share, get_physical_plan, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, a third of which have key 0."""
    return spark.range(9000).withColumn(
        "key", F.when(F.col("id") < 3000, 0).otherwise(F.col("id"))
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(9000).select(
        F.col("id").cast("int").alias("key"), F.col("id").alias("name")
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"])
    rows = collect_sorted_tuples(
        joined_df.select("id", "key", "name", F.spark_partition_id())
    )
    assert [row[0] for row in rows] == list(range(9000))
    assert all(key == name for _, key, name, _ in rows)
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values())
        < 1.2 * 9000 / 8
    )


def test_anti_join_without_skew_skips_salting_and_extra_shuffle(spark, as_if_large):
    source_df = stage(spark.range(9000))
    target_df = stage(spark.range(5, 9000))
    unmatched_df = anti_join(source_df, target_df, ["id"])
    assert get_physical_plan(unmatched_df).count(
        "Exchange"
    ) == 2 and "salt" not in get_physical_plan(unmatched_df)
    assert collect_sorted_tuples(unmatched_df) == [(row_id,) for row_id in range(5)]
    assert anti_join(source_df.filter("id < 0"), target_df, ["id"]).isEmpty()


def test_lookup_join_detects_borderline_hot_key(spark, as_if_large):
    df = spark.range(200_000).withColumn(
        "key", F.when(F.col("id") % 100 == 0, 0).otherwise(F.col("id"))
    )
    joined_df = lookup_join(df, spark.range(1).toDF("key"), ["key"])
    assert largest_task_share(joined_df) < 0.25


def test_lookup_join_broadcasts_small_table_without_salting(spark, skewed):
    plan = get_physical_plan(lookup_join(skewed, spark.range(5).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "salt" not in plan


@pytest.mark.parametrize(
    ("how", "kept"),
    [("left", [1, 2, 3, 4]), ("left_semi", [1, 2]), ("left_anti", [3, 4])],
)
def test_lookup_join_preserves_join_semantics(spark, at_any_size, how, kept):
    df = stage(
        spark.createDataFrame(
            [(1, "a"), (2, "a"), (3, "A"), (4, None)], "id int, key string"
        )
    )
    lookup_df = stage(spark.createDataFrame([("a",), (None,)], "key string"))
    assert [
        row_id
        for (row_id,) in collect_sorted_tuples(
            lookup_join(df, lookup_df, ["key"], how), "id"
        )
    ] == kept


@pytest.mark.parametrize("limit", ["-1", "200", "10m"])
def test_anti_join_with_and_without_null_safe_equality(spark, configure, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    key = F.nullif("id", F.lit(0)).alias("key")
    source_df = spark.range(-1, 2).select(key)
    target_df = spark.range(1000).select(key)
    assert collect_sorted_tuples(anti_join(source_df, target_df, ["key"])) == [
        (None,),
        (-1,),
    ]
    assert collect_sorted_tuples(
        anti_join(source_df, target_df, ["key"], nulls_match=True)
    ) == [(-1,)]


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    plan = get_physical_plan(first_per_key(skewed, ["key"], [F.desc("id")]))
    before_shuffle = plan.partition("Exchange")[2]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle


def test_top_n_handles_fewer_than_n_rows(spark):
    assert collect_sorted_tuples(top_n(spark.range(2), [F.desc("id")], 5)) == [
        (1, 1),
        (2, 0),
    ]


def test_rows_are_numbered_without_gaps(skewed, at_any_size):
    numbered_rows = collect_sorted_tuples(
        number_rows(skewed, [F.desc("key"), "id"], "place", start=10), "place", "id"
    )
    assert numbered_rows == list(
        enumerate([*range(8999, 2999, -1), *range(3000)], start=10)
    )
    assert number_rows(skewed.limit(0), ["id"], "place").isEmpty()


def test_prefix_sum_carries_across_partitions(spark, at_any_size):
    totals_df = with_exclusive_prefix_sum(spark.range(100), ["id"], "id", "before")
    assert collect_sorted_tuples(totals_df) == list(
        zip(range(100), accumulate(range(100), initial=0))
    )


def test_ties_and_nulls_share_a_rank(spark, at_any_size):
    df = spark.createDataFrame([(3,), (None,), (1,), (3,), (None,)], "score int")
    ranked_df = rank_rows(df, "score", F.desc_nulls_first("score"), "place")
    assert collect_sorted_tuples(ranked_df, "place", "score") == [
        (1, None),
        (1, None),
        (3, 3),
        (3, 3),
        (5, 1),
    ]


@pytest.mark.parametrize("short_chain", [0, 10, 1000])
def test_traversal_result_is_independent_of_short_chain_threshold(spark, short_chain):
    linear_chain = {str(step): str(step + 1) for step in range(20)}
    chains = {
        "ends": {**linear_chain, "15": None},
        "dangles": linear_chain,
        "loops": {**linear_chain, "11": "3"},
        "self": {"0": "0", "stray": "0"},
        "headless": {"5": "6"},
    }
    expected = []
    for name, links in chains.items():
        path = ["0"]
        while links.get(path[-1]) not in (None, *path):
            path.append(links[path[-1]])
        expected += [
            (name, node, step, node if node in links else None)
            for step, node in enumerate(path, start=1)
        ]
    rows = [
        (name, node, next_node, node)
        for name, links in chains.items()
        for node, next_node in links.items()
    ]
    links = spark.createDataFrame(
        rows, "chain string, node string, next string, payload string"
    )
    traversed_df = traverse_chains(links, ["chain"], "0", short_chain)
    assert collect_sorted_tuples(
        traversed_df, "chain", "node", "step", "payload"
    ) == sorted(expected)


def _build_edge_case_graph():
    """Build a node-to-parent map with a deep chain, a wide fan-out, cycles with branches, a self-loop and an orphan."""
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 21)},
        **dict.fromkeys(range(21, 60), 2),
    }
    parents |= {node: 60 + (node + 1) % 11 for node in range(60, 71)} | {
        71: 72,
        72: 71,
        73: 73,
        74: 999,
        75: None,
    }
    rng = random.Random(7)
    parents |= {node: rng.randrange(55, node) for node in range(76, 130)}
    ids = dict(zip([*parents, 999], rng.sample(range(-500, 500), len(parents) + 1)))
    return {ids[node]: ids.get(parent) for node, parent in parents.items()}


def _get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


_GRAPHS = {
    "tangle": _build_edge_case_graph(),
    "ring": {node: (node + 1) % 8 for node in range(8)},
    "empty": {},
}


@pytest.mark.parametrize("shape", _GRAPHS)
def test_levels_match_brute_force_ancestor_traversal(spark, shape):
    parents = _GRAPHS[shape]
    paths = {node: _get_ancestor_path(parents, node) for node in sorted(parents)}
    expected = [
        (node, len(path), path[-1]) if parents[path[-1]] is None else (node, None, None)
        for node, path in paths.items()
    ]
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    assert (
        collect_sorted_tuples(hierarchy.compute_levels(df, "id", "parent")) == expected
    )


@pytest.mark.parametrize("shape", _GRAPHS)
def test_subtree_sums_count_each_descendant_once(spark, shape):
    parents = _GRAPHS[shape]
    expected = Counter()
    for node in parents:
        expected.update(
            dict.fromkeys(_get_ancestor_path(parents, node), node * node + 1)
        )
    weighted_nodes = [
        (node, parent, node * node + 1) for node, parent in parents.items()
    ]
    df = spark.createDataFrame(weighted_nodes, "id long, parent long, weight long")
    assert collect_sorted_tuples(
        hierarchy.compute_subtree_sums(df, "id", "parent", ["weight"])
    ) == sorted(expected.items())


def test_salting_distributes_rows_differing_only_in_struct_fields(spark, as_if_large):
    df = spark.range(4000).selectExpr(
        "7 AS key", "struct(id) AS content", "map(1, id) AS unhashable"
    )
    partition_counts_df = (
        lookup_join(df, spark.range(9).selectExpr("int(id) AS key"), ["key"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 4000 / 5
