"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The iteration count is logarithmic in component size, and the edge count never increases. Each step is an
aggregation and a salted join, so adjacency lists are never collected. The result of each step is written to
shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import lookup_join
from feedhouse.session import stage, stage_with_metrics


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint are ignored.
    """
    edges = stage(_canonicalize_edges(raw_edges.toDF("node", "other")))
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        roots, metrics = stage_with_metrics(
            symmetric_edges.groupBy("node").agg(
                F.least("node", F.min("other")).alias("root"),
                F.count("*").alias("degree"),
            ),
            # The graph has converged to a star forest when every node with a smaller neighbour has degree 1.
            unsettled=F.count_if(
                (F.col("root") < F.col("node")) & (F.col("degree") > 1)
            ),
        )
        if not metrics["unsettled"]:
            return roots.drop("degree")
        reversed_edges = edges.select(
            F.col("other").alias("node"), F.col("node").alias("larger")
        )
        large_star_edges = stage(
            lookup_join(reversed_edges, roots, ["node"])
            .select("larger", "root")
            .toDF("node", "other")
        )
        parents = stage(
            large_star_edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        edges = stage(
            _canonicalize_edges(
                lookup_join(large_star_edges, parents, ["node"])
                .select("other", "parent")
                .union(parents)
            )
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and orient them so that ``node`` is greater than ``other``."""
    src, dst = map(F.col, edges.columns)
    return (
        edges.filter(src != dst)
        .select(F.greatest(src, dst), F.least(src, dst))
        .toDF("node", "other")
        .distinct()
    )
