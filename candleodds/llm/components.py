"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candleodds.functions.expressions import aggregate, project
from candleodds.llm.corpus import checkpoint
from candleodds.operators.skew import join_by_key
from candleodds.sources.scratch import release_materialized


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node id in its component, given undirected edges (``node``, ``root``).

    Returns a checkpointed DataFrame with no row for the minimum node itself. Neighbourhoods are only
    aggregated to their minimum, and the joins salt high-degree nodes, so components of any size are
    distributed across tasks.
    """
    directed_edges = project(
        input_edges.filter("node != root"),
        node="greatest(node, root)",
        root="least(node, root)",
    )
    edges = checkpoint(directed_edges.distinct())
    while not _is_star_forest(edges):
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        small_star_mins = checkpoint(aggregate(edges, ["node"], lowest="min(root)"))
        small_star = join_by_key(edges, small_star_mins, ["node"], "root")
        small_star = checkpoint(
            project(
                small_star, node="IF(root = lowest, node, root)", root="lowest"
            ).distinct()
        )
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star_mins = checkpoint(
            aggregate(small_star, ["node"], lowest="min(root)").withColumnRenamed(
                "node", "root"
            )
        )
        large_star = join_by_key(small_star, large_star_mins, ["root"], "node", "left")
        large_star = checkpoint(
            project(large_star, "node", root="coalesce(lowest, root)").distinct()
        )
        release_materialized(edges, small_star_mins, small_star, large_star_mins)
        edges = large_star
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS points), struct(root AS id, 0 AS points)))"
    )
    degrees = aggregate(endpoints, ["id"], points="max(points)", degree="count(*)")
    return degrees.filter("points = 1 AND degree > 1").count() == 0
