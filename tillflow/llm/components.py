"""Connected components of a graph of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillflow.functions.expressions import aggregate
from tillflow.llm.workspace import Workspace


def connected_components(pairs_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ID in the two-column edge list ``pairs_df`` with the minimum ID in its component.

    Each iteration redirects a node's edge to its minimum neighbor to that neighbor's own minimum
    neighbor (pointer jumping), and moves every other edge to its endpoints' minimum neighbors. This
    preserves components, halves path lengths and never increases the edge count, converging when
    each component is a star. IDs with only self-loops are excluded.
    """
    while True:
        edges_df = pairs_df.toDF("a", "b").filter("a != b")
        edges_df = edges_df.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
        edges_df = workspace.store(edges_df, "edges")
        neighbors_df = edges_df.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        nodes_df = aggregate(
            neighbors_df,
            ["node"],
            "least(min(other), node) AS lowest",
            "count(*) AS degree",
        )
        nodes_df = workspace.store(nodes_df, "nodes")
        if not nodes_df.filter("lowest < node AND degree > 1").count():
            return nodes_df.selectExpr("node AS doc_id", "lowest AS component_id")
        pairs_df = (
            edges_df.join(
                nodes_df.selectExpr("node AS high", "lowest AS below_high"), "high"
            )
            .join(nodes_df.selectExpr("node AS low", "lowest AS below_low"), "low")
            .selectExpr("if(low = below_high, high, below_high)", "below_low")
        )
