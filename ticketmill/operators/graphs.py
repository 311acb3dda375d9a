"""Traverse graph paths of any length with a logarithmic number of joins.

Each iteration is materialized to shared storage, so plans stay short and a lost executor costs one
task. No iteration collects a node's neighbours, and high-degree nodes are salted like any hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from ticketmill.operators.joins import join_with_skew_handling
from ticketmill.operators.skew import HotKeys
from ticketmill.storage import materialize, materialize_and_count


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to ``parents_df``, where each ``node`` has at most one ``parent``.

    A root is a parent with no row of its own. Both columns are null for a node that is part of a
    cycle or leads into one.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor,
    doubling the distance covered. The unresolved node closest to a root always resolves, so if an
    iteration resolves none, only cycles remain.
    """
    initial_df = parents_df.selectExpr(
        "node", "parent", "parent AS root", "1L AS depth", "false AS done"
    )
    nodes_df, unresolved_count = materialize_and_count(initial_df)
    prev_unresolved_count = None
    while unresolved_count not in (0, prev_unresolved_count):
        ancestors_df = nodes_df.selectExpr(
            "node AS root",
            "root AS next_root",
            "depth AS more_depth",
            "done AS next_done",
        )
        # A node that has reached its root has no match in the join, so it keeps its root and depth.
        next_nodes_df = join_with_skew_handling(
            nodes_df, ancestors_df, "root", row_id="node"
        ).selectExpr(
            "node",
            "parent",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(more_depth, 0) AS depth",
            "coalesce(next_done, true) AS done",
        )
        prev_unresolved_count = unresolved_count
        nodes_df, unresolved_count = materialize_and_count(next_nodes_df, "NOT done")
    return nodes_df.selectExpr(
        "node",
        "parent",
        "if(done, root, NULL) AS root",
        "if(done, depth, NULL) AS depth",
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a two-column edge list.

    A component is identified by its smallest node, which is itself omitted from the result.

    Each node links to its smallest neighbour that is smaller than itself, and each resulting tree
    is contracted to its root. Every two iterations at least halve the number of nodes with an edge.
    """
    roots_by_level = []
    edges_df, edge_count = materialize_and_count(_canonicalize_edges(edges_df))
    while edge_count:
        parents_df = edges_df.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        roots_df = find_roots(parents_df).select("node", "root")
        roots_by_level.append(roots_df)
        contracted_df = edges_df
        for endpoint in edges_df.columns:
            contracted_df = _relabel(
                contracted_df, endpoint, roots_df, HotKeys.probe(edges_df, endpoint)
            )
        edges_df, edge_count = materialize_and_count(_canonicalize_edges(contracted_df))

    components_df = roots_by_level.pop() if roots_by_level else edges_df
    for roots_df in reversed(roots_by_level):
        components_df = materialize(
            _relabel(roots_df, "root", components_df).unionByName(components_df)
        )
    return components_df.toDF("node", "component")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    no_self_loops_df = edges_df.toDF("a", "b").filter("a <> b")
    return no_self_loops_df.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    ).distinct()


def _relabel(
    df: DataFrame, column: str, roots_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined_df = join_with_skew_handling(
        df, roots_df.toDF(column, "_root"), column, "left", hot_keys
    )
    return joined_df.withColumn(column, coalesce("_root", column)).select(df.columns)
