"""Connected components of a graph represented as an edge DataFrame.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each node is contracted
into its first neighbour in a pseudo-random order, and the process repeats on the contracted graph. The graph
shrinks by a constant factor each time, so even a long chain takes a logarithmic number of iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caselake.functions.expressions import named_columns
from caselake.operators.skew import fits_broadcast, lookup_join
from caselake.storage.scratch import Materializer, materialize, workspace


def build_edges_by_shared_value(
    df: DataFrame,
    node_column: str,
    value_columns: Sequence[str],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting nodes with equal, non-null ``value_columns``.

    Each group forms a star around its minimum node to avoid generating all pairs.
    """
    hubs = (
        df.groupBy(*value_columns)
        .agg(*named_columns(b=f"min({node_column})", members="count(*)"))
        .filter("members > 1")
    )
    return lookup_join(df, materializer(hubs), value_columns, "inner").selectExpr(
        f"{node_column} AS a", "b"
    )


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node in it) and the component's ``size``.

    Only nodes with an edge to another node are returned. The result is persisted by ``materializer``;
    intermediate tables are released.
    """
    with workspace(edges.sparkSession) as checkpoint:
        levels = []
        edges = checkpoint(_distinct_edges(edges))
        while not levels or not edges.isEmpty():
            leaders = checkpoint(_choose_leaders(edges, len(levels)))
            levels.append(leaders)
            for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
                joined_edges = lookup_join(
                    edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
                )
                edges = joined_edges.selectExpr(f"leader AS {endpoint}", other_endpoint)
            edges = checkpoint(_distinct_edges(edges))

        labels, *later_levels = levels
        for leaders in later_levels:
            joined_labels = lookup_join(
                labels,
                leaders.selectExpr("node AS leader", "leader AS next_leader"),
                ["leader"],
            )
            labels = joined_labels.selectExpr(
                "node", "coalesce(next_leader, leader) AS leader"
            )
            # Skip intermediate checkpoints for broadcastable levels so their joins run in a single pass.
            if leaders is later_levels[-1] or not fits_broadcast(leaders):
                labels = checkpoint(labels)
        components = labels.groupBy("leader").agg(
            *named_columns(component="min(node)", size="count(*)")
        )
        return materializer(lookup_join(labels, components, ["leader"]).drop("leader"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, level: int) -> DataFrame:
    """Choose the lowest-ranked of each node and its neighbours as that node's leader.

    Level 0 ranks by node value instead of by hash, which collapses any star centred on its minimum node in one step.
    """
    rank_exprs = {
        endpoint: f"xxhash64({level}, {endpoint})" if level else "0"
        for endpoint in "ab"
    }
    a, b = (
        f"named_struct('rank', {rank}, 'node', {endpoint})"
        for endpoint, rank in rank_exprs.items()
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({a}, {b}) AS offer"
    )
    return candidates.groupBy("node").agg(*named_columns(leader="min(offer).node"))
