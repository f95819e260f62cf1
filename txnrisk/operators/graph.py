"""Connected components and shortest paths over an undirected edge list with `node` and `neighbour` columns.

Both algorithms run to convergence, with no depth limit. Each iteration is checkpointed to truncate lineage and let
the job survive executor loss.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.frames import union_by_name
from txnrisk.operators.skew import (
    Lookup,
    broadcast_if_small,
    find_hot_keys,
    get_hot_key_threshold,
    salted_join,
)
from txnrisk.sources.storage import checkpoint, checkpoint_as_table

_MAX_BROADCAST_FRONTIER = 200_000
_MAX_ROUTE_TABLES = 8
_PASSES_BEFORE_SHORTCUTS = 24


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component`, excluding nodes that have only self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest hash
    among itself and its neighbours. Each iteration removes a constant fraction of the nodes, so even a long chain
    needs only O(log n) iterations, each on a smaller graph.
    """
    # Each iteration self-joins the edges. With plain checkpoints, their size estimate would be cubed every time,
    # until computing the estimate alone stalls the planner.
    edges_df = checkpoint_as_table(_symmetrize_edges(edges))
    leader_lookups: list[Lookup] = []
    while not edges_df.isEmpty():
        leaders_df = edges_df.groupBy("node").agg(
            _representative_node(len(leader_lookups)).alias("leader"),
            F.count("*").alias("degree"),
        )
        leader_lookup = Lookup.of(leaders_df, "node", uses="degree")
        leader_lookups.append(leader_lookup)
        contracted_df = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges_df, leader_lookup), leader_lookup
        )
        edges_df = checkpoint_as_table(
            contracted_df.filter(F.col("node") != F.col("neighbour")).distinct()
        )

    components_df = edges_df.select("node", F.col("node").alias("component"))
    row_count = 0
    for leader_lookup in reversed(leader_lookups):
        followers_df = leader_lookup.rows.select(
            F.col("node").alias("follower"), F.col("leader").alias("node")
        )
        joined_df = Lookup(components_df, row_count, leader_lookup.hot).join(
            followers_df, "follower", "left"
        )
        components_df = joined_df.select(
            "follower", F.coalesce("component", "node")
        ).toDF("node", "component")
        row_count = leader_lookup.size
    return checkpoint_as_table(components_df)


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nearest `source` and its `distance` for each reachable `node`, breaking ties by lowest source id.

    Runs a multi-source breadth-first search, one edge per iteration, until no route improves. Each iteration stores
    only the improved routes. Slow convergence implies a long chain, so after `_PASSES_BEFORE_SHORTCUTS` iterations
    each one also adds shortcut edges along the chains, which speeds up the search exponentially.
    """
    edges_df = remaining_edges_df = checkpoint(
        _symmetrize_edges(edges.select("node", "neighbour", F.lit(1).alias("length")))
    )
    shortcuts_df = edges_df.limit(0)
    hot_keys = find_hot_keys(edges_df, "node")
    candidates_df = sources.select(
        "node", F.lit(0).alias("distance"), F.col("node").alias("source")
    )
    route_tables = [(candidates_df.limit(0), 0)]
    for iteration in itertools.count():
        routes_df = union_by_name(df for df, _ in route_tables).withColumn(
            "is_new", F.lit(False)
        )
        existing_df = routes_df
        if sum(row_count for _, row_count in route_tables) > get_hot_key_threshold(
            edges.sparkSession
        ):
            candidate_nodes_df = broadcast_if_small(
                candidates_df.select("node"), _MAX_BROADCAST_FRONTIER
            )
            existing_df = routes_df.join(candidate_nodes_df, "node", "left_semi")
        shortest_df = _select_shortest_routes(
            existing_df.union(candidates_df.withColumn("is_new", F.lit(True)))
        )
        frontier_df = checkpoint(shortest_df.filter("is_new").drop("is_new"))
        frontier_size = frontier_df.count()
        if frontier_size == 0:
            return _select_shortest_routes(routes_df).drop("is_new")
        route_tables = _compact_route_tables(
            [*route_tables, (frontier_df, frontier_size)]
        )

        if iteration >= _PASSES_BEFORE_SHORTCUTS and not remaining_edges_df.isEmpty():
            remaining_edges_df, new_shortcuts_df = _contract_chains(
                remaining_edges_df, iteration
            )
            shortcuts_df = checkpoint_as_table(
                shortcuts_df.union(new_shortcuts_df).hint("rebalance")
            )
        if frontier_size <= _MAX_BROADCAST_FRONTIER:
            outgoing_df = edges_df.union(shortcuts_df).join(
                F.broadcast(frontier_df), "node"
            )
        else:
            outgoing_df = salted_join(
                edges_df.union(shortcuts_df),
                frontier_df,
                hot_keys,
                spread_by="neighbour",
            )
        candidates_df = outgoing_df.select(
            "neighbour", F.col("distance") + F.col("length"), "source"
        ).toDF(*frontier_df.columns)


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    shortest_route = F.min(F.struct("distance", "source", "is_new")).alias("best")
    return routes.groupBy("node").agg(shortest_route).select("node", "best.*")


def _compact_route_tables(
    route_tables: list[tuple[DataFrame, int]],
) -> list[tuple[DataFrame, int]]:
    """Compact the tables at `_MAX_ROUTE_TABLES`, skipping the oldest while it is larger than the rest combined."""
    if len(route_tables) < _MAX_ROUTE_TABLES:
        return route_tables
    start_index = (
        1
        if route_tables[0][1] > sum(row_count for _, row_count in route_tables[1:])
        else 0
    )
    tables, row_counts = zip(*route_tables[start_index:])
    return [
        *route_tables[:start_index],
        (checkpoint(union_by_name(tables).hint("rebalance")), sum(row_counts)),
    ]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node = F.col("node")
    neighbour = F.col("neighbour")
    directions = F.array(
        F.struct(node, neighbour),
        F.struct(neighbour.alias("node"), node.alias("neighbour")),
    )
    return edges.filter(node != neighbour).select(
        F.inline(directions), *edges.drop("node", "neighbour").columns
    )


def _contract_chains(edges: DataFrame, iteration: int) -> tuple[DataFrame, DataFrame]:
    """Remove leaves and contract about a third of the degree-2 nodes, returning the reduced graph and new shortcuts.

    A node is contracted only if its hash is lower than both neighbours', so adjacent nodes are never contracted together.
    """
    edge = F.struct("neighbour", "length")
    has_lowest_hash = F.xxhash64(F.lit(iteration), "node") < F.min(
        F.xxhash64(F.lit(iteration), "neighbour")
    )
    should_remove = (F.count("*") == 1) | ((F.count("*") == 2) & has_lowest_hash)
    nodes_df = edges.groupBy("node").agg(
        F.min(edge).alias("one"),
        F.max(edge).alias("other"),
        should_remove.alias("goes"),
    )
    removed_nodes_df = checkpoint(nodes_df.filter("goes"))

    neighbour_pairs_df = removed_nodes_df.select(
        "one.neighbour", "other.neighbour", F.col("one.length") + F.col("other.length")
    )
    shortcuts_df = _symmetrize_edges(
        neighbour_pairs_df.toDF("node", "neighbour", "length")
    )
    removed_edges_df = _symmetrize_edges(
        removed_nodes_df.select(
            "node",
            F.explode(F.array("one.neighbour", "other.neighbour")).alias("neighbour"),
        )
    )
    remaining_edges_df = edges.join(
        removed_edges_df, ["node", "neighbour"], "left_anti"
    ).union(shortcuts_df)
    return (
        checkpoint_as_table(
            remaining_edges_df.groupBy("node", "neighbour").agg(
                F.min("length").alias("length")
            )
        ),
        shortcuts_df,
    )


def _representative_node(iteration: int) -> Column:
    """Return an aggregate over a node's edges that selects the leader it merges into.

    On even iterations, a degree-1 node merges into its neighbour regardless of hash, which collapses a hub's leaves in
    one step. Doing this on every iteration would make the endpoints of an isolated edge swap indefinitely.
    """
    node_key, neighbour_key = (
        F.struct(
            F.xxhash64(F.lit(iteration), endpoint).alias("hash"),
            F.col(endpoint).alias("id"),
        )
        for endpoint in ("node", "neighbour")
    )
    should_merge_leaf = (F.count("*") == 1) & F.lit(iteration % 2 == 0)
    return F.when(should_merge_leaf, F.min(neighbour_key)).otherwise(
        F.least(node_key, F.min(neighbour_key))
    )["id"]


def _relabel_and_reverse_edges(edges: DataFrame, leader_lookup: Lookup) -> DataFrame:
    """Replace each edge's `node` with its leader and swap the endpoints. Applying this twice relabels both."""
    return leader_lookup.join(edges, "neighbour").select(
        F.col("neighbour").alias("node"), F.col("leader").alias("neighbour")
    )
