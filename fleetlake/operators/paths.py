"""Shortest paths in a graph whose nodes are partitioned into blocks of bounded size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.scratch import materialize


def _run_block_dijkstra(
    frontier: DataFrame, edges: DataFrame, block_of: Callable[[Column], Column]
) -> DataFrame:
    """Compute path costs from each block's frontier, using only edges that start in that block."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def run_dijkstra(block_frontier, block_edges):
        import heapq
        from collections import defaultdict

        import pyarrow as pa

        def iter_rows(table, *names):
            return zip(*(table[name].to_pylist() for name in names))

        adjacency = defaultdict(list)
        for source, target, cost in iter_rows(block_edges, "source", "target", "cost"):
            adjacency[source].append((target, cost))
        heap = sorted(iter_rows(block_frontier, "cost", "node"))
        costs = {}
        while heap:
            path_cost, node = heapq.heappop(heap)
            if node not in costs:
                costs[node] = path_cost
                for target, cost in adjacency[node]:
                    heapq.heappush(heap, (path_cost + cost, target))
        columns = [
            pa.array(list(values), pa.int64()) for values in (costs, costs.values())
        ]
        return pa.table(columns, ["node", "cost"])

    keyed_frontier = frontier.select(
        "node", "cost", block_of(F.col("node")).alias("block")
    )
    keyed_edges = edges.select(
        "source", "target", "cost", block_of(F.col("source")).alias("block")
    )
    cogrouped = keyed_frontier.groupBy("block").cogroup(keyed_edges.groupBy("block"))
    return cogrouped.applyInArrow(run_dijkstra, "node bigint, cost bigint")


def shortest_paths(
    edges: DataFrame, origins: DataFrame, block_of: Callable[[Column], Column]
) -> DataFrame:
    """Return the minimum path `cost` to every `node` reachable from any origin.

    Blocks run Dijkstra's algorithm in parallel and exchange costs at their boundaries until no
    cost decreases. A path needs one iteration per block boundary it crosses, not one per edge.

    Args:
        edges: Materialized directed edges with bigint `source`, `target` and non-negative `cost`.
        origins: The start nodes, in a bigint column `node`.
        block_of: Maps a node to its block. Each block's edges must fit in a task's memory.
    """
    frontier = best_costs = materialize(
        origins.select("node", F.lit(0).cast("long").alias("cost")).distinct(), "costs"
    )
    while not frontier.isEmpty():
        previous_costs = best_costs.select(
            "node", "cost", F.col("cost").alias("earlier")
        )
        candidates = _run_block_dijkstra(frontier, edges, block_of)
        merged = previous_costs.unionByName(
            candidates, allowMissingColumns=True
        ).groupBy("node")
        best_costs = materialize(
            merged.agg(F.min("cost").alias("cost"), F.min("earlier").alias("earlier")),
            "costs",
        )
        frontier = best_costs.where(~F.col("cost").eqNullSafe(F.col("earlier")))
    return best_costs.select("node", "cost")
