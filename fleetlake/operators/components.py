"""Connected components by randomised contraction.

Each iteration merges every node into the member of its neighbourhood with the lowest hash. This
removes a constant fraction of the nodes in any graph, including long chains (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). Each partition's edges are first reduced
to star graphs, like a map-side combine. The partition count scales with the remaining edges, and
iteration stops once they fit within the per-task limit, so most graphs need very few iterations.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import lookup_join
from fleetlake.settings import EDGES_PER_TASK
from fleetlake.sources.scratch import materialize


def _hash_rank(node_col: str, salt: int) -> Column:
    return F.xxhash64(F.lit(salt), node_col)


def _contract_partitions(edges: DataFrame, salt: int) -> DataFrame:
    """Reduce each partition's edges to star graphs centred on `b`, preserving connectivity."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract_batches(batches):
        import numpy as np
        import pyarrow as pa

        if not (batch_list := list(batches)):
            return
        columns = [
            column.to_numpy() for column in pa.concat_batches(batch_list).columns
        ]
        nodes, first_idx, inverse = np.unique(
            columns[:2], return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.concatenate(columns[2:])[first_idx])
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[inverse].reshape(2, -1)
        # Union-find: link each edge's higher-ranked root to the lower one, then compress paths.
        parent = np.arange(len(nodes))
        while not np.array_equal(*(roots := parent[endpoints])):
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        leaves = np.flatnonzero(parent != np.arange(len(nodes)))
        yield pa.record_batch([nodes[leaves], nodes[parent[leaves]]], ["a", "b"])

    ranked_edges = edges.select("a", "b", _hash_rank("a", salt), _hash_rank("b", salt))
    return ranked_edges.mapInArrow(contract_batches, "a bigint, b bigint")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical.where(F.col("a") != F.col("b")).distinct()


def _choose_representatives(edges: DataFrame, salt: int) -> DataFrame:
    """Map each edge endpoint to the lowest-ranked node among itself and its neighbours."""
    leader = F.when(
        _hash_rank("a", salt) <= _hash_rank("b", salt), F.col("a")
    ).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), leader.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", _hash_rank("leader", salt)).alias("leader")
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative from `leaders`, if it has one."""
    mapping = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def find_component_representatives(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's representative, in the `leader` column.

    A node missing from the result is its own representative.

    Args:
        edges: Undirected edges in bigint columns `a` and `b`, ideally with few duplicates. They
            are read twice, so should be materialized.
    """
    edges_per_task = EDGES_PER_TASK.value(edges.sparkSession)
    mappings = []
    for salt in count():
        num_partitions = math.ceil(edges.count() / edges_per_task)
        if num_partitions <= 1:
            break
        stars = materialize(
            _contract_partitions(edges.repartition(num_partitions, "a", "b"), salt),
            "stars",
        )
        mappings.append(
            leaders := materialize(_choose_representatives(stars, salt), "leaders")
        )
        contracted = _relabel_nodes(_relabel_nodes(stars, "a", leaders), "b", leaders)
        edges = materialize(_deduplicate_edges(contracted), "edges")

    # Compose the mappings in reverse order so that the small tables are joined first.
    roots = _contract_partitions(edges.coalesce(1), salt).toDF("node", "leader")
    while mappings:
        roots = _relabel_nodes(mappings.pop(), "leader", roots)
    return materialize(roots, "roots")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (lowest node ID) and that component's `node_count`.

    Args:
        nodes: One row per node, in a bigint column `node`.
        edges: Undirected edges between these nodes, in columns `a` and `b`.
    """
    leaders = find_component_representatives(
        materialize(_deduplicate_edges(edges), "edges")
    )
    singletons = nodes.select("node", F.col("node").alias("leader"))
    roots = materialize(_relabel_nodes(singletons, "leader", leaders), "members")
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("node_count")
    )
    return lookup_join(roots, components, ["leader"]).drop("leader")


def build_edges_by_shared_key(
    memberships: DataFrame, node_col: str, keys: list[str]
) -> DataFrame:
    """Build edges that connect all nodes with the same values in `keys`.

    Each node is linked to the lowest node ID in its group. This produces one edge per row, whereas
    linking all pairs would be quadratic.
    """
    min_nodes = memberships.groupBy(*keys).agg(F.min(node_col).alias("b"))
    return lookup_join(memberships, min_nodes, keys).select(
        F.col(node_col).alias("a"), "b"
    )
