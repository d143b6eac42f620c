"""Algorithms on an undirected graph, given as an edge list of 64-bit ``node`` and ``neighbour`` ids.

Neither connected components nor breadth-first search limits path length. Each iteration is materialized, so query
plans stay short and a lost executor costs at most one iteration. High-degree nodes are split across several tasks.
"""

from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from panelmill.operators import graph_blocks
from panelmill.operators.joins import HotKeys, join_skewed
from panelmill.sources.files import join_path
from panelmill.sources.lake import parquet_overwrite
from panelmill.sources.scratch import interim_tables, materialize, make_scratch_folder

cloudpickle.register_pickle_by_value(graph_blocks)

# Approximate maximum number of edges that a task holds in memory.
LINKS_PER_BLOCK = 200_000


def induced_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges of the subgraph induced by ``nodes``, without self-loops or duplicates in either direction.

    The other columns of ``nodes`` are joined to both endpoints, with a ``neighbour_`` prefix on the neighbour side.
    """
    endpoints = least("node", "neighbour").alias("node"), greatest(
        "node", "neighbour"
    ).alias("neighbour")
    deduped = edges.where(col("node") != col("neighbour")).select(*endpoints).distinct()
    neighbours = nodes.toDF(
        *[
            "neighbour" if name == "node" else f"neighbour_{name}"
            for name in nodes.columns
        ]
    )
    hot_keys = HotKeys.of(
        edges.select(explode(array("node", "neighbour")).alias("node")), "node"
    )
    return hot_keys.join(
        hot_keys.join(deduped, nodes, "node", spread="neighbour"),
        neighbours,
        "neighbour",
        spread="node",
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reversed_edge)))


def _contract_edges(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return each non-isolated node with its ``root`` in each block and its minimum root as ``leader``.

    Blocks are contiguous ranges of edges sorted by id. This co-locates a node's edges unless there are too many, and
    whole regions if nearby nodes have similar ids. A node has at most one row per block, regardless of its degree.
    Fuller blocks merge more nodes per iteration, so partitions are coalesced to the number that the edges can fill.
    """
    ordered = (
        _symmetrize_edges(edges)
        .where(col("node") != col("neighbour"))
        .distinct()
        .orderBy("node", "neighbour")
    )
    blocks = ordered.coalesce(2 * edge_count // LINKS_PER_BLOCK + 1)
    roots = blocks.mapInArrow(
        partial(graph_blocks.find_roots, block_size=LINKS_PER_BLOCK),
        "node bigint, root bigint",
    )
    min_root = F.min("root").over(Window.partitionBy("node"))
    return roots.withColumn("leader", min_root).distinct()


def components_from_edges(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the id of an arbitrary node in that component.

    In each iteration, tasks find the components within their own block of edges. Roots that share a node are then
    connected to form the next iteration's graph. Even blocks of unrelated neighbourhoods leave only a fraction of the
    nodes, so the iteration count is logarithmic in component size (Lulli et al., "Cracker: Crumbling Large Graphs
    into Connected Components", 2015). ``edges`` should be materialized, because it is also counted.
    """
    with interim_tables(edges.sparkSession) as checkpoint:
        leader_mappings = []
        while (edge_count := edges.count()) or not leader_mappings:
            roots, is_leader = checkpoint(_contract_edges(edges, edge_count)), col(
                "root"
            ) == col("leader")
            leader_mappings.append(roots.where(is_leader).select("node", "leader"))
            edges = (
                roots.where(~is_leader)
                .select("root", "leader")
                .toDF("node", "neighbour")
            )

        components = leader_mappings.pop().toDF("node", "component")
        for mapping in reversed(leader_mappings):
            joined = join_skewed(
                mapping,
                components.toDF("leader", "component"),
                "leader",
                spread="node",
                how="left",
            )
            components = joined.select(
                "node", coalesce("component", "leader").alias("component")
            )
        return materialize(components)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` in the induced subgraph, identified by an arbitrary member's id."""
    components = components_from_edges(
        materialize(induced_edges(edges, nodes.select("node")))
    )
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _next_frontier(
    frontier: DataFrame,
    previous: DataFrame,
    edges: DataFrame,
    hot_keys: HotKeys,
    hops: int,
) -> DataFrame:
    """Return the frontier's unvisited neighbours.

    Edges are symmetric, so any visited neighbour is in the current or previous frontier.
    """
    candidates = hot_keys.join(edges, frontier, "node", spread="neighbour").select(
        "neighbour", lit(hops), "source"
    )
    grouped = frontier.union(previous).union(candidates).groupBy("node")
    return grouped.agg(
        F.min("hops").alias("hops"), F.min("source").alias("source")
    ).where(col("hops") == hops)


def nearest_source(nodes: DataFrame, edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each node's nearest ``source`` in the induced subgraph and the distance to it in ``hops``.

    Ties go to the smallest source id. Both columns are null if no source is reachable. This is a multi-source
    breadth-first search with one iteration per hop, which follows only the frontier's edges. Once half the remaining
    nodes have been visited, their edges are pruned.
    """
    spark = nodes.sparkSession
    scratch_dir = make_scratch_folder(nodes.sparkSession, "fronts")
    frontier = sources.select("node", lit(0).alias("hops"), col("node").alias("source"))
    previous = frontier.limit(0)
    num_remaining = nodes.count()
    num_visited = 0

    def read_visited() -> DataFrame:
        return spark.read.schema(frontier.schema).parquet(
            scratch_dir, recursiveFileLookup=True
        )

    with interim_tables(spark) as checkpoint:
        edges = checkpoint(
            _symmetrize_edges(induced_edges(edges, nodes.select("node")))
        )
        hot_keys = HotKeys.of(edges, "node")
        for hops in count():
            frontier = parquet_overwrite(frontier, join_path(scratch_dir, str(hops)))
            if not (size := frontier.count()):
                break
            if 2 * num_visited > num_remaining:
                visited = (
                    read_visited().where(col("hops") < hops).select("node", "hops")
                )
                edges = checkpoint(
                    hot_keys.join(edges, visited, "node", "neighbour", "left")
                    .where("hops IS NULL")
                    .drop("hops")
                )
                num_remaining, num_visited = num_remaining - num_visited, 0
            frontier, previous, num_visited = (
                _next_frontier(frontier, previous, edges, hot_keys, hops + 1),
                frontier,
                num_visited + size,
            )
    return nodes.join(read_visited(), "node", "left")
