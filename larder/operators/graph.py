"""Shortest paths and connected components using iterative joins.

Each iteration is materialized to scratch storage, which truncates the query plan and limits
recomputation after an executor failure to one task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.skew import Lookup, tiled_join
from larder.sources.scratch import materialize, materialize_with_metrics

# Known paths are used as shortcuts while there are at most this many per edge.
_MAX_SHORTCUTS_PER_EDGE = 32


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``n_steps`` from each ``source`` to every other reachable ``target`` in a directed graph.

    Each iteration extends the longest known paths by all shorter ones, doubling the search depth,
    so a depth of d takes about log2(d) iterations. Once paths far outnumber edges the stride stops
    growing, because self-joining a dense transitive closure would cost more than the iterations it saves.
    Each iteration materializes only new pairs and spreads paths through high-degree nodes across tasks.
    """
    source = F.col("source")
    target = F.col("target")
    n_steps = F.col("n_steps")
    direct_paths = (
        edges.where(source != target).distinct().withColumn("n_steps", F.lit(1))
    )
    new_paths, metrics = materialize_with_metrics(direct_paths, longest=F.max(n_steps))
    known_paths = shortcuts = new_paths
    n_paths = n_edges = metrics["n_rows"]
    depth = stride = 1
    while metrics["longest"] == depth:
        if n_paths <= _MAX_SHORTCUTS_PER_EDGE * n_edges:
            shortcuts, stride = known_paths, depth
        frontier = new_paths.where(n_steps == depth).select(source, target.alias("via"))
        extensions = shortcuts.select(
            source.alias("via"), target, (n_steps + depth).alias("n_steps")
        )
        extended_paths = tiled_join(frontier, extensions, "via").where(source != target)
        shortest = extended_paths.groupBy(source, target).agg(
            F.min(n_steps).alias("n_steps")
        )
        unseen_paths = shortest.join(known_paths, ["source", "target"], "anti")
        new_paths, metrics = materialize_with_metrics(
            unseen_paths, longest=F.max(n_steps)
        )
        known_paths = known_paths.unionByName(new_paths)
        n_paths = n_paths + metrics["n_rows"]
        depth = depth + stride
    return known_paths


def connected_components(edges: DataFrame, max_local_edges: int = 100_000) -> DataFrame:
    """Find the connected components of an undirected graph with edges (``a``, ``b``).

    Returns each non-isolated ``node`` with its component's ``smallest`` node and ``n_nodes``.

    Uses graph contraction: each node is mapped to a representative, the node with the lowest hash
    among itself and its neighbours, and the edges are relabelled accordingly. Reseeding the hash in
    each iteration shrinks even a long chain by a constant factor. Once at most ``max_local_edges``
    edges remain, a single task finishes with union-find.
    """
    edges = materialize(_deduplicate_edges(edges))
    mappings: list[Lookup] = []
    while True:
        mappings.append(Lookup.of(_choose_representatives(edges, seed=len(mappings))))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        edges, metrics = materialize_with_metrics(_deduplicate_edges(contracted))
        if metrics["n_rows"] <= max_local_edges:
            break
    if metrics["n_rows"]:
        mappings.append(Lookup.of(_run_union_find(edges)))

    # Resolve the mappings in reverse order so that each is read only once.
    resolved = mappings.pop()
    while mappings:
        resolved = Lookup.of(_relabel_nodes(mappings.pop().rows, "leader", resolved))
    components = resolved.rows.groupBy("leader").agg(
        F.min("node").alias("smallest"), F.count("*").alias("n_nodes")
    )
    return Lookup.of(components).join_to(resolved.rows, ["leader"]).drop("leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``, the node with the lowest hash among itself and its neighbours."""

    def build_candidate(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_candidate("a"), build_candidate("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _relabel_nodes(df: DataFrame, node_col: str, representatives: Lookup) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, leaving unmapped nodes unchanged."""
    joined = representatives.renamed(node_col, "_leader").join_to(
        df, [node_col], "left"
    )
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).select(
        *df.columns
    )


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Map each node to its component's representative using union-find. The graph must fit in one task."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        parent = {}

        def find_root(node: object) -> object:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(table["a"].to_pylist(), table["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
        nodes, node_type = list(parent), table["a"].type
        yield pa.record_batch(
            {
                "node": pa.array(nodes, node_type),
                "leader": pa.array(map(find_root, nodes), node_type),
            }
        )

    return edges.coalesce(1).mapInArrow(union_find, edges.toDF("node", "leader").schema)
