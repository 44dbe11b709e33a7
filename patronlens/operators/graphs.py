"""Connected components and shortest paths on undirected graphs of any size and shape.

A graph is a DataFrame of edges between string nodes ``a`` and ``b``. Edges are partitioned into
blocks of bounded size, colocating a node's edges unless it has too many. Each task solves its
block locally, and an aggregation merges the results. A path of any length within a block therefore
takes one iteration instead of one per edge, and a high-degree node simply spans many blocks.
Every iteration is materialized to the shared directory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from patronlens.operators.frames import derive, project, aggregate_by, union_all
from patronlens.operators.joins import lookup_join
from patronlens.sources.folders import materialize

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_EDGES = 2_000_000

_FIRST_REGROUP_ITERATION = 3
_UNREACHED_DISTANCE = np.iinfo(np.int64).max // 2


def connected_components(edges: DataFrame, block_size: int = BLOCK_EDGES) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by one of the component's nodes.

    Each block contracts its local components to a root. Roots that share a node are connected, and
    the process repeats on that smaller graph. Roots are chosen by a hash that is reseeded in each
    iteration, so even a path that spans all blocks shrinks geometrically.
    """
    level_mappings = []
    for level in count():
        hashed_edges = project(
            edges,
            "a",
            "b",
            lot_a=f"xxhash64({level}, a)",
            lot_b=f"xxhash64({level}, b)",
        )
        roots = _repartition_edges(hashed_edges, "a").mapInArrow(
            partial(_contract_blocks, block_size), "node string, root string"
        )
        # A node has at most one root per block.
        parents = materialize(
            aggregate_by(
                roots,
                ["node"],
                component=f"min_by(root, xxhash64({level}, root))",
                roots="collect_set(root)",
            )
        )
        level_mappings.append(parents.select("node", "component"))
        edges = project(parents, a="component", b="explode(roots)").filter("a != b")
        if edges.isEmpty():
            break
        edges = edges.distinct()

    components = level_mappings.pop()
    for mapping in reversed(level_mappings):
        merged = lookup_join(
            mapping,
            project(components, component="node", into="component"),
            "component",
            "left",
        )
        components = materialize(
            project(merged, "node", component="coalesce(into, component)")
        )
    return components


def nearest_sources(
    edges: DataFrame, sources: DataFrame, block_size: int = BLOCK_EDGES
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the ``distance`` in hops.

    ``sources`` must contain distinct nodes; ties resolve to the lowest source. If the search has
    not converged after a few iterations, the settled part of the graph is dropped and the rest is
    repartitioned by component, which colocates long paths in one block.
    """
    labels = project(sources, "node", distance="0L", source="node")
    edges = project(edges, "a", "b", block="a")
    regroup_iteration = _FIRST_REGROUP_ITERATION
    for iteration in count():
        # After n iterations, labels up to distance n are final and closer ones have propagated.
        active_edges = _with_labels(edges, labels).filter(
            f"coalesce(least(distance_a, distance_b), {iteration}) >= {iteration}"
        )
        if iteration == regroup_iteration:
            regroup_iteration *= 2
            active_edges = materialize(active_edges.drop("block"))
            components = connected_components(active_edges, block_size)
            blocks = project(components, a="node", block="component")
            active_edges = materialize(lookup_join(active_edges, blocks, "a"))
            edges = active_edges.select("a", "b", "block")
        label_updates = _repartition_edges(active_edges, "block").mapInArrow(
            partial(_relax_blocks, block_size),
            "node string, distance bigint, source string",
        )
        best_labels = aggregate_by(
            union_all([labels, derive(label_updates, improved="true")]),
            ["node"],
            label="min(struct(distance, source))",
            improved="bool_or(improved)",
        )
        merged = materialize(best_labels.select("node", "label.*", "improved"))
        labels = merged.drop("improved")
        if merged.filter("improved").isEmpty():
            break
    return labels


def _with_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        aliases = {
            endpoint: "node",
            f"distance_{endpoint}": "distance",
            f"source_{endpoint}": "source",
        }
        edges = lookup_join(edges, project(labels, **aliases), endpoint, "left")
    return edges


def _repartition_edges(edges: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance edges into even partitions, sorted so that task retries produce the same blocks."""
    return edges.hint("rebalance", partition_col).sortWithinPartitions(
        partition_col, "a", "b"
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Split a partition into tables of at most ``size`` rows to bound task memory."""
    buffer: list[pa.RecordBatch] = []
    num_rows = 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        while num_rows >= size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, size)
            buffer = table.slice(size).to_batches()
            num_rows = num_rows - size
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _concat_endpoints(block: pa.Table, prefix: str = "") -> pa.Array:
    return pa.concat_arrays(block[f"{prefix}a"].chunks + block[f"{prefix}b"].chunks)


def _contract_blocks(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node in a block to its root, the lowest-hash node in its local component."""
    for block in _iter_blocks(batches, size):
        endpoints = _concat_endpoints(block).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices.to_numpy()] = _concat_endpoints(
            block, "lot_"
        ).to_numpy()
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        a, b = np.argsort(hash_order)[endpoints.indices.to_numpy()].reshape(2, -1)

        parent = np.arange(len(nodes))
        while (is_unmerged := parent[a] != parent[b]).any():
            a = parent[a[is_unmerged]]
            b = parent[b[is_unmerged]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        yield pa.record_batch({"node": nodes, "root": nodes.take(parent)})


def _relax_blocks(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Relax each block's edges until convergence and yield the labels that improved."""
    for block in _iter_blocks(batches, size):
        endpoint_sources = _concat_endpoints(block, "source_")
        sources = endpoint_sources.drop_null().unique().sort()
        if not len(sources):
            continue
        endpoints = _concat_endpoints(block).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        neighbours = np.roll(node_indices, block.num_rows)[np.argsort(node_indices)]
        degree = np.bincount(node_indices)
        end_offsets = np.cumsum(degree)

        # Pack each label into one integer that sorts like the (distance, source) pair.
        stride = len(sources)
        packed_labels = pc.add(
            pc.multiply(_concat_endpoints(block, "distance_"), stride),
            pc.index_in(endpoint_sources, sources),
        )
        initial_labels = np.empty(len(degree), np.int64)
        initial_labels[node_indices] = packed_labels.fill_null(
            _UNREACHED_DISTANCE
        ).to_numpy()

        labels = initial_labels.copy()
        frontier = np.flatnonzero(labels < _UNREACHED_DISTANCE)
        while frontier.size:
            fanout = degree[frontier]
            targets = neighbours[
                np.repeat(end_offsets[frontier] - np.cumsum(fanout), fanout)
                + np.arange(fanout.sum())
            ]
            candidate_labels = np.repeat(labels[frontier] + stride, fanout)
            is_improved = candidate_labels < labels[targets]
            np.minimum.at(labels, targets[is_improved], candidate_labels[is_improved])
            frontier = np.unique(targets[is_improved])

        changed = np.flatnonzero(labels < initial_labels)
        yield pa.record_batch(
            {
                "node": endpoints.dictionary.take(changed),
                "distance": labels[changed] // stride,
                "source": sources.take(labels[changed] % stride),
            }
        )
