"""Cluster near-duplicate documents using LSH banding, Jaccard verification and union-find.

Documents with the same shingle set collapse into one node. Nodes whose SuperMinHash signatures
match in a band share a bucket, and two members of a bucket are connected by an edge if their full
sets meet the similarity threshold. The components are the same as those from an all-pairs
comparison within each bucket, but the pairs are never enumerated:

1. Compare every member with the bucket's most representative node, its pivot. This resolves
   two-member buckets and clusters of copies of any size.
2. In buckets that still span several components, prune members that share too few shingles with
   other components to form an edge. This resolves documents that only share a passage.
3. Compare the remaining members of all buckets with the same pivot in tiles of bounded size,
   skipping pairs within the largest component. A tile returns only edges that merge components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patronlens.llm.frames import pack_record, unpack_record, exclude_documents
from patronlens.llm.superminhash import band_keys, shingle_sets, compute_signatures
from patronlens.llm.words import list_array, slice_batches
from patronlens.operators.frames import derive, project, aggregate_by
from patronlens.operators.graphs import connected_components
from patronlens.operators.joins import lookup_join
from patronlens.sources.folders import materialize

_SKETCH_SCHEMA = (
    "doc_id long, version long, size long, fingerprint binary, buckets array<long>"
)
_MAX_BAND_ROWS = 8
_SMALL_BLOCK, _FULL_BLOCK = 32, 512
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Two documents match if their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent``. Bands are as selective as possible while keeping the false negative
    probability for a pair exactly at the threshold at or below ``miss_chance``. A tile holds two
    blocks of about ``block_shingles`` shingles each.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    miss_chance: float = 1e-5
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity is a positive percentage"
            )
        if not self.band_rows:
            raise ValueError(
                f"{self.bands} bands are too few for a similarity of {self.percent}%"
            )

    @property
    def band_rows(self) -> int:
        return sum(
            (1 - (self.percent / 100) ** rows) ** self.bands <= self.miss_chance
            for rows in range(1, _MAX_BAND_ROWS + 1)
        )

    def reached(self, overlap: str, size: str, other_size: str) -> str:
        """Build the SQL Jaccard threshold predicate for two sets sharing ``overlap`` shingles."""
        return (
            f"100L * {overlap} >= {self.percent} * ({size} + {other_size} - {overlap})"
        )


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    width forms a single shingle. Shingles are compared by their 64-bit hashes.

    Returns one row per id with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component), ``kept`` (whether the two ids are equal) and ``n_rows`` (the number of input rows
    with that id). If those rows differ, the text with the largest hash is used. Null texts, blank
    texts and the null id never match anything. Empty input produces an empty result.
    """
    texts = project(docs, "text", doc_id="bigint(doc_id)", version="xxhash64(text)")
    sketches = materialize(
        aggregate_by(
            texts.mapInArrow(partial(_compute_sketches, likeness), _SKETCH_SCHEMA),
            ["doc_id"],
            n_rows="count(*)",
            sketch="max(struct(version, size, fingerprint, buckets))",
        ).select(
            "doc_id", "n_rows", "sketch.size", "sketch.fingerprint", "sketch.buckets"
        )
    )
    valid_sketches = sketches.filter("size > 0 AND doc_id IS NOT NULL")
    nodes = aggregate_by(
        valid_sketches, ["fingerprint", "size", "buckets"], node="min(doc_id)"
    )
    components = _find_duplicate_components(_get_bucket_members(nodes), texts, likeness)

    component_ids = aggregate_by(components, ["component"], component_id="min(node)")
    fingerprint_lookup = aggregate_by(
        valid_sketches, ["fingerprint"], node="min(doc_id)"
    ).join(lookup_join(components, component_ids, "component"), "node", "left")
    component_id_expr = "IF(doc_id IS NULL, NULL, coalesce(component_id, node, doc_id))"
    return project(
        lookup_join(sketches, fingerprint_lookup, "fingerprint", "left"),
        "doc_id",
        n_shingles="size",
        component_id=component_id_expr,
        kept=f"doc_id <=> {component_id_expr}",
        n_rows="n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per component, the one with the smallest id, plus all null-id rows."""
    components = materialize(
        find_near_duplicates(docs, likeness).filter("doc_id IS NOT NULL")
    )
    unique_docs = exclude_documents(docs, components.filter("NOT kept OR n_rows > 1"))
    duplicate_ids = components.filter("kept AND n_rows > 1")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_rows = pack_record(docs, doc_id="doc_id", version="xxhash64(text)").join(
        duplicate_ids, "doc_id", "semi"
    )
    deduplicated = aggregate_by(
        duplicate_rows, ["doc_id"], record="max_by(record, version)"
    )
    return unique_docs.unionByName(unpack_record(deduplicated))


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of all multi-node buckets, each with its bucket's ``pivot``."""
    node_buckets = project(nodes, "node", "size", bucket="explode(buckets)")
    bucket_sizes = aggregate_by(node_buckets, ["bucket"], crowd="count(*)").filter(
        "crowd > 1"
    )
    # An original document shares more bands with its copies than they share with each other.
    members = materialize(
        derive(
            lookup_join(node_buckets, bucket_sizes, "bucket"),
            company="sum(crowd) OVER (PARTITION BY node)",
        )
    )
    pivots = aggregate_by(members, ["bucket"], pivot="max(struct(company, node, size))")
    return materialize(
        project(
            lookup_join(members, pivots, "bucket"),
            "bucket",
            "node",
            "size",
            pivot="pivot.node",
            pivot_size="pivot.size",
        )
    )


def _find_duplicate_components(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each connected ``node`` and its ``component``, labelled by an arbitrary member."""
    # A shuffle hash join streams the texts, whereas a sort-merge join would sort them all.
    member_ids = project(members, doc_id="node").distinct().hint("shuffle_hash")
    member_texts = texts.join(member_ids, "doc_id", "semi")
    deduplicated = aggregate_by(member_texts, ["doc_id"], text="max_by(text, version)")
    node_shingles = materialize(
        deduplicated.mapInArrow(
            partial(_compute_shingle_sets, likeness), "node long, shingles array<long>"
        )
    )
    components = _union_find(_find_pivot_edges(members, node_shingles, likeness))

    non_pivots = lookup_join(
        members.filter("node != pivot"), components, "node", "left"
    )
    unresolved = _filter_mixed_buckets(
        project(
            non_pivots,
            "bucket",
            "pivot",
            "node",
            "size",
            component="coalesce(component, node)",
        )
    )
    if not unresolved.isEmpty():
        candidates = _find_candidate_nodes(unresolved, node_shingles, likeness)
        unresolved = _filter_mixed_buckets(
            unresolved.join(candidates, "node", "semi").drop("least_size")
        )
    if unresolved.isEmpty():
        return components

    merged = _union_find(_find_tile_edges(unresolved, node_shingles, likeness))
    with_merge_targets = lookup_join(
        components,
        project(merged, component="node", into="component"),
        "component",
        "left",
    )
    relabelled = project(
        with_merge_targets, "node", component="coalesce(into, component)"
    )
    return materialize(relabelled.unionByName(merged).distinct())


def _union_find(edges: DataFrame) -> DataFrame:
    components = connected_components(project(edges, a="string(a)", b="string(b)"))
    return project(components, node="bigint(node)", component="bigint(component)")


def _find_pivot_edges(
    members: DataFrame, node_shingles: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    size_filter = likeness.reached("least(size, pivot_size)", "size", "pivot_size")
    pairs = members.filter(f"node != pivot AND {size_filter}").drop("bucket").distinct()
    pivot_shingles = project(node_shingles, pivot="node", pivot_shingles="shingles")
    pair_shingles = lookup_join(
        lookup_join(pairs, node_shingles, "node"), pivot_shingles, "pivot"
    )
    overlap_expr = "size(array_intersect(shingles, pivot_shingles))"
    is_match = f"exists(array({overlap_expr}), n -> {likeness.reached('n', 'size', 'pivot_size')})"
    return project(pair_shingles.filter(is_match), a="pivot", b="node")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span several components, adding the bucket's ``least_size``."""
    bucket_stats = aggregate_by(
        members,
        ["bucket"],
        mixed="min(component) != max(component)",
        least_size="min(size)",
    )
    return materialize(
        lookup_join(members, bucket_stats.filter("mixed").drop("mixed"), "bucket")
    )


def _find_candidate_nodes(
    members: DataFrame, node_shingles: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return nodes whose overlap with all other components combined could meet the threshold."""
    nodes = aggregate_by(
        members, ["node", "size", "component"], least_size="min(least_size)"
    )
    postings = project(
        nodes.join(node_shingles, "node"),
        "node",
        "component",
        shingle="explode(shingles)",
    )
    shingle_stats = aggregate_by(
        postings, ["shingle"], shared="min(component) != max(component)"
    )
    shared_postings = lookup_join(postings, shingle_stats.filter("shared"), "shingle")
    overlap_bounds = aggregate_by(shared_postings, ["node"], common="count(*)").join(
        nodes, "node"
    )
    return overlap_bounds.filter(
        likeness.reached("common", "size", "greatest(common, least_size)")
    )


def _find_tile_edges(
    unresolved: DataFrame, node_shingles: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find edges between components by comparing each pivot's nodes in pairs of blocks."""
    members = unresolved.select("pivot", "node", "size", "component").distinct()
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def block_count_expr(load: str, node_count: str) -> str:
        """Build SQL for a block count that bounds memory and spreads large clusters over all tasks."""
        return f"ceil(greatest({load}, least(({node_count}) / {_SMALL_BLOCK}, {math.sqrt(num_partitions)})))"

    load_expr = f"greatest(size / {likeness.block_shingles}, 1 / {_FULL_BLOCK})"
    component_loads = aggregate_by(
        members, ["pivot", "component"], load=f"sum({load_expr})", nodes="count(*)"
    )
    pivot_totals = aggregate_by(
        component_loads,
        ["pivot"],
        largest="max(struct(load, component, nodes))",
        load="sum(load)",
        nodes="sum(nodes)",
    )
    block_layouts = project(
        pivot_totals,
        "pivot",
        inner_blocks=block_count_expr("largest.load", "largest.nodes"),
        outer_blocks=block_count_expr("load - largest.load", "nodes - largest.nodes"),
        inner_component="largest.component",
    )
    is_inner = "component = inner_component"
    block_assignments = derive(
        lookup_join(members, materialize(block_layouts), "pivot"),
        block=f"""IF({is_inner}, outer_blocks + pmod(xxhash64(node), inner_blocks),
                              pmod(xxhash64(node), outer_blocks))""",
        partners=f"sequence(0, outer_blocks - 1 + IF({is_inner}, 0, inner_blocks))",
    )
    # Skip self-pairs: a tile also compares within its blocks, and every block is in some tile.
    block_pairs = derive(
        block_assignments, partner="explode(array_remove(partners, block))"
    )
    tiles = project(
        block_pairs,
        "pivot",
        "node",
        "component",
        low="least(block, partner)",
        high="greatest(block, partner)",
    )
    return (
        lookup_join(tiles, node_shingles, "node")
        .groupBy("pivot", "low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(tile, likeness.percent), "a long, b long"
        )
        .distinct()
    )


def _compute_sketches(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], likeness.words)
        bucket_keys = band_keys(
            compute_signatures(sets, likeness.bands * likeness.band_rows),
            likeness.bands,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "size": np.diff(sets.bounds),
                "fingerprint": [
                    hashlib.sha256(sets.shingles[start:end]).digest()[:16]
                    for start, end in pairwise(sets.bounds.tolist())
                ],
                "buckets": list_array(
                    np.arange(len(bucket_keys) + 1) * likeness.bands,
                    bucket_keys.ravel().view(np.int64),
                ),
            }
        )


def _compute_shingle_sets(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], likeness.words)
        yield pa.record_batch(
            {
                "node": batch["doc_id"],
                "shingles": list_array(offsets, shingles.view(np.int64)),
            }
        )


def _compare_tile(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Return a spanning forest of the edges between a tile's components."""
    sets = tile["shingles"].combine_chunks()
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    overlaps = _count_common_shingles(sets.flatten().to_numpy(), sizes)
    adjacency = 100 * overlaps >= threshold_percent * (
        sizes[:, None] + sizes - overlaps
    )

    components = tile["component"].to_numpy()
    roots = components.copy()
    for row in np.flatnonzero(
        (adjacency & (components[:, None] != components)).any(axis=1)
    ):
        roots[np.isin(roots, roots[adjacency[row]])] = roots[row]
    is_merged = roots != components
    return pa.table({"a": roots[is_merged], "b": components[is_merged]})


def _count_common_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying incidence matrices."""
    sort_order = np.argsort(shingles)
    shingles = shingles[sort_order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[sort_order]
    is_run_start = np.r_[True, shingles[1:] != shingles[:-1], True]
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1

    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
