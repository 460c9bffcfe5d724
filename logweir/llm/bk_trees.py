"""Hamming radius search over 64-bit fingerprints using sharded BK-trees.

In a BK-tree (Burkhard and Keller, 1973) the children of a node are keyed by their distance to it. By the
triangle inequality, a search at distance d from a node need only follow the edges d - radius to d + radius.

Fingerprints within the radius match exactly on at least one of radius + 1 bit bands. Each fingerprint is
therefore stored in one shard per band and probes only the trees of those shards, which avoids work that is
quadratic in the corpus size. A shard that exceeds the tree size limit is split into several trees.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import expand_ranges, sizes_to_offsets, run_starts
from logweir.llm.shuffles import shuffle_partition_count
from logweir.sources.scratch import materialize

MAX_TREE_NODES = 4096
# Broadcast threshold for the forest: 8 MB at 16 bytes per node.
MAX_BROADCAST_NODES = 500_000
PROBES_PER_BATCH = 256
# Entry d is the bitmask for edges with distances 1 to d.
EDGE_MASKS = np.array([(1 << distance) - 1 for distance in range(65)], np.uint64)


class BKTree(NamedTuple):
    """A BK-tree in breadth-first order. Bit d - 1 of a node's `edges` is set if it has a child at distance d."""

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from distinct fingerprints, one level at a time."""
        values = np.empty_like(fingerprints)
        edges = np.zeros_like(fingerprints)
        values[0], pending, node_count = fingerprints[0], fingerprints[1:], 1
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            distances = np.bitwise_count(pending ^ values[parents])
            _, first_idx, child_idx = np.unique(
                parents * 65 + distances, return_index=True, return_inverse=True
            )
            np.bitwise_or.at(
                edges, parents[first_idx], np.uint64(1) << (distances[first_idx] - 1)
            )
            values[node_count : node_count + len(first_idx)] = pending[first_idx]
            pending = np.delete(pending, first_idx)
            parents = np.delete(node_count + child_idx, first_idx)
            node_count += len(first_idx)
        return cls(values, edges)

    def search(self, probes: np.ndarray, radius: int) -> np.ndarray:
        """Return a 2 x n array pairing each probe with every fingerprint in the tree within `radius` of it."""
        first_child = 1 + sizes_to_offsets(np.bitwise_count(self.edges))
        distances = np.arange(65)
        below_range_masks = EDGE_MASKS[np.maximum(distances - radius - 1, 0)]
        in_range_masks = (
            EDGE_MASKS[np.minimum(distances + radius, 64)] & ~below_range_masks
        )
        matches = []
        for start in range(0, len(probes), PROBES_PER_BATCH):
            active_probes = probes[start : start + PROBES_PER_BATCH]
            nodes = np.zeros(len(active_probes), np.int64)
            while len(nodes):
                values = self.values[nodes]
                edges = self.edges[nodes]
                distance = np.bitwise_count(active_probes ^ values)
                match_idx = np.flatnonzero(distance <= radius)
                matches.append(np.stack([active_probes[match_idx], values[match_idx]]))
                skip_counts = np.bitwise_count(edges & below_range_masks.take(distance))
                visit_counts = np.bitwise_count(edges & in_range_masks.take(distance))
                parents, nodes = expand_ranges(
                    first_child[nodes] + skip_counts, visit_counts
                )
                active_probes = active_probes[parents]
        return np.hstack(matches)


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_nodes: int = MAX_TREE_NODES,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges (`node, other`) spanning the connected components of distinct `fingerprint`s within `radius`.

    Each task reduces its matching pairs to a spanning forest. The trees are built on the executors and broadcast
    if they have at most `broadcast_nodes` nodes in total. Otherwise, they are shuffle-joined to their probes.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["probes"], batch["values"], batch["edges"]):
                probes, values, edges = (
                    np.frombuffer(cell.as_py(), np.uint64) for cell in row
                )
                spanning_edges = _spanning_edges(
                    BKTree(values, edges).search(probes, radius)
                )
                yield pa.record_batch(
                    list(spanning_edges.view(np.int64)), names=["node", "other"]
                )

    count = fingerprints.count()
    forest = _build_forest(
        fingerprints, radius + 1, max(1, math.ceil(2 * count / tree_nodes)), tree_nodes
    )
    tree_ids = forest.select("shard", "tree")
    pairs = (
        tree_ids.withColumnRenamed("tree", "home")
        .join(tree_ids, "shard")
        .filter(F.col("tree") <= F.col("home"))
    )
    probes = pairs.join(
        forest.select(F.col("tree").alias("home"), F.col("values").alias("probes")),
        "home",
    )
    trees = forest.select("tree", "values", "edges")
    trees = F.broadcast(trees) if count * (radius + 1) <= broadcast_nodes else trees
    joined = probes.repartition(shuffle_partition_count(probes), "tree").join(
        trees, "tree"
    )
    return joined.select("probes", "values", "edges").mapInArrow(
        search_trees, "node long, other long"
    )


def _build_forest(
    fingerprints: DataFrame, num_bands: int, shards_per_band: int, tree_nodes: int
) -> DataFrame:
    """Build trees (`shard, tree, values, edges`) of at most `tree_nodes`. Range partitioning splits hot shards."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for shard_start, shard_end in pairwise([*run_starts(shards), len(shards)]):
                for start in range(shard_start, shard_end, tree_nodes):
                    members = np.random.default_rng(0).permutation(
                        values[start : min(start + tree_nodes, shard_end)]
                    )
                    serialized = [[array.tobytes()] for array in BKTree.of(members)]
                    yield pa.record_batch(
                        [[shards[start]], *serialized],
                        names=["shard", "values", "edges"],
                    )

    shards = []
    for band, (low, high) in enumerate(
        pairwise(64 * i // num_bands for i in range(num_bands + 1))
    ):
        bits = F.shiftrightunsigned(
            F.shiftleft("fingerprint", 64 - high), 64 - high + low
        )
        shards.append(
            F.pmod(F.xxhash64(bits), F.lit(shards_per_band)) * num_bands + band
        )
    sharded = fingerprints.select(
        F.explode(F.array(*shards)).alias("shard"), "fingerprint"
    )
    ordered = sharded.repartitionByRange("shard", "fingerprint").sortWithinPartitions(
        "shard", "fingerprint"
    )
    trees = ordered.mapInArrow(build_trees, "shard long, values binary, edges binary")
    return materialize(trees.withColumn("tree", F.monotonically_increasing_id()))


def _spanning_edges(pairs: np.ndarray) -> np.ndarray:
    """Return edges from each fingerprint to the minimum fingerprint of its connected component in `pairs`."""
    nodes, endpoints = np.unique(pairs[:, pairs[0] != pairs[1]], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
    non_roots = np.flatnonzero(nodes[roots] != nodes)
    return np.stack([nodes[non_roots], nodes[roots[non_roots]]])
