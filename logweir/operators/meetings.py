"""Find members of two blocks that co-occur on at least two days. Runs on executors, using integers as bitsets."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COOCCURRENCE_SCHEMA = "number long, partners long, others array<long>"


def link_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeat co-occurrences of each block pair as `COOCCURRENCE_SCHEMA` batches.

    Input columns are `block, other_block, day, places, other_places, other_sizes`, sorted by the first three.
    For each member and other block, the output holds the number of addresses it co-occurs with on at least
    two days, and just enough of those neighbors to preserve the connected components.
    """
    chunks = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    for (block, other_block), pair_rows in groupby(
        rows, itemgetter("block", "other_block")
    ):
        adjacency, sizes = _find_repeat_cooccurrences(pair_rows, block_size)
        if adjacency:
            bit_planes = [
                _to_bitset(sizes >> shift & 1)
                for shift in range(int(sizes.max()).bit_length())
            ]
            partner_counts = [
                sum(
                    (bits & plane).bit_count() << n
                    for n, plane in enumerate(bit_planes)
                )
                for bits in adjacency.values()
            ]
            representatives = (
                _iter_component_representatives(adjacency.values())
                if block <= other_block
                else [[]] * len(adjacency)
            )
            neighbor_ids = [
                [other_block * block_size + offset for offset in offsets]
                for offsets in representatives
            ]
            member_ids = [block * block_size + offset for offset in adjacency]
            neighbor_ids = pa.array(neighbor_ids, pa.list_(pa.int64()))
            yield pa.record_batch(
                {
                    "number": member_ids,
                    "partners": partner_counts,
                    "others": neighbor_ids,
                }
            )


def _find_repeat_cooccurrences(
    rows: Iterable[dict], block_size: int
) -> tuple[dict[int, int], np.ndarray]:
    seen = defaultdict(int)
    repeated = defaultdict(int)
    sizes = np.zeros(block_size, np.int64)
    for _, day_rows in groupby(rows, itemgetter("day")):
        daily_adjacency = defaultdict(int)
        for row in day_rows:
            sizes[row["other_places"]] = row["other_sizes"]
            neighbor_bits = _to_bitset(np.bincount(row["other_places"]))
            for offset in row["places"]:
                daily_adjacency[offset] |= neighbor_bits
        for offset, bits in daily_adjacency.items():
            if overlap := seen[offset] & bits:
                repeated[offset] |= overlap
            seen[offset] |= bits
    return repeated, sizes


def _iter_component_representatives(bitsets: Iterable[int]) -> Iterator[list[int]]:
    """For each bitset, merge the components it overlaps (union-find) and yield their previous roots."""
    parent, components = {}, {}
    for bits in bitsets:
        roots, merged = [], 0
        while remaining := bits & ~merged:
            root = member = remaining.bit_length() - 1
            while root in parent:
                root = parent[member] = parent[root]
            roots.append(root)
            merged |= components.pop(root, 1 << root)
        parent.update(dict.fromkeys(roots[1:], roots[0]))
        components[roots[0]] = merged
        yield roots


def _to_bitset(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
