"""Exact top-k inner product search over a bit-sliced index.

For each attribute, an index block stores one bitmap per bit of its two's complement values. Scores are
computed and ranked directly on those bitmaps, 64 rows per machine word, as in Rinfret, O'Neil and O'Neil,
"Bit-Sliced Index Arithmetic" (2001). In this module's arrays, axis 0 indexes the slices, least significant
first, and the last axis indexes the words of a bitmap.

Queries in the same block share partial sums: the subset sums of each small group of attributes are precomputed
as a bit-sliced lookup table, and each bit position of a query's weights selects one entry.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.arrays import expand_ranges
from logweir.llm.shuffles import shuffle_partition_count
from logweir.sources.scratch import materialize

LONG_RANGE = (-(1 << 63), (1 << 63) - 1)
ATTRIBUTES_PER_TABLE = 8


class SlicedIndex(NamedTuple):
    """A bit-sliced index with one row per block (`block, ids, norm, depth, slices`); block ids are < `block_count`."""

    blocks: DataFrame
    block_count: int


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return `vec_id, vector`, quantizing each component x of `embedding` to the 64-bit integer floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated
    by id, keeping the minimum vector. Other columns are ignored.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    valid_rows = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def build_index(vectors: DataFrame, block_rows: int = 4096) -> SlicedIndex:
    """Index the output of `quantize` in blocks of about `block_rows`, hashed by id to spread duplicate vectors."""

    def slice_block(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        values = _to_matrix(rows["vector"])
        depth = _signed_bit_width(values)
        slices = np.stack(
            [_pack_bitmaps((values.T >> bit) & 1) for bit in range(depth)]
        )
        block = {
            "block": key[0].as_py(),
            "ids": rows["vec_id"].to_numpy(),
            "norm": _max_norm(values),
        }
        return pa.Table.from_pylist(
            [block | {"depth": depth, "slices": slices.tobytes()}]
        )

    block_count = max(1, math.ceil(vectors.count() / block_rows))
    groups = vectors.select(
        "vec_id", "vector", _block_id(block_count).alias("block")
    ).groupBy("block")
    blocks = groups.applyInArrow(
        slice_block,
        "block long, ids array<long>, norm double, depth long, slices binary",
    )
    return SlicedIndex(materialize(blocks), block_count)


def search(
    index: SlicedIndex, queries: DataFrame, k: int, block_queries: int = 512
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for the top `k` rows of each query, excluding the query's own id.

    `queries` is the output of `quantize`. Ties are broken by the smaller id. Shorter vectors are zero-padded,
    and scores are clamped to the 64-bit range. The result is empty if the queries or the index are empty.
    Each task searches one index block with one block of queries; neither side is broadcast.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_tile(block: pa.Table, probes: pa.Table) -> pa.Table:
        top_k = (
            _top_k_in_block(block, probes, k)
            if len(block) and len(probes)
            else [np.empty(0, np.int64)] * 3
        )
        return pa.table(list(top_k), names=["query_id", "vec_id", "score"])

    query_blocks = max(1, math.ceil(queries.count() / block_queries))
    num_partitions = min(
        shuffle_partition_count(queries), index.block_count * query_blocks
    )

    def to_tiles(df: DataFrame, block_col: str, count: int):
        replicated = df.withColumn(
            block_col, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))
        )
        return replicated.repartition(num_partitions, "block", "query_block").groupBy(
            "block", "query_block"
        )

    probes = queries.select(
        "vec_id", "vector", _block_id(query_blocks).alias("query_block")
    )
    tiles = to_tiles(index.blocks, "query_block", query_blocks).cogroup(
        to_tiles(probes, "block", index.block_count)
    )
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _block_id(block_count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(block_count))


def _top_k_in_block(
    block: pa.Table, queries: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, row ids and scores of each query's top `k` rows in one block."""
    ids = block["ids"][0].values.to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    candidates = _pack_bitmaps(ids != query_ids[:, None])
    flat_slices = np.frombuffer(block["slices"][0].as_py(), np.uint64)
    attributes = flat_slices.reshape(block["depth"][0].as_py(), -1, candidates.shape[1])
    weights = _to_matrix(queries["vector"])
    # The product of the norms bounds every final score, so overflow in intermediate sums is harmless.
    depth = (
        int(block["norm"][0].as_py() * _max_norm(weights) * (1 + 1e-9)).bit_length() + 1
    )
    scores = _weighted_sums(
        attributes[:, : weights.shape[1]], weights[:, : attributes.shape[1]], depth
    )
    query_idx, row_idx = _select_top(scores, candidates, k)
    return (
        query_ids[query_idx],
        ids[row_idx],
        _decode_scores(scores, query_idx, row_idx),
    )


def _add(total: np.ndarray, addend) -> None:
    """Add slices to `total` in place with a ripple-carry adder. The addend's slices are overwritten."""
    carry = np.zeros_like(total[0])
    generated_carry = np.empty_like(total[0])
    for total_slice, addend_slice in zip(total, addend):
        np.bitwise_and(total_slice, addend_slice, out=generated_carry)
        addend_slice ^= total_slice
        np.bitwise_xor(addend_slice, carry, out=total_slice)
        carry &= addend_slice
        carry |= generated_carry


def _subtract(total: np.ndarray, subtrahend) -> None:
    """Subtract slices from `total` in place, using a - b = ~(~a + b)."""
    np.invert(total, out=total)
    _add(total, subtrahend)
    np.invert(total, out=total)


def _weighted_sums(
    attributes: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the inner products of all rows with each row of `weights` by shift-and-add, in `depth` slices."""
    scores = np.zeros((depth, len(weights), attributes.shape[2]), np.uint64)
    for start in range(0, weights.shape[1], ATTRIBUTES_PER_TABLE):
        group = slice(start, start + ATTRIBUTES_PER_TABLE)
        sums, group_weights = (
            _subset_sums(attributes[:, group], depth),
            weights[:, group],
        )
        sign_bit = _signed_bit_width(group_weights) - 1
        for bit in range(sign_bit + 1):
            subsets = ((group_weights >> bit) & 1) @ (
                1 << np.arange(group_weights.shape[1])
            )
            accumulate = _subtract if bit == sign_bit else _add
            accumulate(
                scores[bit:], (bit_slice.take(subsets, axis=0) for bit_slice in sums)
            )
    return scores


def _subset_sums(attributes: np.ndarray, depth: int) -> np.ndarray:
    """Build a lookup table where entry `n` of axis 1 is the sum of the attributes selected by bitmask `n`."""
    sign_extended = attributes[np.minimum(np.arange(depth), len(attributes) - 1)]
    sums = np.zeros((depth, 1 << attributes.shape[1], attributes.shape[2]), np.uint64)
    for attr_idx in range(attributes.shape[1]):
        sums_with_attr = sums[:, 1 << attr_idx : 2 << attr_idx]
        sums_with_attr[:] = sign_extended[:, attr_idx, None]
        _add(sums_with_attr, sums[:, : 1 << attr_idx].copy())
    return sums


def _select_top(scores: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the query and row indices of the top `k` candidates, scanning from the most significant slice."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for higher in [~scores[-1], *scores[-2::-1]]:
        tentative = selected | (tied & higher)
        within_k = _flags_to_masks(np.bitwise_count(tentative).sum(axis=1) <= k)
        selected = selected | (tentative & within_k)
        tied = tied & (higher ^ within_k)
    # Rows that are still tied have equal scores, so fill the remaining slots in id order.
    remaining_slots = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
    tied_positions = _set_bit_positions(tied)
    query_idx = tied_positions[0]
    keep_mask = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        < remaining_slots[query_idx]
    )
    return np.hstack([_set_bit_positions(selected), tied_positions[:, keep_mask]])


def _decode_scores(
    scores: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode the bit-sliced scores at the given query and row indices, clamped to int64."""
    bits = (scores[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64)) & 1
    dtype = np.int64 if len(scores) < 64 else object
    place_values = np.array([1 << bit for bit in range(len(scores))], dtype)
    place_values[-1] *= -1
    return np.clip(place_values @ bits.astype(dtype), *LONG_RANGE).astype(np.int64)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _signed_bit_width(values: np.ndarray) -> int:
    return int(max(values.max(), ~values.min())).bit_length() + 1


def _max_norm(vectors: np.ndarray) -> float:
    return float(np.linalg.norm(vectors.astype(np.float64), axis=1).max())


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(bool), [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _set_bit_positions(bitmaps: np.ndarray) -> np.ndarray:
    """Return a sorted 2 x n array of each set bit's bitmap index and position. Zero words are not unpacked."""
    bitmap, word = np.nonzero(bitmaps)
    entry, bit = np.divmod(
        np.flatnonzero(
            np.unpackbits(bitmaps[bitmap, word].view(np.uint8), bitorder="little")
        ),
        64,
    )
    return np.stack([bitmap[entry], 64 * word[entry] + bit])


def _flags_to_masks(flags: np.ndarray) -> np.ndarray:
    """Convert flags to a column vector of 64-bit masks: all ones for true, all zeros for false."""
    return (-flags.astype(np.int64)).view(np.uint64)[:, None]
