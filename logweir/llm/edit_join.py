"""An edit distance self-join of strings, based on Li, Deng, Wang and Feng, "Pass-Join" (2011).

If a string is split into k + 1 segments, k edits leave at least one intact. Every string is indexed by its
segments and length, and probes the indexes for its own length and the k shorter ones with the few substrings
that could match a segment. Strings that share a key are verified with a banded bit-parallel edit distance.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    sizes_to_offsets,
    iter_text_chunks,
    run_starts,
    sorted_distinct,
)
from logweir.llm.edit_crowds import find_chains, edge_schema, with_cores
from logweir.llm.edit_distance import common_start, spanning_pairs
from logweir.llm.shuffles import salted_join, shuffle_partition_count
from logweir.sources.scratch import materialize

# Odd base of the polynomial substring hash, modulo 2 ** 64. A collision only adds a candidate.
BASE = 0x9E3779B97F4A7C15
KEY_PORTION_BYTES = 1 << 18
KEYS_PER_BUCKET = 500_000
BATCHES_PER_PACK = 4
# Target block size, in strings or characters. A task verifies two blocks of the strings that share a key.
BLOCK_STRINGS = 1024
BLOCK_CHARS = 4 << 20
# Re-joining a string costs about as much as verifying it against this many blocks.
LEVEL_COST = 3
MAX_LEVELS = 5


class SegmentKeys(NamedTuple):
    """Keys and their substring bounds, one row per string and one column per key. `is_segment` flags index keys."""

    keys: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    is_segment: np.ndarray


def segment_keys(texts: list[bytes], max_edits: int) -> SegmentKeys:
    """Compute each text's index and probe keys by hashing the indexed length, segment number and substring."""
    # At least one intact segment has no more edits than segments before it, and likewise after it.
    length_diffs, segment_idx, shift = np.array(
        [
            (length_diff, segment_idx, shift)
            for length_diff in range(max_edits + 1)
            for segment_idx in range(max_edits + 1)
            for shift in range(-segment_idx, segment_idx + 1)
            if abs(length_diff - shift) <= max_edits - segment_idx
        ]
    ).T
    encoded = [text.decode(errors="replace").encode("utf-32-le") for text in texts]
    codes = np.frombuffer(b"".join(encoded), np.uint32)
    lengths = np.array([len(text) // 4 for text in encoded])[:, None]
    indexed_lengths = np.maximum(lengths - length_diffs, 0)
    segment_starts = indexed_lengths * segment_idx // (max_edits + 1)
    widths = indexed_lengths * (segment_idx + 1) // (max_edits + 1) - segment_starts
    starts = np.clip(segment_starts + shift, 0, lengths - widths)

    powers = np.cumprod(np.full(len(codes) + 1, BASE, np.uint64))
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(powers[:-1] * codes, out=prefix_sums[1:])
    offsets = sizes_to_offsets(lengths)[:-1, None] + starts
    hashes = (prefix_sums[offsets + widths] - prefix_sums[offsets]) * powers[
        len(codes) - offsets
    ]
    hashes *= np.uint64(pow(BASE, -len(codes), 1 << 64))
    keys = (
        hashes + (indexed_lengths * (max_edits + 1) + segment_idx).astype(np.uint64)
    ) * np.uint64(BASE)
    return SegmentKeys(
        keys.view(np.int64), starts, widths, (length_diffs == 0) & (shift == 0)
    )


def tags_with_shared_keys(strings: DataFrame, count: int, max_edits: int) -> DataFrame:
    """Return the `tag`s of the strings (`tag, text`) that share a key with a string of a different tag.

    Only these strings can match, and finding them shuffles no text. `count` is the approximate number of strings.
    Keys are packed into arrays and deduplicated within each pack before the shuffle.
    """
    keys_per_string = len(segment_keys([b""], max_edits).is_segment)
    num_buckets = max(
        4 * shuffle_partition_count(strings),
        math.ceil(count * keys_per_string / KEYS_PER_BUCKET),
    )

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_batches = (
            _tagged_keys(batch, max_edits) for batch in batches if len(batch)
        )
        for batch_group in batched(keyed_batches, BATCHES_PER_PACK):
            keys, tags, shared = _merge_keys(*np.hstack(batch_group))
            bucket = keys // ((1 << 64) // num_buckets)
            offsets = np.append(run_starts(bucket), len(keys)).astype(np.int32)
            # Tags already known to share a key can go to any bucket, so distribute them evenly.
            splits = np.linspace(0, len(shared), len(offsets)).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(*parts)
                for parts in [(offsets, keys), (offsets, tags), (splits, shared)]
            ]
            yield pa.record_batch(
                [bucket[offsets[:-1]], *lists],
                names=["bucket", "keys", "tags", "sharing"],
            )

    def probe_bucket(packs: pa.Table) -> pa.Table:
        keys, tags, shared = (
            packs[col].combine_chunks().flatten().to_numpy()
            for col in ("keys", "tags", "sharing")
        )
        return pa.table(
            {"tag": sorted_distinct(np.append(shared, _merge_keys(keys, tags)[2]))}
        )

    # Sort so that a task retried after executor loss produces identical packs.
    ordered = strings.select("tag", "text").sortWithinPartitions("tag")
    packs = ordered.mapInArrow(
        pack_keys,
        "bucket long, keys array<long>, tags array<long>, sharing array<long>",
    )
    return packs.groupBy("bucket").applyInArrow(probe_bucket, "tag long").distinct()


def find_edit_distance_edges(
    strings: DataFrame, max_edits: int, block_strings: int = BLOCK_STRINGS
) -> DataFrame:
    """Return edges (`node, other`) spanning the connected components of strings (`id, text`) within `max_edits`.

    Near-duplicates under a hot key are chained first and need no further comparison with each other. If a key
    stays hot, as with lines from one template, the text its strings share is stripped and they are re-joined
    on the remainder. This repeats while it is cheaper than comparing them block by block across many tasks.
    Neither strategy misses a match, and tasks emit spanning edges rather than all pairs.
    """
    members = strings.select(
        "id", "text", F.lit(0).alias("scope"), F.col("text").alias("rest")
    )
    postings = _shared_postings(members, max_edits)
    hot_postings = postings.filter(F.col("size") > LEVEL_COST * block_strings)
    chained = None if hot_postings.isEmpty() else find_chains(hot_postings, max_edits)
    edges = _verify(
        _prune_postings(postings, chained, max_edits, block_strings),
        max_edits,
        block_strings,
    )
    return edges if chained is None else edges.union(chained)


def _prune_postings(
    postings: DataFrame, chained: DataFrame | None, max_edits: int, block_strings: int
) -> DataFrame:
    """Re-join hot keys iteratively and return the postings, with core columns, that are cheapest to verify."""
    is_hot = F.col("size") - F.col("core_size") > block_strings
    replication = _partner_block_count(block_strings)
    finalized = []
    finalized_rows = 0
    best_plan = []
    min_rows = math.inf
    for level in range(MAX_LEVELS):
        if level:
            postings = _shared_postings(
                _strip_posting_affixes(postings.filter(is_hot)), max_edits
            )
        postings = with_cores(postings, chained)
        totals = postings.agg(
            F.sum(F.when(~is_hot, replication)), F.count_if(is_hot), F.sum(replication)
        )
        non_hot_rows, hot_count, replicated_rows = (
            total or 0 for total in totals.first()
        )
        if (total_rows := finalized_rows + replicated_rows) < min_rows:
            best_plan = [*finalized, postings]
            min_rows = total_rows
        if not 0 < hot_count * LEVEL_COST <= min_rows:
            break
        finalized = [*finalized, postings.filter(~is_hot)]
        finalized_rows = finalized_rows + non_hot_rows
    return reduce(DataFrame.unionByName, best_plan)


def _tagged_keys(batch: pa.RecordBatch, max_edits: int) -> np.ndarray:
    tags, first_idx = np.unique(batch["tag"].to_numpy(), return_index=True)
    chunks = iter_text_chunks([batch["text"].take(first_idx)], KEY_PORTION_BYTES)
    keys = np.vstack([segment_keys(chunk, max_edits).keys for chunk in chunks])
    return np.stack([keys.ravel(), np.repeat(tags, keys.shape[1])])


def _merge_keys(
    keys: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, one tag per key, and all tags that share a key with another tag."""
    order = np.argsort(keys)
    keys, tags = keys[order], tags[order]
    starts = run_starts(keys)
    run_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
    is_shared = np.zeros(len(starts), bool)
    is_shared[run_ids[tags != tags[starts][run_ids]]] = True
    return keys[starts], tags[starts], sorted_distinct(tags[is_shared[run_ids]])


def _shared_postings(members: DataFrame, max_edits: int) -> DataFrame:
    """Return one posting per member and key of its `rest`, for indexed keys that repeat within the `scope`.

    `size` and `chars` are the posting count and total text length per key. The key's substring is removed
    from `rest`.
    """

    @F.arrow_udf("array<struct<key:long, start:long, width:long, is_segment:boolean>>")
    def extract_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, KEY_PORTION_BYTES):
            fields = np.broadcast_arrays(*segment_keys(texts, max_edits))
            entries = pa.StructArray.from_arrays(
                [f.ravel() for f in fields], ["key", "start", "width", "is_segment"]
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(texts) + 1, dtype=np.int32) * fields[0].shape[1], entries
            )

    members = materialize(members.withColumn("member", F.monotonically_increasing_id()))
    entries = members.select(
        "member",
        "scope",
        F.length("text").alias("length"),
        F.inline(extract_keys("rest")),
    )
    entries = materialize(
        entries.withColumn("key", F.xxhash64("scope", "key")).drop("scope")
    )
    key_stats = entries.groupBy("key").agg(
        F.count("*").alias("size"),
        F.sum("length").alias("chars"),
        F.max("is_segment").alias("is_indexed"),
    )
    shared = salted_join(
        entries,
        key_stats.filter(F.col("is_indexed") & (F.col("size") > 1)),
        "key",
        ["member"],
    )
    rest = F.overlay(
        "rest", F.lit(""), (F.col("start") + 1).cast("int"), F.col("width").cast("int")
    )
    return materialize(
        shared.join(members, "member").select(
            "key", "size", "chars", "id", "text", rest.alias("rest")
        )
    )


def _strip_posting_affixes(postings: DataFrame) -> DataFrame:
    """Return members scoped by key, with each key's common prefix and suffix stripped from `rest`."""

    @F.arrow_udf("int")
    def prefix_len(least: pa.Array, greatest: pa.Array) -> pa.Array:
        return pa.array(
            map(common_start, least.to_pylist(), greatest.to_pylist()), pa.int32()
        )

    rest, rest_rev = F.col("rest"), F.reverse("rest")
    affix_lengths = postings.groupBy("key").agg(
        prefix_len(F.min(rest), F.max(rest)).alias("head"),
        prefix_len(F.min(rest_rev), F.max(rest_rev)).alias("tail"),
    )
    middle = F.substring(
        rest, F.col("head") + 1, F.length(rest) - F.col("head") - F.col("tail")
    )
    joined = salted_join(postings, affix_lengths, "key", ["id"])
    return joined.select(
        "id", "text", F.col("key").alias("scope"), middle.alias("rest")
    ).distinct()


def _block_counts(block_strings: int) -> tuple[Column, Column]:
    """Return the number of non-core blocks and core blocks for a key."""

    def count_blocks(size: Column, chars: Column) -> Column:
        return F.ceil(
            F.greatest(size / block_strings, F.least(chars / BLOCK_CHARS, size))
        )

    core_size = F.col("core_size")
    core_chars = F.col("core_chars")
    return count_blocks(
        F.col("size") - core_size, F.col("chars") - core_chars
    ), count_blocks(core_size, core_chars)


def _partner_block_count(block_strings: int) -> Column:
    """Return the number of blocks a string is compared against.

    Non-core blocks are numbered first, and core strings are compared only against those.
    """
    non_core, core = _block_counts(block_strings)
    return F.when(F.col("in_core"), non_core).otherwise(non_core + core)


def _verify(postings: DataFrame, max_edits: int, block_strings: int) -> DataFrame:
    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_non_core, ids, texts = batch["strings"].flatten().flatten()
            offsets = sizes_to_offsets(batch["strings"].value_lengths().to_numpy())
            pairs = []
            for start, end in pairwise(offsets):
                matches = spanning_pairs(
                    texts[start:end].to_pylist(),
                    max_edits,
                    is_non_core[start:end].false_count,
                )
                pairs += [(start + i, start + j) for i, j in matches]
            endpoints = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                [ids.take(indices) for indices in endpoints], names=["node", "other"]
            )

    (non_core, core), id_hash = _block_counts(block_strings), F.xxhash64("id")
    block_id = F.when(F.col("in_core"), non_core + F.pmod(id_hash, core)).otherwise(
        F.pmod(id_hash, non_core)
    )
    partner_blocks = F.sequence(F.lit(0), _partner_block_count(block_strings) - 1)
    replicated = postings.withColumn("own", block_id).withColumn(
        "partner", F.explode(partner_blocks)
    )
    tiles = replicated.groupBy(
        "key", F.least("own", "partner"), F.greatest("own", "partner")
    )
    core_first = F.sort_array(F.collect_set(F.struct(~F.col("in_core"), "id", "text")))
    strings = tiles.agg(core_first.alias("strings")).select("strings")
    return strings.filter(F.size("strings") > 1).mapInArrow(
        verify_tiles, edge_schema(postings)
    )
