"""Map-side prefix-filtered join for size-checked benchmarks: every task gets the index, so no text is shuffled."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    expand_ranges,
    group_into_lists,
    lookup_word_indices,
    iter_text_chunks,
    sorted_distinct,
    split_words,
    iter_slices,
)
from logweir.llm.windows import SEPARATORS, OverlapRule

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CANDIDATES_PER_STEP = 200_000


class Windows(NamedTuple):
    """All benchmark windows. `words` has one zero-padded row of 1-based `vocabulary` indices per window."""

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    items: pa.ListArray


class PrefixIndex(NamedTuple):
    """Inverted index of prefix shingles, sorted by key, with each shingle's window and position in that window."""

    keys: np.ndarray
    windows: np.ndarray
    positions: np.ndarray


def with_indexed_matches(
    docs: DataFrame, output_col: str, item_windows: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Add a struct `output_col` of matches with `item_windows` (`item_id, window`), whose size callers must check."""
    windows = _load(item_windows, rule)
    return docs.withColumn(
        output_col,
        _make_matcher(windows, _build_prefix_index(docs, windows, rule), rule)("text"),
    )


def _load(item_windows: DataFrame, rule: OverlapRule) -> Windows:
    table = (
        item_windows.groupBy("window")
        .agg(F.collect_list("item_id").alias("items"))
        .toArrow()
    )
    values, offsets = split_words(table["window"].to_pylist())
    vocabulary = pc.unique(values)
    lengths = np.diff(offsets)
    words = np.zeros((len(lengths), rule.window_words), np.uint32)
    words[expand_ranges(np.zeros_like(lengths), lengths)] = (
        lookup_word_indices(vocabulary, values) + 1
    )
    return Windows(vocabulary, words, lengths, table["items"].combine_chunks())


def _build_prefix_index(
    docs: DataFrame, windows: Windows, rule: OverlapRule
) -> PrefixIndex:
    """Count shingle frequencies in `docs` and index as many of each window's rarest as prefix filtering requires."""
    keys = _shingle_keys(windows.words, rule.shingle_words)
    sizes, min_overlap = _set_sizes(windows.lengths, rule)
    is_valid = np.arange(keys.shape[1]) < sizes[:, None]
    distinct_keys = sorted_distinct(keys[is_valid])

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(distinct_keys), np.int64)
        for texts in iter_text_chunks(batch["text"] for batch in batches):
            words, _ = _encode_words(texts, windows)
            np.add.at(counts, _probe(words, distinct_keys, windows, rule)[1], 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"shingle": seen, "count": counts[seen]})

    totals = (
        docs.select("text")
        .mapInArrow(count_shingles, "shingle long, count long")
        .groupBy("shingle")
        .sum("count")
        .toArrow()
    )
    frequency = np.zeros(len(distinct_keys))
    frequency[totals[0].to_numpy()] = totals[1].to_numpy()
    frequency_matrix = np.full(keys.shape, np.inf)
    frequency_matrix[is_valid] = frequency[
        np.searchsorted(distinct_keys, keys[is_valid])
    ]
    window_idx, rank = expand_ranges(np.zeros_like(sizes), sizes - min_overlap + 1)
    positions = np.argsort(frequency_matrix, axis=1, kind="stable")[window_idx, rank]
    order = np.argsort(keys[window_idx, positions])
    return PrefixIndex(
        keys[window_idx, positions][order], window_idx[order], positions[order]
    )


def _make_matcher(windows: Windows, index: PrefixIndex, rule: OverlapRule):
    @F.arrow_udf(
        "n_words long, starts array<long>, ends array<long>, item_ids array<string>"
    )
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            words, offsets = _encode_words(texts, windows)
            starts, window_idx = _find_occurrences(words, offsets, windows, index, rule)
            text_idx = np.searchsorted(offsets, starts, side="right") - 1
            starts = starts - offsets[text_idx]
            item_ids = [set() for _ in texts]
            for text_id, window_id in set(zip(text_idx.tolist(), window_idx.tolist())):
                item_ids[text_id].update(windows.items[window_id].as_py())
            columns = {
                "n_words": np.diff(offsets),
                "starts": group_into_lists(starts, text_idx, len(texts)),
                "ends": group_into_lists(
                    starts + windows.lengths[window_idx], text_idx, len(texts)
                ),
                "item_ids": pa.array(map(list, item_ids), pa.list_(pa.string())),
            }
            yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return find_matches


def _find_occurrences(
    words: np.ndarray,
    offsets: np.ndarray,
    windows: Windows,
    index: PrefixIndex,
    rule: OverlapRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and window index of each verified match, sorted by start position."""
    hit_positions, first_entries = _probe(words, index.keys, windows, rule)
    posting_counts = (
        np.searchsorted(index.keys, index.keys[first_entries], side="right")
        - first_entries
    )
    passages = sliding_window_view(words, rule.window_words)
    packed_matches = [np.empty(0, np.int64)]
    for chunk in iter_slices(posting_counts, CANDIDATES_PER_STEP):
        hit_idx, entry_idx = expand_ranges(first_entries[chunk], posting_counts[chunk])
        positions = hit_positions[chunk][hit_idx]
        window_idx = index.windows[entry_idx]
        starts = positions - index.positions[entry_idx]
        text_idx = np.searchsorted(offsets, positions, side="right") - 1
        in_bounds = (starts >= offsets[text_idx]) & (
            starts + windows.lengths[window_idx] <= offsets[text_idx + 1]
        )
        starts = starts[in_bounds]
        window_idx = window_idx[in_bounds]
        expected = windows.words[window_idx]
        word_matches = sliding_window_view(
            (passages[starts] == expected) | (expected == 0), rule.shingle_words, axis=1
        )
        sizes, min_overlap = _set_sizes(windows.lengths[window_idx], rule)
        overlap = (
            word_matches.all(axis=2)
            & (np.arange(word_matches.shape[1]) < sizes[:, None])
        ).sum(axis=1)
        packed_matches.append((starts << 32 | window_idx)[overlap >= min_overlap])
    return np.divmod(sorted_distinct(np.concatenate(packed_matches)), 1 << 32)


def _encode_words(
    texts: list[bytes], windows: Windows
) -> tuple[np.ndarray, np.ndarray]:
    """Return word ids in the windows' vocabulary, padded with one window of out-of-vocabulary ids, and text offsets."""
    values, offsets = split_words(texts, SEPARATORS)
    padding = np.full(windows.words.shape[1], len(windows.vocabulary))
    return (
        np.append(lookup_word_indices(windows.vocabulary, values), padding).astype(
            np.uint32
        )
        + 1,
        offsets,
    )


def _probe(
    words: np.ndarray, keys: np.ndarray, windows: Windows, rule: OverlapRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in `words` where the sorted shingle `keys` occur, and each hit's first index in `keys`."""
    positions = [np.empty(0, np.int64)]
    entries = [np.empty(0, np.int64)]
    oov_cumsum = np.cumsum(np.append(False, words > len(windows.vocabulary)))
    for width in np.flatnonzero(
        np.bincount(np.minimum(windows.lengths, rule.shingle_words))
    ):
        in_vocab_starts = np.flatnonzero(oov_cumsum[width:] == oov_cumsum[:-width])
        probe_keys = _shingle_keys(words, width)[in_vocab_starts]
        entry_idx = np.searchsorted(keys, probe_keys)
        is_hit = keys.take(entry_idx, mode="clip") == probe_keys
        positions.append(in_vocab_starts[is_hit])
        entries.append(entry_idx[is_hit])
    return np.concatenate(positions), np.concatenate(entries)


def _shingle_keys(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of `width` words along the last axis. Trailing zero padding does not affect the hash."""
    shingles = sliding_window_view(words, width, axis=-1)
    keys = np.zeros(shingles.shape[:-1], np.uint64)
    for offset in reversed(range(width)):
        keys = keys * MULTIPLIER + shingles[..., offset]
    return keys


def _set_sizes(lengths: np.ndarray, rule: OverlapRule) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle count and the minimum overlap required for a match, for each window length."""
    return np.take(rule.shingles_by_length, lengths), np.take(
        rule.needed_by_length, lengths
    )
