"""NumPy and Arrow array helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b"\t\n\v\f\r "
CHUNK_BYTES = 2 << 20


class Words(NamedTuple):
    """Flattened words for a batch of texts. The words of text `i` are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `[start, start + size)` into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def iter_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split all items into consecutive slices, each totaling less than `target_size` excluding its last item."""
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
        if end > start
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Sorting is several times faster than `np.unique` here."""
    values = np.sort(values)
    return values[run_starts(values)]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Group `values` into `num_groups` lists by `group_ids`, which must be non-decreasing."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield UTF-8 texts in lists of about `chunk_bytes` bytes. Nulls become empty, and texts are never split."""
    for texts in batches:
        for chunk_slice in iter_slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
        ):
            yield [
                text or b""
                for text in texts[chunk_slice].cast(pa.large_binary()).to_pylist()
            ]


def split_words(texts: list[bytes], separators: bytes = WHITESPACE) -> Words:
    """Tokenize `texts` on ASCII `separators`, which must include a space, and lowercase ASCII letters."""
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    joined = b" ".join([b"", *texts, b""]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(joined.translate(None, b" ")),
    ]
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return Words(pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), bounds)


def lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or `len(vocabulary)` for out-of-vocabulary words."""
    return (
        pc.index_in(words, value_set=vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
