"""Text tokenization and sliding windows over benchmark items, used for decontamination."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    expand_ranges,
    group_into_lists,
    iter_text_chunks,
    split_words,
)

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for detecting benchmark contamination.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches a
    passage of equal length that has at least a `containment` fraction of its shingles at the same positions;
    1 requires an exact match. Windows are broadcast if there are at most `broadcast_windows` of them, totalling
    at most `broadcast_bytes`. Larger sets use a shuffle join, which gives the same result.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    broadcast_windows: int = 250_000
    broadcast_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "shingles must fit into a window, and containment must be above 0 and at most 1"
            )

    @property
    def shingles_by_length(self) -> list[int]:
        """Entry `n` is the number of shingles in a window of `n` words."""
        return [
            max(length - self.shingle_words + 1, 1)
            for length in range(self.window_words + 1)
        ]

    @property
    def needed_by_length(self) -> list[int]:
        """Entry `n` is the number of shingles that a passage must share with a window of `n` words."""
        return [
            max(math.ceil(self.containment * size - 1e-9), 1)
            for size in self.shingles_by_length
        ]


def tokenize(text: Column | str) -> Column:
    """Split text into an array of UTF-8 encoded words, lowercasing A-Z. Null input yields an empty array."""

    @F.arrow_udf("array<binary>")
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            values, offsets = split_words(texts, SEPARATORS)
            yield pa.ListArray.from_arrays(
                offsets.astype(np.int32), values.cast(pa.binary())
            )

    return split(text)


def item_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return distinct `item_id, window` pairs, with each window's words joined by spaces."""

    @F.arrow_udf("array<binary>")
    def extract_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            values, offsets = split_words(texts, SEPARATORS)
            words, word_counts = values.to_pylist(), np.diff(offsets)
            lengths = np.minimum(word_counts, rule.window_words)
            row_indices, starts = expand_ranges(
                offsets[:-1], word_counts - lengths + (word_counts > 0)
            )
            windows = [
                b" ".join(words[start:end])
                for start, end in zip(starts, starts + lengths[row_indices])
            ]
            yield group_into_lists(
                pa.array(windows, pa.binary()), row_indices, len(texts)
            )

    return benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(extract_windows("text")).alias("window"),
    ).distinct()
