"""Task-local edit distance verification of candidate strings. Distances are measured in code points."""

import numpy as np

HISTOGRAM_BINS = 32


def within_edit_distance(one: str, other: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`.

    Follows Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003): bit
    vectors encode the deltas between the cells of a column in a band of 2k + 1 diagonals, and shift down
    one row per column. The score is tracked along the diagonal that ends in the last cell.
    """
    short, long = sorted(_strip_common_affixes(one, other), key=len)
    score = len(long) - len(short)
    if score > max_edits:
        return False
    band_mask = (1 << 2 * max_edits + 1) - 1
    last_diagonal = 1 << max_edits - score
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    for top_row, char in enumerate(long, -max_edits):
        matches, row = 0, max(top_row, 0) - 1
        while (row := short.find(char, row + 1, top_row + 2 * max_edits + 1)) >= 0:
            matches |= 1 << row - top_row
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        score += not diag_zero & last_diagonal
        if score > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def spanning_pairs(
    texts: list[str], max_edits: int, num_connected: int = 0
) -> list[tuple[int, int]]:
    """Return index pairs that form a spanning forest of the graph linking texts within `max_edits`.

    The first `num_connected` texts are treated as already connected. Verification is skipped for pairs that
    are in the same component or whose character histograms differ too much.
    """
    codes = (np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in texts)
    histograms = np.array(
        [
            np.bincount(chars % HISTOGRAM_BINS, minlength=HISTOGRAM_BINS)
            for chars in codes
        ],
        np.int32,
    )
    components, pairs = np.arange(len(texts)), []
    components[:num_connected] = 0
    for i in range(num_connected, len(texts)):
        candidates = np.flatnonzero(
            np.abs(histograms[:i] - histograms[i]).sum(axis=1) <= 2 * max_edits
        )
        while len(candidates):
            j, candidates = int(candidates[0]), candidates[1:]
            if within_edit_distance(texts[i], texts[j], max_edits):
                pairs.append((i, j))
                components[components == components[i]] = components[j]
                candidates = candidates[components[candidates] != components[i]]
    return pairs


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    """Strip the common prefix and suffix from both strings, which leaves the edit distance unchanged."""
    for _ in ("start", "end"):
        prefix_length = common_start(one, other)
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    return one, other


def common_start(one: str, other: str) -> int:
    """Return the length of the longest common prefix."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if one[low:middle] == other[low:middle]
            else (low, middle - 1)
        )
    return low
