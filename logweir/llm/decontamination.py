"""Benchmark decontamination using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles with their positions. A passage that contains `m`
of a window's `n` shingles must contain one of any `n - m + 1`, so only that many of the window's rarest
shingles are indexed (Chaudhuri, Ganti and Kaushik, 2006). A shingle's position in the window determines where
the candidate passage starts. Candidates outside the document bounds are discarded, and the rest are verified
word by word. A benchmark within the broadcast limits is indexed in every task; a larger one uses shuffle joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.columns import unused_column_name
from logweir.llm.window_index import with_indexed_matches
from logweir.llm.window_join import with_joined_matches
from logweir.llm.windows import OverlapRule, item_windows
from logweir.sources.scratch import materialize


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Match `docs` against benchmark items (`item_id, text`), returning `doc_id, n_words, spans, item_ids` per row.

    `spans` are the word ranges (zero-based `start`, exclusive `end`) covered by matching windows, and
    `item_ids` are the sorted ids, as strings, of the matching items. Matching ignores case for A-Z.

    Texts are searched in full. A null or empty document or item has no words. Duplicate documents and those
    with a null id each produce a row. Duplicate item ids are listed once, and an item with a null id adds to
    `spans` but not to `item_ids`. An empty benchmark produces no matches. Other columns are ignored.
    """
    annotated = _with_matches(docs.select("doc_id", "text"), "found", benchmark, rule)
    sorted_cols = [
        F.sort_array(f"found.{name}").alias(name)
        for name in ("starts", "ends", "item_ids")
    ]
    starts, ends = F.col("starts"), F.col("ends")
    span_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    span_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    sorted_matches = annotated.select("doc_id", "found.n_words", *sorted_cols)
    return sorted_matches.select("doc_id", "n_words", spans.alias("spans"), "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no matches, preserving all columns."""
    tmp_col = unused_column_name(docs, "found")
    return (
        _with_matches(docs, tmp_col, benchmark, rule)
        .filter(F.size(F.col(tmp_col)["starts"]) == 0)
        .drop(tmp_col)
    )


def _with_matches(
    docs: DataFrame, output_col: str, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Add the struct column `output_col` with `n_words`, the `starts` and `ends` of all matches, and `item_ids`."""
    windows = materialize(item_windows(benchmark, rule))
    count, num_bytes = windows.agg(
        F.count("*"), F.sum(F.octet_length(F.concat_ws(" ", "item_id", "window")))
    ).first()
    if count <= rule.broadcast_windows and (num_bytes or 0) <= rule.broadcast_bytes:
        return with_indexed_matches(docs, output_col, windows, rule)
    return with_joined_matches(docs, output_col, windows, rule)
