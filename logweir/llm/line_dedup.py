"""Corpus-wide line deduplication by exact match or edit distance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.columns import document_key, unused_column_name
from logweir.llm.edit_join import find_edit_distance_edges, tags_with_shared_keys
from logweir.llm.shuffles import salted_join, prefilter_by_hash
from logweir.operators.graphs import connected_components
from logweir.sources.scratch import materialize

NOT_BLANK = r"\S"


@dataclass(frozen=True)
class LineDedupRule:
    """Lines match if they are equal, or if both have at least `min_near_chars` characters and are within `max_edits`.

    Shorter lines must match exactly, because any two short lines are only a few edits apart.
    """

    max_edits: int = 2
    min_near_chars: int = 20

    def __post_init__(self) -> None:
        if self.max_edits < 0:
            raise ValueError("max_edits must not be negative")


def dedup_lines(docs: DataFrame, rule: LineDedupRule = LineDedupRule()) -> DataFrame:
    """Return `doc_id, text, n_lines, removed` for each row, with duplicate lines removed from `text`.

    Lines are split on line feeds and numbered from 0. Matches are clustered transitively, and each cluster keeps
    its first line, ordered by `doc_id` (nulls last) and line number. `removed` lists each dropped `line_no` with
    the `kept_doc_id, kept_line_no` of its cluster's canonical line. Blank lines are always kept.

    Lines are compared without truncation. A null text stays null and has no lines; an empty text has one.
    Rows with the same id and text count as one document, and each receives its result. Other columns are
    ignored, and empty input produces no rows.
    """
    annotated_df = _with_removals(docs.select("doc_id", "text"), "removed", rule)
    n_lines = F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0))
    return annotated_df.select(
        "doc_id",
        _text_without_lines(F.col("removed")).alias("text"),
        n_lines.alias("n_lines"),
        "removed",
    )


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, preserving other columns. Drop rows that lose all their non-blank lines."""
    removed_col = unused_column_name(docs, "removed")
    annotated_df = _with_removals(docs, removed_col, rule)
    non_blank_count = F.size(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_BLANK))
    )
    retained_df = annotated_df.filter(
        (F.size(removed_col) == 0) | (F.size(removed_col) < non_blank_count)
    )
    return retained_df.withColumn("text", _text_without_lines(F.col(removed_col))).drop(
        removed_col
    )


def _with_removals(docs: DataFrame, output_col: str, rule: LineDedupRule) -> DataFrame:
    """Add `output_col`, an array of the lines to remove from each document. This is the only shuffle of full texts."""
    key_col = unused_column_name(docs, "key")
    removal = F.struct(
        "place.line_no",
        F.col("keeper.doc_id").alias("kept_doc_id"),
        F.col("keeper.line_no").alias("kept_line_no"),
    )
    by_document = _find_duplicate_lines(_lines(docs), rule).groupBy(
        F.col("place").dropFields("line_no").alias(key_col)
    )
    removals_df = by_document.agg(
        F.sort_array(F.collect_set(removal)).alias(output_col)
    )
    annotated_df = docs.withColumn(key_col, document_key()).join(
        removals_df, key_col, "left"
    )
    return annotated_df.withColumn(output_col, F.coalesce(output_col, F.array())).drop(
        key_col
    )


def _lines(docs: DataFrame) -> DataFrame:
    """Explode documents into non-blank lines, each with its `text` and `place` (document key and line number)."""
    keyed_df = docs.select(document_key().alias("key"), "text")
    lines_df = keyed_df.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    return lines_df.filter(F.col("text").rlike(NOT_BLANK)).select(
        F.struct("key.*", "line_no").alias("place"), "text"
    )


def _find_duplicate_lines(lines_df: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the position (`place`) of each duplicate line and that of the first line in its cluster (`keeper`)."""
    digests_df = materialize(lines_df.select("place", _digest().alias("digest")))
    # Most lines are unique, so finding duplicates by count is much cheaper than sorting all positions.
    exact_dupes_df = materialize(
        digests_df.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    near_dupes_df = _find_canonical_lines(lines_df, digests_df.count(), rule)
    tags_df = exact_dupes_df.union(near_dupes_df.select("digest")).select(
        F.xxhash64("digest").alias("tag")
    )
    candidates_df = materialize(
        prefilter_by_hash(
            digests_df.withColumn("tag", F.xxhash64("digest")), tags_df, "tag"
        ).drop("tag")
    )
    canonical_df = candidates_df.select("digest", F.col("place").alias("keeper")).union(
        near_dupes_df
    )
    canonical_df = canonical_df.groupBy("digest").agg(F.min("keeper").alias("keeper"))
    return salted_join(candidates_df, canonical_df, "digest", ["place"]).filter(
        F.col("place") != F.col("keeper")
    )


def _find_canonical_lines(
    lines_df: DataFrame, num_lines: int, rule: LineDedupRule
) -> DataFrame:
    """Return `digest, keeper` for each line with a near-duplicate, where `keeper` is its cluster's first position."""
    tagged_df = lines_df.filter(F.length("text") >= rule.min_near_chars).withColumn(
        "tag", F.xxhash64("text")
    )
    tags_df = materialize(tags_with_shared_keys(tagged_df, num_lines, rule.max_edits))
    distinct_df = (
        prefilter_by_hash(tagged_df, tags_df, "tag")
        .groupBy("tag", "text")
        .agg(F.min("place").alias("id"))
    )
    candidates_df = materialize(
        distinct_df.join(tags_df, "tag", "left_semi").withColumn("digest", _digest())
    )
    clusters_df = connected_components(
        find_edit_distance_edges(
            candidates_df.withColumn("text", F.make_valid_utf8("text")), rule.max_edits
        )
    )
    matched_df = candidates_df.join(clusters_df, F.col("id") == F.col("node"))
    return materialize(matched_df.select("digest", F.col("component").alias("keeper")))


def _digest() -> Column:
    return F.unhex(F.md5("text"))


def _text_without_lines(removed: Column) -> Column:
    """Return `text` without the removed lines. Runs in linear time in the number of lines."""

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed["line_no"]
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: F.get(lines, index)), "\n"
        )

    # Wrap the split in a single-element array so it is evaluated once rather than once per line.
    return F.when(F.size(removed) == 0, F.col("text")).otherwise(
        F.transform(F.array(F.split("text", "\n")), join_retained_lines)[0]
    )
