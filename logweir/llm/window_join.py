"""Shuffle-based, prefix-filtered join for benchmarks of any size. Windows are never collected to the driver.

The corpus is scanned three times regardless of the number of windows: to count shingles, to probe with the rare
ones, and to attach the matches. A bounded bitmap filters out most non-matching shingles before the shuffles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.columns import document_key, unused_column_name
from logweir.llm.shuffles import salted_join, prefilter_by_hash
from logweir.llm.windows import OverlapRule, tokenize
from logweir.sources.scratch import materialize

# Texts are split into overlapping chunks of this many words, so shingle rows do not carry the full text.
CHUNK_WORDS = 128


def with_joined_matches(
    docs: DataFrame, output_col: str, pairs: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Add a struct column `output_col` of matches against `pairs` (`item_id, window`), which must not be empty."""
    windows = materialize(_prepare_windows(pairs, rule))
    shingles = _corpus_shingles(
        docs, windows.agg(F.collect_set("width")).first()[0], rule
    )
    prefixes = materialize(_prefix_shingles(windows, shingles))
    probes = materialize(prefilter_by_hash(shingles, prefixes, "shingle"))
    # Deduplicate probes so a passage shared by many documents is verified only once.
    verified = _verify_candidates(
        materialize(probes.select("probe", "shingle", "context").distinct()),
        prefixes,
        rule,
    )
    start = F.col("place") - F.col("position")
    hits = salted_join(
        probes.select("probe", "key", "place"), verified, "probe", ["key", "place"]
    )
    hits = materialize(
        hits.select(
            "key",
            "window",
            start.alias("start"),
            (start + F.col("length")).alias("end"),
        )
    )

    join_key = unused_column_name(docs, "key")
    joined = docs.withColumn(join_key, document_key()).join(
        _group_hits_by_document(hits, pairs).toDF(join_key, output_col),
        join_key,
        "left",
    )
    match_arrays = [
        F.coalesce(F.col(output_col)[field], F.array()).alias(field)
        for field in ("starts", "ends", "item_ids")
    ]
    return joined.withColumn(
        output_col,
        F.struct(F.size(tokenize("text")).cast("long").alias("n_words"), *match_arrays),
    ).drop(join_key)


def _prepare_windows(pairs: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each distinct window with its tokenized `words` and matching parameters.

    `length` is the word count, `width` the shingle width, `size` the shingle count, and `needed` the
    minimum number of matching shingles.
    """
    length = F.size("words")
    return (
        pairs.select("window")
        .distinct()
        .withColumn("words", tokenize("window"))
        .withColumns(
            {
                "length": length,
                "width": F.least(length, F.lit(rule.shingle_words)),
                "size": F.get(F.lit(rule.shingles_by_length), length),
                "needed": F.get(F.lit(rule.needed_by_length), length),
            }
        )
    )


def _corpus_shingles(
    docs: DataFrame, widths: list[int], rule: OverlapRule
) -> DataFrame:
    """Return `key, place, shingle, context, probe` for each document, word position and shingle width.

    `context` holds every word that a window covering the position could include, padded with empty tokens
    at the text boundaries. `probe` is a hash of the shingle and its context.
    """
    radius = rule.window_words - 1
    padding = F.array_repeat(F.lit(b""), radius)
    padded = docs.select(
        document_key().alias("key"),
        F.concat(padding, tokenize("text"), padding).alias("words"),
    )
    chunk_starts = F.sequence(
        F.lit(0), F.size("words") - 2 * radius, F.lit(CHUNK_WORDS)
    )
    chunks = F.transform(
        chunk_starts,
        lambda start: F.slice("words", start + 1, CHUNK_WORDS + 2 * radius),
    )
    positions = (
        padded.select("key", F.posexplode(chunks).alias("piece_no", "piece"))
        .filter(F.size("piece") > 2 * radius)
        .withColumn("offset", F.explode(_index_range(F.size("piece") - 2 * radius)))
        .withColumn("width", F.explode(F.lit(sorted(widths))))
    )
    shingles = positions.select(
        "key",
        (F.col("piece_no").cast("long") * CHUNK_WORDS + F.col("offset")).alias("place"),
        F.xxhash64(_shingle_at("piece", F.col("offset") + radius)).alias("shingle"),
        F.slice("piece", F.col("offset") + 1, 2 * radius + 1).alias("context"),
    )
    hash_input = F.concat_ws(" ", "shingle", F.col("context").cast("array<string>"))
    return shingles.withColumn("probe", F.unhex(F.sha2(hash_input, 256)))


def _prefix_shingles(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return one row per window and `shingle` in its rarest-first prefix, omitting shingles not in the corpus."""
    window_shingles = windows.withColumn(
        "position", F.explode(_index_range(F.col("size")))
    )
    window_shingles = window_shingles.withColumn(
        "shingle", F.xxhash64(_shingle_at("words", F.col("position")))
    )
    frequencies = materialize(
        prefilter_by_hash(shingles.select("shingle"), window_shingles, "shingle")
        .groupBy("shingle")
        .count()
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "position"
    )
    with_counts = salted_join(
        window_shingles, frequencies, "shingle", ["window"], "left"
    )
    ranked = with_counts.withColumn("rank", F.row_number().over(by_frequency))
    in_prefix = F.col("rank") <= F.col("size") - F.col("needed") + 1
    return ranked.filter(in_prefix & F.col("count").isNotNull()).drop("rank", "count")


def _verify_candidates(
    contexts: DataFrame, prefixes: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return `probe, window, position, length` for windows within the text bounds with enough matching shingles."""
    start = rule.window_words - 1 - F.col("position")
    first_word = F.get("context", start)
    last_word = F.get("context", start + F.col("length") - 1)
    matching_offsets = F.filter(
        _index_range(F.col("size")),
        lambda i: _shingle_at("context", start + i) == _shingle_at("words", i),
    )
    is_match = (
        (F.length(first_word) > 0)
        & (F.length(last_word) > 0)
        & (F.size(matching_offsets) >= F.col("needed"))
    )
    candidates = salted_join(contexts, prefixes, "shingle", ["probe"])
    return candidates.filter(is_match).select("probe", "window", "position", "length")


def _group_hits_by_document(hits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per matched document `key`, with a struct of its `starts`, `ends` and `item_ids`."""
    items = salted_join(
        hits.select("key", "window").distinct(), pairs, "window", ["key"]
    )
    by_document = hits.unionByName(items, allowMissingColumns=True).groupBy("key")
    span = F.when(F.col("start").isNotNull(), F.struct("start", "end"))
    matches = by_document.agg(
        F.collect_set(span).alias("spans"), F.collect_set("item_id").alias("item_ids")
    )
    starts = F.col("spans.start").alias("starts")
    ends = F.col("spans.end").alias("ends")
    return matches.select("key", F.struct(starts, ends, "item_ids"))


def _shingle_at(words_col: str, position: Column) -> Column:
    return F.slice(words_col, position + 1, F.col("width"))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
