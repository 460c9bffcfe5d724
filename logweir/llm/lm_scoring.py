"""Text scoring with a log-bilinear language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Frequent words have their
own embeddings. All other words are grouped into classes by their last two bytes and share the class embeddings;
a word's probability within its class is proportional to its exact count plus one. Each class also reserves a
count of one for unseen words. Probabilities therefore sum to 1 for any vocabulary size, with a fixed-size network.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    Words,
    group_into_lists,
    lookup_word_indices,
    iter_text_chunks,
    split_words,
)
from logweir.llm.log_bilinear import Trainer, Weights, log_probabilities
from logweir.llm.shuffles import sum_vectors, shuffle_partition_count, vector_row
from logweir.sources.scratch import materialize

# Longer words are excluded from the vocabulary sent to every task, which bounds its size in bytes.
MAX_COMMON_BYTES = 64
CHUNKS_PER_COUNT = 8
STEPS_PER_SHARD = 1000


@dataclass(frozen=True)
class NetworkConfig:
    """Model size settings.

    The top `input_words` words by frequency get their own input embedding, and the top `output_words` their own
    output embedding. Counts for the top `common_words` are sent to every task; the rest are looked up with a join.
    Each task trains on about `shard_tokens` tokens at a time.
    """

    context: int = 3
    dimensions: int = 16
    input_words: int = 8192
    output_words: int = 319
    word_classes: int = 192
    common_words: int = 200_000
    shard_tokens: int = 2_000_000


class Vocabulary(NamedTuple):
    """The vocabulary sent to tasks. Symbol ids cover the classes, then the end token, then words by frequency."""

    network: NetworkConfig
    words: pa.Array
    counts: np.ndarray
    class_of_ending: np.ndarray
    masses: np.ndarray

    @property
    def prior(self) -> np.ndarray:
        """The smoothed frequency of each output symbol."""
        return self.masses / self.masses.sum()

    def examples(
        self, words: Words, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and target symbol of every token. Contexts are left-padded with end tokens."""
        config = self.network
        eos_id = self.network.word_classes
        class_ids = self.class_of_ending[_suffix_codes(words.values)]

        def encode(num_embeddings: int) -> np.ndarray:
            symbol_ids = np.where(
                ranks < min(num_embeddings, len(self.words)),
                eos_id + 1 + ranks,
                class_ids,
            )
            return np.insert(symbol_ids, words.bounds[1:], eos_id)

        columns = [np.roll(encode(config.input_words), 1)]
        while len(columns) < config.context:
            columns.append(
                np.where(columns[0] == eos_id, eos_id, np.roll(columns[-1], 1))
            )
        return np.stack(columns, axis=1), encode(config.output_words)


class TextModel(NamedTuple):
    """A trained model. `counts` (`word, count`) stays distributed; `tokens` and `types` include the end token."""

    counts: DataFrame
    texts: int
    tokens: int
    types: int
    vocabulary: Vocabulary
    weights: Weights


def fit_text_model(
    docs: DataFrame, config: NetworkConfig = NetworkConfig()
) -> TextModel:
    """Fit a model on every token in `text`, treating null as empty. `doc_id` is used only to distribute the rows.

    Texts are hash-partitioned into shards. The first shard is trained alone; the others are warm-started from its
    weights and their results are averaged. The model is therefore independent of the input file layout.
    Duplicate rows each count. Empty input produces a model with an empty vocabulary.
    """
    counts_df = materialize(_word_counts(docs))
    suffix_code = F.conv(F.hex(F.substring("word", -2, 2)), 16, 10).cast("int")
    suffix_stats = (
        counts_df.groupBy(suffix_code).agg(F.sum("count"), F.count("*")).toArrow()
    )
    suffixes, token_counts, type_counts = (
        column.to_numpy() for column in suffix_stats.columns
    )
    num_texts = docs.count()
    vocabulary = _build_vocabulary(
        counts_df,
        np.bincount(suffixes, token_counts + type_counts, 1 << 16),
        num_texts,
        config,
    )
    total_tokens = int(token_counts.sum()) + num_texts

    num_inputs = (
        config.word_classes + 1 + min(config.input_words, len(vocabulary.words))
    )
    weights = Weights.initial(
        num_inputs, len(vocabulary.masses), config.context, config.dimensions
    )
    num_shards = max(1, math.ceil(total_tokens / config.shard_tokens))
    batch_size = total_tokens // (num_shards * STEPS_PER_SHARD)
    row_hash = F.xxhash64("doc_id", "text")
    sharded_df = docs.select(
        "text",
        row_hash.alias("draw"),
        F.pmod(row_hash, F.lit(num_shards)).alias("shard"),
    )
    weights = _train(
        sharded_df.filter(F.col("shard") == 0), 1, vocabulary, weights, batch_size
    )
    if num_shards > 1:
        weights = _train(
            sharded_df.filter(F.col("shard") > 0),
            num_shards,
            vocabulary,
            weights,
            batch_size,
        )
    return TextModel(
        counts_df,
        num_texts,
        total_tokens,
        int(type_counts.sum()) + (num_texts > 0),
        vocabulary,
        weights,
    )


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """Score each row's full `text` and return `doc_id, n_tokens, n_known, base_score, score`.

    `score` is the log10 probability under the model; `base_score` uses an add-one smoothed unigram model instead.
    `n_known` counts the tokens seen in training. A null or empty text has only the end token. Duplicate rows
    and rows with null ids are each scored, other columns are ignored, and empty input produces no rows.
    """
    vocabulary = model.vocabulary
    weights = model.weights

    @F.arrow_udf(
        "n_tokens long, known long, log_counts double, log_share double, rare array<binary>"
    )
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _compute_partial_scores(texts, vocabulary, weights)
            for texts in iter_text_chunks(batches)
        )

    partial_scores_df = docs.select("doc_id", score_batches("text").alias("m")).select(
        "doc_id", "m.*"
    )
    partial_scores_df = materialize(
        partial_scores_df.withColumn("row", F.monotonically_increasing_id())
    )
    # Frequent words were already looked up in the UDF, so they cannot skew this join.
    rare_df = partial_scores_df.select("row", F.explode("rare").alias("word")).join(
        model.counts, "word"
    )
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("more"),
    )
    n_known = F.col("known") + F.coalesce("more_known", F.lit(0)) + int(model.texts > 0)
    log_counts = (
        F.col("log_counts")
        + F.coalesce("more", F.lit(0.0))
        + math.log10(model.texts + 1)
    )
    base_score = log_counts - F.col("n_tokens") * math.log10(
        model.tokens + model.types + 1
    )
    return partial_scores_df.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        base_score.alias("base_score"),
        (log_counts + F.col("log_share")).alias("score"),
    )


def _word_counts(docs: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = (
            pc.value_counts(split_words(texts).values)
            for texts in iter_text_chunks(b["text"] for b in batches)
        )
        for group in batched(chunk_counts, CHUNKS_PER_COUNT):
            words, counts = pa.concat_arrays(group).flatten()
            words = words.dictionary_encode()
            totals = np.bincount(words.indices.to_numpy(), counts.to_numpy()).astype(
                np.int64
            )
            yield pa.record_batch(
                {"word": words.dictionary.cast(pa.binary()), "count": totals}
            )

    partial_counts_df = docs.select("text").mapInArrow(
        count_words, "word binary, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    counts_df: DataFrame,
    suffix_masses: np.ndarray,
    num_texts: int,
    config: NetworkConfig,
) -> Vocabulary:
    short_words_df = counts_df.filter(F.length("word") <= MAX_COMMON_BYTES)
    # Find a minimum count threshold first, so tasks do not send their rare words to the single top-k merge.
    buckets = (
        short_words_df.groupBy(F.floor(F.log2("count")).alias("tier"))
        .count()
        .orderBy(F.desc("tier"))
        .collect()
    )
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in buckets]), config.common_words
    )
    frequent_df = short_words_df.filter(
        F.col("count") >= (1 << buckets[cutoff].tier if cutoff < len(buckets) else 0)
    )
    top_words = (
        frequent_df.orderBy(F.desc("count"), "word")
        .limit(config.common_words)
        .toArrow()
    )
    words = top_words["word"].combine_chunks().cast(pa.large_binary())
    word_counts = top_words["count"].to_numpy()

    word_masses = word_counts[: config.output_words] + 1
    suffix_masses = suffix_masses - np.bincount(
        _suffix_codes(words)[: config.output_words], word_masses, 1 << 16
    )
    # The most frequent suffixes each get their own class; all others fall into the last class.
    suffix_to_class = np.full(1 << 16, config.word_classes - 1, np.int32)
    suffix_to_class[
        np.argsort(-suffix_masses, kind="stable")[: config.word_classes]
    ] = range(config.word_classes)
    masses = np.concatenate(
        [np.bincount(suffix_to_class, suffix_masses) + 1, [num_texts + 1], word_masses]
    )
    return Vocabulary(config, words, word_counts, suffix_to_class, masses)


def _train(
    sharded_df: DataFrame,
    num_shards: int,
    vocabulary: Vocabulary,
    initial_weights: Weights,
    batch_size: int,
) -> Weights:
    """Train each shard from `initial_weights` and average the results, weighted by token count."""
    num_embeddings = max(
        vocabulary.network.input_words, vocabulary.network.output_words
    )
    words = pa.concat_arrays([vocabulary.words[:num_embeddings]])
    vocabulary = vocabulary._replace(
        words=words, counts=vocabulary.counts[:num_embeddings]
    )

    def train_shard(key: tuple, rows: pa.Table) -> pa.Table:
        trainer = Trainer(initial_weights, vocabulary.prior, seed=key[0].as_py())
        num_tokens = 0
        for texts in iter_text_chunks(rows.sort_by("draw")["text"].chunks):
            tokens = split_words(texts)
            contexts, targets = vocabulary.examples(
                tokens, lookup_word_indices(vocabulary.words, tokens.values)
            )
            trainer.learn(contexts, targets, batch_size)
            num_tokens += len(targets)
        return vector_row(
            key[0].as_py(), np.append(trainer.weights.flat(), 1.0) * num_tokens
        )

    by_shard = sharded_df.repartition(
        min(num_shards, shuffle_partition_count(sharded_df)), "shard"
    ).groupBy("shard")
    weighted_sum = sum_vectors(
        by_shard.applyInArrow(train_shard, "shard long, vector binary"), num_shards
    )
    return (
        initial_weights
        if weighted_sum is None
        else initial_weights.filled(weighted_sum[:-1] / weighted_sum[-1])
    )


def _compute_partial_scores(
    texts: list[bytes], vocabulary: Vocabulary, weights: Weights
) -> pa.StructArray:
    """Compute each text's common-word and network score terms, and list the rare words still to be looked up."""
    words = split_words(texts)
    ranks = lookup_word_indices(vocabulary.words, words.values)
    text_lengths = np.diff(words.bounds)
    contexts, targets = vocabulary.examples(words, ranks)
    log_shares = (
        log_probabilities(weights, vocabulary.prior, contexts, targets)
        - np.log(vocabulary.masses)[targets]
    )
    text_indices = np.repeat(np.arange(len(texts)), text_lengths)
    is_common = ranks < len(vocabulary.words)
    log_counts = np.log10(vocabulary.counts[ranks[is_common]] + 1)
    columns = {
        "n_tokens": text_lengths + 1,
        "known": np.bincount(text_indices[is_common], minlength=len(texts)),
        "log_counts": np.bincount(
            text_indices[is_common], log_counts, len(texts)
        ).astype(np.float64),
        "log_share": np.add.reduceat(
            log_shares, words.bounds[:-1] + np.arange(len(texts))
        )
        / math.log(10),
        "rare": group_into_lists(
            words.values.filter(~is_common).cast(pa.binary()),
            text_indices[~is_common],
            len(texts),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _suffix_codes(words: pa.LargeBinaryArray) -> np.ndarray:
    """Encode the last two bytes of each word as an integer."""
    if len(words) == 0:
        return np.empty(0, np.int64)
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(words) + 1, 8 * words.offset)
    data = np.frombuffer(data, np.uint8)
    return (
        data[offsets[1:] - 1]
        + np.where(np.diff(offsets) > 1, 256, 0) * data[offsets[1:] - 2]
    )
