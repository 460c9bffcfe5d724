"""Language identification using string kernels.

The kernel of two texts is the number of character n-grams they share, across all orders: the blended
presence spectrum kernel of Ionescu, Popescu and Cahill (2014). It is approximated with a few hundred landmark
texts (Nyström method), and languages are classified by one-vs-rest ridge regression.
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.arrays import lookup_word_indices, iter_text_chunks, sorted_distinct
from logweir.llm.shuffles import sum_vectors, shuffle_partition_count, vector_row
from logweir.sources.scratch import materialize

UNDETERMINED = "und"
# N-grams are hashed to this many bits, which caps the model size at 128 KB per landmark.
SLOT_BITS = 20
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
LETTERS_ONLY = bytes.maketrans(NOT_LETTERS, b" " * len(NOT_LETTERS))
TEXTS_PER_SHARD = 512


class StringKernel(NamedTuple):
    """Inverted index of the landmark spectra: each n-gram hash in `slots` has a bitmap with one bit per landmark."""

    max_order: int
    slots: np.ndarray
    holders: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, landmarks: list[np.ndarray], max_order: int) -> "StringKernel":
        """Build the index from the landmark spectra."""
        slots = sorted_distinct(np.concatenate(landmarks))
        bitmaps = np.zeros((len(slots), math.ceil(len(landmarks) / 8)), np.uint8)
        for index, ngrams in enumerate(landmarks):
            bitmaps[np.searchsorted(slots, ngrams), index // 8] |= 128 >> index % 8
        return cls(
            max_order, slots, bitmaps, np.sqrt([len(ngrams) for ngrams in landmarks])
        )

    def matrix(self, spectra: list[np.ndarray]) -> np.ndarray:
        """Compute the normalised kernel between each spectrum and each landmark."""
        slot_to_row = np.full(1 << SLOT_BITS, -1, np.int32)
        slot_to_row[self.slots] = np.arange(len(self.slots))
        overlaps = np.zeros((len(spectra), len(self.norms)))
        for overlap_row, ngrams in zip(overlaps, spectra):
            rows = slot_to_row.take(ngrams)
            bits = np.unpackbits(self.holders.take(rows[rows >= 0], axis=0)).reshape(
                -1, 8 * self.holders.shape[1]
            )
            shared_counts = bits.sum(axis=0, dtype=np.min_scalar_type(len(bits)))
            overlap_row[:] = shared_counts[: len(overlap_row)] / math.sqrt(len(ngrams))
        return overlaps / self.norms

    def features(self, texts: list[bytes], basis: np.ndarray) -> np.ndarray:
        """Compute L2-normalised Nyström features, so texts of any length are on the same scale."""
        projected = (
            self.matrix([ngram_spectrum(text, self.max_order) for text in texts])
            @ basis
        )
        return projected / np.linalg.norm(projected, axis=1, keepdims=True)

    def familiarity(self, texts: list[bytes]) -> np.ndarray:
        """Return the fraction of each text's letters found in any landmark. It is near 0 for an unseen script."""
        is_known = np.zeros(1 << SLOT_BITS, bool)
        is_known[self.slots] = True
        letters = (
            _code_points(_lower(text).translate(None, NOT_LETTERS)) for text in texts
        )
        return np.array(
            [
                is_known.take(_hash_slots(codes * HASH_MULTIPLIER)).sum()
                / max(len(codes), 1)
                for codes in letters
            ]
        )


class LanguageModel(NamedTuple):
    """A fitted classifier. `basis` maps kernel rows to features, and `weights` maps features to per-language outputs."""

    languages: list[str]
    kernel: StringKernel
    basis: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. `texts_per_language` caps the sample, which is hash-based and therefore deterministic."""

    texts_per_language: int = 2000
    landmarks: int = 256
    max_order: int = 4
    ridge: float = 0.1


def ngram_spectrum(text: bytes, max_order: int) -> np.ndarray:
    """Return the distinct hash slots of a text's n-grams, ignoring case, ASCII digits and ASCII punctuation."""
    codes = _code_points(
        b" ".join([b"", *_lower(text).translate(LETTERS_ONLY).split(), b""])
    )
    ngram_hashes = [codes * HASH_MULTIPLIER]
    for order in range(1, max_order):
        ngram_hashes.append((ngram_hashes[-1][:-1] ^ codes[order:]) * HASH_MULTIPLIER)
    return sorted_distinct(_hash_slots(np.concatenate(ngram_hashes)))


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel | None:
    """Fit a classifier that predicts `lang` from the full text, or return None if there are no usable rows.

    Rows with a null `lang` or no letters are ignored, and duplicates count once. `doc_id` is used only for sampling.
    Executors compute the kernel rows; only the landmark spectra and the summed normal equations are collected.
    """
    sample_df, sample_sizes = _sample(labelled_df, config)
    if not sample_sizes:
        return None
    languages = sorted(sample_sizes)
    landmarks = _select_landmarks(sample_df, config)
    kernel = StringKernel.of(landmarks, config.max_order)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks))
    is_significant = eigenvalues > 1e-8 * eigenvalues[-1]
    basis = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])

    def build_normal_equations(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("lang", "ascending"), ("place", "ascending")])
        features = np.vstack(
            [
                kernel.features(texts, basis)
                for texts in iter_text_chunks(rows["text"].chunks)
            ]
        )
        targets = np.eye(len(languages))[
            lookup_word_indices(pa.array(languages), rows["lang"].combine_chunks())
        ]
        return vector_row(key[0].as_py(), features.T @ np.hstack([features, targets]))

    num_shards = math.ceil(sum(sample_sizes.values()) / TEXTS_PER_SHARD)
    sharded_df = sample_df.withColumn("shard", F.col("place") % num_shards).repartition(
        min(num_shards, shuffle_partition_count(sample_df)), "shard"
    )
    sums = sum_vectors(
        sharded_df.groupBy("shard").applyInArrow(
            build_normal_equations, "shard long, vector binary"
        ),
        num_shards,
    )
    rank = basis.shape[1]
    gram, moments = np.hsplit(sums.reshape(rank, -1), [rank])
    return LanguageModel(
        languages,
        kernel,
        basis,
        np.linalg.solve(gram + config.ridge * np.eye(rank), moments),
    )


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """Return a struct of `lang_pred` and `score` for the full text, without truncation.

    The score is the top language's share of the positive outputs, multiplied by the fraction of the text's
    letters known to the model. Ties go to the language that sorts first. If there is no model, or the text
    is null or has no letters, the result is 'und' with score 0.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model is None:
        return undetermined

    @F.arrow_udf("lang_pred string, score double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            outputs = model.kernel.features(texts, model.basis) @ model.weights
            clipped = outputs.clip(min=1e-12)
            lang_pred = pa.array(model.languages).take(outputs.argmax(axis=1))
            score = (
                clipped.max(axis=1)
                / clipped.sum(axis=1)
                * model.kernel.familiarity(texts)
            )
            yield pa.StructArray.from_arrays([lang_pred, score], ["lang_pred", "score"])

    return F.when(_has_letter(text), classify(text)).otherwise(undetermined)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel | None,
    min_score: float = 1 / 3,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose `text` scores at least `min_score` and, if `languages` is given, is classified as one of them.

    Texts that are null or have no letters are always dropped. Without a model, all other rows are kept.
    Each row, including duplicates, is evaluated independently and keeps its columns. No shuffle is needed.
    """
    docs = docs.filter(_has_letter(F.col("text")))
    if model is None:
        return docs
    prediction = predict_language(F.col("text"), model)
    allowed = model.languages if languages is None else list(languages)
    return docs.filter(
        F.exists(
            F.array(prediction),
            lambda p: (p["score"] >= min_score) & p["lang_pred"].isin(allowed),
        )
    )


def _lower(text: bytes) -> bytes:
    return text.decode(errors="replace").lower().encode()


def _code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (32 - SLOT_BITS)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample(
    labelled_df: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, dict[str, int]]:
    """Return a stratified sample (`lang, text, place`) and its size per language. `place` is a 1-based rank per language."""
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    )
    counts = dict(
        valid_df.groupBy("lang").count().limit(config.landmarks + 1).collect()
    )
    if len(counts) > config.landmarks:
        raise ValueError(
            f"there are more languages than the {config.landmarks} landmarks; raise their number"
        )
    if not counts:
        return valid_df, counts
    max_texts = config.texts_per_language
    # Downsample before the shuffle, so each language's task receives only slightly more rows than it keeps.
    oversample_size = 1.2 * max_texts + 30
    fractions = F.create_map(
        *[
            F.lit(item)
            for lang, count in counts.items()
            for item in (lang, oversample_size / count)
        ]
    )
    uniform_hash = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / (1 << 52)
    candidates_df = (
        valid_df.filter(uniform_hash < fractions[F.col("lang")])
        .select("lang", "text")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    )
    sample_df = materialize(
        candidates_df.withColumn("place", row_number).filter(
            F.col("place") <= max_texts
        )
    )
    return sample_df, dict(sample_df.groupBy("lang").count().collect())


def _select_landmarks(sample_df: DataFrame, config: TrainingConfig) -> list[np.ndarray]:
    """Return the spectra of the first texts in the sample, selected round-robin across languages."""

    @F.arrow_udf("binary")
    def compute_spectra(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                [ngram_spectrum(text, config.max_order).tobytes() for text in texts]
            )

    landmarks_df = sample_df.orderBy("place", "lang").limit(config.landmarks)
    rows = landmarks_df.select("place", "lang", compute_spectra("text")).collect()
    return [np.frombuffer(ngrams, np.uint32) for *_, ngrams in sorted(rows)]
