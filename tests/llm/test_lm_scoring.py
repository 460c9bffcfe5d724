import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from logweir.llm.lm_scoring import NetworkConfig, fit_text_model, score_texts
from logweir.llm.log_bilinear import Weights, log_probabilities, nce_gradient
from tests.llm.corpus import documents, generate_text, with_colliding_columns

SMALL_NETWORK = NetworkConfig(
    input_words=30, output_words=20, word_classes=6, common_words=40, shard_tokens=6_000
)
PATTERN_WORDS = "the quick brown fox jumps over one lazy dog".split()


def generate_patterned_text(rng: Random) -> str:
    start = rng.randrange(len(PATTERN_WORDS))
    return (
        " ".join(PATTERN_WORDS[(start + i) % len(PATTERN_WORDS)] for i in range(25))
        + " "
        + generate_text(rng, 5)
    )


@pytest.fixture(scope="module")
def training():
    rng = Random(1)
    rows = [(i, generate_patterned_text(rng)) for i in range(500)]
    return rows + rows[:2] + [(None, None), (600, ""), (601, "Ü x\xa0y " + "z" * 100)]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_text_model(
        with_colliding_columns(documents(spark, training)), SMALL_NETWORK
    )


def collect_scores(spark, model, texts):
    return (
        score_texts(
            with_colliding_columns(documents(spark, list(enumerate(texts)))), model
        )
        .orderBy("doc_id")
        .collect()
    )


def random_weights(rng) -> Weights:
    return Weights(
        *(rng.normal(0, 0.5, param.shape) for param in Weights.initial(7, 5, 2, 3))
    )


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = random_weights(rng)
    contexts = rng.integers(7, size=(6, 2))
    targets = rng.integers(5, size=6)
    noise = rng.integers(5, size=(2, 4))

    def compute_loss(flat_weights):
        perturbed = weights.filled(flat_weights)
        logits = (perturbed.predict(contexts)[1] @ perturbed.outputs.T).astype(
            float
        ) - math.log(4)
        noise_logits = np.take_along_axis(logits, noise.repeat(3, axis=0), axis=1)
        return (
            np.logaddexp(0, -logits[range(6), targets]).sum()
            + np.logaddexp(0, noise_logits).sum()
        )

    flat_weights = weights.flat()
    numerical_gradient = [
        (compute_loss(flat_weights + step) - compute_loss(flat_weights - step)) / 0.02
        for step in 0.01 * np.eye(len(flat_weights))
    ]
    assert nce_gradient(weights, contexts, targets, noise).flat() == pytest.approx(
        numerical_gradient, abs=2e-3
    )


def test_probabilities_sum_to_one_for_any_context():
    rng = np.random.default_rng(2)
    weights = random_weights(rng)
    prior = rng.dirichlet(np.ones(5))
    contexts = rng.integers(7, size=(200, 2)).repeat(5, axis=0)
    probabilities = np.exp(
        log_probabilities(weights, prior, contexts, np.tile(range(5), 200))
    )
    assert probabilities.reshape(-1, 5).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_counts_and_base_scores_are_exact_for_common_rare_and_unseen_words(
    spark, model, training
):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in training for token in tokenize(text))
    texts = [
        None,
        "",
        "THE\x0bFox Ü ü x\xa0y unseen " + "Z" * 100,
        generate_text(Random(2), 200_000),
    ]
    assert (model.tokens, model.types) == (counts.total(), len(counts))
    for text, row in zip(texts, collect_scores(spark, model, texts), strict=True):
        assert (row.n_tokens, row.n_known) == (
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
        )
        total = counts.total() + len(counts) + 1
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 1) / total) for token in tokenize(text))
        )
        assert -math.inf < row.score < 0


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    rng = Random(3)
    texts = [generate_patterned_text(rng) for _ in range(20)]
    shuffled_texts = [" ".join(rng.sample(text.split(), 30)) for text in texts]
    for original_row, shuffled_row in zip(
        collect_scores(spark, model, texts),
        collect_scores(spark, model, shuffled_texts),
    ):
        assert original_row.base_score == pytest.approx(shuffled_row.base_score)
        assert original_row.score > original_row.base_score + 10 > shuffled_row.score


def test_untrained_network_matches_add_one_smoothing_with_one_unseen_word_per_class(
    spark, model
):
    untrained_model = model._replace(
        weights=model.weights._replace(outputs=np.zeros_like(model.weights.outputs))
    )
    (row,) = collect_scores(
        spark, untrained_model, [generate_patterned_text(Random(4)) + " unseen"]
    )
    smoothed_total = model.tokens + model.types
    correction = row.n_tokens * math.log10(
        (smoothed_total + 1) / (smoothed_total + SMALL_NETWORK.word_classes)
    )
    assert row.score == pytest.approx(row.base_score + correction, abs=1e-3)


def test_model_does_not_depend_on_partitioning(spark, model, training):
    refitted_model = fit_text_model(
        documents(spark, training[::-1], partitions=5), SMALL_NETWORK
    )
    assert np.array_equal(refitted_model.weights.flat(), model.weights.flat())


def test_handles_duplicate_rows_and_empty_tables(spark, model):
    rows = score_texts(documents(spark, [(None, "kalo mitusa")] * 2), model).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert collect_scores(spark, model, []) == []
    (row,) = collect_scores(spark, fit_text_model(documents(spark, [])), ["new words"])
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0


@pytest.mark.parametrize(
    "bias", [0, 200, -200], ids=["ordinary", "overflowing", "vanishing"]
)
def test_token_probabilities_match_double_precision_softmax(bias):
    rng = np.random.default_rng(1)
    weights = Weights.initial(20, 30, 3, 4)
    weights = weights.filled(rng.normal(size=len(weights.flat())))
    weights.outputs[:, -1] += bias
    prior = rng.dirichlet(np.ones(30))
    contexts = rng.integers(20, size=(5000, 3))
    targets = rng.integers(30, size=5000)
    unnormalized_probs = prior * np.exp(
        weights.predict(contexts)[1].astype(np.float64) @ weights.outputs.T
    )
    expected = np.log(
        unnormalized_probs[np.arange(5000), targets] / unnormalized_probs.sum(axis=1)
    )
    assert log_probabilities(weights, prior, contexts, targets) == pytest.approx(
        expected, abs=1e-4
    )
