import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm.language import (
    StringKernel,
    TrainingConfig,
    fit_language_model,
    filter_by_language,
    predict_language,
    ngram_spectrum,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)

TRAINING_CONFIG = TrainingConfig(texts_per_language=40, landmarks=30)


@pytest.fixture(scope="module")
def labelled():
    rng = Random(1)
    languages = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 3
    rows = [
        (i, generate_text(rng, rng.randint(3, 60), lang), lang)
        for i, lang in enumerate(languages)
    ]
    return (
        rows + rows[:5] + [(None, None, "xx"), (900, "123", "yy"), (901, "kalo", None)]
    )


@pytest.fixture(scope="module")
def model(spark, labelled):
    return fit_language_model(
        with_colliding_columns(documents(spark, labelled)), TRAINING_CONFIG
    )


def predict_languages(spark, model, texts):
    docs = documents(spark, list(enumerate(texts))).withColumn(
        "found", predict_language(F.col("text"), model)
    )
    return [tuple(row.found) for row in docs.orderBy("doc_id").collect()]


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    def extract_ngrams(text):
        return {
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        }

    texts = ["banana", "ananas über", "жила", "b"]
    spectra = [
        ngram_spectrum(text.upper().replace(" ", "!, 7").encode(), 3) for text in texts
    ]
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(left & right) / math.sqrt(len(left) * len(right)) for right in ngram_sets]
        for left in ngram_sets
    ]
    assert StringKernel.of(spectra, 3).matrix(spectra) == pytest.approx(
        np.array(expected)
    )


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    rng = Random(2)
    languages = list(SYLLABLES) * 30
    predictions = predict_languages(
        spark,
        model,
        [generate_text(rng, rng.randint(2, 200), lang).upper() for lang in languages],
    )
    assert model.languages == list(SYLLABLES)
    assert [lang for lang, _ in predictions] == languages
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(spark, model, [None, "", " 12 € ", "字"])
    assert predictions[:3] == [("und", 0.0)] * 3
    assert predictions[3][0] in model.languages and 0 <= predictions[3][1] <= 1


def test_prediction_does_not_truncate_long_text(spark, model):
    text = "ka " * 400_000 + generate_text(Random(3), 300, "cc")
    assert predict_languages(spark, model, [text])[0][0] == "cc"


def test_model_does_not_depend_on_partitioning(spark, model, labelled):
    refitted_model = fit_language_model(
        documents(spark, labelled[::-1], partitions=7), TRAINING_CONFIG
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_filter_keeps_identified_rows_and_preserves_columns(spark, model):
    rows = [
        (1, "kalo mitu"),
        (1, "kalo mitu"),
        (None, "schung eirüb"),
        (3, None),
        (4, "7"),
    ]
    docs = with_colliding_columns(
        documents(spark, [*rows, (5, "ελληνικά γράμματα, ka")])
    )
    assert filter_by_language(docs, model).count() == 3 and preserves_colliding_columns(
        filter_by_language(docs, model)
    )
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=["bb"]).collect()
    ] == [None]
    assert filter_by_language(docs, model, min_score=1.1).count() == 0


def test_no_labels_yields_no_model_and_filter_drops_only_texts_without_letters(spark):
    assert fit_language_model(documents(spark, [])) is None
    assert predict_languages(spark, None, ["kalo"]) == [("und", 0.0)]
    assert (
        filter_by_language(documents(spark, [(1, "kalo"), (2, "7")]), None).count() == 1
    )
