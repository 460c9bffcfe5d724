"""Tests for the LLM jobs and the corpus pipeline on sample tables."""

import hashlib
import zlib
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logweir.llm import queries, queries_sql
from tests.compare import assert_results_equal, connect_duckdb
from tests.llm.corpus import (
    documents,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)
from tests.llm.test_simhash import simhash


@pytest.fixture(scope="module")
def beside_documents(spark, sample_dir):
    """Return a function that runs a job and pairs each output row with its source document."""
    docs_by_id = {
        doc["doc_id"]: doc
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }

    def run_job(job):
        rows = job(spark, sample_dir).collect()
        assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
        return [(row, docs_by_id[row.doc_id]) for row in rows]

    return run_job


@pytest.mark.parametrize("job", [queries.top_inner_products, queries.benchmark_overlap])
def test_job_matches_reference_sql(spark, sample_dir, job):
    reference_sql = getattr(queries_sql, job.__name__.upper())
    assert_results_equal(
        job(spark, sample_dir),
        connect_duckdb(sample_dir).sql(reference_sql).to_arrow_table(),
    )


def test_predicts_language_of_held_out_documents(beside_documents):
    pairs = beside_documents(queries.document_languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row, _ in pairs
    )
    assert all(
        (row.lang_pred == "und") != any(map(str.isalpha, doc["text"]))
        for row, doc in pairs
    )
    is_correct = [
        row.lang_pred == doc["lang"]
        for row, doc in pairs
        if row.held_out and row.lang_pred != "und"
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_model_beats_unigram_baseline_on_held_out_documents(beside_documents):
    pairs = beside_documents(queries.text_probabilities)
    held_out = [row for row, _ in pairs if row.held_out]
    assert {row.train_tokens for row, _ in pairs} == {
        sum(row.n_tokens for row, _ in pairs if not row.held_out)
    }
    assert sum(row.score for row in held_out) > 0.93 * sum(
        row.base_score for row in held_out
    )


def test_source_mix_allocates_full_corpus_size_and_meets_each_target(beside_documents):
    rows = [row for row, _ in beside_documents(queries.source_mix)]
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_fingerprints_are_16_hex_digits_and_duplicates_share_a_group(beside_documents):
    pairs = beside_documents(queries.simhash_groups)
    assert all(row.fingerprint == f"{simhash(doc['text']):016x}" for row, doc in pairs)
    assert len({(doc["text"], row.component_id) for row, doc in pairs}) == len(
        {doc["text"] for _, doc in pairs}
    )


def test_removes_duplicate_lines(beside_documents):
    pairs = beside_documents(queries.deduplicated_lines)
    counts = Counter(
        line for row, _ in pairs for line in row.text.split("\n") if line.strip()
    )
    input_count = sum(
        bool(line.strip()) for _, doc in pairs for line in doc["text"].split("\n")
    )
    assert max(counts.values()) == 1 and counts.total() == input_count - sum(
        row.n_removed for row, _ in pairs
    )


def run_pipeline(spark, data_dir, rows, benchmark_rows):
    with_colliding_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(1)
    clean_texts = {
        i: generate_text(rng, 60, "aa" if i % 2 else "bb") for i in range(20)
    }
    long_text = generate_text(rng, 30_000)
    benchmark_text = generate_text(rng, 12)
    unique_text = generate_text(rng, 40)
    rows = [(i, text, "aa" if i % 2 else "bb") for i, text in clean_texts.items()]
    rows += [
        rows[0],
        (20, None),
        (21, ""),
        (22, "1234"),
        (23, f"{unique_text}\n{clean_texts[1]}!"),
        (24, clean_texts[2]),
    ]
    rows += [
        (25, long_text),
        (26, long_text.upper()),
        (27, f"{generate_text(rng, 30)} {benchmark_text}"),
        (None, "kalo mitu nesa"),
    ]
    mixed_df = run_pipeline(spark, tmp_path, rows, [(1, benchmark_text)])
    expected = clean_texts | {23: unique_text, 25: long_text, None: "kalo mitu nesa"}
    actual = [(row.doc_id, row.text, row.n_chars) for row in mixed_df.collect()]
    assert Counter(actual) == Counter(
        (i, text, len(text)) for i, text in expected.items()
    )
    assert preserves_colliding_columns(mixed_df)


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("language_id", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3, 4]),
        ("simhash_near_dedup", [None, 1, 3, 4]),
        ("benchmark_decontamination", [None, 1, 2, 4]),
        ("source_mixing", [None, 3, 3, 4]),
    ],
)
def test_each_stage_handles_null_empty_duplicate_and_long_rows(
    spark, tmp_path, stage, kept
):
    rng = Random(2)
    duplicate = (3, f"{generate_text(rng, 20)} leaked", "aa")
    rows = [
        (None, generate_text(rng, 20)),
        (1, None),
        (2, ""),
        duplicate,
        duplicate,
        (4, generate_text(rng, 50_000), "aa"),
    ]
    benchmark_df = spark.createDataFrame(
        [(None, None), (1, "Leaked!")], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, with_colliding_columns(documents(spark, rows)), str(tmp_path)
    )
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        kept
    ) and preserves_colliding_columns(result_df)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).count() == 0
