"""Training data pipeline: language filtering, line dedup, near-duplicate removal, decontamination and mixing.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Stages preserve
their input columns, including extra ones, and the last stage adds `copy_no`. All stages accept empty input,
and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.frames import repartition_if_needed
from logweir.llm.decontamination import drop_contaminated
from logweir.llm.language import fit_language_model, filter_by_language
from logweir.llm.line_dedup import drop_repeated_lines
from logweir.llm.mixing import cyclic_weights, mix_documents
from logweir.llm.queries import SOURCE_WEIGHTS, read_corpus_table, is_held_out
from logweir.llm.simhash import drop_near_duplicates
from logweir.sources.scratch import materialize, create_managed_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or cannot be assigned to a single language.

    Rows with a null `lang` are also classified, and duplicate rows are kept or dropped together. If there are
    no labeled training rows, every document containing a letter is kept.
    """
    return filter_by_language(
        repartition_if_needed(docs), fit_language_model(docs.filter(~is_held_out(4)))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate equivalent lines, keeping the first occurrence, and recompute `n_chars`.

    Documents with no remaining lines are dropped. Null and empty texts pass through unchanged, and rows with
    the same id and text get identical edits.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest id. All texts without words form one cluster."""
    return drop_near_duplicates(repartition_if_needed(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents toward the target source weights, emitting each row at most three times.

    Texts without words are dropped. Null is treated as a single source, and duplicate rows get the same
    number of copies.
    """
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table.

    Each stage's output is materialized to shared storage and deleted once the next stage has been written,
    so at most two copies of the corpus exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_managed_folder(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
