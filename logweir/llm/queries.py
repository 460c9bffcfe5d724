"""End-to-end jobs over a directory of corpus tables. Each job is a function of `(spark, data_dir)`.

The tables are `documents` (`doc_id, text, lang, source, n_chars`), `benchmark` (`item_id, text`) and
`embeddings` (`vec_id, embedding`), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.frames import repartition_if_needed
from logweir.llm import bit_slices
from logweir.llm.decontamination import find_contamination
from logweir.llm.language import fit_language_model, predict_language
from logweir.llm.line_dedup import dedup_lines
from logweir.llm.lm_scoring import fit_text_model, score_texts
from logweir.llm.mixing import cyclic_weights, plan_mix
from logweir.llm.secret_scan import BASE_RULES, scan_history
from logweir.llm.simhash import near_duplicate_groups
from logweir.sources.datasets import table_path
from logweir.sources.scratch import materialize, temporary_folder

SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals 2. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def top_inner_products(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Run an exact top-`k` inner product search for each embedding whose id is a multiple of `query_every`."""
    vectors = materialize(
        bit_slices.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    )
    return bit_slices.search(
        bit_slices.build_index(vectors),
        vectors.filter(F.col("vec_id") % query_every == 0),
        k,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = predict_language(
        F.col("text"), fit_language_model(docs.filter(~is_held_out(4)))
    )
    predicted = repartition_if_needed(docs).select(
        "doc_id", is_held_out(4).alias("held_out"), prediction.alias("found")
    )
    return predicted.select("doc_id", "held_out", "found.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage, and summarize the leaked items."""
    docs = repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return contamination.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document, removing lines that duplicate an earlier line exactly or within edit distance 2."""
    deduplicated = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", "n_lines", F.size("removed").alias("n_removed"), "removed"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on the corpus, holding out a seventh of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_text_model(docs.filter(~is_held_out(7)))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(repartition_if_needed(docs), model).select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def find_document_secrets(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Locate the secrets in every document. With the `ledger_path` of an earlier run, only new texts are scanned."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scan = scan_history(docs, ledger_path or temporary_folder(spark, "ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scan.versions.select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
