"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import iter_text_chunks
from logweir.llm.bk_trees import find_hamming_edges
from logweir.llm.columns import document_key, unused_column_name
from logweir.llm.shuffles import salted_join
from logweir.operators.graphs import connected_components
from logweir.sources.scratch import materialize

SEED = 42
SHINGLES_PER_BATCH = 65_535


@dataclass(frozen=True)
class SimHashRule:
    """SimHash settings: the shingle size in words and the maximum Hamming distance between near duplicates."""

    shingle_words: int = 3
    max_distance: int = 2


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text
    shorter than `shingle_words` is a single shingle, and a null text or one with no words gives zero. Tied bits are 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            bits = np.array([_majority_bits(text, shingle_words) for text in texts])
            yield pa.array(np.packbits(bits).view(np.int64))

    return compute_fingerprints(text)


def near_duplicate_groups(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` per row, labeling each connected component by its minimum id.

    Texts with no words all have fingerprint zero and are matched like any other. Duplicate rows are preserved.
    `component_id` is null only if every id in the component is null. Other columns are ignored, and empty
    input returns no rows. Fingerprints are deduplicated before the search, so exact duplicates are searched once.
    """
    fingerprints, representatives, members = _components(docs, rule)
    canonical_docs = members.groupBy("component").agg(F.min("owner").alias("leader"))
    labels = salted_join(members, canonical_docs, "component", ["fingerprint"]).select(
        "fingerprint", "leader"
    )
    groups = representatives.join(labels, "fingerprint", "left")
    groups = groups.select(
        "fingerprint", F.coalesce("leader", "owner")["doc_id"].alias("component_id")
    )
    return salted_join(fingerprints, groups, "fingerprint", ["key"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Keep one row with the minimum id from each group of `near_duplicate_groups`, preserving all columns.

    Rows with the same id and text share a key. If any exist, they are deduplicated map-side before the shuffle.
    """
    fingerprints, representatives, members = _components(docs, rule)
    key_col = unused_column_name(docs, "key")
    canonical_keys = (
        members.groupBy("component").agg(F.min("owner").alias(key_col)).select(key_col)
    )
    keys_to_keep = canonical_keys.union(
        representatives.join(members, "fingerprint", "left_anti").select("owner")
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    if not fingerprints.groupBy("key").count().filter(F.col("count") > 1).isEmpty():
        keyed_docs = keyed_docs.dropDuplicates([key_col])
    return keyed_docs.join(keys_to_keep, key_col, "left_semi").drop(key_col)


def _components(
    docs: DataFrame, rule: SimHashRule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row fingerprints, each fingerprint's minimum key (`owner`) and each matched fingerprint's `component`."""
    simhash = fingerprint(F.col("text"), rule.shingle_words)
    fingerprints = materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )
    representatives = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("owner"))
    )
    components = connected_components(
        find_hamming_edges(representatives, rule.max_distance)
    )
    return (
        fingerprints,
        representatives,
        materialize(
            representatives.join(
                components.withColumnRenamed("node", "fingerprint"), "fingerprint"
            )
        ),
    )


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return 2 * bit_counts > num_shingles
