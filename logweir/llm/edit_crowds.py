"""Skew handling that avoids all-pairs comparison of large near-duplicate groups in the edit distance join.

Segment keys cannot separate such strings, but neighbours in sort order share their first edit, and neighbours
sorted by reversed text share their last. Verifying only adjacent pairs connects nearly the whole group in linear
time. The largest connected component under a key is its core, and only non-core strings still need comparing.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.frames import filter_not_null
from logweir.llm.edit_distance import within_edit_distance
from logweir.llm.shuffles import salted_join
from logweir.operators.graphs import connected_components
from logweir.sources.scratch import materialize


def edge_schema(strings: DataFrame) -> StructType:
    """Return the schema (`node, other`) for edges between the `id`s of `strings`."""
    id_type = strings.schema["id"].dataType
    return StructType().add("node", id_type).add("other", id_type)


def find_chains(strings: DataFrame, max_edits: int) -> DataFrame | None:
    """Cluster strings (`id, text`) by matching sorted neighbours. Return `id, chain`, or None if none match.

    `chain` is the minimum id of the component. A chain may cover only part of a near-duplicate cluster, but
    never spans two.
    """

    def match_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() for text in batch["text"])
            matches = np.flatnonzero(
                [
                    within_edit_distance(left, right, max_edits)
                    for left, right in pairwise(texts)
                ]
            )
            yield pa.record_batch(
                [batch["id"].take(matches), batch["id"].take(matches + 1)],
                names=["node", "other"],
            )

    distinct = materialize(strings.select("id", "text").distinct())
    with_sort_keys = distinct.select(
        "*", F.posexplode(F.array("text", F.reverse("text"))).alias("way", "spelling")
    )
    sorted_strings = with_sort_keys.orderBy("way", "spelling").select("id", "text")
    edges = materialize(
        sorted_strings.mapInArrow(match_neighbours, edge_schema(strings))
    )
    return (
        None
        if edges.isEmpty()
        else materialize(connected_components(edges).toDF("id", "chain"))
    )


def with_cores(postings: DataFrame, chains: DataFrame | None) -> DataFrame:
    """Add `in_core` and each key's `core_size` and `core_chars` to postings (`key, size, id, text`).

    Keys whose strings all belong to a single chain have nothing left to compare and are dropped.
    """
    if chains is None:
        return postings.withColumns(
            {"in_core": F.lit(False), "core_size": F.lit(0), "core_chars": F.lit(0)}
        )
    labelled = materialize(postings.join(chains, "id", "left"))
    aggregates = F.count("*").alias("size"), F.sum(F.length("text")).alias("chars")
    chain_stats = (
        filter_not_null(labelled, "chain").groupBy("key", "chain").agg(*aggregates)
    )
    cores = chain_stats.groupBy("key").agg(
        F.max(F.struct("size", "chars", "chain")).alias("core")
    )
    annotated = salted_join(labelled, cores, "key", ["id"], "left").select(
        *postings.columns,
        F.coalesce(F.col("chain") == F.col("core.chain"), F.lit(False)).alias(
            "in_core"
        ),
        *[
            F.coalesce(f"core.{name}", F.lit(0)).alias(f"core_{name}")
            for name in ("size", "chars")
        ],
    )
    return materialize(annotated.filter(F.col("core_size") < F.col("size")))
