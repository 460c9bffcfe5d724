"""Mixing sources to target weights by systematic sampling, in built-in functions only.

Within a source, the documents' expected copies are laid end to end from one random offset, and a document
is emitted once for each integer that its stretch crosses (Madow, 1949). Documents are lined up by size,
which keeps the words taken from a source within one document of its target.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.columns import document_key, unused_column_name
from logweir.llm.shuffles import materialize_sorted, salted_join
from logweir.operators.running import with_running_sum
from logweir.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimal sums are exact, so a document's copies do not depend on how the source is cut into tasks.
COPIES_TYPE = "decimal(24, 14)"


@dataclass(frozen=True)
class MixConfig:
    """The mix holds `budget` times the words of the corpus, and no source more than `max_epochs` times over."""

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the budget must not be negative, and max_epochs must be positive"
            )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """`source, weight`: the values of `cycle`, repeating, for the sources in code point order, null last."""
    sources = materialize_sorted(
        docs.select(_source_key().alias("origin"), F.lit(1).alias("one")).distinct(),
        "origin",
    )
    ranked = with_running_sum(
        sources, "rank", "one", order="place", block=F.col("stretch")
    )
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        ((F.col("rank") - 1) % len(cycle)).cast("int"),
    )
    return ranked.select("origin.source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """`doc_id, source, size, source_size, target, copies` for each row of `docs`; sizes are in words.

    Sources share the budget by `weights` (`source, weight`). What a source cannot supply within
    `max_epochs` is shared out again. A null source is a source like any other, and one without a positive
    weight gets nothing. A null, empty or blank text has size 0 and no copies; a long one counts whole.
    Rows equal in id, source and text are drawn together and get the same number of copies each. Ids may be
    null. An empty table gives an empty plan, other columns are ignored, and one seed always gives one plan.
    """
    drawn = _sample_copy_counts(docs, weights, mix).withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    )
    return drawn.select(
        "key.doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Each row of `docs` as often as `plan_mix` says, numbered from 1 in `copy_no`, which replaces such a column.

    Texts are shuffled once, and copied only afterwards.
    """
    key = unused_column_name(docs, "key")
    copies = unused_column_name(docs, "copies")
    drawn = _sample_copy_counts(docs, weights, mix).filter(F.col("copies") > 0)
    drawn = drawn.select(
        F.struct("key", "origin").alias(key), F.col("copies").alias(copies)
    )
    keyed = docs.withColumn(
        key, F.struct(document_key().alias("key"), _source_key().alias("origin"))
    )
    return (
        keyed.join(drawn, key)
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), copies)))
        .drop(key, copies)
    )


def _sample_copy_counts(
    docs: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = docs.select(
        document_key().alias("key"), _source_key().alias("origin"), size.alias("size")
    )
    sizes = sizes.groupBy("key", "origin", "size").agg(F.count("*").alias("repeats"))
    words = F.col("size") * F.col("repeats")
    in_line = materialize_sorted(
        sizes, "origin", words, F.xxhash64(F.lit(mix.seed), "key"), "key"
    )
    targets = _allocate_targets(
        in_line.groupBy("origin").agg(F.sum(words).alias("source_size")), weights, mix
    )

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0
    )
    expecting = salted_join(in_line, targets, "origin", ["place"]).withColumn(
        "expected", rate.cast(COPIES_TYPE)
    )
    summed = with_running_sum(
        expecting,
        "reach",
        "expected",
        order="place",
        block=F.col("stretch"),
        keys=["origin"],
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(mix.seed), "origin"), F.lit(1 << 32)) / (1 << 32)
    ).cast(COPIES_TYPE)
    end = F.col("reach") + offset
    return summed.withColumn(
        "copies", (F.floor(end) - F.floor(end - F.col("expected"))).cast("long")
    )


def _allocate_targets(
    sources: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    """Add `target` by raising the words per unit of weight until the budget is spent or all sources are full."""
    weighed = weights.filter(F.col("weight") > 0).groupBy(_source_key().alias("origin"))
    weighed = weighed.agg(F.max("weight").alias("weight"))
    sources = materialize(sources.join(weighed, "origin", "left"))
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    limit = F.col("source_size") * float(mix.max_epochs)
    level = 0.0
    while True:
        is_full = limit <= weight * level
        left = F.sum("source_size") * float(mix.budget) - F.sum(
            F.when(is_full, limit).otherwise(0)
        )
        (raised,) = sources.agg(
            F.try_divide(left, F.sum(F.when(~is_full, weight)))
        ).first()
        if raised is None or raised <= level:
            return sources.select(
                "origin", "source_size", F.least(limit, weight * level).alias("target")
            )
        level = raised


def _source_key() -> Column:
    """`source` as a value that is never null and sorts the null source last."""
    return F.struct(F.isnull("source").alias("unnamed"), "source")
