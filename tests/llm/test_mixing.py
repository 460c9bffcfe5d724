from collections import Counter
from random import Random

import pytest

from logweir.llm.mixing import MixConfig, cyclic_weights, mix_documents, plan_mix
from logweir.session import unless_set
from tests.llm.corpus import (
    documents,
    preserves_colliding_columns,
    collect_sorted_tuples,
    with_colliding_columns,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def sized(**word_counts_by_source: list[int]) -> list[tuple]:
    sizes = [
        (source, num_words)
        for source, counts in word_counts_by_source.items()
        for num_words in counts
    ]
    return [
        (i, "w " * num_words, None, source)
        for i, (source, num_words) in enumerate(sizes)
    ]


def make_weights_df(spark, **weights: float):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(0, "", None, source) for source in [None, "😀", "\uffff", "b", "B", "", "b"]],
    )
    with unless_set(spark, NO_COALESCE_CONF):
        weights = dict(cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"": 5, "B": 2, "b": 1, "\uffff": 5, "😀": 2, None: 1}


def test_source_shortfall_is_redistributed_iteratively(spark):
    docs = documents(spark, sized(a=[10], b=[90], c=[400], d=[400], e=[100]))
    plan = plan_mix(docs, make_weights_df(spark, a=5.0, b=2.0, c=1.0, d=3.0))
    targets = dict(plan.select("source", "target").collect())
    assert targets == pytest.approx({"a": 30, "b": 270, "c": 175, "d": 525, "e": 0})


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(spark):
    rng = Random(1)
    rows = sized(
        **{
            name: [rng.randint(1, 60) for _ in range(n)]
            for name, n in dict(a=900, b=300, c=40).items()
        }
    )
    weights = make_weights_df(spark, a=1.0, b=1.3, c=5.0)
    with unless_set(spark, NO_COALESCE_CONF):
        plan = plan_mix(documents(spark, rows), weights).collect()
    for source in "abc":
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 60
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert all(
            abs(row.copies - rate) < 1 and row.copies <= 3 for row in source_rows
        )
    assert sorted(
        plan_mix(documents(spark, rows[::-1], 1), weights).collect()
    ) == sorted(plan)
    assert sorted(
        plan_mix(documents(spark, rows), weights, MixConfig(seed=1)).collect()
    ) != sorted(plan)


def test_plan_mix_handles_null_blank_duplicate_and_long_rows(spark):
    rows = [(None, "a\xa0b\x0bc"), (1, None), (2, " \t"), (3, "a b"), (3, "a b")]
    rows += [(4, "w " * 300_000), (5, "", None, "x")]
    docs = with_colliding_columns(documents(spark, rows))
    plan = plan_mix(docs, cyclic_weights(docs, [1]))
    expected = [
        (None, 2, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 1),
        (3, 2, 1),
        (4, 300_000, 1),
        (5, 0, 0),
    ]
    assert collect_sorted_tuples(plan.select("doc_id", "size", "copies")) == expected
    assert dict(plan.select("source", "target").collect()) == {None: 300_006, "x": 0}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mix_documents(docs, cyclic_weights(docs, [1])).count() == 0


def test_mix_documents_matches_plan_without_python_udfs(spark, capsys):
    rows = [
        *sized(a=[5] * 30, b=[5] * 8),
        (None, "w", None, "b"),
        (None, "w", None, "b"),
    ]
    docs = with_colliding_columns(documents(spark, rows))
    weights = make_weights_df(spark, a=1.0, b=1.0)
    mixed_df = mix_documents(docs, weights)
    planned_counts = Counter(
        row.doc_id
        for row in plan_mix(docs, weights).collect()
        for _ in range(row.copies)
    )
    assert (
        Counter(row.doc_id for row in mixed_df.collect()) == planned_counts
        and planned_counts[None] >= 4
    )
    assert mixed_df.columns == [
        *docs.columns,
        "copy_no",
    ] and preserves_colliding_columns(mixed_df)
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out
