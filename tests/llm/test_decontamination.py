import math
import re
from dataclasses import replace
from random import Random

import pytest

from logweir.llm import window_index
from logweir.llm.decontamination import drop_contaminated, find_contamination
from logweir.llm.window_join import CHUNK_WORDS
from logweir.llm.windows import OverlapRule
from tests.llm.corpus import (
    documents,
    sort_rows,
    preserves_colliding_columns,
    with_colliding_columns,
)

BENCHMARK_ITEM = "One two three four five six seven eight nine ten eleven"
SHUFFLE_JOIN_RULE = OverlapRule(broadcast_windows=0)


@pytest.fixture(
    params=[OverlapRule(), SHUFFLE_JOIN_RULE], ids=["broadcast", "shuffled"]
)
def rule(request):
    return request.param


def benchmark(spark, items):
    return with_colliding_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def found(spark, docs, items, rule):
    rows = find_contamination(
        with_colliding_columns(documents(spark, docs)), benchmark(spark, items), rule
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_words, list(map(tuple, row.spans)), row.item_ids)
        for row in rows
    )


def brute_force_overlap(text, items, rule):
    def build_shingles(words):
        width = min(rule.shingle_words, len(words))
        return {(i, *words[i : i + width]) for i in range(len(words) - width + 1)}

    words = text.split()
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        size = min(rule.window_words, len(item.split()))
        for item_start in range(len(item.split()) - size + 1):
            window = build_shingles(item.split()[item_start : item_start + size])
            for doc_start in range(len(words) - size + 1):
                if len(
                    window & build_shingles(words[doc_start : doc_start + size])
                ) >= math.ceil(rule.containment * len(window)):
                    matched_positions.update(range(doc_start, doc_start + size))
                    matched_item_ids.add(str(item_id))
    mask = "".join(
        "x" if position in matched_positions else " " for position in range(len(words))
    )
    return (
        len(words),
        [run.span() for run in re.finditer("x+", mask)],
        sorted(matched_item_ids),
    )


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapRule(5),
        OverlapRule(7, 2, containment=0.5),
        OverlapRule(6, 1, containment=0.75),
    ],
    ids=["exact", "half", "single words"],
)
def test_join_matches_brute_force_overlap(spark, overlap, rule):
    rng, rule = Random(1), replace(overlap, broadcast_windows=rule.broadcast_windows)

    def make_text(num_words):
        return " ".join(
            rng.choices(["a", "b", "c", "é", "7"], [8, 4, 3, 1, 1], k=num_words)
        )

    docs = [(i, make_text(rng.randrange(40))) for i in range(80)]
    items = [(i, make_text(rng.randint(6, 12))) for i in range(12)] + [
        (20, "é 7"),
        (21, "7 é c"),
        (22, "zebra"),
    ]
    expected = [(i, *brute_force_overlap(doc, items, rule)) for i, doc in docs]
    assert found(spark, docs, items, rule) == expected
    assert 0 < sum(bool(spans) for _, _, spans, _ in expected) < len(docs)


def test_matching_ignores_case_and_punctuation_and_requires_ten_words(spark, rule):
    docs = [
        (1, "so: ONE, two_three\nfour-five six seven eight nine TEN!"),
        (2, BENCHMARK_ITEM.replace("One two", "Two's")),
    ]
    assert found(spark, docs, [(7, BENCHMARK_ITEM)], rule) == [
        (1, 11, [(1, 11)], ["7"]),
        (2, 11, [], []),
    ]


def test_windows_do_not_cross_document_boundaries(spark, rule):
    docs = documents(
        spark, [(1, "one two three four five"), (2, "six seven eight nine ten")], 1
    ).orderBy("doc_id")
    assert (
        drop_contaminated(docs, benchmark(spark, [(1, BENCHMARK_ITEM)]), rule).count()
        == 2
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, rule):
    docs = [
        (None, "Über"),
        (1, None),
        (2, ""),
        (3, "x Über"),
        (3, "x Über"),
        (4, "über " * 300_000 + "lone"),
    ]
    items = [
        (10, "Über"),
        (9, "Über."),
        (9, "Über"),
        (None, "lone"),
        (5, None),
        (6, "?!"),
    ]
    contaminated_row = (3, 2, [(1, 2)], ["10", "9"])
    assert found(spark, docs, items, rule) == [
        (None, 1, [(0, 1)], ["10", "9"]),
        (1, 0, [], []),
        (2, 0, [], []),
        contaminated_row,
        contaminated_row,
        (4, 300_001, [(300_000, 300_001)], []),
    ]


def test_empty_tables(spark, rule):
    assert found(spark, [], [(1, BENCHMARK_ITEM)], rule) == []
    assert found(spark, [(1, BENCHMARK_ITEM)], [], rule) == [(1, 11, [], [])]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark, rule):
    docs = with_colliding_columns(
        documents(spark, [(1, BENCHMARK_ITEM), (2, "clean"), (None, None)])
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, BENCHMARK_ITEM)]), rule)
    assert (
        clean_docs.columns == docs.columns
        and clean_docs.count() == 2
        and preserves_colliding_columns(clean_docs)
    )


def test_detects_contamination_across_chunk_boundaries(spark):
    prefix_lengths = range(CHUNK_WORDS - 12, CHUNK_WORDS + 2)
    docs = [(n, "x " * n + BENCHMARK_ITEM) for n in prefix_lengths]
    assert found(spark, docs, [(7, BENCHMARK_ITEM)], SHUFFLE_JOIN_RULE) == [
        (n, n + 11, [(n, n + 11)], ["7"]) for n in prefix_lengths
    ]


@pytest.mark.parametrize(
    "bound",
    [{"broadcast_windows": 1}, {"broadcast_bytes": 60}],
    ids=["windows", "bytes"],
)
def test_benchmark_over_either_broadcast_threshold_is_not_collected(
    spark, monkeypatch, bound
):
    monkeypatch.delattr(window_index, "_load")
    assert found(
        spark, [(1, BENCHMARK_ITEM)], [(7, BENCHMARK_ITEM)], OverlapRule(**bound)
    ) == [(1, 11, [(0, 11)], ["7"])]
