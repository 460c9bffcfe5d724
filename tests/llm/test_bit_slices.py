import math
from random import Random

import pytest

from logweir.llm.bit_slices import build_index, quantize, search
from tests.llm.corpus import sort_rows, collect_sorted_tuples, with_colliding_columns


def run_search(spark, rows, k, block_rows=70, block_queries=30):
    vectors = quantize(
        with_colliding_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        )
    )
    return collect_sorted_tuples(
        search(build_index(vectors, block_rows), vectors, k, block_queries)
    )


def brute_force_search(rows, k):
    vectors = {
        vec_id: [math.floor(64 * x) for x in embedding] for vec_id, embedding in rows
    }
    results = []
    for query_id, query in vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in vectors.items()
            if i != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, i, max(-(2**63), min(-score, 2**63 - 1)))
            for rank, (score, i) in top_k
        ]
    return sort_rows(results)


@pytest.mark.parametrize("scale", [0.02, 1, 5_000], ids=["many ties", "unit", "wide"])
def test_blocked_search_returns_exact_top_k(spark, scale):
    rng = Random(1)
    rows = [
        (i, [rng.uniform(-scale, scale) for _ in range(7)]) for i in range(-20, 180)
    ]
    assert run_search(spark, rows, 5) == brute_force_search(rows, 5)


def test_search_handles_mixed_signs_magnitudes_and_dimensions(spark):
    rng = Random(2)
    ranges = [(0, 3)] * 8 + [(-40, 0)] * 8 + [(0, 0)] * 8 + [(-1, 1)] * 3
    rows = [
        (i, [rng.uniform(*bounds) for bounds in ranges[: rng.choice([5, 16, 27])]])
        for i in range(90)
    ]
    assert run_search(
        spark, rows, 5, block_rows=8, block_queries=3
    ) == brute_force_search(rows, 5)


def test_search_breaks_ties_by_lowest_id_and_excludes_self_matches(spark):
    rows = [(i, [0.5, -0.25]) for i in range(150)]
    actual = run_search(spark, rows, 2)
    assert actual == brute_force_search(rows, 2)
    assert actual[:2] == [(0, 1, 1, 1280), (0, 2, 2, 1280)]


def test_search_skips_invalid_and_duplicate_rows_but_keeps_valid_edge_cases(spark):
    valid_rows = [
        (1, [1.0, -1.0]),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [-0.001] * 3_000),
        (5, [1e15, -1e15]),
        (6, [1e15]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan]),
        (10, [-math.inf]),
    ]
    duplicate_id_rows = [valid_rows[0], (1, [2.0, 0.0])]
    assert run_search(
        spark, valid_rows + invalid_rows + duplicate_id_rows, 20
    ) == brute_force_search(valid_rows, 20)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_returns_no_results_for_fewer_than_two_rows(spark, rows):
    assert run_search(spark, rows, 3) == []
