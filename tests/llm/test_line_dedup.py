from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm import edit_join
from logweir.llm.edit_distance import within_edit_distance
from logweir.llm.edit_join import find_edit_distance_edges, segment_keys
from logweir.llm.line_dedup import LineDedupRule, dedup_lines, drop_repeated_lines
from tests.llm.corpus import (
    documents,
    sort_rows,
    preserves_colliding_columns,
    find_connected_components,
    generate_text,
    with_colliding_columns,
)

FOOTER = "Copyright 2024 by the Example Shop"


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "x", "é", "😀"])
            + text[position + rng.randrange(2) :]
        )
    return text


def run_line_dedup(spark, docs, rule=LineDedupRule()):
    rows = dedup_lines(with_colliding_columns(documents(spark, docs)), rule).collect()
    return sort_rows(
        (row.doc_id, row.text, row.n_lines, list(map(tuple, row.removed)))
        for row in rows
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("ab😀", max_size=14), st.randoms(), st.integers(0, 4), st.integers(0, 6))
def test_banded_check_matches_levenshtein_and_similar_strings_share_a_key(
    original, rng, max_edits, num_edits
):
    edited = apply_random_edits(rng, original, num_edits).replace("x", "a")
    is_within_distance = levenshtein(original, edited) <= max_edits
    assert within_edit_distance(original, edited, max_edits) == is_within_distance
    if is_within_distance:
        result = segment_keys(
            [text.encode() for text in sorted([original, edited], key=len)], max_edits
        )
        assert set(result.keys[0, result.is_segment]) & set(result.keys[1])


@pytest.mark.parametrize(
    "rule", [LineDedupRule(), LineDedupRule(max_edits=1, min_near_chars=1)]
)
def test_duplicate_clusters_match_brute_force(spark, rule):
    rng = Random(1)
    base_lines = [generate_text(rng, rng.randint(1, 7)) for _ in range(40)]
    texts = [
        [
            apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4))
            for _ in range(5)
        ]
        for _ in range(50)
    ]
    lines = {
        (i, n): line
        for i, text in enumerate(texts)
        for n, line in enumerate(text)
        if line.strip()
    }

    def is_duplicate(left, right):
        meets_min_length = min(len(left), len(right)) >= rule.min_near_chars
        return (
            left == right
            or meets_min_length
            and abs(len(left) - len(right)) < 3
            and levenshtein(left, right) <= rule.max_edits
        )

    canonical = find_connected_components(
        lines,
        (
            pair
            for pair in combinations(lines, 2)
            if is_duplicate(*map(lines.get, pair))
        ),
    )
    expected = []
    for i, text in enumerate(texts):
        removed = {
            n: canonical[i, n]
            for n in range(5)
            if canonical.get((i, n), (i, n)) != (i, n)
        }
        deduped_text = "\n".join(
            line for n, line in enumerate(text) if n not in removed
        )
        expected.append(
            (i, deduped_text, 5, [(n, *position) for n, position in removed.items()])
        )
    assert (
        run_line_dedup(
            spark, [(i, "\n".join(text)) for i, text in enumerate(texts)], rule
        )
        == expected
    )


@pytest.mark.parametrize("levels", [1, 3], ids=["in blocks", "joined again"])
def test_skewed_join_keys_preserve_connected_components(spark, monkeypatch, levels):
    monkeypatch.setattr(edit_join, "MAX_LEVELS", levels)
    rng = Random(2)
    templated = {
        f"{rng.randrange(300)} was sent to {rng.randrange(300)}" for _ in range(90)
    }
    texts = sorted(templated | {apply_random_edits(rng, FOOTER, 3) for _ in range(60)})
    edges = find_edit_distance_edges(
        spark.createDataFrame(list(enumerate(texts)), "id long, text string"),
        2,
        block_strings=8,
    )
    ids = range(len(texts))
    expected = find_connected_components(
        ids,
        (p for p in combinations(ids, 2) if levenshtein(texts[p[0]], texts[p[1]]) <= 2),
    )
    assert find_connected_components(ids, edges.collect()) == expected
    assert 10 < len(set(expected.values())) < len(texts)


def test_shared_template_alone_produces_no_candidate_pairs(spark, monkeypatch):
    rng, posting_counts = Random(3), []
    texts = [
        (i, f"{FOOTER * 3}, session {rng.randbytes(12).hex()}") for i in range(3_000)
    ]
    monkeypatch.setattr(
        edit_join,
        "_verify",
        lambda postings, *_: posting_counts.append(postings.count()),
    )
    find_edit_distance_edges(spark.createDataFrame(texts, "id long, text string"), 2)
    assert posting_counts == [0]


def test_multilevel_join_finds_near_duplicates_in_templated_lines(spark):
    rng = Random(5)
    texts = [
        f"{rng.randbytes(4).hex()} {FOOTER * 2} {rng.randbytes(5).hex()}"
        for _ in range(400)
    ]
    texts += [apply_random_edits(rng, text, 2) for text in texts[:200]]
    edges = find_edit_distance_edges(
        spark.createDataFrame(list(enumerate(texts)), "id long, text string"),
        2,
        block_strings=4,
    )
    assert find_connected_components(range(600), edges.collect()) == {
        i: i % 400 for i in range(600)
    }


def test_clusters_near_duplicates_at_linear_cost_without_false_matches(
    spark, monkeypatch
):
    near_duplicates = {
        f"{FOOTER[:position]}{chr(0x4E00 + n)}{FOOTER[position + 1 :]}"
        for position in range(30)
        for n in range(100)
    }
    texts = [*sorted(near_duplicates), f"{FOOTER[:-4]}Mall", f"Trade{FOOTER[5:]}"]
    original_verify = edit_join._verify
    block_counts = []

    def verify_spy(postings, max_edits, block_strings):
        block_counts.extend(
            row[0]
            for row in postings.select(
                edit_join._partner_block_count(block_strings)
            ).collect()
        )
        return original_verify(postings, max_edits, block_strings)

    monkeypatch.setattr(edit_join, "_verify", verify_spy)
    edges = find_edit_distance_edges(
        spark.createDataFrame(list(enumerate(texts)), "id long, text string"),
        2,
        block_strings=32,
    )
    assert find_connected_components(range(3002), edges.collect()) == dict.fromkeys(
        range(3000), 0
    ) | {3000: 3000, 3001: 3001}
    assert sum(block_counts) < 20 * len(texts)


def test_handles_edge_case_documents(spark):
    long_line = generate_text(Random(4), 60_000)
    docs = [
        (None, f"{FOOTER}!\nOwn"),
        (1, None),
        (2, ""),
        (3, f"{FOOTER}\n\n \nYes\nYet\nYes"),
        (3, f"{FOOTER}\n\n \nYes\nYet\nYes"),
        (4, f"{long_line}\n"),
        (5, f"\nx{long_line}y\n{long_line[:-9]}"),
    ]
    duplicate_row = (3, f"{FOOTER}\n\n \nYes\nYet", 6, [(5, 3, 3)])
    assert run_line_dedup(spark, docs) == [
        (None, "Own", 2, [(0, 3, 0)]),
        (1, None, 0, []),
        (2, "", 1, []),
        duplicate_row,
        duplicate_row,
        (4, f"{long_line}\n", 2, []),
        (5, f"\n{long_line[:-9]}", 3, [(1, 4, 0)]),
    ]


def test_empty_table(spark):
    assert run_line_dedup(spark, []) == []


def test_drops_documents_emptied_by_dedup_and_preserves_columns(spark):
    docs = with_colliding_columns(
        documents(
            spark, [(1, FOOTER), (2, f"{FOOTER}\n"), (3, f"Own\n{FOOTER}."), (4, None)]
        )
    )
    deduped_docs = drop_repeated_lines(docs)
    assert deduped_docs.columns == docs.columns and preserves_colliding_columns(
        deduped_docs
    )
    assert dict(deduped_docs.select("doc_id", "text").collect()) == {
        1: FOOTER,
        3: "Own",
        4: None,
    }
