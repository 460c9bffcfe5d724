from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from logweir.llm.bk_trees import BKTree, find_hamming_edges
from logweir.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    documents,
    sort_rows,
    preserves_colliding_columns,
    find_connected_components,
    generate_text,
    collect_sorted_tuples,
    with_colliding_columns,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_fingerprint_chains(rng: Random, count: int) -> list[int]:
    """Generate distinct fingerprints by flipping a few bits at a time, forming long near-duplicate chains."""
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        base = (
            rng.getrandbits(64)
            if rng.random() < 0.05
            else rng.choice(fingerprints[-3:])
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return sorted(set(fingerprints))


def brute_force_clusters(fingerprints, radius):
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= radius
        ),
    )


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_finds_exactly_the_fingerprints_within_radius(radius):
    fingerprints = generate_fingerprint_chains(Random(1), 400)
    matches = BKTree.of(np.array(fingerprints[::2], np.uint64)).search(
        np.array(fingerprints, np.uint64), radius
    )
    assert sorted(matches.T.tolist()) == [
        [a, b]
        for a in fingerprints
        for b in fingerprints[::2]
        if (a ^ b).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius, broadcast_nodes", [(2, 0), (2, 10**6), (3, 0)])
def test_hamming_edges_preserve_connectivity_with_small_trees_and_skewed_shards(
    spark, radius, broadcast_nodes
):
    rng = Random(2)
    fingerprints = sorted(
        {
            *generate_fingerprint_chains(rng, 400),
            *(rng.getrandbits(16) for _ in range(200)),
        }
    )
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(
        fingerprints_df, radius, tree_nodes=32, broadcast_nodes=broadcast_nodes
    ).collect()
    assert find_connected_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == brute_force_clusters(fingerprints, radius)


def test_near_duplicate_groups_match_brute_force(spark):
    rng = Random(3)
    base_docs = [generate_text(rng, 150).split() for _ in range(5)]
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\tTWO",
        "One two",
        "É é x\xa0y z",
        "a b " * 40_000,
    ]
    for words in rng.choices(base_docs, k=120):
        words[rng.randrange(150)] = generate_text(rng, 1)
        texts.append(" ".join(words))
    fingerprints = list(map(simhash, texts))
    clusters = brute_force_clusters(set(fingerprints), 2)
    component_ids = [
        [clusters[other] for other in fingerprints].index(clusters[value])
        for value in fingerprints
    ]
    expected = list(zip(range(len(texts)), map(signed, fingerprints), component_ids))
    edge_cases = [(None, "one"), (None, "alone"), (5, texts[5])]
    expected += [
        (None, signed(simhash("one")), 3),
        (None, signed(simhash("alone")), None),
        expected[5],
    ]
    groups_df = near_duplicate_groups(
        with_colliding_columns(documents(spark, [*enumerate(texts), *edge_cases]))
    )
    assert collect_sorted_tuples(groups_df) == sort_rows(expected)
    assert len(set(clusters.values())) < len(clusters)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(Random(4), 3_000)
    rows = [
        (None, text),
        (7, text + " more"),
        (9, text),
        (7, text + " more"),
        (None, "alone"),
        (3, None),
        (4, ""),
    ]
    docs = with_colliding_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and preserves_colliding_columns(
        deduped_df
    )
    assert collect_sorted_tuples(deduped_df.select("doc_id")) == [(None,), (3,), (7,)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_heavily_duplicated_row_is_kept_once(spark):
    doc_id_expr = "if(id % 3 = 0, null, id)"
    columns = [
        f"{doc_id_expr} AS doc_id",
        f"coalesce(md5(string({doc_id_expr})), 'one text') AS text",
        "map(1, 2) AS key",
    ]
    deduped_df = drop_near_duplicates(spark.range(3_000).selectExpr(*columns))
    assert deduped_df.columns == ["doc_id", "text", "key"]
    assert tuple(deduped_df.selectExpr("count(*)", "count(doc_id)").first()) == (
        2_001,
        2_000,
    )
