"""Test the graph operators against in-memory reference implementations."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from logweir.operators.botnets import (
    attacker_groups,
    link_signatures,
    index_signatures,
    repeat_offenders,
    concurrent_alerts,
)
from logweir.operators.graphs import connected_components, page_rank
from logweir.schemas import LONG, STRING, schema
from tests.builders import make_alert, make_alerts_df, make_df
from tests.compare import rows

DAY = 86_400


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = Random(1).sample(range(1_000), 150)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *[(nodes[60], node) for node in nodes[61:148]],
        tuple(nodes[148:]),
    ]
    edges_df = make_df(
        spark,
        [{"node": src, "other": dst} for src, dst in edges * 2],
        schema(node=LONG, other=LONG),
    )
    expected = [
        (node, min(members))
        for node, members in find_connected_components(nodes, edges).items()
    ]
    assert rows(connected_components(edges_df)) == sorted(expected)


@pytest.mark.parametrize("block_size", [1, 3, 40, 1_000])
def test_attacker_groups_match_pairwise_comparison(spark, block_size):
    rng = Random(2)
    addresses = [f"10.0.0.{n}" for n in range(150)]
    times = defaultdict(set)
    for _ in range(70):
        attack_time, start = DAY * rng.randrange(4) + 10 * rng.randrange(
            50
        ), rng.randrange(0, 150, 25)
        for ip in rng.sample(
            addresses[start : start + 25], rng.choice([1, 2, 3, 9, 14])
        ):
            times[ip].add(attack_time)
    edges = [
        (a, b)
        for a, b in combinations(times, 2)
        if len({t // DAY for t in times[a] & times[b]}) > 1
    ]
    groups = find_connected_components(times, edges)
    expected = [
        (ip, min(groups[ip]), len(groups[ip]), sum(ip in edge for edge in edges))
        for ip in times
    ]
    alerts_df = make_alerts_df(
        spark,
        [make_alert(attack_time, ip) for ip in times for attack_time in times[ip]] * 2,
    )
    assert rows(attacker_groups(alerts_df, block_size)) == sorted(expected)


def test_large_botnet_avoids_pairwise_expansion(spark):
    num_bots, num_windows = 20_000, 30
    alerts_df = spark.range(num_bots * num_windows).select(
        F.format_string("bot-%05d", F.col("id") % num_bots).alias("ip_address"),
        F.timestamp_seconds(F.floor(F.col("id") / num_bots) * 10_000).alias(
            "attack_time"
        ),
    )
    concurrent_df = concurrent_alerts(alerts_df)
    assert (
        link_signatures(
            concurrent_df, index_signatures(repeat_offenders(concurrent_df))
        ).count()
        == 1
    )
    assert rows(attacker_groups(alerts_df).drop("ip_address").distinct()) == [
        ("bot-00000", num_bots, num_bots - 1)
    ]


def test_link_count_stays_linear_when_bots_skip_random_windows(spark):
    num_bots, num_windows = 5_000, 60
    alerts_df = spark.range(num_bots * num_windows).filter(
        F.pmod(F.xxhash64("id"), F.lit(4)) > 0
    )
    alerts_df = alerts_df.select(
        F.format_string("bot-%05d", F.col("id") % num_bots).alias("ip_address"),
        F.timestamp_seconds(F.floor(F.col("id") / num_bots) * 10_000).alias(
            "attack_time"
        ),
    )
    concurrent_df = concurrent_alerts(alerts_df)
    links_df = link_signatures(
        concurrent_df, index_signatures(repeat_offenders(concurrent_df))
    )
    num_rows, num_links, num_partners = links_df.agg(
        F.count("*"), F.sum(F.size("others")), F.sum("partners")
    ).first()
    assert (
        num_rows <= 4 * num_bots
        and num_links <= 6 * num_bots
        and num_partners == num_bots * num_bots
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 1_000])
def test_page_rank_matches_power_iteration(spark, broadcast_nodes):
    rng = Random(3)
    weights = {
        (f"/{rng.randrange(20)}", f"/{rng.randrange(5, 30)}"): rng.randint(1, 9)
        for _ in range(60)
    }
    scores = dict.fromkeys(
        nodes := {node for edge in weights for node in edge}, 1 / len(nodes)
    )
    out_weights = {
        node: sum(weight for (source, _), weight in weights.items() if source == node)
        for node in nodes
    }
    for _ in range(4):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    edges = [
        {"source": source, "target": target, "weight": weight}
        for (source, target), weight in weights.items()
    ]
    ranks_df = page_rank(
        make_df(spark, edges, schema(source=STRING, target=STRING, weight=LONG)),
        4,
        0.85,
        broadcast_nodes,
    )
    assert dict(rows(ranks_df)) == pytest.approx(scores)
