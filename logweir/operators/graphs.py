"""Iterative graph algorithms on edge tables. Every iteration is checkpointed to shared storage."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logweir.frames import filter_not_null
from logweir.sources.scratch import cached, checkpoint, materialize

# Maximum number of node scores to broadcast: 8 MB of IDs and doubles.
BROADCAST_NODE_LIMIT = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for each node in `edges` (`node, other`). A component's ID is its minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The number of iterations is roughly logarithmic in the graph's diameter.
    """
    low, high = F.col("low"), F.col("high")
    canonical_edges = edges.select(
        F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high")
    )
    links = checkpoint(canonical_edges.filter(low != high).distinct())
    while not _is_star_forest(links):
        # Large star: connect each node's larger neighbours to its minimum neighbour.
        parents = _min_neighbours(links).withColumnRenamed("high", "low")
        links = checkpoint(
            links.join(parents, "low", "left").select(
                F.coalesce("least", low).alias("low"), high
            )
        )
        # Small star: connect each node's other smaller neighbours to its minimum neighbour.
        new_high = F.when(low == F.col("least"), high).otherwise(low)
        updated_links = links.join(_min_neighbours(links), "high").select(
            F.col("least").alias("low"), new_high.alias("high")
        )
        links = checkpoint(updated_links.distinct())
    return links.select(
        F.explode(F.array(low, high)).alias("node"), low.alias("component")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Checkpoint before the downstream join so that Spark can split partitions skewed by high-degree nodes.
    return checkpoint(edges.groupBy("high").agg(F.min("low").alias("least")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("neighbours")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("neighbours") > 1)).isEmpty()


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    broadcast_nodes: int = BROADCAST_NODE_LIMIT,
) -> DataFrame:
    """Return `node, score` after exactly `iterations` rounds of PageRank over distinct edges (`source, target, weight`).

    Dangling nodes (no outgoing edges) distribute their score uniformly. Their total score is 1 minus that
    of the source nodes, so only source nodes are iterated, and all nodes are scored in the final pass.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    edges = materialize(edges)
    endpoints = edges.select(F.col("source").alias("node"), "weight").unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    # Node names can be thousands of characters long, so iterate on numeric IDs.
    out_weights = endpoints.groupBy("node").agg(F.sum("weight").alias("outflow"))
    nodes = materialize(out_weights.withColumn("id", F.monotonically_increasing_id()))
    node_count, source_count = nodes.agg(F.count("*"), F.count("outflow")).first()
    if node_count == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))

    source_nodes = filter_not_null(nodes, "outflow")
    normalized_edges = materialize(_normalize_edge_weights(edges, nodes))

    def sum_contributions(scores: DataFrame, weighted_edges: DataFrame) -> DataFrame:
        source_scores = scores.withColumnRenamed("id", "source")
        contributions = weighted_edges.join(
            (
                F.broadcast(source_scores)
                if source_count <= broadcast_nodes
                else source_scores
            ),
            "source",
        )
        return contributions.groupBy(F.col("target").alias("id")).agg(
            F.sum(F.col("score") * F.col("share")).alias("received")
        )

    def compute_score(total_source_score: float) -> Column:
        base_score = (1 - damping * total_source_score) / node_count
        return (base_score + damping * F.coalesce("received", F.lit(0.0))).alias(
            "score"
        )

    scores, score_sum = (
        source_nodes.select("id", F.lit(1 / node_count).alias("score")),
        source_count / node_count,
    )
    with cached(normalized_edges.filter("to_sender")) as non_dangling_edges:
        for _ in range(iterations - 1):
            observation = Observation()
            updated_scores = sum_contributions(scores, non_dangling_edges).select(
                "id", compute_score(score_sum)
            )
            scores = checkpoint(
                updated_scores.observe(observation, F.sum("score").alias("held"))
            )
            score_sum = observation.get["held"]
    return nodes.join(sum_contributions(scores, normalized_edges), "id", "left").select(
        "node", compute_score(score_sum)
    )


def _normalize_edge_weights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges keyed by node ID, each with its `share` of the source's total outgoing weight."""
    source_nodes = filter_not_null(nodes, "outflow")
    sources = source_nodes.select(
        F.col("node").alias("source"), F.col("id").alias("source_id"), "outflow"
    )
    targets = nodes.select(
        F.col("node").alias("target"),
        "id",
        F.col("outflow").isNotNull().alias("to_sender"),
    )
    indexed_edges = edges.join(sources, "source").join(targets, "target")
    # Add zero-weight self-loops so that source nodes with no incoming edges stay in the result.
    return (
        indexed_edges.select(
            "source_id", "id", F.col("weight") / F.col("outflow"), "to_sender"
        )
        .union(source_nodes.select("id", "id", F.lit(0.0), F.lit(True)))
        .toDF("source", "target", "share", "to_sender")
    )
