"""Detect botnets: groups of IP addresses that repeatedly attack at the same time.

Two addresses are linked if they share an attack time on two different dates. A self-join of addresses on
attack time would be quadratic in exactly the case that matters, a large botnet. Two optimizations avoid that:

- Addresses with identical attack times share a signature (the `kind` column) and collapse into one node.
- Signatures are indexed so that co-occurring ones are close together, then split into blocks. A task compares
  two blocks as bitsets and emits only partner counts and enough edges to preserve connectivity.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import epoch_day
from logweir.operators.graphs import connected_components
from logweir.operators.meetings import COOCCURRENCE_SCHEMA, link_blocks
from logweir.sources.scratch import checkpoint

BLOCK_SIZE = 2048


def attacker_groups(alerts: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each alerted address with its connected component, component size and number of direct partners.

    The result is exact for any `block_size`.
    """
    concurrent_df = concurrent_alerts(alerts)
    addresses = repeat_offenders(concurrent_df)
    signatures = index_signatures(addresses)
    links = link_signatures(concurrent_df, signatures, block_size)
    components = connected_components(
        links.select(F.col("number").alias("node"), F.explode("others").alias("other"))
    )
    # Subtract 1 because every address is counted as its own partner.
    partner_counts = links.groupBy("number").agg(
        (F.sum("partners") - 1).alias("partners")
    )
    nodes = signatures.join(partner_counts, "number").join(
        components.withColumnRenamed("node", "number"), "number", "left"
    )
    nodes = checkpoint(nodes.withColumn("component", F.coalesce("component", "number")))
    groups = nodes.groupBy("component").agg(
        F.min("example").alias("group_id"), F.sum("size").alias("group_size")
    )
    address_groups = addresses.join(
        checkpoint(nodes.join(checkpoint(groups), "component")), "kind"
    )
    return (
        alerts.select("ip_address")
        .distinct()
        .join(address_groups, "ip_address", "left")
        .select(
            "ip_address",
            F.coalesce("group_id", "ip_address").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce("partners", F.lit(0)).alias("partners"),
        )
    )


def concurrent_alerts(alerts: DataFrame) -> DataFrame:
    """Return distinct alerts whose attack time is shared by multiple addresses, with the address count as `crowd`."""
    distinct_alerts = alerts.select("ip_address", "attack_time").distinct()
    address_counts = (
        distinct_alerts.groupBy("attack_time")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    return checkpoint(
        distinct_alerts.join(checkpoint(address_counts), "attack_time").withColumn(
            "day", epoch_day("attack_time")
        )
    )


def repeat_offenders(concurrent_df: DataFrame) -> DataFrame:
    """Return `ip_address, kind, main_moment` for addresses with concurrent alerts on at least two dates.

    Only these addresses can be linked. `kind` is a 128-bit signature of the address's attack times, and
    `main_moment` holds the attack time it shares with the most addresses.
    """
    signature = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "attack_time")) for seed in range(2)]
    )
    address_stats = concurrent_df.groupBy("ip_address").agg(
        (F.min("day") < F.max("day")).alias("repeats"),
        signature.alias("kind"),
        F.max(F.struct("crowd", "attack_time")).alias("main_moment"),
    )
    return checkpoint(address_stats.filter("repeats").drop("repeats"))


def index_signatures(addresses: DataFrame) -> DataFrame:
    """Return each signature (`kind`) with its index (`number`), address count (`size`) and minimum address (`example`)."""
    agg_exprs = F.count("*").alias("size"), F.min("ip_address").alias("example")
    signatures = addresses.groupBy("kind", "main_moment").agg(*agg_exprs)
    sorted_signatures = signatures.orderBy("main_moment", "example").drop("main_moment")
    return checkpoint(
        sorted_signatures.withColumn("number", F.monotonically_increasing_id())
    )


def link_signatures(
    concurrent_df: DataFrame, signatures: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one row per signature and linked block, with its `partners` count and a subset of neighbours (`others`)."""
    member = F.struct((F.col("number") % block_size).cast("int").alias("place"), "size")
    block_members = (
        concurrent_df.join(signatures, F.col("ip_address") == F.col("example"))
        .groupBy(
            "attack_time", "day", F.expr(f"number div {block_size}").alias("block")
        )
        .agg(F.collect_list(member).alias("members"))
    )
    block_members = checkpoint(
        block_members.select(
            "attack_time", "day", "block", "members.place", "members.size"
        )
    )
    left_df = block_members.select(
        "attack_time", "day", "block", F.col("place").alias("places")
    )
    right_df = block_members.drop("day").toDF(
        "attack_time", "other_block", "other_places", "other_sizes"
    )
    pairs = (
        left_df.join(right_df, "attack_time")
        .drop("attack_time")
        .repartition("block", "other_block")
    )
    sorted_pairs = pairs.sortWithinPartitions("block", "other_block", "day")
    return checkpoint(
        sorted_pairs.mapInArrow(
            partial(link_blocks, block_size=block_size), COOCCURRENCE_SCHEMA
        )
    )
