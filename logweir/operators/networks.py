"""Traffic by IP range. Requests are aggregated to one row per address before addresses are parsed."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import filter_not_null
from logweir.functions.addresses import (
    format_cidr,
    ipv4_to_long,
    is_cidr,
    network_address,
)
from logweir.functions.evaluation import evaluate_once
from logweir.functions.http import byte_count, request_count, sum_columns
from logweir.operators.ranking import top_per_group

UNMATCHED = "unmatched"
PREFIX_LENGTHS = (32, 28, 24, 20, 16, 12, 8)


def with_network_name(addresses: DataFrame, cidr_blocks: DataFrame) -> DataFrame:
    """Add `network_name` to rows with distinct `ip_address` values, using longest-prefix matching.

    Malformed CIDR blocks are skipped, host bits are ignored, and duplicates resolve to the lowest `block_id`.
    Each address is looked up once per prefix length in use, which allows an equi-join instead of a range join.
    """
    cidr = F.col("cidr")
    prefix_length = F.substring_index(cidr, "/", -1).try_cast("int")
    network = network_address(
        ipv4_to_long(F.substring_index(cidr, "/", 1)), prefix_length
    )
    valid_blocks = cidr_blocks.filter(is_cidr(cidr)).withColumns(
        {"length": prefix_length, "network": network}
    )
    networks = valid_blocks.groupBy("length", "network").agg(
        F.min_by("network_name", "block_id").alias("network_name")
    )
    prefix_lengths = valid_blocks.agg(F.collect_set("length")).first()[0] or [0]
    return (
        addresses.withColumn("number", ipv4_to_long(F.col("ip_address")))
        .withColumn("length", F.explode(F.lit(sorted(prefix_lengths))))
        .withColumn("network", network_address(F.col("number"), F.col("length")))
        .join(networks, ["length", "network"], "left")
        .groupBy(*addresses.columns)
        .agg(
            F.max_by(
                "network_name",
                F.when(F.col("network_name").isNotNull(), F.col("length")),
            ).alias("network_name")
        )
        .fillna({"network_name": UNMATCHED})
    )


def traffic_by_network(
    requests: DataFrame, alerts: DataFrame, cidr_blocks: DataFrame
) -> DataFrame:
    """Aggregate requests, clients, bytes and alerts per network operator, counting each row exactly once."""
    events = requests.select(
        "ip_address", "response_size_bytes", F.lit(True).alias("is_request")
    ).unionByName(
        alerts.select("ip_address", F.lit(False).alias("is_request")),
        allowMissingColumns=True,
    )
    addresses = events.groupBy("ip_address").agg(
        F.count_if("is_request").alias("requests"),
        byte_count(),
        F.count_if(~F.col("is_request")).alias("alerts"),
    )
    is_client = F.col("ip_address").isNotNull() & (F.col("requests") > 0)
    return (
        with_network_name(addresses, cidr_blocks)
        .groupBy("network_name")
        .agg(
            *sum_columns("requests"),
            F.count_if(is_client).alias("clients"),
            *sum_columns("bytes", "alerts")
        )
    )


def heavy_subnets(
    requests: DataFrame,
    min_share: Fraction = Fraction(1, 100),
    prefix_lengths: Sequence[int] = PREFIX_LENGTHS,
) -> DataFrame:
    """Find hierarchical heavy hitters: subnets with at least `min_share` of IPv4 traffic, excluding heavy descendants.

    Only the top 1 / `min_share` subnets of each prefix length can be heavy hitters. Traffic is therefore
    attributed using only that many rows per length, plus the /0 subnet, which provides the total.
    """
    if not 0 < min_share <= 1 or not all(0 < length <= 32 for length in prefix_lengths):
        raise ValueError(
            "the share must lie in (0, 1] and the prefix lengths in 1 to 32"
        )
    addresses = (
        requests.groupBy("ip_address")
        .agg(request_count())
        .select(
            "requests", evaluate_once(ipv4_to_long(F.col("ip_address"))).alias("number")
        )
    )
    subnets = (
        filter_not_null(addresses, "number")
        .withColumn("length", F.explode(F.lit([0, *set(prefix_lengths)])))
        .groupBy(
            "length", network_address(F.col("number"), F.col("length")).alias("network")
        )
        .agg(*sum_columns("requests"))
    )
    candidates = top_per_group(
        subnets, "length", "network", int(1 / min_share)
    ).withColumns(
        {
            "total": F.max("requests").over(Window.partitionBy()),
            "own_requests": F.lit(0).cast("long"),
        }
    )
    residual = F.col("unclaimed")
    own_requests = F.col("own_requests")
    is_heavy = residual * min_share.denominator >= F.col("total") * min_share.numerator
    for length in sorted(set(prefix_lengths), reverse=True):
        subnet_window = Window.partitionBy(network_address(F.col("network"), length))
        candidates = candidates.withColumn(
            "unclaimed", F.col("requests") - F.sum(own_requests).over(subnet_window)
        ).withColumn(
            "own_requests",
            F.when((F.col("length") == length) & is_heavy, residual).otherwise(
                own_requests
            ),
        )
    return candidates.filter(own_requests > 0).select(
        format_cidr(F.col("network"), F.col("length")).alias("cidr"),
        own_requests,
        F.col("requests").alias("all_requests"),
    )
