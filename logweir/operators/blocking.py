"""Build a firewall block list of addresses and subnets from alerts, with each entry's impact on normal traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import get_time_range
from logweir.functions.addresses import is_ip_address, is_ipv4, subnet_24
from logweir.functions.http import sum_columns
from logweir.functions.times import DAY, MICROS_PER_SECOND, TimeRange, timestamp_literal
from logweir.operators.floods import DEFAULT_RULE, FloodRule, window_counts


def build_block_list(
    alerts: DataFrame,
    requests: DataFrame,
    lookback_days: int = 30,
    min_subnet_attackers: int = 2,
    rule: FloodRule = DEFAULT_RULE,
) -> DataFrame:
    """Return one `entry` per IP address alerted within `lookback_days` of the latest alert.

    A /24 subnet with at least `min_subnet_attackers` such addresses is collapsed into a single entry.
    `bystanders` counts the entry's other addresses that sent normal traffic, and `calm_requests` counts all
    its non-flood requests. Shared gateways have high `calm_requests` and should not be blocked.
    """
    address = F.col("ip_address")
    latest_ts = (get_time_range(alerts, "attack_time") or TimeRange(0, 0)).end
    attackers = (
        alerts.filter(
            (
                F.col("attack_time")
                >= timestamp_literal(
                    latest_ts - lookback_days * DAY * MICROS_PER_SECOND
                )
            )
            & is_ip_address(address)
        )
        .groupBy("ip_address")
        .agg(
            F.count_distinct("attack_time").alias("alerts"),
            F.max("attack_time").alias("last_alert"),
        )
    )
    non_flood_counts = (
        window_counts(requests, rule)
        .filter(~rule.is_exceeded("requests"))
        .groupBy(address)
        .agg(*sum_columns("requests"))
    )
    # Window partitions stay small: a subnet has at most 256 addresses, and each non-IPv4 value is its own partition.
    subnet_attackers = F.count("alerts").over(Window.partitionBy("subnet"))
    entries = (
        attackers.join(non_flood_counts, "ip_address", "full")
        .withColumn(
            "subnet", F.when(is_ipv4(address), subnet_24(address)).otherwise(address)
        )
        .withColumn(
            "entry",
            F.when(subnet_attackers >= min_subnet_attackers, F.col("subnet")).otherwise(
                address
            ),
        )
        .groupBy("subnet", "entry")
        .agg(
            F.count("alerts").alias("attackers"),
            *sum_columns("alerts"),
            F.max("last_alert").alias("last_alert"),
            F.count_if(F.col("alerts").isNull()).alias("bystanders"),
            F.coalesce(F.sum("requests"), F.lit(0)).alias("calm_requests"),
        )
    )
    return entries.filter(F.col("attackers") > 0).drop("subnet")
