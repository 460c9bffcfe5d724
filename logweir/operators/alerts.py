"""Audit stored alerts, group them into incidents and find their related requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.frames import filter_not_null, skew_join, get_time_range
from logweir.functions.http import (
    byte_count,
    error_count,
    is_error,
    request_count,
    sum_columns,
)
from logweir.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_to,
    timestamp_literal,
    add_seconds,
)
from logweir.operators.floods import DEFAULT_RULE, FloodRule, window_counts
from logweir.operators.sessions import merge_spans
from logweir.sources.scratch import materialize

ALERT_KEY = ["attack_time", "ip_address"]


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts by time and address, keeping the last one stored and the row count in `copies`."""
    # Match the key order of `window_counts` so the two can be joined without another shuffle.
    return alerts.groupBy("ip_address", "attack_time").agg(
        F.max_by("request_count", "alert_id").alias("request_count"),
        F.max_by("alert_type", "alert_id").alias("alert_type"),
        F.count("*").alias("copies"),
    )


def audit_alerts(
    alerts: DataFrame, requests: DataFrame, rule: FloodRule = DEFAULT_RULE
) -> DataFrame:
    """Classify each alert and each flood as 'missed', 'unsupported', 'miscounted' or 'confirmed'.

    Alerts before the first or after the last window with requests cannot be verified and are excluded.
    """
    span = get_time_range(filter_not_null(requests, "ip_address"), "request_time")
    bounds = [
        rule.window_start(timestamp_literal(ts))
        for ts in ((span.start, span.end) if span else (None, None))
    ]
    stored = latest_alerts(alerts.filter(F.col("attack_time").between(*bounds)))
    actual = window_counts(requests, rule).withColumnRenamed(
        "window_start", "attack_time"
    )
    joined = stored.join(actual, ALERT_KEY, "full").select(
        *ALERT_KEY,
        F.coalesce("copies", F.lit(0)).alias("copies"),
        F.col("request_count").alias("stored_count"),
        F.coalesce("requests", F.lit(0)).alias("actual_count"),
    )
    has_alert = F.col("copies") > 0
    is_flood = rule.is_exceeded("actual_count")
    verdict = (
        F.when(~has_alert, "missed")
        .when(~is_flood, "unsupported")
        .when(F.col("stored_count") != F.col("actual_count"), "miscounted")
        .otherwise("confirmed")
    )
    return joined.filter(has_alert | is_flood).withColumn("verdict", verdict)


def attack_episodes(
    alerts: DataFrame, gap_seconds: int = MINUTE, rule: FloodRule = DEFAULT_RULE
) -> DataFrame:
    """Sessionize each address's alerts into incidents, merging consecutive alerts within `gap_seconds`."""
    spans = latest_alerts(alerts).select(
        "ip_address",
        F.col("attack_time").alias("start"),
        F.col("attack_time").alias("end"),
        F.lit(1).alias("alerts"),
        F.col("request_count").alias("requests"),
        F.col("request_count").alias("peak_requests"),
    )
    aggregations = [
        *sum_columns("alerts", "requests"),
        F.max("peak_requests").alias("peak_requests"),
    ]
    return merge_spans(spans, "ip_address", gap_seconds, aggregations).select(
        "ip_address",
        F.col("start").alias("episode_start"),
        add_seconds("end", rule.window_seconds).alias("episode_end"),
        "alerts",
        "requests",
        "peak_requests",
    )


def alert_forensics(
    alerts: DataFrame, requests: DataFrame, rule: FloodRule = DEFAULT_RULE
) -> DataFrame:
    """Summarize the requests and responses in the alert window for each alerted time and address.

    An alert overlaps at most two aligned windows, which turns the range join into an equi-join.
    """
    alert_keys = alerts.select(*ALERT_KEY).distinct()
    end = add_seconds("attack_time", rule.window_seconds)
    end_inclusive = F.timestamp_micros(F.unix_micros(end) - 1)
    window_starts = F.array_distinct(
        F.array(rule.window_start("attack_time"), rule.window_start(end_inclusive))
    )
    endpoint_stats = (
        requests.withColumn("window_start", rule.window_start())
        .join(
            alert_keys.withColumn("window_start", F.explode(window_starts)),
            ["ip_address", "window_start"],
        )
        .filter(
            (F.col("request_time") >= F.col("attack_time"))
            & (F.col("request_time") < end)
        )
        .groupBy(*ALERT_KEY, "endpoint")
        .agg(request_count(), error_count(), byte_count())
    )
    endpoint_sort_key = F.when(
        F.col("endpoint").isNotNull(), F.struct(-F.col("requests"), "endpoint")
    )
    return (
        endpoint_stats.unionByName(alert_keys, allowMissingColumns=True)
        .groupBy(*ALERT_KEY)
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("requests", "errors", "bytes")
            ],
            F.count("endpoint").alias("endpoints"),
            F.min(endpoint_sort_key)["endpoint"].alias("top_endpoint"),
        )
    )


def requests_after_alert(
    alerts: DataFrame,
    requests: DataFrame,
    block_seconds: int = DAY,
    rule: FloodRule = DEFAULT_RULE,
) -> DataFrame:
    """Summarize, per alerted address, the traffic that a block of `block_seconds` after each alert would have stopped.

    Time is bucketed into slots of one block duration. Within a slot, an address's blocks reduce to two
    intervals: one carried over from the previous slot until `head_end`, and one from `tail_start` onwards.
    Each request therefore joins to at most one row, however many blocks overlap. A skew join spreads hot
    (address, slot) keys across several tasks.
    """
    block_micros = block_seconds * MICROS_PER_SECOND
    block_start = F.unix_micros(
        add_seconds("attack_time", rule.window_seconds + rule.lateness_seconds)
    )
    null_long = F.lit(None).cast("long")

    def build_coverage(slot, head_end, tail_start):
        return F.struct(
            slot.alias("slot"),
            head_end.alias("head_end"),
            tail_start.alias("tail_start"),
        )

    first_slot = floor_to(block_start, block_micros)
    coverage = F.array(
        build_coverage(first_slot, null_long, block_start),
        build_coverage(
            first_slot + block_micros, block_start + block_micros, null_long
        ),
    )
    slots = (
        alerts.select("ip_address", F.inline(coverage))
        .groupBy("ip_address", "slot")
        .agg(
            F.max("head_end").alias("head_end"), F.min("tail_start").alias("tail_start")
        )
    )
    ts = F.unix_micros("request_time")
    bucketed_requests = requests.withColumn("slot", floor_to(ts, block_micros))
    covered_requests = (
        skew_join(
            bucketed_requests,
            materialize(slots),
            ["ip_address", "slot"],
            "request_time",
        )
        .filter((ts < F.col("head_end")) | (ts >= F.col("tail_start")))
        .select("ip_address", "request_time", "status_code", "response_size_bytes")
    )
    return (
        covered_requests.unionByName(
            alerts.select("ip_address"), allowMissingColumns=True
        )
        .groupBy("ip_address")
        .agg(
            F.count("request_time").alias("covered_requests"),
            F.count_if(~is_error()).alias("served"),
            byte_count(),
        )
    )
