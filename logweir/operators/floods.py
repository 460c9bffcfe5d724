"""Flood detection: the per-address rule, plus detectors for the floods it misses.

Requests are not deduplicated: timestamps have one-second resolution, so a flood consists of identical rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import filter_not_null
from logweir.functions.addresses import is_ipv4, subnet_24
from logweir.functions.evaluation import evaluate_once
from logweir.functions.http import (
    byte_count,
    request_count,
    server_error_count,
    sum_columns,
)
from logweir.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    bucket_start,
    add_seconds,
    utc_date,
)
from logweir.operators.ranking import share_within
from logweir.sources.scratch import materialize

# Spark's watermark starts at the epoch and drops earlier rows. This offset shifts even year 0 past the epoch.
_TIME_SHIFT_SECONDS = 2_000 * 365 * DAY


@dataclass(frozen=True)
class FloodRule:
    """Rule that alerts when an address sends more than `threshold` requests in an epoch-aligned window.

    Set `slide_seconds` to use sliding windows with that interval. A streaming query waits
    `lateness_seconds` of event time for late data before it closes a window.
    """

    window_seconds: int = 10
    threshold: int = 100
    lateness_seconds: int = 60
    label: str = "DDoS_Attack"
    slide_seconds: int | None = None

    def __post_init__(self) -> None:
        if self.window_seconds <= 0 or self.threshold < 0 or self.lateness_seconds < 0:
            raise ValueError(
                "the window must be positive, and threshold and lateness cannot be negative"
            )
        if (
            self.slide_seconds is not None
            and not 0 < self.slide_seconds <= self.window_seconds
        ):
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def step_seconds(self) -> int:
        """The interval between window starts, in seconds."""
        return self.slide_seconds or self.window_seconds

    def window(self) -> Column:
        """Return Spark's window struct over the `event_time` column added by `with_watermark`."""
        return F.window(
            "event_time",
            f"{self.window_seconds} seconds",
            f"{self.step_seconds} seconds",
        )

    def window_start(self, time: Column | str = "request_time") -> Column:
        """Return the start of the tumbling window containing `time`. Raises ValueError if windows overlap."""
        if self.step_seconds != self.window_seconds:
            raise ValueError(
                "this report needs windows that do not overlap; leave slide_seconds unset"
            )
        return bucket_start(time, self.window_seconds)

    def last_window_end(self) -> Column:
        """Return the end of the last window containing `request_time`."""
        return add_seconds(
            bucket_start("request_time", self.step_seconds), self.window_seconds
        )

    def is_exceeded(self, count_column: str) -> Column:
        """Check whether `count_column` is strictly greater than `threshold`."""
        return F.col(count_column) > self.threshold


DEFAULT_RULE = FloodRule()


def with_watermark(
    requests: DataFrame, delay_seconds: int, step_seconds: int = 1
) -> DataFrame:
    """Drop requests with a null timestamp and apply a watermark of `delay_seconds`, which batch queries ignore.

    The watermark is on `event_time`: the request time shifted forward by a multiple of `step_seconds`, so that
    rows from a clock reset to 1970 or earlier still count. Use `unshift_time` to convert window bounds back.
    """
    shifted_time = add_seconds("request_time", _aligned_shift_seconds(step_seconds))
    events = filter_not_null(requests, "request_time").withColumn(
        "event_time", shifted_time
    )
    return events.withWatermark("event_time", f"{delay_seconds} seconds")


def unshift_time(event_time: Column | str, step_seconds: int) -> Column:
    """Convert an `event_time` shifted by `with_watermark` back to the original timestamp."""
    return add_seconds(event_time, -_aligned_shift_seconds(step_seconds))


def _aligned_shift_seconds(step_seconds: int) -> int:
    return _TIME_SHIFT_SECONDS + -_TIME_SHIFT_SECONDS % step_seconds


def flooded_windows(requests: DataFrame, rule: FloodRule = DEFAULT_RULE) -> DataFrame:
    """Return `window, ip_address, request_count` rows over the threshold. Window bounds are in shifted `event_time`."""
    counts = (
        with_watermark(
            filter_not_null(requests, "ip_address"),
            rule.lateness_seconds,
            rule.step_seconds,
        )
        .groupBy(rule.window(), "ip_address")
        .agg(F.count("*").alias("request_count"))
    )
    return counts.filter(rule.is_exceeded("request_count"))


def detect_floods(requests: DataFrame, rule: FloodRule = DEFAULT_RULE) -> DataFrame:
    """Return flood alerts. A batch query returns all of them; a stream emits each once, when its window closes."""
    start = unshift_time("window.start", rule.step_seconds)
    label = F.lit(rule.label)
    floods = flooded_windows(requests, rule)
    return floods.select(
        start.alias("attack_time"),
        "ip_address",
        "request_count",
        label.alias("alert_type"),
    )


def window_counts(
    requests: DataFrame, rule: FloodRule = DEFAULT_RULE, *extra_aggs: Column
) -> DataFrame:
    """Return `ip_address, window_start, requests` and any `extra_aggs`, aggregated over tumbling windows."""
    return (
        filter_not_null(requests, "ip_address", "request_time")
        .groupBy("ip_address", rule.window_start().alias("window_start"))
        .agg(request_count(), *extra_aggs)
    )


def requests_per_window(
    requests: DataFrame, rule: FloodRule = DEFAULT_RULE
) -> DataFrame:
    """Count requests per address and window, and flag the counts that exceed the threshold."""
    return window_counts(requests, rule).select(
        "ip_address",
        "window_start",
        add_seconds("window_start", rule.window_seconds).alias("window_end"),
        "requests",
        rule.is_exceeded("requests").alias("over_threshold"),
    )


def rolling_peaks(requests: DataFrame, rule: FloodRule = DEFAULT_RULE) -> DataFrame:
    """Return the addresses that exceed the threshold in a rolling window starting at any of their requests.

    Such a burst spans at most two tumbling windows, so one of them holds over half the threshold. Only these
    candidate windows are scanned, each independently and together with its two adjacent windows.
    """
    candidate_windows = materialize(
        window_counts(requests, rule).filter(2 * F.col("requests") > rule.threshold)
    )
    neighbour_starts = F.array(
        *[
            add_seconds("window_start", shift * rule.window_seconds)
            for shift in (-1, 0, 1)
        ]
    )
    expanded_windows = candidate_windows.select(
        "ip_address",
        "window_start",
        F.col("requests").alias("fixed"),
        F.explode(neighbour_starts).alias("neighbour"),
    )
    timestamp_counts = (
        requests.withColumn("neighbour", rule.window_start())
        .join(expanded_windows, ["ip_address", "neighbour"])
        .groupBy(
            "ip_address",
            "window_start",
            "fixed",
            F.unix_micros("request_time").alias("at"),
        )
        .agg(request_count())
    )
    window_spec = Window.partitionBy("ip_address", "window_start").orderBy("at")

    def count_requests_before(offset: int) -> Column:
        cumulative_window = window_spec.rangeBetween(
            Window.unboundedPreceding, offset - 1
        )
        return F.coalesce(F.sum("requests").over(cumulative_window), F.lit(0))

    peaks = (
        timestamp_counts.withColumn(
            "rolling",
            count_requests_before(rule.window_seconds * MICROS_PER_SECOND)
            - count_requests_before(0),
        )
        .groupBy("ip_address")
        .agg(
            F.timestamp_micros(F.min_by("at", F.struct(-F.col("rolling"), "at"))).alias(
                "peak_start"
            ),
            F.max("rolling").alias("peak_requests"),
            F.max("fixed").alias("fixed_peak"),
        )
    )
    return peaks.filter(rule.is_exceeded("peak_requests")).withColumn(
        "evaded", ~rule.is_exceeded("fixed_peak")
    )


def subnet_floods(
    requests: DataFrame, rule: FloodRule = DEFAULT_RULE, min_addresses: int = 2
) -> DataFrame:
    """Detect floods distributed across a /24 subnet, flagged as `hidden` if no single address exceeds the threshold."""
    address = F.col("ip_address")
    counts = window_counts(requests, rule).withColumn(
        "valid", evaluate_once(is_ipv4(address))
    )
    ipv4_counts = counts.filter("valid").withColumn("subnet", subnet_24(address))
    return _distributed_floods(ipv4_counts, "subnet", rule, min_addresses).withColumn(
        "hidden", ~rule.is_exceeded("busiest")
    )


def endpoint_floods(
    requests: DataFrame, rule: FloodRule = DEFAULT_RULE, min_addresses: int = 10
) -> DataFrame:
    """Detect floods on one endpoint from many addresses, with the top address's share of the requests."""
    counts = (
        filter_not_null(requests, "ip_address", "endpoint", "request_time")
        .groupBy(rule.window_start().alias("window_start"), "endpoint", "ip_address")
        .agg(request_count())
    )
    floods = _distributed_floods(counts, "endpoint", rule, min_addresses)
    return floods.withColumn(
        "top_share", F.col("busiest") / F.col("request_count")
    ).drop("busiest")


def _distributed_floods(
    counts: DataFrame, group_column: str, rule: FloodRule, min_addresses: int
) -> DataFrame:
    groups = counts.groupBy(
        F.col("window_start").alias("attack_time"), group_column
    ).agg(
        F.sum("requests").alias("request_count"),
        F.count("*").alias("addresses"),
        F.max("requests").alias("busiest"),
    )
    return groups.filter(
        rule.is_exceeded("request_count") & (F.col("addresses") >= min_addresses)
    )


def flood_impact(requests: DataFrame, rule: FloodRule = DEFAULT_RULE) -> DataFrame:
    """Aggregate daily traffic and server errors for attackers, other clients during floods, and flood-free windows.

    Each window is reduced to totals for its flooding and non-flooding addresses, which avoids
    joining the requests back to the floods.
    """
    metrics = ("requests", "bytes", "server_errors")
    is_flooding = rule.is_exceeded("requests")

    def sum_metrics(role: Column, condition: Column) -> Column:
        return F.struct(
            role.alias("role"),
            *[F.sum(F.when(condition, F.col(name))).alias(name) for name in metrics],
        )

    non_attacker_role = F.when(F.bool_or(is_flooding), "bystander").otherwise("calm")
    daily_totals = (
        window_counts(requests, rule, byte_count(), server_error_count())
        .groupBy("window_start")
        .agg(
            F.array(
                sum_metrics(F.lit("attacker"), is_flooding),
                sum_metrics(non_attacker_role, ~is_flooding),
            ).alias("roles")
        )
        .select(utc_date("window_start").alias("event_date"), F.inline("roles"))
        .filter(F.col("requests").isNotNull())
        .groupBy("event_date", "role")
        .agg(*sum_columns(*metrics))
    )
    error_rate = F.col("server_errors") / F.col("requests")
    return daily_totals.withColumns(
        {
            "server_error_rate": error_rate,
            "share": share_within("requests", "event_date"),
        }
    )
