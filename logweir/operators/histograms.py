"""Time series in epoch-aligned buckets, with empty buckets zero-filled."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.frames import get_time_range
from logweir.functions.http import sum_columns
from logweir.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    TimeRange,
    bucket_start,
)
from logweir.operators.filters import in_time_range

# Candidate bucket widths in seconds, and the target number of buckets per chart.
AUTO_WIDTHS = (
    *(1, 5, 10, 30),
    *(MINUTE, 5 * MINUTE, 10 * MINUTE, 30 * MINUTE),
    *(HOUR, 3 * HOUR, 12 * HOUR),
    *(DAY, 7 * DAY, 30 * DAY, 365 * DAY),
)
TARGET_BUCKETS = 75


def auto_width(period: TimeRange) -> int:
    """Return the smallest standard width of at least `period` / `TARGET_BUCKETS`, falling back to the largest."""
    candidates = (
        width
        for width in AUTO_WIDTHS
        if width * MICROS_PER_SECOND * TARGET_BUCKETS >= period.end - period.start
    )
    return next(candidates, AUTO_WIDTHS[-1])


def bucket_starts(period: TimeRange, width: int) -> range:
    """Return the start times, in epoch seconds, of the buckets that overlap `period`."""
    if width <= 0:
        raise ValueError("the bucket width must be a positive number of seconds")
    return range(
        period.start // MICROS_PER_SECOND // width * width,
        period.end // MICROS_PER_SECOND + 1,
        width,
    )


def time_histogram(
    df: DataFrame,
    time_column: str,
    metrics: Mapping[str, Column],
    period: TimeRange,
    width: int,
) -> DataFrame:
    """Sum each of the per-row `metrics` for every `bucket` of `width` seconds that overlaps `period`.

    Only rows within `period` count, and partial buckets are not rescaled. Gaps are filled by a union with
    one zero row per bucket before aggregating, so there is no join and no limit on the number of buckets.
    """
    starts = bucket_starts(period, width)
    metrics_df = in_time_range(df, time_column, period).select(
        bucket_start(time_column, width).alias("bucket"),
        *[metric.cast("long").alias(name) for name, metric in metrics.items()],
    )
    num_partitions = len(starts) // 1_000_000 + 1
    zeros_df = df.sparkSession.range(
        starts.start, starts.stop, starts.step, num_partitions
    ).select(
        F.timestamp_seconds("id").alias("bucket"),
        *[F.lit(0).cast("long").alias(name) for name in metrics],
    )
    return (
        metrics_df.unionByName(zeros_df).groupBy("bucket").agg(*sum_columns(*metrics))
    )


def auto_histogram(
    df: DataFrame,
    time_column: str,
    metrics: Mapping[str, Column],
    width: int | None = None,
) -> DataFrame:
    """Build a histogram over the full time range of `df`. If omitted, `width` is derived from that range."""
    period = get_time_range(df, time_column)
    if period is None:
        return time_histogram(df, time_column, metrics, TimeRange(0, 0), 1).limit(0)
    return time_histogram(
        df, time_column, metrics, period, auto_width(period) if width is None else width
    )
