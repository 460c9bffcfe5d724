"""Sessionize each IP address's activity by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import filter_not_null
from logweir.functions.http import byte_count, error_count, request_count, sum_columns
from logweir.functions.times import DAY, MINUTE, bucket_start, epoch_day, add_seconds

SESSION_GAP_SECONDS = 30 * MINUTE


def merge_spans(
    spans: DataFrame, key: str, gap_seconds: int, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Merge each key's disjoint spans (`start`, `end`) that are at most `gap_seconds` apart.

    `agg_exprs` aggregate the other columns and must be able to re-aggregate their own output. Spans are
    first merged within each day. Only those near midnight, at most two per day, are then compared
    across days, so a continuously active key does not overload a single task.
    """
    day = bucket_start("start", DAY)
    daily_spans = _merge_spans_per_bucket(
        spans.withColumn("lane", day), key, gap_seconds, agg_exprs
    )
    is_final = epoch_day(add_seconds("start", -gap_seconds)) == epoch_day(
        add_seconds("end", gap_seconds)
    )
    return _merge_spans_per_bucket(
        daily_spans.withColumn("lane", F.when(is_final, F.col("start"))),
        key,
        gap_seconds,
        agg_exprs,
    )


def _merge_spans_per_bucket(
    spans: DataFrame, key: str, gap_seconds: int, agg_exprs: Sequence[Column]
) -> DataFrame:
    bucket_window = Window.partitionBy(key, "lane").orderBy("start")
    exceeds_gap = F.col("start") > add_seconds(
        F.lag("end").over(bucket_window), gap_seconds
    )
    return (
        spans.withColumn("opens_run", exceeds_gap)
        .withColumn("run", F.count_if("opens_run").over(bucket_window))
        .groupBy(key, "lane", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *agg_exprs)
        .drop("lane", "run")
    )


def client_sessions(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per session. A session ends when its IP address is inactive for more than `gap_seconds`.

    Requests in a time bucket no longer than the gap always share a session, so they are pre-aggregated
    before the first shuffle and only the buckets are sorted.
    """
    if gap_seconds <= 0:
        raise ValueError("the gap must be a positive number of seconds")
    request_event = F.struct("request_time", "record_id", "endpoint")
    buckets = (
        filter_not_null(requests, "ip_address", "request_time")
        .groupBy(
            "ip_address",
            bucket_start("request_time", gap_seconds),
            bucket_start("request_time", DAY),
        )
        .agg(
            F.min("request_time").alias("start"),
            F.max("request_time").alias("end"),
            request_count(),
            error_count(),
            byte_count(),
            F.min(request_event).alias("entry"),
            F.max(request_event).alias("exit"),
        )
    )
    agg_exprs = [
        *sum_columns("requests", "errors", "bytes"),
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
    ]
    return merge_spans(buckets, "ip_address", gap_seconds, agg_exprs).select(
        "ip_address",
        F.col("start").alias("session_start"),
        F.col("end").alias("session_end"),
        "requests",
        "errors",
        "bytes",
        F.col("entry.endpoint").alias("entry_endpoint"),
        F.col("exit.endpoint").alias("exit_endpoint"),
    )
