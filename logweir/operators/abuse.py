"""Detect abuse below the flood threshold: path scanning and brute-force logins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import filter_not_null
from logweir.functions.http import (
    is_auth_failure,
    is_success,
    request_count,
    sum_columns,
)
from logweir.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    floor_to,
)

_LOOKBACKS_PER_BUCKET = 12


def path_scanners(requests: DataFrame, min_paths: int = 10) -> DataFrame:
    """Return (address, hour) pairs with at least `min_paths` distinct 404 paths and a 404 rate of at least 50%."""
    is_not_found = F.col("status_code") == 404
    hourly = (
        filter_not_null(requests, "ip_address", "request_time")
        .groupBy(
            "ip_address",
            bucket_start("request_time", HOUR).alias("hour_start"),
            F.when(is_not_found, F.col("endpoint")).alias("missing_path"),
        )
        .agg(request_count(), F.count_if(is_not_found).alias("not_found"))
        .groupBy("ip_address", "hour_start")
        .agg(
            *sum_columns("requests", "not_found"),
            F.count("missing_path").alias("missing_paths")
        )
    )
    return hourly.filter(
        (F.col("missing_paths") >= min_paths)
        & (2 * F.col("not_found") >= F.col("requests"))
    )


def login_guessing(
    requests: DataFrame,
    login_path: str = "/login",
    lookback_seconds: int = 5 * MINUTE,
    min_failures: int = 5,
) -> DataFrame:
    """Return successful logins with at least `min_failures` failures from the same address in the lookback period.

    Attempts are aggregated per timestamp and partitioned into time buckets, each including the lookback
    period before its start. Successes and failures are never joined pairwise, so long attacks take linear time.
    """
    lookback_micros = lookback_seconds * MICROS_PER_SECOND
    bucket_micros = lookback_micros * _LOOKBACKS_PER_BUCKET
    ts = F.col("at")
    attempts = (
        filter_not_null(requests, "ip_address", "request_time")
        .filter((F.col("http_method") == "POST") & (F.col("endpoint") == login_path))
        .withColumn("at", F.unix_micros("request_time"))
    )
    buckets = F.array_distinct(
        F.array(
            floor_to(ts, bucket_micros), floor_to(ts + lookback_micros, bucket_micros)
        )
    )
    bucketed_attempts = (
        attempts.groupBy("ip_address", "at")
        .agg(
            F.count_if(is_auth_failure()).alias("failed"),
            F.bool_or(is_success()).alias("succeeded"),
        )
        .withColumn("stretch", F.explode(buckets))
    )
    by_bucket = Window.partitionBy("ip_address", "stretch")

    def count_failures_before(offset: int) -> Column:
        frame = by_bucket.orderBy(ts).rangeBetween(
            Window.unboundedPreceding, offset - 1
        )
        return F.coalesce(F.sum("failed").over(frame), F.lit(0))

    since_lookback = by_bucket.orderBy(ts.desc()).rangeBetween(
        Window.unboundedPreceding, lookback_micros
    )
    with_failures = bucketed_attempts.withColumns(
        {
            "failures": count_failures_before(0)
            - count_failures_before(-lookback_micros),
            "first_failure": F.timestamp_micros(
                F.min(F.when(F.col("failed") > 0, ts)).over(since_lookback)
            ),
        }
    )
    in_primary_bucket = floor_to(ts, bucket_micros) == F.col("stretch")
    suspicious = with_failures.filter(
        in_primary_bucket
        & F.col("succeeded")
        & (F.col("failures") >= max(min_failures, 1))
    )
    logins = attempts.filter(is_success()).join(suspicious, ["ip_address", "at"])
    return logins.select(
        "record_id", "ip_address", "request_time", "failures", "first_failure"
    )
