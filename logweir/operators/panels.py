"""Standalone queries for the dashboard panels. Input rows are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.http import (
    is_error,
    is_server_error,
    request_count,
    response_bytes,
)
from logweir.operators.filters import only_errors
from logweir.operators.histograms import auto_histogram
from logweir.operators.ranking import top_terms, with_share, with_total

TOP_ROWS = 10
TOP_METHODS = 5


def total_requests(requests: DataFrame) -> DataFrame:
    """Count all requests."""
    return requests.agg(request_count())


def traffic_over_time(
    requests: DataFrame, bucket_width: int | None = None
) -> DataFrame:
    """Count requests per time bucket."""
    return auto_histogram(
        requests, "request_time", {"requests": F.lit(1)}, bucket_width
    )


def status_distribution(requests: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the `k` most frequent status codes, each with its share of the top-k total."""
    return with_share(top_terms(requests, "status_code", F.count("*"), k))


def top_endpoints(requests: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the `k` most requested endpoints."""
    return top_terms(requests, "endpoint", F.count("*"), k)


def top_clients(requests: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the top `k` IP addresses by request count, with their combined total."""
    return with_total(top_terms(requests, "ip_address", F.count("*"), k))


def method_distribution(requests: DataFrame, k: int = TOP_METHODS) -> DataFrame:
    """Return the `k` most frequent HTTP methods, each with its share of the top-k total."""
    return with_share(top_terms(requests, "http_method", F.count("*"), k))


def alert_count(alerts: DataFrame) -> DataFrame:
    """Count alerts rather than distinct attackers."""
    return alerts.agg(F.count("*").alias("alerts"))


def top_attackers(alerts: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the top `k` IP addresses by request count in alert windows, with their combined total."""
    return attacker_summary(alerts, k).drop("alerts")


def attacker_summary(alerts: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return `top_attackers` with the alert count for each IP address."""
    return with_total(
        top_terms(
            alerts,
            "ip_address",
            F.sum("request_count"),
            k,
            F.count("*").alias("alerts"),
        )
    )


def alerts_over_time(alerts: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Count alerts per time bucket."""
    return auto_histogram(alerts, "attack_time", {"alerts": F.lit(1)}, bucket_width)


def bandwidth_over_time(
    requests: DataFrame, bucket_width: int | None = None
) -> DataFrame:
    """Return the bytes sent per time bucket as a sum, not a rate."""
    return auto_histogram(
        requests, "request_time", {"bytes": response_bytes()}, bucket_width
    )


def errors_over_time(requests: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Return the combined count of client and server errors per time bucket."""
    return auto_histogram(
        only_errors(requests), "request_time", {"errors": F.lit(1)}, bucket_width
    )


def error_rate_over_time(
    requests: DataFrame, bucket_width: int | None = None
) -> DataFrame:
    """Compute the error rate per time bucket, or null for buckets with no requests.

    Unlike `errors_over_time`, this distinguishes a failing site from a busy one.
    """
    metrics = {
        "requests": F.lit(1),
        "errors": is_error(),
        "server_errors": is_server_error(),
    }
    buckets = auto_histogram(requests, "request_time", metrics, bucket_width)
    return buckets.withColumn("error_rate", F.try_divide("errors", "requests"))


def top_referrers(requests: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the `k` most frequent referrers by full text, treating '-' as an ordinary value."""
    return top_terms(requests, "referer", F.count("*"), k)
