"""Dashboard jobs over the stored tables: individual panels, or all twelve for a shared time range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.http import is_error, response_bytes
from logweir.functions.times import TimeRange
from logweir.operators import filters, panels
from logweir.operators.dashboard import dashboard, live_dashboard
from logweir.operators.histograms import time_histogram
from logweir.operators.panels import TOP_METHODS, TOP_ROWS
from logweir.sources.datasets import stored_alerts, stored_requests


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2024-02-15 06:30:00",
    end: str = "2024-03-15 18:00:00",
) -> DataFrame:
    """Compute all twelve panels for an inclusive UTC time range."""
    return dashboard(
        *_read_partitioned_tables(spark, data_dir), TimeRange.of(start, end)
    )


def dashboard_last_15_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all twelve panels for the 15 minutes ending at the latest stored request."""
    return live_dashboard(*_read_partitioned_tables(spark, data_dir))


def dashboard_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2024-03-11 00:00:00",
    end: str = "2024-03-17 23:59:59",
    equals: filters.FieldValues = (("http_method", "GET"),),
    ranges: filters.FieldRanges = (("status_code", (400, None)),),
    subnets: Sequence[str] | None = ("10.0.0.0/8",),
    words: Sequence[str] | None = None,
) -> DataFrame:
    """Compute all twelve panels for requests matching a filter. Alerts are filtered by time range only."""
    requests, alerts = _read_partitioned_tables(spark, data_dir)
    request_filter = filters.RequestFilter(equals, ranges, subnets, words)
    return dashboard(request_filter.apply(requests), alerts, TimeRange.of(start, end))


def total_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored requests."""
    return panels.total_requests(stored_requests(spark, data_dir))


def traffic_over_time(
    spark: SparkSession, data_dir: str, *, width: int | None = None
) -> DataFrame:
    """Count requests per time bucket, zero-filling gaps. The default bucket width depends on the time span."""
    return panels.traffic_over_time(stored_requests(spark, data_dir), width)


def status_distribution(
    spark: SparkSession, data_dir: str, *, k: int = TOP_ROWS
) -> DataFrame:
    """List the most frequent status codes and their shares."""
    return panels.status_distribution(stored_requests(spark, data_dir), k)


def top_endpoints(
    spark: SparkSession, data_dir: str, *, k: int = TOP_ROWS
) -> DataFrame:
    """List the most requested endpoints."""
    return panels.top_endpoints(stored_requests(spark, data_dir), k)


def top_clients(spark: SparkSession, data_dir: str, *, k: int = TOP_ROWS) -> DataFrame:
    """List the top client IP addresses by request count, with their combined total."""
    return panels.top_clients(stored_requests(spark, data_dir), k)


def method_distribution(
    spark: SparkSession, data_dir: str, *, k: int = TOP_METHODS
) -> DataFrame:
    """List the most frequent request methods and their shares."""
    return panels.method_distribution(stored_requests(spark, data_dir), k)


def alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored flood alerts."""
    return panels.alert_count(stored_alerts(spark, data_dir))


def top_attackers(
    spark: SparkSession, data_dir: str, *, k: int = TOP_ROWS
) -> DataFrame:
    """List the IP addresses with the most requests in alerted windows, with their combined total."""
    return panels.top_attackers(stored_alerts(spark, data_dir), k)


def alerts_over_time(
    spark: SparkSession, data_dir: str, *, width: int | None = None
) -> DataFrame:
    """Count flood alerts per time bucket, zero-filling gaps."""
    return panels.alerts_over_time(stored_alerts(spark, data_dir), width)


def bandwidth_over_time(
    spark: SparkSession, data_dir: str, *, width: int | None = None
) -> DataFrame:
    """Sum response bytes per time bucket, zero-filling gaps."""
    return panels.bandwidth_over_time(stored_requests(spark, data_dir), width)


def errors_over_time(
    spark: SparkSession, data_dir: str, *, width: int | None = None
) -> DataFrame:
    """Count client and server errors per time bucket, zero-filling gaps."""
    return panels.errors_over_time(stored_requests(spark, data_dir), width)


def error_rate_over_time(
    spark: SparkSession, data_dir: str, *, width: int | None = None
) -> DataFrame:
    """Compute the error rate per time bucket, which normalizes error counts for traffic volume."""
    return panels.error_rate_over_time(stored_requests(spark, data_dir), width)


def top_referrers(
    spark: SparkSession, data_dir: str, *, k: int = TOP_ROWS
) -> DataFrame:
    """List the most frequent referrers."""
    return panels.top_referrers(stored_requests(spark, data_dir), k)


def fixed_width_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2024-03-03 22:05:00",
    end: str = "2024-03-10 12:04:59",
    width: int = 600,
) -> DataFrame:
    """Aggregate requests, errors and bytes into `width`-second buckets over a time range, zero-filling gaps."""
    metrics = {"requests": F.lit(1), "errors": is_error(), "bytes": response_bytes()}
    requests = stored_requests(spark, data_dir, dated=True)
    return time_histogram(
        requests, "request_time", metrics, TimeRange.of(start, end), width
    )


def _read_partitioned_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stored_requests(spark, data_dir, dated=True), stored_alerts(
        spark, data_dir, dated=True
    )
