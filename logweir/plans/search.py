"""Jobs that search individual requests by time and status, field values, IP address or keywords."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.http import FIRST_ERROR_STATUS
from logweir.functions.times import TimeRange
from logweir.operators import filters
from logweir.sources.datasets import stored_alerts, stored_requests

WATCHED_SUBNETS = (
    "10.64.0.0/10",
    "10.96.0.0/13",
    "10.160.0.0/11",
    "100.64.0.0/11",
    "192.0.2.10/32",
    "2001:db8:1::a",
)


def error_requests_in_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2024-03-05 09:30:00",
    end: str = "2024-03-09 18:00:00",
    min_status: int = FIRST_ERROR_STATUS,
) -> DataFrame:
    """List the failed requests in an inclusive UTC time range."""
    failed_requests = filters.only_errors(
        stored_requests(spark, data_dir, dated=True), min_status
    )
    return filters.in_time_range(
        failed_requests, "request_time", TimeRange.of(start, end)
    ).drop("event_date")


def filter_by_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    equals: filters.FieldValues = (
        ("http_method", ("POST", "PUT", "DELETE")),
        ("protocol", "HTTP/1.1"),
    ),
    ranges: filters.FieldRanges = (
        ("status_code", (200, 399)),
        ("response_size_bytes", (100, None)),
    ),
) -> DataFrame:
    """Filter requests by exact values and numeric ranges. The defaults select successful HTTP/1.1 writes."""
    return filters.filter_fields(stored_requests(spark, data_dir), equals, ranges)


def filter_by_subnet(
    spark: SparkSession, data_dir: str, *, subnets: Sequence[str] = WATCHED_SUBNETS
) -> DataFrame:
    """List all requests and alerts matching the given IP addresses or IPv4 CIDR ranges."""
    requests = stored_requests(spark, data_dir).select(
        F.lit("requests"), "record_id", "ip_address", "request_time"
    )
    alerts = stored_alerts(spark, data_dir).select(
        F.lit("alerts"), "alert_id", "ip_address", "attack_time"
    )
    return filters.filter_addresses(
        requests.union(alerts).toDF("origin", "row_id", "ip_address", "seen_at"),
        subnets,
    )


def search_user_agent(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = ("bot", "fetchkit", "über"),
) -> DataFrame:
    """List the requests whose user agent contains any of `terms` as a whole word (case-insensitive)."""
    return filters.search_words(
        stored_requests(spark, data_dir).select("record_id", "user_agent"), terms
    )
