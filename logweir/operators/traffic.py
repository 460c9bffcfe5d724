"""Site traffic and response reports. Requests are not deduplicated."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.frames import filter_not_null, create_single_row_df
from logweir.functions import http
from logweir.functions.evaluation import evaluate_once
from logweir.functions.http import (
    byte_count,
    client_count,
    error_count,
    request_count,
    server_error_count,
    sum_columns,
)
from logweir.functions.times import HOUR, bucket_start, add_seconds, utc_date
from logweir.operators.graphs import page_rank
from logweir.operators.ranking import share_within, top_per_group
from logweir.operators.running import with_running_sum
from logweir.sources.scratch import materialize

_SIZE_BLOCK_BITS = 16


def route_health(requests: DataFrame) -> DataFrame:
    """Compute traffic, error metrics and the exact median and p95 response size per route.

    Percentiles come from cumulative counts over distinct sizes. A task scans at most 65,536 distinct sizes
    per route, so a skewed route is never sorted or held in a single task.
    """
    with_route = filter_not_null(requests, "endpoint").withColumn(
        "route", evaluate_once(http.route(F.col("endpoint")))
    )
    size = F.col("response_size_bytes")
    grouped_counts = materialize(
        with_route.groupingSets(
            [["route", "ip_address"], ["route", size]], "route", "ip_address", size
        ).agg(
            (F.grouping(size) == 0).alias("by_size"),
            request_count(),
            error_count(),
            F.count_if(F.col("status_code").between(400, 499)).alias("client_errors"),
            server_error_count(),
        )
    )
    traffic = (
        grouped_counts.filter(~F.col("by_size"))
        .groupBy("route")
        .agg(
            *sum_columns("requests"),
            F.count("ip_address").alias("clients"),
            *sum_columns("client_errors", "server_errors"),
            (F.sum("errors") / F.sum("requests")).alias("error_rate"),
        )
    )
    size_counts = filter_not_null(grouped_counts, "response_size_bytes").select(
        "route", size, "requests"
    )
    cumulative_counts = with_running_sum(
        size_counts,
        "rank",
        "requests",
        keys=["route"],
        order="response_size_bytes",
        block=F.shiftright(size, _SIZE_BLOCK_BITS),
        total="sized",
    )
    percentiles = cumulative_counts.groupBy("route").agg(
        *[
            F.min(
                F.when(100 * F.col("rank") >= percentile * F.col("sized"), size)
            ).alias(name)
            for name, percentile in (("median_bytes", 50), ("p95_bytes", 95))
        ]
    )
    return traffic.join(percentiles, "route", "left")


def server_error_spikes(
    requests: DataFrame, baseline_hours: int = 24, factor: int = 3, min_errors: int = 5
) -> DataFrame:
    """Find hours whose server error rate exceeds `factor` times the rate over the preceding `baseline_hours`."""
    hourly_counts = (
        filter_not_null(requests, "request_time")
        .groupBy(bucket_start("request_time", HOUR).alias("hour_start"))
        .agg(request_count(), server_error_count())
    )
    is_current_hour = F.col("ahead") == 0
    with_baseline = (
        hourly_counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_hours)))
        )
        .groupBy(add_seconds("hour_start", F.col("ahead") * HOUR).alias("hour_start"))
        .agg(
            *[
                F.sum(F.when(is_current_hour, F.col(name))).alias(name)
                for name in ("requests", "server_errors")
            ],
            *[
                F.sum(F.when(~is_current_hour, F.col(name))).alias(f"earlier_{name}")
                for name in ("requests", "server_errors")
            ],
        )
    )
    errors = F.col("server_errors")
    baseline_errors = F.col("earlier_server_errors")
    # Compare rates by cross-multiplying, in a type wide enough that the product of two counts cannot overflow.
    decimal_type = "decimal(38,0)"
    is_spike = (
        errors.cast(decimal_type) * F.col("earlier_requests")
        > baseline_errors.cast(decimal_type) * F.col("requests") * factor
    )
    return with_baseline.filter((errors >= min_errors) & is_spike).select(
        "hour_start",
        "requests",
        "server_errors",
        (errors / F.col("requests")).alias("error_rate"),
        (baseline_errors / F.col("earlier_requests")).alias("baseline_rate"),
    )


def daily_top_endpoints(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` endpoints per day, with their rank and request count on the previous day.

    To avoid ranking all of a day's endpoints, the previous rank is computed by counting the endpoints that
    sorted at or ahead of each top endpoint on the previous day.
    """
    daily_counts = materialize(
        filter_not_null(requests, "endpoint", "request_time")
        .groupBy(utc_date("request_time").alias("event_date"), "endpoint")
        .agg(request_count())
    )
    next_date = F.date_add("event_date", 1).alias("event_date")
    previous_counts = daily_counts.select(
        next_date, "endpoint", F.col("requests").alias("previous_requests")
    )
    top_endpoints = materialize(
        top_per_group(daily_counts, "event_date", "endpoint", k).join(
            previous_counts, ["event_date", "endpoint"], "left"
        )
    )
    comparison_counts = daily_counts.select(
        next_date,
        F.col("endpoint").alias("rival"),
        F.col("requests").alias("rival_requests"),
    )
    comparison_requests = F.col("rival_requests")
    previous_requests = F.col("previous_requests")
    ranks_at_or_above = (comparison_requests > previous_requests) | (
        (comparison_requests == previous_requests)
        & (F.col("rival") <= F.col("endpoint"))
    )
    previous_ranks = (
        comparison_counts.join(top_endpoints, "event_date")
        .filter(ranks_at_or_above)
        .groupBy("event_date", "place")
        .agg(F.count("*").alias("previous_place"))
    )
    return top_endpoints.join(previous_ranks, ["event_date", "place"], "left").select(
        "event_date",
        "place",
        "endpoint",
        "requests",
        "previous_place",
        F.coalesce(previous_requests, F.lit(0)).alias("previous_requests"),
    )


def traffic_cube(requests: DataFrame) -> DataFrame:
    """Aggregate requests, exact distinct clients and bytes for every subset of date, method and status.

    `grouped_by` identifies the grouping set, which distinguishes rollup nulls from nulls in the data. Requests
    are pre-aggregated by client and dimensions, then repartitioned by client. Each task counts its own
    clients for all eight grouping sets, whereas `cube` would shuffle every client eight times.
    """
    dimensions = {"d": "event_day", "m": "http_method", "s": "status"}
    grouping_sets = [
        "".join(subset)
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    group_keys = ["grouped_by", *dimensions.values()]
    grouped_by = F.col("grouped_by")
    client_totals = (
        requests.withColumns(
            {"event_day": utc_date("request_time"), "status": F.col("status_code")}
        )
        .groupBy("ip_address", *dimensions.values())
        .agg(request_count(), byte_count())
        .repartition("ip_address")
        .withColumn("grouped_by", F.explode(F.lit(grouping_sets)))
        .withColumns(
            {
                name: F.when(grouped_by.contains(code), F.col(name))
                for code, name in dimensions.items()
            }
        )
        .groupBy("ip_address", *group_keys)
        .agg(*sum_columns("requests", "bytes"))
    )
    empty_total = create_single_row_df(
        requests.sparkSession, grouped_by="", requests=0, bytes=0
    )
    return (
        client_totals.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *sum_columns("requests"),
            F.count("ip_address").alias("clients"),
            *sum_columns("bytes"),
        )
        .withColumn(
            "grouped_by", F.when(grouped_by == "", "total").otherwise(grouped_by)
        )
        .withColumns({name: F.col(name).cast("string") for name in dimensions.values()})
    )


def referrer_hosts(requests: DataFrame, internal_host: str) -> DataFrame:
    """Compute traffic and request share per referrer host, or '(direct)', '(internal)' or '(other)'."""
    referer, host = F.col("referer"), F.col("host")
    is_direct = referer.isNull() | referer.isin("", "-")
    origin = (
        F.when(is_direct, "(direct)")
        .when(host == "", "(other)")
        .when(host == internal_host, "(internal)")
        .otherwise(host)
    )
    origin_counts = (
        requests.withColumn("host", F.when(~is_direct, http.referrer_host(referer)))
        .groupBy(origin.alias("origin"))
        .agg(request_count(), client_count())
    )
    return origin_counts.withColumn(
        "share", F.try_divide("requests", F.lit(requests.count()))
    )


def broken_links(requests: DataFrame, site: str) -> DataFrame:
    """Find links from pages on `site` to endpoints that returned 404 or 410."""
    is_broken = F.col("status_code").isin(404, 410)
    by_link = internal_link_requests(requests, site).groupBy("from_page", "endpoint")
    return by_link.agg(
        F.count_if(is_broken).alias("failures"),
        request_count(),
        F.count_distinct(F.when(is_broken, F.col("ip_address"))).alias("clients"),
        F.max(F.when(is_broken, F.col("request_time"))).alias("last_failure"),
    ).filter(F.col("failures") > 0)


def internal_link_requests(requests: DataFrame, site: str) -> DataFrame:
    """Return requests with a non-null endpoint and a referrer on `site`, adding its path as `from_page`."""
    internal_referrals = filter_not_null(requests, "endpoint").filter(
        F.col("referer").startswith(f"{site}/")
    )
    return internal_referrals.withColumn(
        "from_page", http.internal_referrer_path(F.col("referer"), site)
    )


def agent_class_traffic(
    requests: DataFrame, browser_prefix: str = http.BROWSER_PREFIX
) -> DataFrame:
    """Aggregate daily traffic by user agent class: crawlers, browsers, scripts and unknown agents."""
    traffic_by_class = (
        filter_not_null(requests, "request_time")
        .withColumn("agent", http.normalize_user_agent(F.col("user_agent")))
        .withColumn("agent_class", http.agent_class(F.col("agent"), browser_prefix))
        .groupBy(utc_date("request_time").alias("event_date"), "agent_class")
        .agg(request_count(), client_count(), error_count(), byte_count())
    )
    return traffic_by_class.withColumn("share", share_within("requests", "event_date"))


def endpoint_rank(requests: DataFrame, site: str, iterations: int = 20) -> DataFrame:
    """Compute endpoint PageRank over the graph of successful page transitions within `site`."""
    edges = (
        internal_link_requests(requests.filter(http.is_success()), site)
        .filter(F.col("from_page") != F.col("endpoint"))
        .groupBy(F.col("from_page").alias("source"), F.col("endpoint").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "endpoint")
