"""Jobs that report on the site's clients, requests and responses."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.http import BROWSER_PREFIX
from logweir.operators import funnels, networks, sessions, sketches, traffic
from logweir.operators.sessions import SESSION_GAP_SECONDS
from logweir.sources.datasets import read_table, stored_alerts, stored_requests
from logweir.sources.scratch import work_folder
from logweir.sources.stores import save_table

SITE = "https://shop.example"


def traffic_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute requests and alerts to network operators by longest prefix match."""
    blocks_df = read_table(spark, data_dir, "network_blocks")
    return networks.traffic_by_network(
        stored_requests(spark, data_dir), stored_alerts(spark, data_dir), blocks_df
    )


def route_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, error rates and exact response size percentiles for every route."""
    return traffic.route_health(stored_requests(spark, data_dir))


def server_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose server error rate is more than three times that of the preceding 24 hours."""
    return traffic.server_error_spikes(stored_requests(spark, data_dir))


def daily_top_endpoints(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return each day's top `k` endpoints by request count, with their rank on the previous day."""
    return traffic.daily_top_endpoints(stored_requests(spark, data_dir), k)


def traffic_summary_levels(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Save a cube of totals by date, method and status, so dashboards do not have to scan raw rows."""
    cube_df = traffic.traffic_cube(stored_requests(spark, data_dir))
    return save_table(cube_df, f"{work_dir or work_folder(spark, 'summary')}/levels")


def referrer_hosts(
    spark: SparkSession, data_dir: str, *, site: str = SITE
) -> DataFrame:
    """Aggregate requests by referrer host to show which external sites send traffic."""
    return traffic.referrer_hosts(
        stored_requests(spark, data_dir), urlsplit(site).hostname.removeprefix("www.")
    )


def broken_links(spark: SparkSession, data_dir: str, *, site: str = SITE) -> DataFrame:
    """List internal pages that link to missing endpoints."""
    return traffic.broken_links(stored_requests(spark, data_dir), site)


def endpoint_rank(
    spark: SparkSession, data_dir: str, *, site: str = SITE, iterations: int = 20
) -> DataFrame:
    """Score endpoints by PageRank over internal referrals, which floods of direct requests cannot inflate."""
    return traffic.endpoint_rank(stored_requests(spark, data_dir), site, iterations)


def agent_class_traffic(
    spark: SparkSession, data_dir: str, *, browser_prefix: str = BROWSER_PREFIX
) -> DataFrame:
    """Break down daily traffic and bandwidth by user agent class: crawler, browser, script or unknown."""
    return traffic.agent_class_traffic(stored_requests(spark, data_dir), browser_prefix)


def client_sessions(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each IP's requests using an inactivity gap (30 minutes by default)."""
    return sessions.client_sessions(stored_requests(spark, data_dir), gap_seconds)


def checkout_funnel(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute the daily conversion funnel (product, cart, checkout, order) to show where sessions drop off."""
    return funnels.funnel(
        stored_requests(spark, data_dir), funnels.checkout_steps(), gap_seconds
    )


def approx_distinct_clients(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Save one compact sketch per date, then use them to estimate daily and trailing 7-day distinct clients."""
    daily_sketches_df = sketches.daily_client_sketches(stored_requests(spark, data_dir))
    return sketches.distinct_clients(
        save_table(
            daily_sketches_df, f"{work_dir or work_folder(spark, 'clients')}/sketches"
        )
    )


def approx_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of response size per day and method."""
    return sketches.size_percentiles(stored_requests(spark, data_dir))


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Estimate the most frequent IPs, endpoints and referrers in bounded memory, regardless of cardinality."""
    return sketches.heavy_hitters(stored_requests(spark, data_dir), min_share=min_share)


def exact_heavy_hitters(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Compute exact counts for the most frequent IPs, endpoints and referrers, at the cost of a second pass."""
    return sketches.exact_heavy_hitters(
        stored_requests(spark, data_dir), min_share=min_share
    )
