"""Jobs that detect request floods and other abuse in stored traffic, and analyze the resulting alerts."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import (
    abuse,
    alerts,
    blocking,
    botnets,
    flood_tuning,
    floods,
    maintenance,
    networks,
)
from logweir.operators.floods import DEFAULT_RULE, FloodRule
from logweir.operators.parsing import clean_lines
from logweir.sources.datasets import read_table, stored_alerts, stored_requests
from logweir.sources.scratch import work_folder


def batch_flood_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: FloodRule = DEFAULT_RULE,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert all floods in the log archive into an alert table. Batch mode has no late rows or open windows."""
    alert_table = maintenance.versioned_alert_table(
        spark, f"{work_dir or work_folder(spark, 'archive-floods')}/alerts"
    )
    requests_df = clean_lines(read_table(spark, data_dir, "access_lines"))
    maintenance.upsert_alerts(alert_table, floods.detect_floods(requests_df, rule))
    return alert_table.read()


def requests_per_window(
    spark: SparkSession, data_dir: str, *, rule: FloodRule = DEFAULT_RULE
) -> DataFrame:
    """Count requests per IP address and time window."""
    return floods.requests_per_window(stored_requests(spark, data_dir), rule)


def flood_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts across a grid of window lengths and thresholds, to tune the flood rule."""
    return flood_tuning.threshold_sweep(stored_requests(spark, data_dir))


def normal_rate_threshold(
    spark: SparkSession, data_dir: str, *, deviations: int = 4
) -> DataFrame:
    """Compute a daily upper bound on normal per-IP request rates, excluding outliers so floods do not skew it."""
    return flood_tuning.normal_rate_threshold(
        stored_requests(spark, data_dir), deviations
    )


def rolling_flood_peaks(
    spark: SparkSession, data_dir: str, *, rule: FloodRule = DEFAULT_RULE
) -> DataFrame:
    """Find IPs over the threshold in any sliding window (10s by default), even if tumbling windows split the burst."""
    return floods.rolling_peaks(stored_requests(spark, data_dir), rule)


def subnet_floods(
    spark: SparkSession, data_dir: str, *, rule: FloodRule = DEFAULT_RULE
) -> DataFrame:
    """Detect floods distributed across a subnet, where each IP may stay under the threshold."""
    return floods.subnet_floods(stored_requests(spark, data_dir), rule)


def distributed_endpoint_floods(
    spark: SparkSession, data_dir: str, *, rule: FloodRule = DEFAULT_RULE
) -> DataFrame:
    """Detect floods from many IPs against a single endpoint, which the per-IP rule misses."""
    return floods.endpoint_floods(stored_requests(spark, data_dir), rule)


def flood_impact_by_day(
    spark: SparkSession, data_dir: str, *, rule: FloodRule = DEFAULT_RULE
) -> DataFrame:
    """Report the daily traffic share of floods and the server errors other clients receive during them."""
    return floods.flood_impact(stored_requests(spark, data_dir), rule)


def attack_episodes(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = 60
) -> DataFrame:
    """Group consecutive alerts for each IP into episodes with a start time, end time and request volume."""
    return alerts.attack_episodes(stored_alerts(spark, data_dir), gap_seconds)


def alert_forensics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the requests and responses associated with each alert."""
    return alerts.alert_forensics(
        stored_alerts(spark, data_dir), stored_requests(spark, data_dir)
    )


def requests_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per alerted IP that a 24-hour block after each alert would have prevented."""
    return alerts.requests_after_alert(
        stored_alerts(spark, data_dir), stored_requests(spark, data_dir)
    )


def attacker_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IPs that repeatedly attack at the same time into likely botnets."""
    return botnets.attacker_groups(stored_alerts(spark, data_dir))


def attacker_block_list(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_days: int = 30,
    min_neighbours: int = 2,
) -> DataFrame:
    """Build a firewall block list of recent attacker IPs and subnets, with the normal traffic each would block."""
    input_dfs = stored_alerts(spark, data_dir), stored_requests(spark, data_dir)
    return blocking.build_block_list(*input_dfs, lookback_days, min_neighbours)


def path_scanners(
    spark: SparkSession, data_dir: str, *, min_paths: int = 10
) -> DataFrame:
    """Detect IPs that scan many nonexistent paths, even at low request rates."""
    return abuse.path_scanners(stored_requests(spark, data_dir), min_paths)


def login_guessing(
    spark: SparkSession, data_dir: str, *, login_path: str = "/login"
) -> DataFrame:
    """Flag likely brute-force logins: successes shortly after repeated failures from the same IP."""
    return abuse.login_guessing(stored_requests(spark, data_dir), login_path)


def heavy_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most specific CIDR ranges with at least 1% of traffic each, as candidates for rate limiting."""
    return networks.heavy_subnets(stored_requests(spark, data_dir))
