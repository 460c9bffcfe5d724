"""Incident report: one row per suspect address, combining the alert audit, episodes, sessions and login guessing."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.abuse import login_guessing
from logweir.operators.alerts import attack_episodes, audit_alerts
from logweir.operators.sessions import client_sessions


def incident_report(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize traffic, alerts, missed floods and guessed logins per address with a flood, alert or login guessing.

    The four reports are unioned and aggregated once by address, avoiding join skew from high-volume addresses.
    """
    flag = F.lit(True)
    report_dfs = [
        client_sessions(requests).select(
            "ip_address", "requests", "session_start", "session_end"
        ),
        alerts.select("ip_address", flag.alias("is_alert")),
        attack_episodes(alerts).select("ip_address", flag.alias("is_episode")),
        audit_alerts(alerts, requests).select("ip_address", "verdict"),
        login_guessing(requests).select("ip_address", flag.alias("is_guess")),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    address_stats = combined_df.groupBy("ip_address").agg(
        F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
        F.min("session_start").alias("first_seen"),
        F.max("session_end").alias("last_seen"),
        F.count("session_start").alias("sessions"),
        F.count("is_alert").alias("alerts"),
        F.count("is_episode").alias("episodes"),
        *[
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in ("missed", "miscounted")
        ],
        F.count("is_guess").alias("guessed_logins"),
        F.count("verdict").alias("audited"),
    )
    return address_stats.filter(F.col("audited") + F.col("guessed_logins") > 0).drop(
        "audited"
    )
