"""Additional streaming jobs: live metrics, sessions, notifications and alert evidence."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.sessions import SESSION_GAP_SECONDS
from logweir.plans.captures import process_backlog, process_deliveries
from logweir.sources.datasets import stored_alerts
from logweir.sources.scratch import temporary_folder, work_folder
from logweir.sources.stores import ParquetTable
from logweir.streaming import alerting, sinks
from logweir.streaming.alerting import COOLDOWN_SECONDS
from logweir.streaming.control import catch_up
from logweir.streaming.replay import DeliveryReplay, in_halves
from logweir.streaming.watching import WatchList


def stream_live_metrics(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain per-minute request, error and byte totals. Late rows update their minute with no lateness limit."""
    metrics_sink = sinks.minute_metrics()
    return process_deliveries(
        spark, data_dir, work_dir, [metrics_sink], in_halves
    ).rows(metrics_sink)


def stream_hourly_top_clients(
    spark: SparkSession, data_dir: str, *, k: int = 10, work_dir: str | None = None
) -> DataFrame:
    """Emit the top `k` IP addresses by request count as each hourly window closes."""
    ranking_sink = sinks.hourly_top_clients(k)
    return process_backlog(spark, data_dir, work_dir, [ranking_sink]).rows(ranking_sink)


def stream_client_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = SESSION_GAP_SECONDS,
    work_dir: str | None = None,
) -> DataFrame:
    """Emit each session once its IP address has been inactive for `gap_seconds` (30 minutes by default)."""
    session_sink = sinks.sessions(gap_seconds)
    return process_backlog(spark, data_dir, work_dir, [session_sink]).rows(session_sink)


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    *,
    cooldown_seconds: int = COOLDOWN_SECONDS,
    work_dir: str | None = None,
) -> DataFrame:
    """Throttle alerts to at most one notification per IP address per cooldown period (5 minutes by default)."""
    alerts = stored_alerts(spark, data_dir)
    replay = DeliveryReplay(
        alerts,
        in_halves(alerts, "attack_time"),
        f"{work_dir or temporary_folder(spark, 'alerts')}/replay",
    )
    work_dir = work_dir or work_folder(spark, "notifications")
    table = ParquetTable(
        spark, f"{work_dir}/notifications", alerting.NOTIFICATION_SCHEMA
    )
    writer = table.stream_writer(
        alerting.notifications(replay.read_stream(), cooldown_seconds)
    )
    for _ in replay:
        catch_up(spark, f"{work_dir}/progress", notifications=writer)
    return table.read()


def stream_known_attackers(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_days: int = 30,
    work_dir: str | None = None,
) -> DataFrame:
    """Flag live requests from IP addresses that triggered an alert in the preceding `lookback_days` days."""
    attacker_sink = sinks.known_attackers(
        WatchList(stored_alerts(spark, data_dir, dated=True), lookback_days)
    )
    return process_backlog(spark, data_dir, work_dir, [attacker_sink]).rows(
        attacker_sink
    )


def stream_alert_evidence(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Store the individual requests that triggered each flood alert when it fires."""
    evidence_sink = sinks.evidence()
    return process_backlog(spark, data_dir, work_dir, [evidence_sink]).rows(
        evidence_sink
    )
