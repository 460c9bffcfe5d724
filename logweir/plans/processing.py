"""Jobs that run the stream processor over the captured topic: in full, in daily batches, or with a mid-stream reset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.http import response_bytes
from logweir.functions.times import TimeRange, epoch_micros, timestamp_literal
from logweir.operators.dashboard import dashboard
from logweir.operators.filters import FieldValues, RequestFilter
from logweir.operators.floods import DEFAULT_RULE, FloodRule
from logweir.operators.incidents import incident_report
from logweir.plans.captures import (
    process_backlog,
    process_deliveries,
    build_replay_processor,
)
from logweir.schemas import DATE, LONG, STRING, schema
from logweir.settings import Settings
from logweir.sources.datasets import read_table, stored_alerts, stored_requests
from logweir.sources.scratch import work_folder
from logweir.sources.versioned import BatchId, VersionedTable
from logweir.streaming import lateness, sinks
from logweir.streaming.processor import Processor
from logweir.streaming.replay import by_date, in_halves

_DELIVERED_PANEL = schema(delivery_date=DATE, panel=STRING, item=STRING, amount=LONG)


def stream_clean_requests(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Parse the message stream into the typed request table, keeping duplicates and late rows."""
    request_sink = sinks.requests()
    return process_backlog(spark, data_dir, work_dir, [request_sink]).rows(request_sink)


def stream_flood_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: FloodRule = DEFAULT_RULE,
    work_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for each closed window that exceeds the flood threshold. Open windows produce no output."""
    alert_sink = sinks.alerts()
    return process_backlog(spark, data_dir, work_dir, [alert_sink], rule).rows(
        alert_sink
    )


def stream_sliding_flood_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    slide_seconds: int = 5,
    work_dir: str | None = None,
) -> DataFrame:
    """Emit alerts over sliding windows to catch bursts that span a tumbling window boundary."""
    return stream_flood_alerts(
        spark, data_dir, rule=FloodRule(slide_seconds=slide_seconds), work_dir=work_dir
    )


def stream_processor_two_sinks(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write the stream to both the request and alert sinks, and aggregate each by date."""
    return _sink_totals(
        process_backlog(spark, data_dir, work_dir, [sinks.requests(), sinks.alerts()])
    )


def stream_restart_resume(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Process the topic in daily batches, restarting between batches, and return the alerts."""
    alert_sink = sinks.alerts()
    return process_deliveries(
        spark, data_dir, work_dir, [sinks.requests(), alert_sink], by_date
    ).rows(alert_sink)


def stream_clock_guard_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_lead_seconds: int = 60,
    work_dir: str | None = None,
) -> DataFrame:
    """Emit alerts from daily batches while quarantining future-dated rows.

    Those rows would otherwise advance the watermark and suppress all later alerts.
    """
    alert_sink = sinks.alerts()
    outputs = [alert_sink, sinks.future_dated()]
    processor = process_deliveries(
        spark,
        data_dir,
        work_dir,
        outputs,
        by_date,
        max_clock_lead_seconds=max_lead_seconds,
    )
    return processor.rows(alert_sink)


def reset_and_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    reset_at: str = "2024-03-20",
    work_dir: str | None = None,
) -> DataFrame:
    """Process messages with a broker time before `reset_at`, reset all state, then process the remaining messages."""
    messages = read_table(spark, data_dir, "topic_messages")
    is_before_reset = F.col("broker_time") < timestamp_literal(epoch_micros(reset_at))
    processor = Processor(
        spark, Settings(home=work_dir or work_folder(spark, "processor"))
    )
    processor.topic.restore(messages.filter(is_before_reset))
    processor.run()
    processor.reset()
    processor.topic.restore(messages.filter(~is_before_reset))
    processor.run()
    return _sink_totals(processor)


def stream_late_requests(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Store the requests in each daily batch that arrived too late for flood detection."""
    late_sink = sinks.late_requests()
    return process_deliveries(spark, data_dir, work_dir, [late_sink], by_date).rows(
        late_sink
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages by partition and offset, keeping identical requests from distinct messages."""
    dedup_sink = sinks.first_deliveries()
    return (
        process_deliveries(spark, data_dir, work_dir, [dedup_sink], in_halves)
        .rows(dedup_sink)
        .drop("broker_time")
    )


def stream_dead_letters(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write unparseable messages to the dead-letter sink, and count them by arrival date and reason."""
    dead_letter_sink = sinks.dead_letters()
    dead_letters = (
        process_backlog(spark, data_dir, work_dir, [dead_letter_sink])
        .store(dead_letter_sink)
        .read()
    )
    size = F.coalesce(F.octet_length("payload"), F.lit(0))
    return dead_letters.groupBy("event_date", "reason").agg(
        F.count("*").alias("messages"), F.sum(size).alias("bytes")
    )


def stream_progress_log(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Record message counts by outcome for each daily batch while the processor runs continuously."""
    progress_sink = sinks.progress_log()
    outputs = [sinks.requests(), sinks.alerts(), progress_sink]
    replay, processor = build_replay_processor(
        spark, data_dir, work_dir, outputs, by_date, trigger_seconds=0
    )
    queries = processor.start(follow=True)
    try:
        for _ in replay:
            for query in queries.values():
                query.processAllAvailable()
    finally:
        processor.stop()
    return lateness.aggregate_daily_progress(processor.rows(progress_sink)).drop(
        "set_aside"
    )


def stream_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2024-03-18 18:00:00",
    end: str = "2024-03-21 18:00:00",
    equals: FieldValues = (("http_method", ("GET", "POST")),),
    subnets: Sequence[str] | None = ("10.0.0.0/8",),
    words: Sequence[str] | None = ("mobile", "bot"),
    work_dir: str | None = None,
) -> DataFrame:
    """Refresh a filtered dashboard from the processor's tables after each daily batch, and store each snapshot."""
    period = TimeRange.of(start, end)
    request_filter = RequestFilter(equals, subnets=subnets, words=words)
    replay, processor = build_replay_processor(
        spark, data_dir, work_dir, [sinks.requests(), sinks.alerts()], by_date
    )
    snapshots = VersionedTable(
        spark, f"{processor.tables_folder}/dashboards", _DELIVERED_PANEL
    )
    for day in replay:
        processor.run()
        if day is not None:
            panels = dashboard(
                request_filter.apply(processor.requests.read()),
                processor.alerts.read(),
                period,
            )
            snapshots.append(
                panels.withColumn("delivery_date", F.date_from_unix_date(F.lit(day))),
                BatchId(f"day-{day}"),
            )
    return snapshots.read()


def stream_to_incident_report(
    spark: SparkSession,
    data_dir: str,
    *,
    tables_path: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Process the topic in daily batches, and report on each suspicious IP address from the output tables."""
    outputs = [sinks.requests(), sinks.alerts()]
    tables_dir = process_deliveries(
        spark, data_dir, work_dir, outputs, by_date, tables_path=tables_path
    ).tables_folder
    return incident_report(
        stored_requests(spark, tables_dir), stored_alerts(spark, tables_dir)
    )


def _sink_totals(processor: Processor) -> DataFrame:
    requests = processor.requests.read().select(
        F.lit("requests"), "event_date", response_bytes()
    )
    alerts = processor.alerts.read().select(
        F.lit("alerts"), "event_date", "request_count"
    )
    rows = requests.union(alerts).toDF("sink", "event_date", "amount")
    return rows.groupBy("sink", "event_date").agg(
        F.count("*").alias("row_count"), F.sum("amount").alias("total")
    )
