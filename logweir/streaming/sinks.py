"""Sink definitions for the stream processor. Each sink writes to one store."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from logweir.frames import filter_not_null
from logweir.operators import parsing, validation
from logweir.operators.floods import FloodRule, detect_floods
from logweir.operators.rollups import MINUTE_METRICS
from logweir.operators.sessions import SESSION_GAP_SECONDS
from logweir.schemas import (
    ALERT,
    DELIVERED_REQUEST,
    MESSAGE,
    MESSAGE_ID,
    REQUEST,
    STRING,
    schema,
)
from logweir.sources.scratch import cached
from logweir.sources.search_index import SearchIndex
from logweir.sources.versioned import (
    DatePartitionedTable,
    BatchId,
    VersionedTable,
    foreach_batch_writer,
)
from logweir.streaming import alerting, ingest, lateness, traffic
from logweir.streaming.watching import FLAGGED_REQUEST_SCHEMA, WatchList

Store = VersionedTable | SearchIndex


@dataclass(frozen=True)
class MessageFeed:
    """The raw message stream and the derived streams that sinks consume."""

    messages: DataFrame
    rule: FloodRule
    max_clock_lead_seconds: int | None = None

    @cached_property
    def requests(self) -> DataFrame:
        """Requests parsed from valid messages, with their partition, offset and broker timestamp."""
        return parsing.clean_messages(self.messages)

    @cached_property
    def trusted(self) -> DataFrame:
        """Requests allowed to advance a watermark. Excludes future-dated ones if the clock skew check is enabled."""
        if self.max_clock_lead_seconds is None:
            return self.requests
        return self.requests.filter(
            ~lateness.is_future_dated(self.max_clock_lead_seconds)
        )

    @cached_property
    def future_dated(self) -> DataFrame:
        """Requests quarantined by the clock skew check."""
        if self.max_clock_lead_seconds is None:
            raise ValueError("the clock guard is off: set the greatest clock lead")
        return self.requests.filter(
            lateness.is_future_dated(self.max_clock_lead_seconds)
        )


@dataclass(frozen=True)
class Sink:
    """A streaming output. `name` identifies its table and checkpoint directories; `writer` writes a feed to its store.

    Sinks without a writer are populated together by `flood_detection_writer`. `chained` marks a writer
    with multiple stateful operators.
    """

    name: str
    table: Callable[[SparkSession, str], VersionedTable]
    writer: Callable[[MessageFeed, Store], DataStreamWriter] | None = None
    chained: bool = False


def flood_detection_writer(
    feed: MessageFeed,
    alerts: Store,
    late_requests: VersionedTable | None = None,
    progress_log: VersionedTable | None = None,
) -> DataStreamWriter:
    """Build the writer that emits flood alerts and optionally records late requests and batch metrics.

    The side outputs see the same batches as detection, so a request is either counted or late, never both.
    They require a second read of each batch, and Spark only allows adding them when a query first starts.
    """
    alerts_df = detect_floods(feed.trusted, feed.rule)
    if not (late_requests or progress_log):
        return foreach_batch_writer(alerts_df, alerts.take_batch)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        start_time = time.time()
        with cached(batch_df):
            alerts.take_batch(filter_not_null(batch_df, "attack_time"), batch_id)
            if late_requests:
                lateness.write_late_requests(
                    late_requests, batch_df, batch_id, feed.rule
                )
            if progress_log:
                lateness.record_progress(
                    progress_log, batch_df, batch_id, feed.rule, start_time
                )

    classified_df = lateness.classify_arrivals(
        feed.messages, feed.max_clock_lead_seconds
    )
    return foreach_batch_writer(
        alerts_df.unionByName(classified_df, allowMissingColumns=True), write_batch
    )


def dated_table_factory(
    columns: StructType, time_column: str
) -> Callable[[SparkSession, str], DatePartitionedTable]:
    """Return a factory for a sink table partitioned by the date of `time_column`."""
    return partial(DatePartitionedTable, columns=columns, time_column=time_column)


def make_append_sink(
    name: str,
    columns: StructType,
    time_column: str,
    transform: Callable[[MessageFeed], DataFrame],
    chained: bool = False,
) -> Sink:
    """Create a sink that appends the output of `transform` to a table partitioned by the date of `time_column`."""

    def build_writer(feed: MessageFeed, store: Store) -> DataStreamWriter:
        return foreach_batch_writer(transform(feed), store.take_batch)

    return Sink(name, dated_table_factory(columns, time_column), build_writer, chained)


def requests() -> Sink:
    """Create a sink for all cleaned requests, including late and duplicate ones."""
    return make_append_sink(
        "requests", REQUEST, "request_time", lambda feed: feed.requests
    )


def alerts() -> Sink:
    """Create a sink for flood alerts, each emitted once its window has closed."""
    return Sink("alerts", dated_table_factory(ALERT, "attack_time"))


def evidence() -> Sink:
    """Create a sink for the requests that triggered each alert."""

    def build_evidence(feed: MessageFeed) -> DataFrame:
        return alerting.alert_evidence(feed.trusted, feed.rule)

    return make_append_sink(
        "evidence",
        alerting.EVIDENCE_SCHEMA,
        "attack_time",
        build_evidence,
        chained=True,
    )


def known_attackers(watch_list: WatchList) -> Sink:
    """Create a sink for requests from IP addresses on a watch list."""

    def build_writer(feed: MessageFeed, table: Store) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            with cached(batch_df):
                table.take_batch(watch_list.flag(batch_df), batch_id)

        return foreach_batch_writer(
            feed.requests.select(
                *MESSAGE_ID.names, "ip_address", "request_time", "endpoint"
            ),
            write_batch,
        )

    return Sink(
        "known_attackers",
        dated_table_factory(FLAGGED_REQUEST_SCHEMA, "request_time"),
        build_writer,
    )


def future_dated() -> Sink:
    """Create a quarantine sink for future-dated requests."""
    return make_append_sink(
        "future_dated", DELIVERED_REQUEST, "broker_time", lambda feed: feed.future_dated
    )


def late_requests() -> Sink:
    """Create a sink for requests that arrived too late for flood detection. Running it also emits alerts."""
    return Sink("late_requests", lateness.late_request_table)


def progress_log() -> Sink:
    """Create a sink for per-batch message outcome counts and running totals. Running it also emits alerts."""
    return Sink("progress_log", lateness.progress_table)


def dead_letters() -> Sink:
    """Create a dead-letter sink for unparseable messages, each with its rejection reason."""
    output_schema = schema(MESSAGE, reason=STRING)
    return make_append_sink(
        "dead_letters",
        output_schema,
        "broker_time",
        lambda feed: validation.dead_letters(feed.messages),
    )


def first_deliveries() -> Sink:
    """Create a sink for cleaned requests that deduplicates redelivered messages, keeping the first copy."""
    return Sink(
        "first_deliveries",
        ingest.delivered_request_table,
        lambda feed, table: ingest.deduplicating_writer(feed.messages, table),
    )


def minute_metrics() -> Sink:
    """Create a sink for per-minute request, error and byte counts. Late rows update the counts regardless of age."""
    return Sink(
        "minute_metrics",
        MINUTE_METRICS.table,
        lambda feed, table: foreach_batch_writer(
            feed.requests, partial(MINUTE_METRICS.add, table)
        ),
    )


def hourly_top_clients(k: int = 10) -> Sink:
    """Create a sink for the top `k` IP addresses by request count in each completed hour."""
    return Sink(
        "hourly_top_clients",
        traffic.hourly_ranking_table,
        lambda feed, table: traffic.hourly_ranking_writer(
            feed.trusted, table, k, feed.rule.lateness_seconds
        ),
    )


def sessions(gap_seconds: int = SESSION_GAP_SECONDS) -> Sink:
    """Create a sink for sessions, each emitted once its IP address has been inactive for `gap_seconds`."""

    def build_sessions(feed: MessageFeed) -> DataFrame:
        return traffic.sessionize_requests(
            feed.trusted, gap_seconds, feed.rule.lateness_seconds
        )

    return make_append_sink(
        "sessions", traffic.SESSION_SCHEMA, "session_end", build_sessions
    )


def get_sinks_by_name() -> dict[str, Sink]:
    """Return the sinks that depend only on the stream, keyed by name and using default parameters."""
    core_sinks = [requests(), alerts(), evidence()]
    quality_sinks = [
        future_dated(),
        late_requests(),
        progress_log(),
        dead_letters(),
        first_deliveries(),
    ]
    return {
        sink.name: sink
        for sink in [
            *core_sinks,
            *quality_sinks,
            minute_metrics(),
            hourly_top_clients(),
            sessions(),
        ]
    }
