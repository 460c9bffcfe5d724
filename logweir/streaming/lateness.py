"""Handling of late and future-dated requests, and per-batch metrics on message outcomes.

Spark silently drops late rows from flood detection. These functions receive each batch from the detection
query itself and apply the same watermark: the maximum event time of earlier batches minus the allowed lateness.
That event time is committed together with each batch's rows, so it survives restarts and retries.
"""

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.frames import create_single_row_df
from logweir.functions.http import sum_columns
from logweir.functions.times import (
    MICROS_PER_SECOND,
    timestamp_literal,
    add_seconds,
    utc_date,
)
from logweir.operators.floods import FloodRule
from logweir.operators.parsing import decode_messages, parse_lines, request_columns
from logweir.schemas import DATE, LONG, MESSAGE_ID, STRING, TIMESTAMP, schema
from logweir.sources.versioned import BatchId, VersionedTable

log = logging.getLogger(__name__)

LATE_REQUEST_SCHEMA = schema(
    schema(delivery_date=DATE),
    MESSAGE_ID,
    ip_address=STRING,
    request_time=TIMESTAMP,
    cutoff=TIMESTAMP,
)
OUTCOMES = ("rejected", "untimed", "set_aside", "late", "counted")
CUMULATIVE_METRICS = ("messages", "late", "alerts")
BATCH_PROGRESS_SCHEMA = schema(
    batch_no=LONG,
    delivery_date=DATE,
    closed_until=TIMESTAMP,
    **dict.fromkeys(
        [
            "messages",
            *OUTCOMES,
            "alerts",
            *[f"cumulative_{name}" for name in CUMULATIVE_METRICS],
        ],
        LONG,
    ),
)


def is_future_dated(max_lead_seconds: int) -> Column:
    """Return whether the request time is more than `max_lead_seconds` ahead of the broker timestamp.

    A single such row would advance the watermark and make subsequent valid requests late.
    """
    return F.coalesce(
        F.col("request_time") > add_seconds("broker_time", max_lead_seconds),
        F.lit(False),
    )


def classify_arrivals(messages: DataFrame, max_lead_seconds: int | None) -> DataFrame:
    """Return one narrow row per message with its `outcome`. Rows marked 'timed' are counted unless they are late."""
    lines = decode_messages(
        messages.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    )
    parsed = parse_lines(lines).select(
        *MESSAGE_ID.names, "broker_time", "matched", *request_columns()
    )
    outcome = (
        F.when(~F.col("matched"), "rejected")
        .when(F.col("request_time").isNull(), "untimed")
        .when(
            (
                F.lit(False)
                if max_lead_seconds is None
                else is_future_dated(max_lead_seconds)
            ),
            "set_aside",
        )
        .otherwise("timed")
    )
    return parsed.select(
        *MESSAGE_ID.names,
        "broker_time",
        "ip_address",
        "request_time",
        outcome.alias("outcome"),
    )


def late_request_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the side-output table for `write_late_requests`."""
    return VersionedTable(spark, path, LATE_REQUEST_SCHEMA, F.col("delivery_date"))


def write_late_requests(
    table: VersionedTable, batch_df: DataFrame, batch_id: BatchId, rule: FloodRule
) -> None:
    """Write the `classify_arrivals` rows whose windows had all closed when the batch started."""
    previous_max_time = table.version().notes.get("newest")
    timed_df = batch_df.filter(F.col("outcome") == "timed")
    is_late = _is_late(previous_max_time, rule)
    late_count, batch_max_time = timed_df.agg(
        F.count_if(is_late), F.unix_micros(F.max("request_time"))
    ).first()
    late_df = timed_df.filter(is_late).withColumns(
        {
            "delivery_date": utc_date("broker_time"),
            "cutoff": _watermark_cutoff(previous_max_time, rule),
        }
    )
    if late_count:
        table.take_batch(
            late_df, batch_id, newest=_max_timestamp(previous_max_time, batch_max_time)
        )
    else:
        table.append(
            None, batch_id, newest=_max_timestamp(previous_max_time, batch_max_time)
        )


def progress_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table for `record_progress`."""
    return VersionedTable(spark, path, BATCH_PROGRESS_SCHEMA, F.col("delivery_date"))


def record_progress(
    table: VersionedTable,
    batch_df: DataFrame,
    batch_id: BatchId,
    rule: FloodRule,
    start_time: float,
) -> None:
    """Append a metrics row for a batch of classified messages and alerts, and log the throughput.

    `start_time` is the wall-clock time at which processing of the batch started.
    """
    version = table.version()
    if version.holds(batch_id):
        return
    metadata, outcome = dict(version.notes), F.col("outcome")
    final_outcome = F.when(outcome != "timed", outcome).when(
        _is_late(metadata.get("newest"), rule), "late"
    )
    final_outcome = final_outcome.when(outcome == "timed", "counted")
    metrics = batch_df.agg(
        F.count(outcome).alias("messages"),
        F.count("attack_time").alias("alerts"),
        *[F.count_if(final_outcome == name).alias(name) for name in OUTCOMES],
        F.unix_micros(F.max(F.when(outcome == "timed", F.col("request_time")))).alias(
            "newest"
        ),
        F.unix_micros(F.max("broker_time")).alias("last_arrival"),
    )
    metrics = metrics.first().asDict()
    metadata |= {
        name: _max_timestamp(metadata.get(name), metrics.pop(name))
        for name in ("newest", "last_arrival")
    }
    totals = {
        f"cumulative_{name}": metadata.get(f"cumulative_{name}", 0) + metrics[name]
        for name in CUMULATIVE_METRICS
    }
    metadata |= totals | {
        "busy_micros": metadata.get("busy_micros", 1)
        + int((time.time() - start_time) * MICROS_PER_SECOND)
    }
    date = utc_date(timestamp_literal(metadata["last_arrival"]))
    cutoff = _watermark_cutoff(metadata["newest"], rule)
    batch_info = {
        "batch_no": batch_id.number,
        "delivery_date": date,
        "closed_until": cutoff,
    }
    progress_df = create_single_row_df(
        batch_df.sparkSession, **batch_info, **metrics, **totals
    )
    table.take_batch(progress_df, batch_id, **metadata)
    rate = totals["cumulative_messages"] * MICROS_PER_SECOND / metadata["busy_micros"]
    log.info(
        "%d messages, %d late, %d alerts so far (%.0f messages/s)",
        *totals.values(),
        rate,
    )


def aggregate_daily_progress(progress_df: DataFrame) -> DataFrame:
    """Aggregate `record_progress` rows by the broker date of each batch's latest message."""
    cumulative_columns = (
        "cumulative_messages",
        "cumulative_late",
        "closed_until",
        "cumulative_alerts",
    )
    latest_values = [F.max(name).alias(name) for name in cumulative_columns]
    return progress_df.groupBy("delivery_date").agg(
        *sum_columns("messages", *OUTCOMES), *latest_values
    )


def _watermark_cutoff(max_event_time: int | None, rule: FloodRule) -> Column:
    return add_seconds(timestamp_literal(max_event_time), -rule.lateness_seconds)


def _is_late(max_event_time: int | None, rule: FloodRule) -> Column:
    return rule.last_window_end() <= _watermark_cutoff(max_event_time, rule)


def _max_timestamp(*timestamps: int | None) -> int | None:
    return max((ts for ts in timestamps if ts is not None), default=None)
