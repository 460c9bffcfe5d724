"""Topic health checks: message previews, offset gaps and duplicates, late data and delivery lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import filter_not_null
from logweir.functions.bits import bit_mask, word_index
from logweir.functions.http import request_count, sum_columns
from logweir.functions.text import decode_utf8
from logweir.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    floor_to,
    timestamp_literal,
)
from logweir.operators.floods import DEFAULT_RULE, FloodRule
from logweir.operators.running import with_preceding_max
from logweir.sources.scratch import checkpoint

DELAY_THRESHOLDS = (0, 10, MINUTE, 5 * MINUTE, HOUR, DAY)

_ARRIVAL_ORDER = ("broker_time", "partition_id", "msg_offset")
_BLOCK_BITS = 22


def preview(messages: DataFrame, count: int = 10, max_chars: int = 120) -> DataFrame:
    """Return the earliest `count` distinct messages with a payload, decoded and truncated to `max_chars`.

    The earliest non-empty minute buckets are found from arrival times alone, and only their payloads are
    read. If too many payloads are null, the number of buckets scanned grows exponentially.
    """
    minutes = checkpoint(
        messages.select(bucket_start("broker_time", MINUTE).alias("minute")).distinct()
    )
    minute_limit = max(count, 1)
    while True:
        minute_count, last_minute_micros = (
            minutes.orderBy("minute")
            .limit(minute_limit)
            .agg(F.count("*"), F.unix_micros(F.max("minute")))
            .first()
        )
        earliest_messages = checkpoint(
            filter_not_null(
                messages.filter(
                    F.col("broker_time")
                    < timestamp_literal(
                        (last_minute_micros or 0) + MINUTE * MICROS_PER_SECOND
                    )
                ),
                "payload",
            )
            .select(
                *_ARRIVAL_ORDER,
                F.substring(decode_utf8(F.col("payload")), 1, max_chars).alias(
                    "preview"
                ),
            )
            .distinct()
            .orderBy(*_ARRIVAL_ORDER)
            .limit(count)
        )
        if minute_count < minute_limit or earliest_messages.count() == count:
            break
        minute_limit *= 16
    arrival_rank = F.row_number().over(Window.orderBy(*_ARRIVAL_ORDER))
    return earliest_messages.select(
        arrival_rank.alias("place"), "partition_id", "msg_offset", "preview"
    )


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report the offset range, redelivered and missing message counts, and gaps per topic partition.

    Offsets are packed into 64-bit bitmaps before the first shuffle. These are merged into blocks of about
    four million offsets and then by partition, so no single task processes all of a partition's offsets.
    """
    offset = F.col("msg_offset")
    bitmaps = messages.groupBy("partition_id", word_index(offset)).agg(
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.count("*").alias("received"),
        F.bit_or(bit_mask(offset)).alias("bits"),
    )
    gaps = F.regexp_extract_all(F.bin("bits"), F.lit("0+(?=1)"), 0)
    spans = bitmaps.withColumns(
        {
            "stretch": F.shiftright("first_offset", _BLOCK_BITS),
            "present": F.bit_count("bits"),
            "gaps": F.size(gaps),
            "longest_gap": F.coalesce(F.length(F.array_max(gaps)), F.lit(0)),
        }
    )
    partition_stats = _merge_offset_spans(
        _merge_offset_spans(spans, "partition_id", "stretch"), "partition_id"
    )
    return partition_stats.select(
        "partition_id",
        "first_offset",
        "last_offset",
        "received",
        (F.col("received") - F.col("present")).alias("redelivered"),
        (F.col("last_offset") - F.col("first_offset") - F.col("present") + 1).alias(
            "missing"
        ),
        "gaps",
        "longest_gap",
    )


def _merge_offset_spans(spans: DataFrame, *keys: str) -> DataFrame:
    previous_last_offset = F.lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        spans.withColumn("skipped", F.col("first_offset") - previous_last_offset - 1)
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            *sum_columns("received", "present"),
            (F.sum("gaps") + F.count_if(F.col("skipped") > 0)).alias("gaps"),
            F.max(F.greatest("longest_gap", "skipped")).alias("longest_gap"),
        )
    )


def lateness_profile(
    requests: DataFrame,
    delays: Sequence[int] = DELAY_THRESHOLDS,
    rule: FloodRule = DEFAULT_RULE,
) -> DataFrame:
    """Count the requests that flood detection would drop for each watermark delay in `delays`.

    A request is late if its window ended at or before the watermark: the maximum request time among rows
    with a strictly earlier `broker_time`, minus the delay.
    """
    arrivals = checkpoint(
        filter_not_null(requests, "request_time")
        .groupBy(
            F.unix_micros("broker_time").alias("arrival"),
            F.unix_seconds("request_time").alias("second"),
        )
        .agg(F.count("*").alias("rows"))
    )
    arrival_minute = floor_to(F.col("arrival"), MINUTE * MICROS_PER_SECOND)
    with_max_event_time = with_preceding_max(
        arrivals, "front", "second", order="arrival", block=arrival_minute
    )
    lateness = (
        F.col("front")
        - floor_to(F.col("second"), rule.window_seconds)
        - rule.window_seconds
    )
    late_counts = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.coalesce(F.sum(F.when(lateness >= delay, F.col("rows"))), F.lit(0)).alias(
                "late_rows"
            ),
        )
        for delay in delays
    ]
    totals = with_max_event_time.agg(
        F.array(*late_counts).alias("late"), F.sum("rows").alias("timed")
    ).select(F.inline("late"), "timed")
    late_share = F.coalesce(F.try_divide("late_rows", "timed"), F.lit(0.0))
    return totals.select("delay_seconds", "late_rows", late_share.alias("late_share"))


def delivery_lag(requests: DataFrame, rule: FloodRule = DEFAULT_RULE) -> DataFrame:
    """Summarize the lag from request time to broker time, in whole seconds, per arrival hour.

    `delayed` counts requests whose lag exceeds the allowed lateness. `early` counts those with negative lag,
    which indicates clock skew. Early requests are excluded from the mean and the maximum.
    """
    lag = F.unix_seconds("broker_time") - F.unix_seconds("request_time")
    non_negative_lag = F.when(lag >= 0, lag)
    by_hour = filter_not_null(requests, "request_time").groupBy(
        bucket_start("broker_time", HOUR).alias("hour_start")
    )
    return by_hour.agg(
        request_count(),
        F.count_if(lag > rule.lateness_seconds).alias("delayed"),
        F.count_if(lag < 0).alias("early"),
        F.avg(non_negative_lag).alias("mean_lag_seconds"),
        F.max(non_negative_lag).alias("max_lag_seconds"),
    )
