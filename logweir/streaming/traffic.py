"""Streaming traffic aggregations: hourly rankings and completed sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logweir.functions.http import byte_count, error_count, request_count
from logweir.functions.times import HOUR, utc_date
from logweir.operators.floods import DEFAULT_RULE, unshift_time, with_watermark
from logweir.operators.ranking import top_per_group
from logweir.operators.sessions import SESSION_GAP_SECONDS
from logweir.schemas import INT, LONG, STRING, TIMESTAMP, schema
from logweir.sources.versioned import BatchId, VersionedTable, foreach_batch_writer

HOURLY_RANK_SCHEMA = schema(
    hour_start=TIMESTAMP, place=INT, ip_address=STRING, requests=LONG
)
SESSION_SCHEMA = schema(
    ip_address=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    requests=LONG,
    errors=LONG,
    bytes=LONG,
)


def hourly_ranking_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table for `hourly_ranking_writer`."""
    return VersionedTable(spark, path, HOURLY_RANK_SCHEMA, utc_date("hour_start"))


def hourly_ranking_writer(
    requests: DataFrame,
    table: VersionedTable,
    k: int = 10,
    lateness_seconds: int = DEFAULT_RULE.lateness_seconds,
) -> DataStreamWriter:
    """Build a writer that appends each hour's top `k` IP addresses by request count once the watermark passes its end.

    All counts for an hour are emitted from the state store in the same batch, so ranking within the batch is exact.
    """
    hourly_counts = (
        with_watermark(requests, lateness_seconds, HOUR)
        .groupBy(F.window("event_time", "1 hour"), "ip_address")
        .agg(request_count())
        .select(
            unshift_time("window.start", HOUR).alias("hour_start"),
            "ip_address",
            "requests",
        )
    )

    def append_ranking(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.take_batch(
            top_per_group(batch_df, "hour_start", "ip_address", k), batch_id
        )

    return foreach_batch_writer(hourly_counts, append_ranking)


def sessionize_requests(
    requests: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    lateness_seconds: int = DEFAULT_RULE.lateness_seconds,
) -> DataFrame:
    """Group a stream into sessions per IP address, emitted once the watermark confirms `gap_seconds` of inactivity.

    Start the query through `logweir.streaming.control`, whose settings spread a hot IP address across tasks to avoid skew.
    """
    return (
        with_watermark(requests, lateness_seconds)
        .groupBy("ip_address", F.session_window("event_time", f"{gap_seconds} seconds"))
        .agg(
            F.min("request_time").alias("session_start"),
            F.max("request_time").alias("session_end"),
            request_count(),
            error_count(),
            byte_count(),
        )
        .select(*SESSION_SCHEMA.names)
    )
