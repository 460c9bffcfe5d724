"""Request rollups that are updated incrementally, without rescanning earlier requests."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.frames import filter_not_null
from logweir.functions.http import is_error, response_bytes, sum_columns
from logweir.functions.times import HOUR, MINUTE, bucket_start, utc_date
from logweir.schemas import INT, LONG, STRING, TIMESTAMP, schema
from logweir.sources.versioned import BatchId, VersionedTable

UNKNOWN_STATUS = -1


@dataclass(frozen=True)
class Rollup:
    """A rollup definition: how requests are mapped to rows, and how those rows are aggregated by key.

    `combine` must be associative and commutative, so that late and out-of-order batches need no special
    handling. With `time_column`, the table is partitioned by date and a merge rewrites only the affected
    partitions. Without it, any key can appear in any batch, so each batch's partial aggregates are
    appended, then combined on read and by periodic compaction.
    """

    columns: StructType
    as_rows: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    time_column: str | None = None

    def table(self, spark: SparkSession, path: str) -> VersionedTable:
        """Return the new or existing table for this rollup at `path`."""
        return VersionedTable(
            spark,
            path,
            self.columns,
            utc_date(self.time_column) if self.time_column else None,
        )

    def add(
        self, table: VersionedTable, requests: DataFrame, batch_id: BatchId
    ) -> None:
        """Merge a batch of requests into the table, unless it has already been committed.

        Data replaced by a merge is retained until the next merge, so that in-flight reads can finish.
        """
        changes = self.combine(self.as_rows(requests))
        if self.time_column:
            table.vacuum()
            table.merge(
                changes,
                lambda stored, new: self.combine(stored.unionByName(new)),
                batch_id,
            )
        else:
            table.append(changes, batch_id)
            table.tidy(self.combine, small_file_bytes=math.inf)

    def read(self, table: VersionedTable) -> DataFrame:
        """Read the current rollup, with one row per key."""
        return table.read() if self.time_column else self.combine(table.read())


def _request_metric_columns() -> list[Column]:
    errors = F.when(is_error(), 1).otherwise(0)
    return [
        F.lit(1).alias("requests"),
        errors.alias("errors"),
        response_bytes().alias("bytes"),
    ]


def _hour_rows(requests: DataFrame) -> DataFrame:
    return filter_not_null(requests, "request_time").select(
        bucket_start("request_time", HOUR).alias("hour_start"),
        F.coalesce("status_code", F.lit(UNKNOWN_STATUS)).alias("status_code"),
        *_request_metric_columns(),
    )


def _combine_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "status_code").agg(
        *sum_columns("requests", "bytes")
    )


def _minute_rows(requests: DataFrame) -> DataFrame:
    minute = bucket_start("request_time", MINUTE).alias("minute_start")
    return filter_not_null(requests, "request_time").select(
        minute, *_request_metric_columns()
    )


def _combine_minutes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("minute_start").agg(*sum_columns("requests", "errors", "bytes"))


def _profile_rows(requests: DataFrame) -> DataFrame:
    return filter_not_null(requests, "ip_address", "request_time").select(
        "ip_address",
        F.col("request_time").alias("first_seen"),
        F.col("request_time").alias("last_seen"),
        *_request_metric_columns(),
        # Store the user agent with its timestamp so that a late-arriving row cannot overwrite a newer one.
        F.when(
            F.col("user_agent").isNotNull(), F.struct("request_time", "user_agent")
        ).alias("agent"),
    )


def _combine_profiles(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ip_address").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *sum_columns("requests", "errors", "bytes"),
        F.max("agent").alias("agent"),
    )


_TOTALS_SCHEMA = schema(requests=LONG, errors=LONG, bytes=LONG)
_HOUR_SCHEMA = schema(hour_start=TIMESTAMP, status_code=INT, requests=LONG, bytes=LONG)
_MINUTE_SCHEMA = schema(schema(minute_start=TIMESTAMP), _TOTALS_SCHEMA)
_PROFILE_SCHEMA = schema(
    schema(ip_address=STRING, first_seen=TIMESTAMP, last_seen=TIMESTAMP),
    _TOTALS_SCHEMA,
    agent=schema(request_time=TIMESTAMP, user_agent=STRING),
)

HOURLY_STATUSES = Rollup(_HOUR_SCHEMA, _hour_rows, _combine_hours, "hour_start")
MINUTE_METRICS = Rollup(_MINUTE_SCHEMA, _minute_rows, _combine_minutes, "minute_start")
CLIENT_PROFILES = Rollup(_PROFILE_SCHEMA, _profile_rows, _combine_profiles)
