"""Table maintenance: partition retention, small-file compaction and alert upserts."""

import logging
from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.functions.times import utc_date
from logweir.operators.alerts import ALERT_KEY
from logweir.schemas import ALERT, REQUEST
from logweir.session import unless_set
from logweir.sources.versioned import (
    NO_PARTITION,
    SMALL_FILE_BYTES,
    VersionedTable,
    partition_of,
)

log = logging.getLogger(__name__)

_COMPACTION_CONF = {
    # Requests are about 4x smaller in Parquet than in the shuffle, so this yields files of roughly 128 MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512m",
    # Each date is written to separate files, so coalescing many dates into one task would only force a sort.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@dataclass(frozen=True)
class MaintenanceReport:
    """File counts and expired partitions from a maintenance run."""

    files_before: int
    files_after: int
    expired_dates: list[str]


def versioned_request_table(
    spark: SparkSession, path: str, columns: StructType = REQUEST
) -> VersionedTable:
    """Return a request table, partitioned by UTC date, that supports maintenance during reads and appends."""
    return VersionedTable(spark, path, columns, utc_date("request_time"))


def versioned_alert_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return an alert table that supports upserts, partitioned by month because alert volume is low."""
    return VersionedTable(spark, path, ALERT, F.trunc(utc_date("attack_time"), "month"))


def maintain(
    table: VersionedTable,
    keep_days: int,
    small_file_bytes: int = SMALL_FILE_BYTES,
    today: date = date.max,
) -> MaintenanceReport:
    """Expire partitions more than `keep_days` older than the table's latest date, and compact small files.

    Dates after `today` are ignored when finding the latest, so one bad clock cannot expire all other data.
    A partition is compacted if it has multiple files averaging under `small_file_bytes`. Rows with a null
    date are retained. Both steps are committed atomically, so an interrupted run changes nothing.
    """
    version = table.version()
    usages = {folder: table.usage(folder) for folder in version.folders}
    days = {
        name: date.fromisoformat(name).toordinal()
        for name in map(partition_of, usages)
        if name != NO_PARTITION
    }
    cutoff_day = (
        max((day for day in days.values() if day <= today.toordinal()), default=0)
        - keep_days
    )
    expired = {name for name, day in days.items() if day < cutoff_day}

    candidates = defaultdict(list)
    for folder, usage in usages.items():
        if (
            partition_of(folder) not in expired
            and usage.bytes < small_file_bytes * usage.files
        ):
            candidates[partition_of(folder)].append(folder)
    fragmented = [
        folders
        for folders in candidates.values()
        if sum(usages[folder].files for folder in folders) > 1
    ]
    to_compact = list(chain.from_iterable(fragmented))
    if to_compact or expired:
        with unless_set(table.spark, _COMPACTION_CONF):
            table.replace(
                to_compact + version.folders_of(expired),
                table.read(to_compact) if to_compact else None,
            )

    files_after = sum(
        (usages.get(folder) or table.usage(folder)).files
        for folder in table.version().folders
    )
    report = MaintenanceReport(
        sum(usage.files for usage in usages.values()), files_after, sorted(expired)
    )
    log.info("%s: %s", table.path, report)
    return report


def upsert_alerts(table: VersionedTable, alerts: DataFrame) -> None:
    """Insert new alerts and update the request count of existing ones. The upsert is idempotent."""
    table.merge(alerts, _merge_alerts)


def _merge_alerts(stored: DataFrame, alerts: DataFrame) -> DataFrame:
    return (
        stored.alias("stored")
        .join(alerts.alias("new"), ALERT_KEY, "full")
        .select(
            *ALERT_KEY,
            F.coalesce("new.request_count", "stored.request_count").alias(
                "request_count"
            ),
            F.coalesce("stored.alert_type", "new.alert_type").alias("alert_type"),
        )
    )


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `after` with a `change` column relative to `before`: 'inserted', 'updated' or 'kept'."""
    old_count = F.col("earlier_count")
    change = (
        F.when(old_count.isNull(), "inserted")
        .when(old_count != F.col("request_count"), "updated")
        .otherwise("kept")
    )
    joined = after.join(
        before.select(*ALERT_KEY, F.col("request_count").alias("earlier_count")),
        ALERT_KEY,
        "left",
    )
    return joined.select(*after.columns, change.alias("change"))
