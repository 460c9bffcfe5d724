"""Table maintenance jobs: upserts, rollups, compaction and repair. The input tables are never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.http import byte_count, request_count
from logweir.functions.times import hour_of_day, utc_date
from logweir.operators import maintenance, repair, rollups
from logweir.operators.alerts import latest_alerts
from logweir.operators.filters import in_time_range
from logweir.operators.floods import detect_floods
from logweir.operators.parsing import clean_messages
from logweir.schemas import STORED_REQUEST
from logweir.sources.csv_exports import load_source_records
from logweir.sources.datasets import read_table, stored_alerts, stored_requests
from logweir.sources.scratch import work_folder
from logweir.sources.versioned import BatchId
from logweir.streaming.replay import get_broker_date_ranges


def alert_upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Recompute flood alerts from the stored requests and upsert them into a copy of the alert table."""
    table = maintenance.versioned_alert_table(
        spark, f"{work_dir or work_folder(spark, 'alert-repair')}/alerts"
    )
    table.append(
        latest_alerts(stored_alerts(spark, data_dir)), BatchId("stored_alerts")
    )
    original_alerts = table.read()
    maintenance.upsert_alerts(table, detect_floods(stored_requests(spark, data_dir)))
    return maintenance.alert_changes(original_alerts, table.read())


def hourly_rollup_merge(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Aggregate the stored requests by hour and status, then merge in each daily batch from the topic.

    The last batch is replayed to simulate a retry after an unconfirmed commit. The merge is idempotent per batch.
    """
    path = f"{work_dir or work_folder(spark, 'rollup')}/hours"
    batches = _load_batches(spark, data_dir)
    return _merge_batches(spark, rollups.HOURLY_STATUSES, path, batches + batches[-1:])


def client_profile_upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build a profile per IP address from the stored requests, then upsert the profiles from each daily batch."""
    path = f"{work_dir or work_folder(spark, 'profiles')}/profiles"
    profiles = _merge_batches(
        spark, rollups.CLIENT_PROFILES, path, _load_batches(spark, data_dir)
    )
    return profiles.withColumn("last_agent", F.col("agent.user_agent")).drop("agent")


def compact_request_table(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_days: int = 9,
    loads_per_day: int = 3,
    work_dir: str | None = None,
) -> DataFrame:
    """Load stored requests in time-of-day batches, apply retention, compact small files, and aggregate by date."""
    path = f"{work_dir or work_folder(spark, 'compaction')}/requests"
    table = maintenance.versioned_request_table(spark, path, STORED_REQUEST)
    requests = stored_requests(spark, data_dir)
    time_bucket = F.coalesce(
        F.floor(hour_of_day("request_time") * loads_per_day / 24), F.lit(0)
    )
    for batch_index in range(loads_per_day):
        table.append(
            requests.filter(time_bucket == batch_index),
            BatchId("stored_requests", batch_index),
        )
    maintenance.maintain(table, keep_days)
    table.vacuum()
    requests_by_date = table.read().groupBy(
        utc_date("request_time").alias("event_date")
    )
    first_id = F.min("record_id").alias("first_id")
    last_id = F.max("record_id").alias("last_id")
    return requests_by_date.agg(request_count(), byte_count(), first_id, last_id)


def repair_request_store(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Repair a copy of the request table from the source CSV files: restore missing rows and remove extra ones."""
    work_dir = work_dir or work_folder(spark, "repair")
    table = maintenance.versioned_request_table(
        spark, f"{work_dir}/requests", STORED_REQUEST
    )
    table.append(stored_requests(spark, data_dir), BatchId("stored_requests"))
    quarantine = repair.quarantine_table(spark, f"{work_dir}/quarantine")
    repair.repair_requests(
        table, load_source_records(spark, data_dir, csv_path), quarantine
    )
    table.vacuum()
    return table.read().withColumn("restored", F.col("record_id").isNull())


def _load_batches(
    spark: SparkSession, data_dir: str
) -> list[tuple[DataFrame, BatchId]]:
    messages = read_table(spark, data_dir, "topic_messages")
    requests = clean_messages(messages)
    daily_batches = [
        (
            in_time_range(requests, "broker_time", time_range),
            BatchId(f"topic_messages/{date}"),
        )
        for date, time_range in get_broker_date_ranges(messages).items()
    ]
    return [
        (stored_requests(spark, data_dir), BatchId("stored_requests")),
        *daily_batches,
    ]


def _merge_batches(
    spark: SparkSession,
    rollup: rollups.Rollup,
    path: str,
    deliveries: list[tuple[DataFrame, BatchId]],
) -> DataFrame:
    table = rollup.table(spark, path)
    for requests, batch_id in deliveries:
        rollup.add(table, requests, batch_id)
    table.vacuum()
    return rollup.read(table)
