"""Data quality and reconciliation jobs for the stored tables and the topic."""

import logging

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import alerts, reconciliation, topic_health, validation
from logweir.operators.parsing import clean_messages
from logweir.sources import csv_exports
from logweir.sources.datasets import read_table, stored_alerts, stored_requests

log = logging.getLogger(__name__)


def data_loss_check(
    spark: SparkSession, data_dir: str, *, csv_path: str | None = None
) -> DataFrame:
    """Compare the number of records in the source CSV files with the number of stored requests.

    Reads the files at `csv_path` if given, otherwise the archived exports restored to CSV.
    """
    requests = stored_requests(spark, data_dir)
    return reconciliation.reconcile_totals(
        csv_exports.load_source_records(spark, data_dir, csv_path), requests
    )


def reconcile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and sink row counts by hour, since missing and extra rows can cancel out in the total."""
    records = csv_exports.record_lines(read_table(spark, data_dir, "source_csv_lines"))
    return reconciliation.reconcile_by_hour(records, stored_requests(spark, data_dir))


def reconcile_requests(
    spark: SparkSession, data_dir: str, *, csv_path: str | None = None
) -> DataFrame:
    """List the requests with missing or extra stored rows, and log the number of invalid source records."""
    if csv_path:
        records = csv_exports.read_exports(spark, csv_path)
    else:
        records = csv_exports.parse_archived_exports(
            read_table(spark, data_dir, "source_csv_lines")
        )
    differences, invalid_count = reconciliation.reconcile_requests(
        records, stored_requests(spark, data_dir)
    )
    log.info("%d source records were unusable", invalid_count)
    return differences


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored requests that violate each rule of the data contract."""
    return validation.contract_violations(stored_requests(spark, data_dir))


def loss_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines by file and outcome to show why lines fail to produce valid requests."""
    return validation.loss_by_cause(read_table(spark, data_dir, "access_lines"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each topic partition for offset gaps and redelivered messages."""
    return topic_health.offset_audit(read_table(spark, data_dir, "topic_messages"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that each candidate watermark delay would drop from flood detection."""
    return topic_health.lateness_profile(
        clean_messages(read_table(spark, data_dir, "topic_messages"))
    )


def delivery_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly lag from request time to broker time, to detect stalled log shippers and clock skew."""
    return topic_health.delivery_lag(
        clean_messages(read_table(spark, data_dir, "topic_messages"))
    )


def alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored alerts against the stored requests to find missed, miscounted and unsupported alerts."""
    return alerts.audit_alerts(
        stored_alerts(spark, data_dir), stored_requests(spark, data_dir)
    )
