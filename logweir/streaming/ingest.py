"""Exactly-once ingestion of requests from log directories and from a topic with at-least-once delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logweir.frames import get_time_range
from logweir.functions.times import utc_date
from logweir.operators.filters import in_time_range
from logweir.operators.parsing import clean_lines, clean_messages
from logweir.operators.validation import classify_lines
from logweir.schemas import DELIVERED_REQUEST, MESSAGE_ID, REQUEST, STRING, schema
from logweir.session import unless_set
from logweir.sources.stores import ParquetTable
from logweir.sources.versioned import (
    BatchId,
    VersionedTable,
    foreach_batch_writer,
    partition_of,
)
from logweir.streaming.control import catch_up

REQUEST_WITH_FILE_SCHEMA = schema(REQUEST, file_name=STRING)
REJECTED_LINE_SCHEMA = schema(file_name=STRING, line=STRING, reason=STRING)
# All files in a write share one schema, so rejected lines are staged in these request columns.
_STAGING_COLUMN_MAP = {
    "file_name": "referer",
    "line": "user_agent",
    "reason": "endpoint",
}
# Let each task write requests and rejected lines concurrently. By default it buffers and sorts them all first.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def load_new_files(lines: DataFrame, table: ParquetTable, checkpoint_dir: str) -> None:
    """Append requests from the files in the `lines` stream that are not yet recorded in the checkpoint."""
    catch_up(
        lines.sparkSession,
        checkpoint_dir,
        requests=table.stream_writer(clean_lines(lines)),
    )


def backfill(
    lines: DataFrame, table: ParquetTable, quarantine: ParquetTable, checkpoint_dir: str
) -> None:
    """Load valid requests from the `lines` stream and quarantine all other non-blank lines.

    Progress is tracked per file, not per date. Reruns are therefore idempotent, and a late-arriving
    file appends to existing date partitions without overwriting them.

    Each line is read and parsed once, then staged under `checkpoint_dir`, which must be on the same file
    system as `table`. The request files are moved into `table`, and only rejected lines are read again.
    """
    spark = lines.sparkSession
    classified_df = (
        classify_lines(lines)
        .filter(F.col("outcome") != "blank")
        .withColumnRenamed("outcome", "reason")
    )
    is_valid = F.col("reason") == "valid"
    if table.is_streamed():
        # Readers of a streaming sink would not see moved files, so the table needs its own query and scan.
        valid_df = classified_df.filter(is_valid)
        rejected_df = classified_df.filter(~is_valid)
        catch_up(
            spark,
            checkpoint_dir,
            requests=table.stream_writer(valid_df),
            quarantine=quarantine.stream_writer(rejected_df),
        )
        return

    staging_table = ParquetTable(
        spark, f"{checkpoint_dir}/staged", table.columns, table.time_column
    )
    rejected_table = ParquetTable(spark, f"{checkpoint_dir}/rejected", table.columns)
    with unless_set(spark, _CONCURRENT_WRITERS_CONF):
        catch_up(
            spark,
            checkpoint_dir,
            requests=staging_table.stream_writer(
                _to_staging_rows(classified_df, is_valid)
            ),
        )
    staging_table.hand_over(table, rejected_table)
    rejected_df = rejected_table.read_stream().select(
        *[F.col(column).alias(name) for name, column in _STAGING_COLUMN_MAP.items()]
    )
    catch_up(spark, checkpoint_dir, quarantine=quarantine.stream_writer(rejected_df))


def _to_staging_rows(classified_df: DataFrame, is_valid: Column) -> DataFrame:
    """Encode rejected lines as requests with a null `request_time`. Valid requests always have one and are unchanged."""
    staging_columns = {
        column: F.when(is_valid, F.col(column)).otherwise(F.col(name))
        for name, column in _STAGING_COLUMN_MAP.items()
    }
    return classified_df.withColumns(
        staging_columns | {"request_time": F.when(is_valid, F.col("request_time"))}
    )


def delivered_request_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for `deduplicating_writer`, partitioned by the UTC date of `broker_time`."""
    return VersionedTable(spark, path, DELIVERED_REQUEST, utc_date("broker_time"))


def deduplicating_writer(
    messages: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Return a writer that deduplicates requests by partition and offset, however late a duplicate arrives.

    Streaming state would have to retain every offset indefinitely, so batches are anti-joined to the table instead.
    Duplicates keep the original broker time, so only stored IDs in the batch's broker time range are read.
    """

    def append_new_messages(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_df = batch_df.distinct()
        folders = table.version().folders
        if folders and (time_range := get_time_range(batch_df, "broker_time")):
            matching_folders = [
                folder
                for folder in folders
                if time_range.overlaps_date(partition_of(folder))
            ]
            new_df = new_df.join(
                in_time_range(table.read(matching_folders), "broker_time", time_range),
                MESSAGE_ID.names,
                "anti",
            )
        table.take_batch(clean_messages(new_df), batch_id)

    return foreach_batch_writer(messages, append_new_messages)
