"""Readers for the tables in a data directory, each stored as a file or directory named `<name>.parquet`.

A processor's home, or one of its generation directories, can also serve as a data directory. It provides
`stored_requests`, `stored_alerts` and `topic_messages`.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import schemas
from logweir.sources.storage import Storage
from logweir.sources.topics import FolderTopic
from logweir.sources.versioned import DatePartitionedTable

SCHEMAS = {
    "access_lines": schemas.ARCHIVED_LINE,
    "topic_messages": schemas.MESSAGE,
    "stored_requests": schemas.STORED_REQUEST,
    "stored_alerts": schemas.STORED_ALERT,
    "source_csv_lines": schemas.ARCHIVED_LINE,
    "request_documents": schemas.DOCUMENT,
    "address_reviews": schemas.ADDRESS_REVIEW,
    "network_blocks": schemas.NETWORK_BLOCK,
}
# Maps each store to its underlying processor table: (table name, schema, time column).
_PROCESSOR_TABLES = {
    "stored_requests": ("requests", schemas.REQUEST, "request_time"),
    "stored_alerts": ("alerts", schemas.ALERT, "attack_time"),
}
_GENERATION_PATTERN = re.compile(r"generation-(\d+)")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def generation_folder(root: str, generation: int) -> str:
    """Return the directory of a processor generation under `root`."""
    return f"{root.rstrip('/')}/generation-{generation}"


def latest_generation(storage: Storage, root: str) -> int:
    """Return the latest generation number under `root`, or 0 if there is none."""
    return max(
        (
            int(match[1])
            for match in map(_GENERATION_PATTERN.fullmatch, storage.names(root))
            if match
        ),
        default=0,
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, dated: bool = False
) -> DataFrame:
    """Read a table with its explicit schema. If it is missing, fail fast with the path in the error.

    If `dated`, a table partitioned by `event_date` keeps that column to allow partition pruning on time ranges.
    """
    schema = SCHEMAS[name]
    df = (
        None
        if Storage(spark).exists(table_path(data_dir, name))
        else _read_processor_table(spark, str(data_dir), name)
    )
    if df is None:
        df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(
        *schema.names, *(["event_date"] if dated and "event_date" in df.columns else [])
    )


def stored_requests(
    spark: SparkSession, data_dir: str, dated: bool = False
) -> DataFrame:
    """Read the request store used by reports."""
    return read_table(spark, data_dir, "stored_requests", dated)


def stored_alerts(spark: SparkSession, data_dir: str, dated: bool = False) -> DataFrame:
    """Read the alert store used by reports."""
    return read_table(spark, data_dir, "stored_alerts", dated)


def _read_processor_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read the processor table in `data_dir` that corresponds to `name`, or return None if there is none.

    Request and alert rows have no IDs, so a hash of their columns serves as a surrogate key. It is stable across
    compaction and breaks ties deterministically; rows that share it are exact duplicates.
    """
    storage = Storage(spark)
    if generation := latest_generation(storage, data_dir):
        data_dir = generation_folder(data_dir, generation)
    if not _GENERATION_PATTERN.fullmatch(data_dir.rstrip("/").rpartition("/")[2]):
        return None
    if name not in _PROCESSOR_TABLES:
        return (
            FolderTopic(f"{data_dir}/topic").read(spark)
            if name == "topic_messages"
            else None
        )
    table_name, schema, time_column = _PROCESSOR_TABLES[name]
    df = DatePartitionedTable(
        spark, f"{data_dir}/{table_name}", schema, time_column
    ).read()
    return df.withColumn(SCHEMAS[name].names[0], F.xxhash64(*schema.names))
