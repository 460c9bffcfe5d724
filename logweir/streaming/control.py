"""Helpers to start, await and stop a group of concurrent streaming queries."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir.session import JOB_SETTINGS, is_local, job_settings, unless_set
from logweir.sources.storage import Storage

_POLL_SECONDS = 1
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Merge sessions locally before the shuffle. Otherwise all requests from one IP are shuffled to a single task.
LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# Processing a backlog opens all its windows at once, so state can far exceed the executor heap size.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state partition preallocates tens of megabytes of local disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# On a mounted disk a plain rename is atomic, and the default manager spawns several processes per file.
FILESYSTEM_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}
# By default Spark filters late rows using the previous batch's watermark, so results would depend on
# whether a no-data batch ran in between. Only queries with multiple stateful operators need that default.
SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def stream_settings(spark: SparkSession, checkpoint_dir: str) -> dict[str, str]:
    """Return the default streaming query settings, used where the session does not set its own."""
    # Each state partition writes files in every batch, so use only one partition per core in local mode.
    local_mode_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return {
        **JOB_SETTINGS,
        **LOCAL_SESSION_MERGE_CONF,
        **ROCKSDB_STATE_STORE_CONF,
        **(local_mode_conf if is_local(spark) else {}),
        **(
            FILESYSTEM_CHECKPOINT_CONF
            if Storage(spark).is_mounted(checkpoint_dir)
            else {}
        ),
    }


def start_queries(
    spark: SparkSession,
    checkpoint_dir: str,
    writers: Mapping[str, DataStreamWriter],
    trigger_seconds: int | None = None,
    multi_stateful: Collection[str] = (),
) -> dict[str, StreamingQuery]:
    """Start or resume each writer with its own checkpoint under `checkpoint_dir`.

    Queries stop after processing all available data, unless `trigger_seconds` sets a processing-time trigger.
    `multi_stateful` names the writers that have multiple stateful operators.
    """
    trigger = (
        {"availableNow": True}
        if trigger_seconds is None
        else {"processingTime": f"{trigger_seconds} seconds"}
    )
    queries: dict[str, StreamingQuery] = {}
    try:
        with unless_set(spark, stream_settings(spark, checkpoint_dir)):
            for name, writer in writers.items():
                with unless_set(
                    spark, {} if name in multi_stateful else SINGLE_WATERMARK_CONF
                ):
                    queries[name] = (
                        writer.trigger(**trigger)
                        .option("checkpointLocation", f"{checkpoint_dir}/{name}")
                        .start()
                    )
    except BaseException:
        stop_all(queries.values())
        raise
    return queries


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        stop_all(running)


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    """Stop the queries that are still active, keeping their checkpoints."""
    for query in queries:
        if query.isActive:
            query.stop()


def catch_up(
    spark: SparkSession, checkpoint_dir: str, **writers: DataStreamWriter
) -> None:
    """Run the writers on all data that has arrived since their last checkpoint, then stop."""
    with job_settings(spark):
        await_queries(start_queries(spark, checkpoint_dir, writers).values())
