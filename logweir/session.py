"""SparkSession creation for the CLI, and temporary configuration for existing sessions."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on. Jobs also apply them to their own writes in externally created sessions.
JOB_SETTINGS = {
    # One IP can send a third of all requests, so splitting its skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 has no statistics, which would keep time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

DEFAULTS = {
    **JOB_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("logweir").config(
        map={**DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the SQL settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def job_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to `JOB_SETTINGS` and to one file listing task per core (at least 8), not per path."""
    listing_parallelism = str(max(spark.sparkContext.defaultParallelism, 8))
    return unless_set(
        spark,
        JOB_SETTINGS
        | {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    )
