"""Work folders and lineage cuts in the shared folder named by `spark.checkpoint.dir`.

Everything kept here outlives the executor that wrote it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logweir.session import is_local, job_settings, unless_set
from logweir.sources.storage import OwnFolder, Storage
from logweir.sources.stores import save_table


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweir-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for job output. It is never cleaned up."""
    return f"{shared_root(spark)}/logweir/{prefix}-{uuid.uuid4().hex}"


def create_managed_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create a managed folder under the shared directory. It is deleted on application exit unless removed earlier."""
    folder = OwnFolder(Storage(spark), work_folder(spark, prefix))
    folder.remove_at_exit()
    return folder


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new folder from `create_managed_folder`."""
    return create_managed_folder(spark, prefix).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint and return the checkpointed DataFrame."""
    sc = rows.sparkSession.sparkContext
    root = shared_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    with job_settings(rows.sparkSession):
        return rows.checkpoint()


def materialize(rows: DataFrame, folder: OwnFolder | None = None) -> DataFrame:
    """Write `rows` to a temporary Parquet table, in `folder` if given, and return a DataFrame that reads it.

    Unlike a checkpoint, the table supports column pruning and has size statistics, so Spark
    broadcasts it in joins exactly when it is under the session's broadcast threshold. Upstream shuffle files
    are cleaned up immediately, as nothing reads them again.
    """
    with unless_set(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return save_table(
            rows,
            f"{(folder or create_managed_folder(rows.sparkSession, 'step')).path}/rows",
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
