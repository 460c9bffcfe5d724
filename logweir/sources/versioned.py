"""A Parquet table with atomic, idempotent commits.

Overwriting Parquet in place loses rows if the job fails midway. Instead, every change is written to a new
folder and committed by publishing a small JSON version file that lists the active folders. The same file
records the committed batch IDs, so replayed batches can be detected.
"""

import json
import time
import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from logweir.frames import conform_to_schema, create_empty_df
from logweir.functions.times import utc_date
from logweir.schemas import STRING, schema
from logweir.session import job_settings, unless_set
from logweir.sources.scratch import cached
from logweir.sources.storage import ManagedFile, OwnFolder, Storage, DiskUsage

NO_PARTITION = "none"
SMALL_FILE_BYTES = 16 * 2**20
# Maximum files per partition in one write, unless the data volume requires more.
WRITERS_PER_PARTITION = 4
MERGE_FAN_IN = 16
KEPT_VERSIONS = 8
# How long a stream retains files replaced by compaction, so that in-flight reads can finish.
READ_GRACE_SECONDS = 3_600
# Let each task write to this many partitions concurrently. By default it buffers and sorts all its rows first.
_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Partition for the rows excluded by `copy_except`. It is never committed.
_SET_ASIDE = "aside"


class WriteConflict(RuntimeError):
    """A commit conflicted with a concurrent writer. The table is consistent and the write can be retried."""


@dataclass(frozen=True)
class BatchId:
    """Identifies an input batch. Numbers must increase within a source, like streaming batch IDs."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """A table snapshot: its active folders, committed batch IDs, writer metadata and schema."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    deliveries: dict[str, int] = field(default_factory=dict)
    notes: dict[str, int | None] = field(default_factory=dict)
    columns: str | None = None

    def holds(self, batch_id: BatchId | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id is not None and batch_id.number <= self.deliveries.get(
            batch_id.source, -1
        )

    def folders_of(self, partitions: Collection[str]) -> list[str]:
        """Return the active folders in the given partitions."""
        return [folder for folder in self.folders if partition_of(folder) in partitions]


def partition_of(folder: str) -> str:
    """Extract the partition value from a data folder path."""
    return folder.rpartition("=")[2]


class VersionedTable:
    """A versioned table at `path`, optionally partitioned by a date derived from its columns.

    Merges require a single writer per table. Appends can run concurrently with compaction. If two
    writers rewrite the same rows, the later commit fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._partitioned = partition is not None
        self._partition = F.coalesce(
            F.lit(partition).cast("string"), F.lit(NO_PARTITION)
        ).alias("part")
        self._storage = Storage(spark)
        self._own_versions: deque[ManagedFile] = deque()
        self._own_data: dict[str, OwnFolder] = {}
        self._unused_since: dict[str, float] = {}
        self._sizes: dict[str, DiskUsage] = {}

    def create(self) -> None:
        """Create an empty table with this schema if it does not exist."""
        if not self._latest_number():
            self._commit([], (), None, {})

    def version(self) -> Version:
        """Return the current version, or an empty one if nothing has been committed."""
        number = self._latest_number()
        return (
            Version(**json.loads(self._storage.read_text(self._version_file(number))))
            if number
            else Version()
        )

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given folders, or of the current version. Later commits are not visible."""
        return self._scan(folders).select(*self.columns.names)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. Writes appear atomically, but retries and compaction produce duplicates."""
        self._storage.make_folder(f"{self.path}/data")
        reader = self.spark.readStream.schema(self.columns).option(
            "ignoreMissingFiles", True
        )
        return reader.parquet(f"{self.path}/data", recursiveFileLookup=True)

    def usage(self, folder: str) -> DiskUsage:
        """Return the count and total size of the data files in an active folder."""
        return self._sizes.get(folder) or self._storage.usage(f"{self.path}/{folder}")

    def append(
        self,
        rows: DataFrame | None,
        batch_id: BatchId | None = None,
        **metadata: int | None,
    ) -> None:
        """Append `rows`, if any, and record `metadata` in the same commit. Skip batches already committed."""
        if not self.version().holds(batch_id):
            self._commit(
                [] if rows is None else self._write(rows), (), batch_id, metadata
            )

    def take_batch(
        self, rows: DataFrame, batch_id: BatchId, **metadata: int | None
    ) -> None:
        """Append a micro-batch idempotently, then compact small files as needed."""
        if self.version().holds(batch_id):
            # A retried batch must still be evaluated, or the query's state would not be committed.
            rows.write.format("noop").mode("append").save()
        else:
            self._commit(self._write(rows), (), batch_id, metadata)
            self.tidy()

    def copy_except(
        self, rows: DataFrame, is_excluded: Column
    ) -> tuple[list[str], DataFrame]:
        """Copy this table's `rows` except where `is_excluded`. Return the folders for `replace` and the excluded rows.

        The input is already partitioned, so a single scan writes both outputs without a shuffle. The excluded
        rows remain readable until the next `vacuum`.
        """
        partition_col = (
            F.when(is_excluded, _SET_ASIDE).otherwise(self._partition).alias("part")
        )
        new_folders = self._save(rows.select(*self.columns.names, partition_col))
        excluded_folders = [
            folder for folder in new_folders if partition_of(folder) == _SET_ASIDE
        ]
        return [
            folder for folder in new_folders if folder not in excluded_folders
        ], self.read(excluded_folders)

    def replace(
        self,
        folders: Collection[str],
        rows: DataFrame | None,
        batch_id: BatchId | None = None,
        carried: Collection[str] = (),
    ) -> None:
        """Replace the given active folders with `rows`, if any, and the `carried` folders from `copy_except`."""
        new_folders = [] if rows is None else self._write(rows, writers=1)
        self._commit([*new_folders, *carried], folders, batch_id, {})

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: BatchId | None = None,
    ) -> None:
        """Rewrite the partitions affected by `updates` as `merge_fn(existing, updates)`, once per batch ID."""
        version = self.version()
        if version.holds(batch_id):
            return
        if not (version.folders and self._partitioned):
            self.replace(
                version.folders, merge_fn(self.read(version.folders), updates), batch_id
            )
            return
        with cached(updates):
            affected = version.folders_of(
                {
                    row.part
                    for row in updates.select(self._partition).distinct().collect()
                }
            )
            self.replace(affected, merge_fn(self.read(affected), updates), batch_id)

    def tidy(
        self,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        small_file_bytes: float = SMALL_FILE_BYTES,
    ) -> None:
        """Compact small files in partitions with at least `MERGE_FAN_IN` similarly sized folders of them.

        Size-tiered compaction rewrites each row only a few times, however many appends follow.
        """
        folders = self.version().folders
        counts = Counter(map(partition_of, folders))
        self._sizes = {
            folder: self.usage(folder)
            for folder in folders
            if counts[partition_of(folder)] >= MERGE_FAN_IN
        }
        tiers = defaultdict(list)
        for folder, size in self._sizes.items():
            if size.bytes < small_file_bytes * size.files:
                tiers[partition_of(folder), size.bytes.bit_length() // 4].append(folder)
        if to_compact := [
            folder
            for tier in tiers.values()
            if len(tier) >= MERGE_FAN_IN
            for folder in tier
        ]:
            with suppress(WriteConflict):
                self.replace(to_compact, merge_fn(self.read(to_compact)))
            self.vacuum(READ_GRACE_SECONDS)

    def vacuum(self, grace_seconds: float = 0) -> None:
        """Delete data written by this instance that has been unreferenced for at least `grace_seconds`.

        This invalidates DataFrames read from earlier versions. Data written by other runs is not deleted;
        use `superseded` to list it.
        """
        now = time.monotonic()
        active_folders = set(self.version().folders)
        for folder in self._own_data.keys() - active_folders:
            if now - self._unused_since.setdefault(folder, now) >= grace_seconds:
                del self._unused_since[folder]
                self._own_data.pop(folder).remove_part(folder.rpartition("/")[2])

    def superseded(self) -> list[str]:
        """List unreferenced data folders, including those pending commit, and expired version files."""
        write_dirs = (
            f"data/{name}" for name in self._storage.names(f"{self.path}/data")
        )
        all_folders = {
            f"{name}/{part}"
            for name in write_dirs
            for part in self._storage.names(f"{self.path}/{name}")
        }
        expired = [
            f"versions/{name}"
            for name in self._storage.names(f"{self.path}/versions")[:-KEPT_VERSIONS]
        ]
        return sorted(all_folders - set(self.version().folders)) + expired

    def _scan(self, folders: Collection[str] | None) -> DataFrame:
        paths = [
            f"{self.path}/{folder}"
            for folder in (self.version().folders if folders is None else folders)
        ]
        read_schema = schema(self.columns, write=STRING, part=STRING)
        if not paths:
            return create_empty_df(self.spark, read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", f"{self.path}/data")
            .parquet(*paths)
        )

    def _latest_number(self) -> int:
        return int(
            (self._storage.last_name(f"{self.path}/versions") or "0").partition(".")[0]
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(rows, self.columns).select("*", self._partition)

    def _write(
        self, rows: DataFrame, writers: int = WRITERS_PER_PARTITION
    ) -> list[str]:
        """Write to a new folder. Rebalancing makes the file count depend on data volume, not on input tasks."""
        salted_df = self._with_partition(rows).withColumn(
            "writer", F.expr(f"spark_partition_id() % {writers}")
        )
        return self._save(salted_df.hint("rebalance", "part", "writer").drop("writer"))

    def _save(self, rows: DataFrame) -> list[str]:
        name = f"write={uuid.uuid4().hex}"
        folder = OwnFolder(self._storage, f"{self.path}/staging/{name}")
        with job_settings(rows.sparkSession), unless_set(
            rows.sparkSession, _OPEN_FILES
        ):
            rows.write.partitionBy("part").parquet(folder.path, mode="append")
        new_folders = [
            f"data/{name}/{part}" for part in self._storage.names(folder.path)
        ]
        if new_folders:
            folder.move_into(f"{self.path}/data")
            self._own_data |= dict.fromkeys(new_folders, folder)
        else:
            folder.remove()
        return new_folders

    def _commit(
        self,
        added: list[str],
        removed: Collection[str],
        batch_id: BatchId | None,
        metadata: dict,
    ) -> None:
        removed = set(removed)
        while not (current := self.version()).holds(batch_id):
            if not removed <= set(current.folders):
                raise WriteConflict(
                    f"another writer replaced the same rows of {self.path}"
                )
            next_version = Version(
                current.number + 1,
                [folder for folder in current.folders if folder not in removed] + added,
                current.deliveries
                | ({batch_id.source: batch_id.number} if batch_id else {}),
                current.notes | metadata,
                self.columns.simpleString(),
            )
            with suppress(FileExistsError):
                return self._publish(next_version)

    def _publish(self, version: Version) -> None:
        version_file = ManagedFile(
            self._storage,
            self._version_file(version.number),
            json.dumps(asdict(version)),
        )
        self._own_versions.append(version_file)
        if self._latest_number() >= version.number + KEPT_VERSIONS:
            # The version number may have been available only because its file was pruned while this writer stalled.
            raise WriteConflict(f"another writer overtook this commit to {self.path}")
        if len(self._own_versions) > KEPT_VERSIONS:
            self._own_versions.popleft().remove()


class DatePartitionedTable(VersionedTable):
    """A streaming sink table partitioned by `event_date`, the UTC date of `time_column`."""

    def __init__(
        self, spark: SparkSession, path: str, columns: StructType, time_column: str
    ):
        super().__init__(spark, path, columns, utc_date(time_column))

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the rows with `event_date`, which supports partition pruning. Fail if the table does not exist."""
        self._storage.require(self.path, "table")
        return self._scan(folders).select(
            *self.columns.names, F.col("part").try_cast("date").alias("event_date")
        )


def foreach_batch_writer(
    stream: DataFrame, batch_fn: Callable[[DataFrame, BatchId], None]
) -> DataStreamWriter:
    """Return a writer that calls `batch_fn` with each micro-batch and a `BatchId` that is stable across retries.

    The `BatchId` includes the query ID, which is stored in the checkpoint. A query restarted with a new
    checkpoint directory is therefore a new source, and its batch 0 is not mistaken for a replay.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_fn(batch_df, BatchId(f"stream-{query_id}", batch_id))

    return stream.writeStream.foreachBatch(process_batch)
