"""Replay a captured table as a stream, preserving its rows and original arrival batches."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from logweir.frames import get_time_range
from logweir.functions.times import TimeRange, epoch_day, timestamp_literal, utc_date
from logweir.sources.log_files import LogFiles, restore_log_files
from logweir.sources.storage import Storage


class DeliveryReplay:
    """Iterable that moves one batch at a time into `inbox`, ordered by `batch_number`.

    The table is scanned once regardless of the number of batches. If the directory already contains
    a replay, it resumes where that replay stopped. If no batches remain, iteration yields None
    once so that the consumer still catches up.
    """

    def __init__(self, rows: DataFrame, batch_number: Column, replay_dir: str) -> None:
        self.inbox = f"{replay_dir}/inbox"
        self._waiting = f"{replay_dir}/waiting"
        self._rows = rows
        self._storage = Storage(rows.sparkSession)
        if not self._storage.exists(self.inbox):
            rows.withColumn("delivery", batch_number.cast("long")).write.partitionBy(
                "delivery"
            ).parquet(self._waiting)
            self._storage.make_folder(self.inbox)

    def read_stream(self) -> DataFrame:
        """Return a streaming DataFrame of the replayed rows."""
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def __iter__(self) -> Iterator[int | None]:
        batch_numbers = sorted(
            int(name.partition("=")[2]) for name in self._storage.names(self._waiting)
        )
        for batch_number in batch_numbers:
            self._storage.rename(
                f"{self._waiting}/delivery={batch_number}",
                f"{self.inbox}/{batch_number}",
            )
            yield batch_number
        if not batch_numbers:
            yield None


def release_files(
    archive: DataFrame, replay_dir: str, num_batches: int = 2
) -> Iterator[LogFiles]:
    """Restore log files from an archive of lines and move them into a watched directory, one batch per iteration."""
    storage = Storage(archive.sparkSession)
    staging_dir = f"{replay_dir}/waiting"
    source = LogFiles(f"{replay_dir}/inbox", in_parts=True)
    if not storage.exists(source.path):
        restore_log_files(archive, staging_dir)
        storage.make_folder(source.path)
    names = storage.names(staging_dir)
    for batch_number in range(num_batches):
        for name in names[batch_number::num_batches]:
            storage.rename(f"{staging_dir}/{name}", f"{source.path}/{name}")
        yield source


def by_date(rows: DataFrame, time_column: str) -> Column:
    """Return a batch number column with one batch per UTC date."""
    return epoch_day(rows[time_column])


def in_halves(rows: DataFrame, time_column: str) -> Column:
    """Return a column that splits `rows` into two chronological batches at the midpoint of their time range."""
    time_range = get_time_range(rows, time_column) or TimeRange(0, 0)
    return rows[time_column] > timestamp_literal(
        (time_range.start + time_range.end) // 2
    )


def get_broker_date_ranges(messages: DataFrame) -> dict[str, TimeRange]:
    """Return the time range of each distinct UTC broker date, in order, for jobs that process daily batches."""
    dates = messages.select(utc_date("broker_time")).distinct().collect()
    return {
        str(date): TimeRange.of(f"{date}T00:00", f"{date}T23:59:59.999999")
        for (date,) in sorted(dates)
    }
