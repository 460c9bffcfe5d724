"""Access logs stored as text files, with batch and streaming readers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.text import decode_utf8
from logweir.session import job_settings
from logweir.sources.storage import Storage

LINES_PER_PART = 250_000


@dataclass(frozen=True)
class LogFiles:
    """UTF-8 log files at a path or glob, plain or compressed. Output columns are `file_name, line`.

    With `in_parts`, each log is a `file_name=<name>` partition of part files, as written by `restore_log_files`.
    """

    path: str
    in_parts: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all lines as a batch. Raises FileNotFoundError if the path matches nothing."""
        return self._lines(spark, spark.read)

    def read_stream(
        self, spark: SparkSession, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Stream lines from files as they arrive, reading each file once. Files must be added atomically."""
        reader = spark.readStream
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return self._lines(spark, reader)

    def _lines(self, spark: SparkSession, reader) -> DataFrame:
        Storage(spark).require(self.path, "log files")
        if self.in_parts:
            reader = reader.schema("value string, file_name string")
            file_name = F.coalesce("file_name", F.lit(""))
        else:
            reader = reader.option("recursiveFileLookup", True)
            file_name = F.col("_metadata.file_name")
        with job_settings(spark):
            lines_df = reader.text(self.path)
        return lines_df.select(
            file_name.alias("file_name"), decode_utf8(F.col("value")).alias("line")
        )


def restore_log_files(
    archive_df: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> LogFiles:
    """Restore log files from archived lines (`file_name, line_no, line`), preserving content and line order.

    Large files are split into parts that are written in parallel.
    """
    (
        archive_df.repartition("file_name", F.floor(F.col("line_no") / lines_per_part))
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", _bom_safe_line())
        .write.partitionBy("file_name")
        .text(output_dir)
    )
    return LogFiles(output_dir, in_parts=True)


def dump_lines(archive_df: DataFrame, output_dir: str) -> LogFiles:
    """Write archived lines to text files without a shuffle, for readers that do not need the source file names."""
    archive_df.select(_bom_safe_line()).write.text(output_dir)
    return LogFiles(output_dir)


def _bom_safe_line() -> Column:
    """Prepend a newline to `line` if it starts with a byte order mark, which readers strip at the start of a file."""
    line = F.col("line")
    return (
        F.when(line.startswith("\ufeff"), F.concat(F.lit("\n"), line))
        .otherwise(line)
        .alias("line")
    )
