"""Append-only Parquet tables with fixed schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from logweir.frames import conform_to_schema
from logweir.functions.times import utc_date
from logweir.schemas import DATE, REQUEST, schema
from logweir.session import job_settings
from logweir.sources.storage import Storage

# Spark's directory names for the file sink's metadata log and for the null-date partition.
_STREAM_METADATA_DIR = "_spark_metadata"
_NULL_DATE_PARTITION = "event_date=__HIVE_DEFAULT_PARTITION__"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back. Fail if the path already exists."""
    with job_settings(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files with a fixed schema.

    If `time_column` is set, the table is partitioned by `event_date`, the UTC date of that column. Write
    either with `append` and `hand_over` or with a single streaming query: readers of a streaming sink see
    only the files in its metadata log, which is what provides the exactly-once guarantee.
    """

    spark: SparkSession
    path: str
    columns: StructType
    time_column: str | None = None

    def read(self) -> DataFrame:
        """Read all rows, including `event_date` if the table is partitioned."""
        return self.spark.read.schema(self._stored_columns).parquet(self.path)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream, processing each file once as it appears."""
        return self.spark.readStream.schema(self._stored_columns).parquet(self.path)

    def is_streamed(self) -> bool:
        """Return whether a streaming query has written to the table."""
        return Storage(self.spark).exists(f"{self.path}/{_STREAM_METADATA_DIR}")

    def append(self, df: DataFrame) -> None:
        """Append a batch. Rebalancing writes one file per small partition and splits large ones across tasks."""
        output_df = self._stored(df)
        rebalanced_df = (
            output_df.hint("rebalance", "event_date") if self.time_column else output_df
        )
        with job_settings(self.spark):
            rebalanced_df.write.parquet(
                self.path, mode="append", partitionBy=self._partition_columns
            )

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream with exactly-once semantics."""
        writer = (
            self._stored(df).writeStream.format("parquet").option("path", self.path)
        )
        return writer.partitionBy(self._partition_columns).outputMode("append")

    def hand_over(
        self, partitioned_table: "ParquetTable", null_date_table: "ParquetTable"
    ) -> None:
        """Move this sink's committed files to `partitioned_table`, or to `null_date_table` if their date is null.

        No data is read. Each file is moved with a single rename, so a rerun after an interruption moves only the rest.
        """
        storage = Storage(self.spark)
        committed_files = {file.rpartition("/")[2] for file in self.read().inputFiles()}
        for table in (partitioned_table, null_date_table):
            storage.make_folder(table.path)
        for date_dir in storage.names(self.path):
            target = (
                null_date_table.path
                if date_dir == _NULL_DATE_PARTITION
                else f"{partitioned_table.path}/{date_dir}"
            )
            storage.make_folder(target)
            for name in committed_files.intersection(
                storage.names(f"{self.path}/{date_dir}")
            ):
                storage.rename(f"{self.path}/{date_dir}/{name}", f"{target}/{name}")

    @property
    def _stored_columns(self) -> StructType:
        return (
            schema(self.columns, event_date=DATE) if self.time_column else self.columns
        )

    @property
    def _partition_columns(self) -> list[str]:
        return ["event_date"] if self.time_column else []

    def _stored(self, df: DataFrame) -> DataFrame:
        typed_df = conform_to_schema(df, self.columns)
        return (
            typed_df.withColumn("event_date", utc_date(self.time_column))
            if self.time_column
            else typed_df
        )


def request_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the nine-column request table, partitioned by request date."""
    return ParquetTable(spark, path, REQUEST, "request_time")
