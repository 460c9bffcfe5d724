"""Source CSV exports of the requests expected in the request store.

Records have the string columns `ip, time, method, target, status`. `malformed` holds the raw line of a record
with too few or too many fields, and is null otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.evaluation import evaluate_once
from logweir.schemas import SOURCE_RECORD, STRING, schema
from logweir.session import job_settings
from logweir.sources.datasets import read_table
from logweir.sources.scratch import temporary_folder
from logweir.sources.storage import Storage

_RECORD_SCHEMA = schema(SOURCE_RECORD, malformed=STRING)
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}
_HEADER_LINE_NO = 1


def read_exports(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read CSV files at a path or glob, one record per line, even if malformed. Skip lines of only spaces and tabs."""
    Storage(spark).require(path, "source CSV files")
    with job_settings(spark):
        records_df = (
            spark.read.schema(_RECORD_SCHEMA)
            .options(**_CSV_OPTIONS)
            .csv(path, header=header, recursiveFileLookup=True)
        )
        lines_df = spark.read.text(path, recursiveFileLookup=True).toDF("malformed")
    # Recover lines of control characters (such as NULs left by a crash), which the CSV reader also skips.
    skipped_df = lines_df.filter(
        (F.col("malformed") < "!")
        & F.col("malformed").rlike(r"^[ \t]*+[\x00-\x20]++\z")
    )
    return records_df.unionByName(skipped_df, allowMissingColumns=True)


def record_lines(archive_df: DataFrame) -> DataFrame:
    """Filter headers and blank lines out of the archived CSV lines."""
    is_blank = F.col("line").rlike(r"^[ \t]*\z")
    return archive_df.filter((F.col("line_no") != _HEADER_LINE_NO) & ~is_blank)


def parse_archived_exports(archive_df: DataFrame) -> DataFrame:
    """Parse archived CSV lines into the same records that `read_exports` returns for the original files."""
    record = F.from_csv("line", _RECORD_SCHEMA.simpleString(), _CSV_OPTIONS)
    return (
        record_lines(archive_df)
        .select(evaluate_once(record).alias("record"))
        .select("record.*")
    )


def restore_exports(archive_df: DataFrame, output_dir: str) -> str:
    """Write archived CSV lines back to files without a shuffle: one file per task, each with a header."""
    # The lower 33 bits of this ID are the row index within the partition.
    is_first_row = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    header = F.when(is_first_row, ",".join(SOURCE_RECORD.names))
    lines_df = archive_df.filter(F.col("line_no") != _HEADER_LINE_NO).select(
        F.concat_ws("\n", header, "line")
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(output_dir)
    return output_dir


def load_source_records(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Load records from `csv_path` if given; otherwise restore the exports archived in `data_dir` and read those."""
    if not csv_path:
        archive_df = read_table(spark, data_dir, "source_csv_lines")
        csv_path = restore_exports(
            archive_df, f"{temporary_folder(spark, 'exports')}/files"
        )
    return read_exports(spark, csv_path)
