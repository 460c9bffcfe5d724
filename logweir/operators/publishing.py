"""Publish log lines to a topic and report ingestion metrics."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.text import strip_line
from logweir.operators.parsing import normalize_lines
from logweir.operators.running import with_running_sum
from logweir.sources.scratch import checkpoint
from logweir.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Throughput:
    """The number of lines a job processed and its elapsed time."""

    lines: int
    seconds: float

    @property
    def lines_per_second(self) -> float:
        """The average processing rate."""
        return self.lines / self.seconds if self.seconds > 0 else 0.0

    def __str__(self) -> str:
        return f"{self.lines} lines in {self.seconds:.2f} s ({self.lines_per_second:.0f} lines/s)"


def publish_lines(lines: DataFrame, topic: Topic) -> Throughput:
    """Publish each non-blank line, trimmed but otherwise unchanged, as one UTF-8 message."""
    payloads = normalize_lines(lines).select(
        F.col("line").cast("binary").alias("payload")
    )
    start_time = time.monotonic()
    throughput = Throughput(topic.publish(payloads), time.monotonic() - start_time)
    log.info("published %s", throughput)
    return throughput


def ingest_progress(lines: DataFrame) -> tuple[DataFrame, Throughput]:
    """Return per-file ingestion metrics and the overall throughput.

    The metrics are lines read, lines sent, bytes sent and cumulative lines sent in file name order.
    """
    size = F.col("size")
    line_sizes = lines.select(
        "file_name", F.octet_length(strip_line(F.col("line"))).alias("size")
    )
    file_stats = line_sizes.groupBy("file_name").agg(
        F.count("*").alias("lines_read"),
        F.count_if(size > 0).alias("lines_sent"),
        F.sum(size).alias("bytes_sent"),
    )
    start_time = time.monotonic()
    # Range boundaries are sampled, so checkpoint to keep the partition IDs stable across both uses.
    partitioned = checkpoint(
        file_stats.repartitionByRange("file_name").withColumn(
            "name_range", F.spark_partition_id()
        )
    )
    throughput = Throughput(
        partitioned.agg(F.sum("lines_sent")).first()[0] or 0,
        time.monotonic() - start_time,
    )
    log.info("accounted for %s", throughput)
    progress = with_running_sum(
        partitioned,
        "cumulative_sent",
        "lines_sent",
        order="file_name",
        block=F.col("name_range"),
    )
    return progress.drop("name_range"), throughput
