"""Message topics: a Kafka topic, or a file-backed substitute for running without a broker.

Both are read as `partition_id, msg_offset, broker_time, payload`, from the earliest offset. The result of
`end` is JSON-serializable and can be passed as `start` to read only later messages.
"""

import time
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweir.schemas import MESSAGE
from logweir.sources.connectors import require_connector
from logweir.sources.storage import Storage

# Producer settings: gzip-compressed 64 KiB batches, a 25 ms linger and a 10 s delivery timeout.
PRODUCER_OPTIONS = {
    "kafka.compression.type": "gzip",
    "kafka.linger.ms": "25",
    "kafka.batch.size": "65536",
    "kafka.delivery.timeout.ms": "10000",
    "kafka.request.timeout.ms": "5000",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    max_messages_per_batch: int | None = None
    start: int | None = None

    def end(self, spark: SparkSession) -> int:
        """Return the current time in epoch milliseconds, which the broker resolves to offsets without a scan."""
        return time.time_ns() // 1_000_000

    def reader_options(self, parallelism: int) -> dict[str, str]:
        """Return the Kafka source options. `minPartitions` uses all cores even if the topic has few partitions."""
        timestamp_options = {
            "startingTimestamp": str(self.start),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "minPartitions": str(parallelism),
            **(
                {"startingOffsets": "earliest"}
                if self.start is None
                else timestamp_options
            ),
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the topic as a batch."""
        _require_kafka(spark)
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and new messages as a stream."""
        _require_kafka(spark)
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, payloads: DataFrame) -> int:
        """Publish each `payload` without a key and return the message count. A delivery error fails the job."""
        _require_kafka(payloads.sparkSession)
        metrics = Observation()
        records = payloads.select(F.col("payload").alias("value")).observe(
            metrics, F.count("*").alias("messages")
        )
        records.write.format("kafka").options(**self.writer_options()).save()
        return metrics.get["messages"]


def _require_kafka(spark: SparkSession) -> None:
    require_connector(
        spark, "kafka", f"org.apache.spark:spark-sql-kafka-0-10_2.13:{spark.version}"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the message schema."""
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for one producer at a time. Can also read a single capture file."""

    path: str
    partitions: int = 3
    start: Sequence[tuple[int, int]] | None = None

    def end(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Return `(partition, next offset)` for each non-empty partition."""
        if not Storage(spark).names(self.path):
            return []
        by_partition = replace(self, start=None).read(spark).groupBy("partition_id")
        return sorted(map(tuple, by_partition.agg(F.max("msg_offset") + 1).collect()))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the topic as a batch."""
        return self._from_start(
            spark.read.schema(MESSAGE).parquet(self.path, recursiveFileLookup=True)
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and new messages as a stream. Each micro-batch includes all available messages."""
        # The file source accepts a single file only if its path is a glob.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        reader = spark.readStream.schema(MESSAGE)
        return self._from_start(
            reader.parquet(f"{parent}{separator}{{{name}}}", recursiveFileLookup=True)
        )

    def publish(self, payloads: DataFrame) -> int:
        """Publish payloads round-robin across partitions with contiguous offsets, and return the message count.

        The first pass counts rows per task. If the input has grown by the second pass, nothing is published.
        """
        end_offsets = self.end(payloads.sparkSession)
        next_seq = max(
            (
                (offset - 1) * self.partitions + partition + 1
                for partition, offset in end_offsets
            ),
            default=0,
        )
        tagged_df = payloads.select("payload", F.spark_partition_id().alias("task"))
        row_counts = Counter(dict(tagged_df.groupBy("task").count().collect()))
        bounds = accumulate(
            (row_counts[task] for task in range(max(row_counts, default=0) + 1)),
            initial=next_seq,
        )
        bounds = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<long>")
        # The lower 33 bits of this ID are the row index within the task.
        row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        numbered_df = tagged_df.withColumn("number", F.get(bounds, "task") + row_index)
        in_bounds = F.col("number") < F.get(bounds, F.col("task") + 1)
        partition = F.when(in_bounds, F.col("number") % self.partitions)
        metadata_columns = {
            "partition_id": partition.otherwise(
                F.raise_error("the input changed while it was being published")
            ),
            "msg_offset": F.expr(f"number div {self.partitions}"),
            "broker_time": F.current_timestamp(),
        }
        self.restore(numbered_df.withColumns(metadata_columns))
        return row_counts.total()

    def restore(self, messages: DataFrame) -> None:
        """Append captured messages, preserving their partitions, offsets and timestamps."""
        messages.select(*MESSAGE.names).write.parquet(
            self.path, mode="append", compression="snappy"
        )

    def _from_start(self, messages: DataFrame) -> DataFrame:
        if not self.start:
            return messages
        partitions, offsets = (
            F.lit(list(values)).cast("array<long>") for values in zip(*self.start)
        )
        start_offset = F.map_from_arrays(partitions, offsets)[F.col("partition_id")]
        return messages.filter(
            start_offset.isNull() | (F.col("msg_offset") >= start_offset)
        )


Topic = KafkaTopic | FolderTopic
