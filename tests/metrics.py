"""Capture Spark task metrics for a block of code using a dedicated event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    """Metrics for one completed task."""

    rows_written: int
    rows_shuffled: int
    memory_bytes: int
    rows_read: int
    bytes_shuffled: int


@contextmanager
def tasks_run(spark) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the metrics of every task run inside the block."""
    jvm = spark.sparkContext._jvm
    sc = spark.sparkContext._jsc.sc()
    tasks = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield tasks
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "work").read_bytes().splitlines()):
            if metrics := event.get("Task Metrics"):
                task = Task(
                    rows_written=metrics["Output Metrics"]["Records Written"],
                    rows_shuffled=metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ],
                    memory_bytes=metrics["Peak Execution Memory"],
                    rows_read=metrics["Input Metrics"]["Records Read"],
                    bytes_shuffled=metrics["Shuffle Write Metrics"][
                        "Shuffle Bytes Written"
                    ],
                )
                tasks.append(task)
