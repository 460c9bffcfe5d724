"""Cumulative metrics for streaming queries, logged after every batch."""

import logging
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

log = logging.getLogger(__name__)


@dataclass
class QueryTotals:
    """Cumulative metrics since a query started. `late` counts rows after partial aggregation per task and window."""

    batches: int = 0
    rows: int = 0
    seconds: float = 0
    late: int = 0
    last_batch: int = -1

    def __str__(self) -> str:
        rate = self.rows / max(self.seconds, 0.001)
        return f"{self.rows} rows read in {self.batches} batches ({rate:.0f} rows/s), {self.late} dropped as late"


class RunningTotals(StreamingQueryListener):
    """Accumulates batch metrics for the given queries, since Spark retains only the last 100 progress updates."""

    def __init__(self, queries: Mapping[str, StreamingQuery]) -> None:
        self.totals = {name: QueryTotals() for name in queries}
        self._queries = {query.runId: (name, query) for name, query in queries.items()}
        self._lock = threading.RLock()

    def onQueryStarted(self, event) -> None:
        """No-op: there is no progress to record yet."""

    def onQueryProgress(self, event) -> None:
        """Record the batch. On the first event, also backfill batches that finished before this listener was added."""
        if tracked_query := self._queries.get(str(event.progress.runId)):
            name, query = tracked_query
            self._record(
                name,
                [event.progress] if self.totals[name].batches else query.recentProgress,
            )

    def onQueryTerminated(self, event) -> None:
        """No-op: the final batch is reported by its own progress event."""

    def catch_up(self) -> None:
        """Record batches whose progress events have not been delivered yet."""
        for name, query in self._queries.values():
            self._record(name, query.recentProgress)

    def _record(
        self, name: str, progress_updates: list[StreamingQueryProgress]
    ) -> None:
        with self._lock:
            totals = self.totals[name]
            for progress in progress_updates:
                if (
                    progress.batchId > totals.last_batch
                    and "addBatch" in progress.durationMs
                ):
                    totals.last_batch = progress.batchId
                    totals.batches += 1
                    totals.rows += progress.numInputRows
                    totals.seconds += progress.batchDuration / 1000
                    totals.late += sum(
                        state.numRowsDroppedByWatermark
                        for state in progress.stateOperators
                    )
                    log.info("%s: %s", name, str(totals))


@contextmanager
def logged_progress(
    spark: SparkSession, queries: Mapping[str, StreamingQuery]
) -> Iterator[None]:
    """Log each query's running totals at INFO level after every batch while the context is active."""
    if not log.isEnabledFor(logging.INFO):
        yield
        return
    listener = RunningTotals(queries)
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        spark.streams.removeListener(listener)
        listener.catch_up()
