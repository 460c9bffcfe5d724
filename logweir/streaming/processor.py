"""Stream processor that reads one topic and writes to the request table, the alert table and any additional sinks."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir.operators.alerts import ALERT_KEY
from logweir.operators.floods import DEFAULT_RULE, FloodRule
from logweir.schemas import MESSAGE_ID
from logweir.session import is_local
from logweir.settings import Settings
from logweir.sources.datasets import generation_folder, latest_generation
from logweir.sources.scratch import shared_root
from logweir.sources.search_index import SearchIndex
from logweir.sources.storage import OwnFolder, Storage
from logweir.sources.stores import ParquetTable
from logweir.sources.topics import FolderTopic, KafkaTopic, Topic
from logweir.sources.versioned import VersionedTable
from logweir.streaming import alerting, sinks
from logweir.streaming.control import await_queries, start_queries, stop_all
from logweir.streaming.progress import logged_progress
from logweir.streaming.sinks import MessageFeed, Sink, Store

log = logging.getLogger(__name__)


class Processor:
    """Runs sinks concurrently on one topic: by default requests, alerts and the quarantine for future-dated requests.

    Flood detection and every other sink run as separate queries with their own checkpoints, so they recover
    independently and late requests reach the request table even when detection drops them. All data and
    checkpoints live in directories named after the current generation, which `reset` replaces as a whole.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings | None = None,
        rule: FloodRule = DEFAULT_RULE,
        outputs: Sequence[Sink] = (),
    ) -> None:
        self.spark, self.rule = spark, rule
        self.settings = settings or Settings.from_environment()
        self.outputs = list(outputs) or standard_sinks(self.settings)
        self.home = self.settings.home or default_home(spark)
        self._storage = Storage(spark)
        self._queries: list[StreamingQuery] = []
        self._feed: MessageFeed | None = None
        self._tables: dict[str, VersionedTable] = {}
        self._own_folders: list[OwnFolder] = []
        self.generation = latest_generation(self._storage, self.home)
        if not self.generation:
            self._begin_generation(1)

    @property
    def tables_folder(self) -> str:
        """The directory containing each sink's table."""
        return self._folder(self.settings.tables_path)

    @property
    def progress_folder(self) -> str:
        """The directory containing each sink's checkpoint."""
        return f"{self._folder(self.settings.progress_path)}/progress"

    @property
    def topic(self) -> Topic:
        """The message source. For an external topic, messages from before the last reset are skipped."""
        settings = self.settings
        start_file = self._topic_start_file
        start = (
            json.loads(self._storage.read_text(start_file))
            if self._storage.exists(start_file)
            else None
        )
        if settings.brokers:
            return KafkaTopic(
                settings.brokers, settings.topic, settings.max_messages_per_batch, start
            )
        return FolderTopic(
            settings.topic_path or f"{self._folder()}/topic", start=start
        )

    @property
    def requests(self) -> Store:
        """The store for cleaned requests."""
        return self.store(sinks.requests())

    @property
    def alerts(self) -> Store:
        """The store for alerts."""
        return self.store(sinks.alerts())

    def store(self, sink: Sink) -> Store:
        """Return the sink's table, or a search index for requests and alerts if a search cluster is configured.

        After a reset, index names are suffixed with the generation number.
        """
        settings = self.settings
        # A table instance only prunes its own writes, so reuse it across restarts.
        if sink.name not in self._tables:
            self._tables[sink.name] = sink.table(
                self.spark, f"{self.tables_folder}/{sink.name}"
            )
        table = self._tables[sink.name]
        indexes = {
            "requests": (settings.request_index, MESSAGE_ID.names),
            "alerts": (settings.alert_index, ALERT_KEY),
        }
        if not (settings.search_nodes and sink.name in indexes):
            return table
        index, id_columns = indexes[sink.name]
        name = index if self.generation == 1 else f"{index}-{self.generation}"
        return SearchIndex(
            self.spark,
            settings.search_nodes,
            settings.search_port,
            name,
            table.columns,
            id_columns,
        )

    def rows(self, sink: Sink) -> DataFrame:
        """Return all rows the sink has written so far."""
        store = self.store(sink)
        return store.read().select(*store.columns.names)

    def start(self, follow: bool = False) -> dict[str, StreamingQuery]:
        """Start all sinks. Queries stop after processing the available data unless `follow` is set."""
        if self._feed is None:
            self._feed = MessageFeed(
                self.topic.read_stream(self.spark),
                self.rule,
                self.settings.max_clock_lead_seconds,
            )
        if self.settings.search_nodes:
            self.requests.require_connector()
        for store in map(self.store, self.outputs):
            if isinstance(store, VersionedTable):
                self._storage.make_folder(store.path)
        writers = {
            sink.name: sink.writer(self._feed, self.store(sink))
            for sink in self.outputs
            if sink.writer
        }
        if detection_stores := {
            sink.name: self.store(sink) for sink in self.outputs if not sink.writer
        }:
            writers = {
                "alerts": sinks.flood_detection_writer(
                    self._feed, **{"alerts": self.alerts} | detection_stores
                )
            } | writers
        return self._start(writers, follow)

    def run(self, follow: bool = False) -> None:
        """Start and await all sinks, logging totals after each batch. If one fails, stop the rest and raise its error."""
        queries = self.start(follow)
        with logged_progress(self.spark, queries):
            await_queries(queries.values())

    def notify(
        self, cooldown_seconds: int = alerting.COOLDOWN_SECONDS, follow: bool = False
    ) -> DataFrame:
        """Throttle stored alerts to at most one notification per IP address and cooldown, and return all notifications.

        This is not a sink because Spark allows custom stateful operators only before an aggregation, not after it.
        """
        if not isinstance(self.alerts, VersionedTable):
            raise ValueError(
                "notices are made from the alert table, and these alerts go to a search index"
            )
        table = ParquetTable(
            self.spark,
            f"{self.tables_folder}/notifications",
            alerting.NOTIFICATION_SCHEMA,
        )
        notifications = alerting.notifications(
            self.alerts.read_stream(), cooldown_seconds
        )
        await_queries(
            self._start(
                {"notifications": table.stream_writer(notifications)}, follow
            ).values()
        )
        return table.read()

    def stop(self) -> None:
        """Stop all sinks. The next start resumes from their checkpoints."""
        stop_all(self._queries)

    def reset(self) -> None:
        """Stop all sinks and begin a new generation with no messages, empty tables and no checkpoints.

        The old generation is deleted if this instance created it. One from an earlier run is left in place
        for its owner to remove. Kafka topics, search indexes and `topic_path` are never modified: the new
        generation reads from the current end of the topic and writes to its own indexes.
        """
        self.stop()
        topic_end = (
            self.topic.end(self.spark)
            if self.settings.brokers or self.settings.topic_path
            else None
        )
        next_generation = latest_generation(self._storage, self.home) + 1
        for folder in self._own_folders:
            folder.remove()
        if not self._own_folders:
            log.info(
                "no longer used, and free to be removed: %s",
                ", ".join(self._all_folders()),
            )
        self._begin_generation(next_generation)
        self._storage.write_text(self._topic_start_file, json.dumps(topic_end))
        for store in (self.requests, self.alerts):
            if isinstance(store, VersionedTable):
                store.create()

    @property
    def _topic_start_file(self) -> str:
        return f"{self._folder()}/topic-start.json"

    def _start(
        self, writers: Mapping[str, DataStreamWriter], follow: bool
    ) -> dict[str, StreamingQuery]:
        trigger_seconds = self.settings.trigger_seconds if follow else None
        chained_sink_names = [sink.name for sink in self.outputs if sink.chained]
        new_queries = start_queries(
            self.spark,
            self.progress_folder,
            writers,
            trigger_seconds,
            chained_sink_names,
        )
        self._queries = [query for query in self._queries if query.isActive] + list(
            new_queries.values()
        )
        return new_queries

    def _begin_generation(self, generation: int) -> None:
        self.generation, self._feed, self._tables = generation, None, {}
        self._own_folders = [
            OwnFolder(self._storage, path) for path in self._all_folders()
        ]
        self._storage.make_folder(f"{self._folder()}/topic")

    def _folder(self, root: str | None = None) -> str:
        return generation_folder(root or self.home, self.generation)

    def _all_folders(self) -> list[str]:
        return sorted(
            {
                self._folder(root)
                for root in (
                    None,
                    self.settings.tables_path,
                    self.settings.progress_path,
                )
            }
        )


def default_home(spark: SparkSession) -> str:
    """Return the processor's default home directory under the shared root.

    A local session without a shared root uses its warehouse directory, which persists across runs.
    """
    use_warehouse = is_local(spark) and not spark.conf.get("spark.checkpoint.dir", None)
    return f"{spark.conf.get('spark.sql.warehouse.dir') if use_warehouse else shared_root(spark)}/logweir/processor"


def standard_sinks(settings: Settings) -> list[Sink]:
    """Return the request and alert sinks, plus the future-dated quarantine if the clock skew check is enabled."""
    check_clock_skew = settings.max_clock_lead_seconds is not None
    return [
        sinks.requests(),
        sinks.alerts(),
        *([sinks.future_dated()] if check_clock_skew else []),
    ]
