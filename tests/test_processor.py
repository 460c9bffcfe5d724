"""Tests for the stream processor across micro-batches, restarts, crashes and resets."""

import logging
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logweir.operators.floods import FloodRule
from logweir.operators.maintenance import maintain
from logweir.schemas import ALERT, MESSAGE, REQUEST
from logweir.session import unless_set
from logweir.settings import Settings
from logweir.sources.topics import FolderTopic
from logweir.streaming import sinks
from logweir.streaming.processor import Processor, default_home
from logweir.streaming.progress import RunningTotals
from tests.builders import (
    START,
    add_parquet_file,
    at,
    remove_last_checkpoint_commit,
    log_line,
    make_message,
)
from tests.compare import sorted_column_values, rows

DAY = 86_400
ALWAYS_ALERT_RULE = FloodRule(threshold=0)


class Deployment:
    """Test harness for one home directory. Each run creates a new processor, so only persisted state carries over."""

    def __init__(self, spark, home, *outputs, rule=ALWAYS_ALERT_RULE, **settings):
        self.arguments = spark, Settings(str(home), **settings), rule, outputs
        self.offset = 0

    def processor(self) -> Processor:
        return Processor(*self.arguments)

    def send(self, *seconds, client="192.0.2.1", arrival=0) -> list[dict]:
        messages = [
            make_message(log_line(time, client=client), self.offset + i, arrival)
            for i, time in enumerate(seconds)
        ]
        self.offset += len(messages)
        self.deliver(messages)
        return messages

    def deliver(self, messages: list[dict]) -> None:
        add_parquet_file(Path(self.processor().topic.path), messages)

    def run(self, *seconds, **send_kwargs) -> None:
        if seconds:
            self.send(*seconds, **send_kwargs)
        self.processor().run()

    def crash_before_commit(self) -> None:
        for checkpoint_dir in Path(self.processor().progress_folder).iterdir():
            remove_last_checkpoint_commit(checkpoint_dir)

    def stored(self, sink, *columns) -> list[tuple]:
        return rows(self.processor().rows(sink).select(*columns))

    def alerts(self) -> list[tuple]:
        return self.stored(sinks.alerts(), "attack_time", "request_count")


@pytest.fixture
def batch_per_file(monkeypatch):
    """Read one topic file per micro-batch, with no empty batches in between, to simulate steady traffic."""

    def read_stream(topic, spark):
        return (
            spark.readStream.schema(MESSAGE)
            .option("maxFilesPerTrigger", 1)
            .parquet(topic.path)
        )

    monkeypatch.setattr(FolderTopic, "read_stream", read_stream)


def test_windows_emit_once_and_late_rows_are_stored_without_changing_alerts(
    spark, tmp_path
):
    deployment = Deployment(
        spark, tmp_path, sinks.requests(), sinks.alerts(), sinks.late_requests()
    )
    deployment.run(0, 1, 69)
    assert deployment.alerts() == []
    deployment.run(2, 70)
    assert deployment.alerts() == [(at(0), 3)]
    deployment.run(3, 200)
    assert deployment.alerts() == [(at(0), 3), (at(60), 1), (at(70), 1)]
    assert deployment.stored(sinks.late_requests(), "request_time", "cutoff") == [
        (at(3), at(10))
    ]
    assert deployment.processor().requests.read().count() == 7


def test_all_sinks_are_idempotent_when_last_batch_is_replayed(spark, tmp_path):
    outputs = sinks.get_sinks_by_name().values()
    deployment = Deployment(spark, tmp_path, *outputs, max_clock_lead_seconds=20_000)
    deployment.run(0, 1, 4_000)
    deployment.deliver([make_message("junk", offset=99)])
    deployment.run(2, 4_001, 9_000, 30_000)
    before = {sink.name: deployment.stored(sink, "*") for sink in outputs}
    assert all(before.values())
    deployment.crash_before_commit()
    deployment.run()
    assert {sink.name: deployment.stored(sink, "*") for sink in outputs} == before


def test_max_clock_lead_prevents_future_timestamps_from_suppressing_alerts(
    spark, tmp_path
):
    unguarded = Deployment(spark, tmp_path / "a")
    guarded = Deployment(spark, tmp_path / "b", max_clock_lead_seconds=60)
    for deployment in (unguarded, guarded):
        deployment.run(60, 90_000, arrival=0)
        deployment.run(100, 101, 200, arrival=200)
    assert unguarded.alerts() == [(at(60), 1)]
    assert guarded.alerts() == [(at(60), 1), (at(100), 2)]
    assert guarded.stored(sinks.future_dated(), "request_time") == [(at(90_000),)]


def test_session_hourly_and_evidence_state_survives_restarts(spark, tmp_path):
    outputs = sessions_sink, hourly_sink, evidence_sink = (
        sinks.sessions(),
        sinks.hourly_top_clients(k=1),
        sinks.evidence(),
    )
    deployment = Deployment(spark, tmp_path, *outputs, rule=FloodRule(threshold=2))
    deployment.send(10, 20, 30, client="10.0.0.1")
    deployment.run(1, 2)
    deployment.run(3, 1_803)
    assert deployment.stored(evidence_sink, "request_count", "request_time") == [
        (3, at(1)),
        (3, at(2)),
        (3, at(3)),
    ]
    assert (
        deployment.stored(sessions_sink, "*")
        == deployment.stored(hourly_sink, "*")
        == []
    )
    deployment.run(4_000)
    assert deployment.stored(sessions_sink, "session_start", "session_end") == [
        (at(1), at(1_803)),
        (at(10), at(30)),
    ]
    assert deployment.stored(hourly_sink, "*") == [(at(0), 1, "192.0.2.1", 4)]


def test_deduplicates_redeliveries_days_later_but_keeps_identical_requests(
    spark, tmp_path
):
    dedup_sink = sinks.first_deliveries()
    deployment = Deployment(spark, tmp_path, dedup_sink)
    messages = deployment.send(5, 5)
    deployment.run()
    deployment.run(900_000, arrival=900_000)
    deployment.deliver(messages * 3)
    deployment.run(5)
    assert deployment.stored(dedup_sink, "msg_offset") == [(0,), (1,), (2,), (3,)]


def test_late_rows_update_minute_metrics_regardless_of_age(spark, tmp_path):
    metrics_sink = sinks.minute_metrics()
    deployment = Deployment(spark, tmp_path, metrics_sink)
    deployment.run(0, 900_000)
    deployment.run(59, 60)
    assert deployment.stored(metrics_sink, "minute_start", "requests") == [
        (at(0), 2),
        (at(60), 1),
        (at(900_000), 1),
    ]


def test_sink_failure_stops_all_queries_and_raises(spark, tmp_path):
    def fail(feed):
        return feed.requests.withColumn("endpoint", F.raise_error("disk full"))

    deployment = Deployment(
        spark,
        tmp_path,
        sinks.alerts(),
        sinks.make_append_sink("broken", REQUEST, "request_time", fail),
    )
    deployment.send(0)
    with pytest.raises(StreamingQueryException, match="disk full"):
        deployment.processor().run(follow=True)
    assert spark.streams.active == []


def test_reset_stops_queries_and_clears_tables_state_and_watermark(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not the processor's")
    processor = Deployment(spark, tmp_path).processor()
    old_tables_dir = Path(processor.tables_folder)
    add_parquet_file(
        Path(processor.topic.path),
        [make_message(log_line(second)) for second in (0, 5_000)],
    )
    for query in processor.start(follow=True).values():
        query.processAllAvailable()

    processor.reset()
    assert (
        spark.streams.active == []
        and not old_tables_dir.exists()
        and unrelated_file.exists()
    )
    for table, expected_schema in (
        (processor.requests, REQUEST),
        (processor.alerts, ALERT),
    ):
        assert table.version().columns == expected_schema.simpleString()
        assert (
            table.read().drop("event_date").schema == expected_schema
            and table.read().isEmpty()
        )

    add_parquet_file(
        Path(processor.topic.path),
        [make_message(log_line(second)) for second in (1, 100)],
    )
    processor.run()
    assert sorted_column_values(processor.requests.read(), "request_time") == [
        at(1),
        at(100),
    ]
    assert rows(processor.alerts.read().select("attack_time", "request_count")) == [
        (at(0), 1)
    ]


def test_reset_starts_new_generation_without_deleting_data_from_earlier_runs(
    spark, tmp_path
):
    deployment = Deployment(spark, tmp_path)
    deployment.processor().reset()
    deployment.run(0)
    previous_table = deployment.processor().requests
    deployment.processor().reset()
    assert deployment.processor().requests.read().count() == 0
    assert previous_table.read().count() == 1


def test_topic_table_and_checkpoint_paths_are_configurable_and_reset_preserves_source(
    spark, tmp_path
):
    paths = {
        name: tmp_path / name for name in ("topic_path", "tables_path", "progress_path")
    }
    add_parquet_file(paths["topic_path"], [make_message(log_line())])
    processor = Deployment(
        spark, tmp_path / "home", **{name: str(path) for name, path in paths.items()}
    ).processor()
    processor.run()
    assert (
        spark.read.parquet(
            str(paths["tables_path"] / "generation-1/requests/data")
        ).count()
        == 1
    )
    assert (paths["progress_path"] / "generation-1/progress/alerts").exists()
    processor.reset()
    assert list(tmp_path.glob("*/generation-1")) == []
    assert spark.read.parquet(str(paths["topic_path"])).count() == 1

    restarted = Processor(spark, processor.settings, outputs=[sinks.requests()])
    restarted.run()
    assert restarted.requests.read().isEmpty()
    add_parquet_file(
        paths["topic_path"],
        [make_message(log_line(1), offset=1), make_message(log_line(2), partition=1)],
    )
    restarted.run()
    assert sorted_column_values(restarted.requests.read(), "request_time") == [
        at(1),
        at(2),
    ]


def test_settings_load_from_environment_with_defaults(spark, tmp_path):
    env = {
        "LOGWEIR_HOME": str(tmp_path),
        "KAFKA_BOOTSTRAP_SERVERS": "broker.test:9092",
        "ES_NODES": "search.test",
    }
    processor = Processor(
        spark, Settings.from_environment(env | {"ES_PORT": "9201", "KAFKA_TOPIC": ""})
    )
    assert (processor.topic.servers, processor.topic.name) == (
        "broker.test:9092",
        "weblogs",
    )
    assert (processor.requests.name, processor.requests.port) == ("weblogs", 9201)
    assert processor.alerts.name == "security_alerts"
    assert Settings.from_environment({}) == Settings()
    processor.reset()
    assert (processor.requests.name, processor.alerts.name) == (
        "weblogs-2",
        "security_alerts-2",
    )
    assert "startingTimestamp" in processor.topic.reader_options(8)
    with pytest.raises(ValueError, match="--packages org.apache.spark:spark-sql-kafka"):
        processor.start()


def test_default_home_falls_back_to_warehouse_dir_for_local_runs(spark, monkeypatch):
    conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
    monkeypatch.setattr(spark.conf, "get", conf.get)
    assert default_home(spark) == "file:/warehouse/logweir/processor"


def test_requests_in_consecutive_batches_are_counted_or_late_but_not_both(
    spark, tmp_path, batch_per_file
):
    late_sink = sinks.late_requests()
    progress_sink = sinks.progress_log()
    deployment = Deployment(spark, tmp_path, sinks.alerts(), late_sink, progress_sink)
    for seconds in ([0, 1, 200], [2], [900]):
        deployment.send(*seconds)
    deployment.run()
    assert deployment.alerts() == [(at(0), 2), (at(200), 1)]
    assert deployment.stored(late_sink, "request_time") == [(at(2),)]
    logged = deployment.stored(
        progress_sink,
        "batch_no",
        "counted",
        "late",
        "cumulative_messages",
        "cumulative_alerts",
    )
    assert logged == [
        (0, 3, 0, 3, 0),
        (1, 0, 1, 4, 1),
        (2, 1, 0, 5, 1),
        (3, 0, 0, 5, 2),
    ]
    assert (
        "RocksDBStateStoreProvider"
        in Path(deployment.processor().progress_folder, "alerts/offsets/0").read_text()
    )


def test_adding_late_requests_sink_to_existing_checkpoint_fails(spark, tmp_path):
    Deployment(spark, tmp_path, sinks.alerts()).run(200)
    with pytest.raises(StreamingQueryException, match="sources"):
        Deployment(spark, tmp_path, sinks.alerts(), sinks.late_requests()).run(0)


def test_flood_with_pre_epoch_timestamps_reaches_every_sink(spark, tmp_path):
    outputs = evidence_sink, hourly_sink, sessions_sink = (
        sinks.evidence(),
        sinks.hourly_top_clients(),
        sinks.sessions(),
    )
    deployment = Deployment(
        spark, tmp_path, sinks.alerts(), *outputs, rule=FloodRule(slide_seconds=5)
    )
    deployment.deliver(
        [
            make_message(log_line(time="01/Jan/1970:00:00:03 +0100"), offset)
            for offset in range(100, 201)
        ]
    )
    deployment.run(0, 1)
    hour = START.replace(year=1969, month=12, day=31, hour=23)
    assert deployment.alerts() == [
        (hour.replace(hour=22, minute=59, second=55), 101),
        (hour, 101),
    ]
    assert (
        deployment.stored(evidence_sink, "request_time")
        == [(hour.replace(second=3),)] * 202
    )
    assert deployment.stored(hourly_sink, "hour_start", "requests") == [(hour, 101)]
    assert deployment.stored(sessions_sink, "session_start", "requests") == [
        (hour.replace(second=3), 101)
    ]


def test_request_table_is_compacted_and_expired_between_restarts(spark, tmp_path):
    deployment = Deployment(spark, tmp_path, sinks.requests())
    deployment.run(0, 5 * DAY, 5 * DAY)
    deployment.run(5 * DAY)
    report = maintain(deployment.processor().requests, keep_days=2)
    assert (report.files_before, report.files_after, report.expired_dates) == (
        3,
        1,
        ["2024-03-05"],
    )
    deployment.crash_before_commit()
    deployment.run(6 * DAY)
    assert deployment.stored(sinks.requests(), "request_time") == [
        (at(5 * DAY),)
    ] * 3 + [(at(6 * DAY),)]


def test_totals_are_logged_per_batch_beyond_recent_progress_limit(
    spark, tmp_path, batch_per_file, caplog
):
    deployment = Deployment(spark, tmp_path, sinks.requests())
    for second in range(5):
        deployment.send(second, second)
    retention_conf = {"spark.sql.streaming.numRecentProgressUpdates": "3"}
    with caplog.at_level(logging.INFO, "logweir"), unless_set(spark, retention_conf):
        deployment.run()
    assert all(
        f"requests: {2 * batches} rows read in {batches} batches" in caplog.text
        for batches in range(1, 6)
    )


def test_totals_accumulate_beyond_100_batches_without_double_counting():
    def make_progress(batch_id):
        metrics = {
            "numInputRows": 10,
            "batchDuration": 500,
            "durationMs": {"addBatch": 400},
        }
        return SimpleNamespace(
            runId="run", batchId=batch_id, stateOperators=[], **metrics
        )

    query = SimpleNamespace(runId="run", recentProgress=[])
    listener = RunningTotals({"requests": query})
    for batch_id in range(250):
        query.recentProgress = [*query.recentProgress[-99:], make_progress(batch_id)]
        listener.onQueryProgress(SimpleNamespace(progress=make_progress(batch_id)))
    listener.catch_up()
    assert (
        str(listener.totals["requests"])
        == "2500 rows read in 250 batches (20 rows/s), 0 dropped as late"
    )
