"""Test that changes to versioned tables are applied atomically and exactly once."""

from pathlib import Path

import pytest

from logweir.operators.maintenance import (
    versioned_request_table,
    maintain,
    versioned_alert_table,
    upsert_alerts,
)
from logweir.operators.rollups import CLIENT_PROFILES, HOURLY_STATUSES
from logweir.session import unless_set
from logweir.sources import versioned
from logweir.sources.storage import ManagedFile, Storage
from logweir.sources.versioned import BatchId
from tests.builders import make_alert, make_alerts_df, at, request, make_requests_df
from tests.compare import sorted_column_values, rows
from tests.metrics import tasks_run

DAY = 86_400


@pytest.fixture
def small_files(spark, tmp_path):
    """Return a table with the same requests appended three times: one expired, two later and one with a null time."""
    table = versioned_request_table(spark, str(tmp_path))
    for _ in range(3):
        table.append(
            make_requests_df(
                spark, [request(0), request(DAY), request(10 * DAY), request(None)]
            )
        )
    return table


def inject_commit_failure(monkeypatch):
    def raise_os_error(*_):
        raise OSError("stopped")

    monkeypatch.setattr(ManagedFile, "__init__", raise_os_error)


def test_maintenance_expires_old_partitions_and_compacts_without_deduplicating(
    small_files,
):
    report = maintain(small_files, keep_days=9)
    assert (report.files_before, report.files_after, report.expired_dates) == (
        12,
        3,
        ["2024-03-05"],
    )
    assert (
        sorted_column_values(small_files.read(), "request_time")
        == [None] * 3 + [at(DAY)] * 3 + [at(10 * DAY)] * 3
    )
    version = small_files.version()
    maintain(small_files, keep_days=9)
    assert small_files.version() == version


def test_append_writes_date_partitions_without_buffering_rows(spark, tmp_path):
    table = versioned_request_table(spark, str(tmp_path))
    with tasks_run(spark) as tasks:
        table.append(
            make_requests_df(spark, [request(n % 5 * DAY + n) for n in range(500)])
        )
    assert sum(task.rows_written for task in tasks) == 500
    assert not any(task.memory_bytes for task in tasks if task.rows_written)


def test_maintenance_compacts_many_partitions_without_sort_buffering(spark, tmp_path):
    table = versioned_request_table(spark, str(tmp_path))
    for _ in range(2):
        table.append(make_requests_df(spark, [request(day * DAY) for day in range(30)]))
    with tasks_run(spark) as tasks:
        report = maintain(table, keep_days=30)
    assert (report.files_before, report.files_after) == (60, 30)
    assert sum(task.rows_written for task in tasks) == 60
    assert not any(task.memory_bytes for task in tasks if task.rows_written)


def test_future_dated_row_does_not_affect_retention(spark, small_files):
    small_files.append(make_requests_df(spark, [request(5_000 * DAY)]))
    assert maintain(
        small_files, keep_days=9, today=at(11 * DAY).date()
    ).expired_dates == ["2024-03-05"]


def test_failed_maintenance_commit_preserves_data(small_files, monkeypatch):
    rows_before = rows(small_files.read())
    inject_commit_failure(monkeypatch)
    with pytest.raises(OSError):
        maintain(small_files, keep_days=9)
    assert (
        rows(versioned_request_table(small_files.spark, small_files.path).read())
        == rows_before
    )


def test_vacuum_removes_only_superseded_data_from_current_run(small_files):
    maintain(small_files, keep_days=9, small_file_bytes=0)
    reopened_table = versioned_request_table(small_files.spark, small_files.path)
    reopened_table.vacuum()
    assert len(reopened_table.superseded()) == 3
    small_files.vacuum()
    assert reopened_table.superseded() == []
    assert (
        len(list(Path(small_files.path).rglob("*.parquet")))
        == reopened_table.read().count()
        == 9
    )


def test_rewrite_allows_concurrent_append_but_conflicts_with_another_rewrite(
    spark, small_files
):
    folders = small_files.version().folders
    concurrent_writer = versioned_request_table(spark, small_files.path)
    concurrent_writer.append(make_requests_df(spark, [request(5)]))
    small_files.replace(folders, small_files.read(folders))
    with pytest.raises(RuntimeError, match="another writer"):
        concurrent_writer.replace(folders, concurrent_writer.read(folders))
    assert concurrent_writer.read().count() == 13


def test_batch_is_applied_exactly_once_after_commit_failure(
    spark, tmp_path, monkeypatch
):
    def add_batch(name, *requests):
        table = HOURLY_STATUSES.table(spark, str(tmp_path))
        HOURLY_STATUSES.add(
            table, make_requests_df(spark, list(requests)), BatchId(name)
        )
        return table

    unchanged = (
        add_batch("monday", request(0), request(DAY, status_code=None))
        .version()
        .folders_of(["2024-03-06"])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_commit_failure(patch)
        add_batch("tuesday", request(5))
    add_batch("tuesday", request(5))
    table = add_batch("tuesday", request(5))
    assert rows(table.read()) == [(at(0), 200, 2, 200), (at(DAY), -1, 1, 100)]
    assert table.version().folders_of(["2024-03-06"]) == unchanged


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_late_arriving_row_does_not_overwrite_newer_user_agent(spark, tmp_path, order):
    user_agents = ["older", "newer", None]
    table = CLIENT_PROFILES.table(spark, str(tmp_path))
    for second in order:
        batch_df = make_requests_df(
            spark, [request(second, user_agent=user_agents[second])]
        )
        CLIENT_PROFILES.add(table, batch_df, BatchId(f"part-{second}"))
    profile_df = CLIENT_PROFILES.read(table).select(
        "first_seen", "last_seen", "requests", "agent.user_agent"
    )
    assert rows(profile_df) == [(at(0), at(2), 3, "newer")]


def test_upsert_alerts_is_idempotent(spark, tmp_path):
    table = versioned_alert_table(spark, str(tmp_path))
    table.append(
        make_alerts_df(spark, [make_alert(-40 * DAY), make_alert(0, count=500)])
    )
    for _ in range(2):
        upsert_alerts(
            table,
            make_alerts_df(
                spark, [make_alert(0, count=120), make_alert(10, count=130)]
            ),
        )
        stored_rows = rows(table.read().select("attack_time", "request_count"))
        assert stored_rows == [(at(-40 * DAY), 101), (at(0), 120), (at(10), 130)]


def test_profiles_are_written_incrementally_until_compaction_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGE_FAN_IN", 3)
    table = CLIENT_PROFILES.table(spark, str(tmp_path))
    initial_df = make_requests_df(
        spark, [request(n, f"10.0.{n // 250}.{n % 250}") for n in range(20_000)]
    )
    CLIENT_PROFILES.add(table, initial_df.coalesce(1), BatchId("start"))
    (base_folder,) = table.version().folders
    for batch_number, expected_delta_rows in enumerate([1, 2, 1]):
        CLIENT_PROFILES.add(
            table,
            make_requests_df(spark, [request(ip="10.0.0.0")]),
            BatchId("topic", batch_number),
        )
        assert (
            table.read(set(table.version().folders) ^ {base_folder}).count()
            == expected_delta_rows
        )
    assert rows(CLIENT_PROFILES.read(table).groupBy("requests").count()) == [
        (1, 19_999),
        (4, 1),
    ]


def test_file_count_depends_on_partition_size_not_input_task_count(spark, tmp_path):
    def write_and_count_files(name, **settings):
        table = versioned_request_table(spark, str(tmp_path / name))
        with unless_set(spark, settings):
            table.append(
                make_requests_df(
                    spark, [request(second) for second in range(6_000)]
                ).repartition(32)
            )
        return table.usage(*table.version().folders).files

    assert write_and_count_files("small") <= versioned.WRITERS_PER_PARTITION
    assert (
        write_and_count_files(
            "large", **{"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
        )
        > versioned.WRITERS_PER_PARTITION
    )


def test_folder_and_version_file_counts_stay_bounded_while_streaming(
    spark, tmp_path, monkeypatch
):
    for name, value in {
        "MERGE_FAN_IN": 4,
        "KEPT_VERSIONS": 3,
        "READ_GRACE_SECONDS": 0,
    }.items():
        monkeypatch.setattr(versioned, name, value)
    table = versioned_request_table(spark, str(tmp_path))
    stale_reader = versioned_request_table(spark, str(tmp_path))
    for batch_number in range(10):
        table.take_batch(
            make_requests_df(spark, [request(batch_number)]),
            BatchId("stream", batch_number),
        )
    assert sorted_column_values(stale_reader.read(), "request_time") == [
        at(batch_number) for batch_number in range(10)
    ]
    assert [
        len(list((tmp_path / name).iterdir()))
        for name in ("versions", "data", "staging")
    ] == [3, 1, 0]


def test_only_first_concurrent_write_of_same_version_succeeds(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Storage, "exists", lambda *_: False)
    ManagedFile(Storage(spark), str(tmp_path / "1.json"), "first")
    with pytest.raises(FileExistsError):
        ManagedFile(Storage(spark), str(tmp_path / "1.json"), "second")
    assert [file.read_text() for file in tmp_path.iterdir()] == ["first"]
