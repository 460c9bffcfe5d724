"""Tests that repair moves little data beyond the changed rows and stays exact despite filter false positives."""

import pytest
from pyspark.sql import functions as F

from logweir import frames
from logweir.operators import repair
from logweir.operators.maintenance import versioned_request_table
from logweir.schemas import STORED_REQUEST
from logweir.session import unless_set
from logweir.sources.csv_exports import read_exports
from tests.builders import at, request, make_requests_df
from tests.compare import sorted_column_values, rows
from tests.metrics import tasks_run

DAY = 86_400


@pytest.fixture
def store(spark, tmp_path):
    """Return a factory for a table of `stored` requests, CSV records of `exported` ones and an empty quarantine."""

    def make_store(stored: list[dict], exported: list[dict]):
        table = versioned_request_table(
            spark, str(tmp_path / "requests"), STORED_REQUEST
        )
        table.append(make_requests_df(spark, stored))
        line_template = "{ip_address},{request_time:%Y-%m-%dT%H:%M:%SZ},{http_method},{endpoint},{status_code}\n"
        (tmp_path / "export.csv").write_text(
            "".join(line_template.format(**row) for row in exported)
        )
        source_df = read_exports(spark, str(tmp_path / "export.csv"), header=False)
        return (
            table,
            source_df,
            repair.quarantine_table(spark, str(tmp_path / "quarantine")),
        )

    return make_store


def test_matching_rows_are_shuffled_only_for_counting_even_without_auto_broadcast(
    spark, store
):
    matching = [request(60 * i) for i in range(3_000)]
    table, source_df, quarantine = store(
        [*matching, request(0), request(DAY)], [*matching, request(2 * DAY + 1)]
    )
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), tasks_run(
        spark
    ) as tasks:
        report = repair.repair_requests(table, source_df, quarantine)
    assert report == repair.RepairReport(
        kept=3_000, restored=1, removed=2, unusable_records=0
    )
    assert sorted_column_values(table.read(), "record_id") == [None, *range(1, 3_001)]
    assert sum(task.rows_shuffled for task in tasks) < 2 * len(matching) + 200


def test_repair_is_exact_and_idempotent_with_saturated_bitmap_and_flood(
    store, monkeypatch
):
    monkeypatch.setattr(frames, "BITMAP_WORDS", 1)
    monkeypatch.setattr(repair, "_FLOOD_COPIES", 5)
    matching = [request(i) for i in range(200)]
    flood = [request(DAY)]
    table, source_df, quarantine = store(
        [*matching, *flood * 9, *matching[:40], request(None)], [*matching, *flood * 3]
    )
    repair.repair_requests(table, source_df, quarantine)
    assert rows(table.read().select("record_id", "request_time")) == [
        (i + 1, at(i if i < 200 else DAY)) for i in range(203)
    ]
    reasons_df = (
        quarantine.read()
        .groupBy("reason")
        .agg(F.min("record_id"), F.max("record_id"), F.count("*"))
    )
    assert rows(reasons_df) == [("incomplete", 250, 250, 1), ("surplus", 204, 249, 46)]
    version = table.version()
    assert repair.repair_requests(table, source_df, quarantine) == repair.RepairReport(
        203, 0, 0, 0
    )
    assert table.version() == version


def test_table_is_scanned_at_most_three_times_with_flood_and_incomplete_rows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(repair, "_FLOOD_COPIES", 5)
    matching = [request(i, endpoint="/sound") for i in range(3_000)]
    flood = [request(1)]
    stored = [*matching, *flood * 9, request(2), request(2), request(3, ip=None)]
    exported = [*matching, *flood * 3, request(2), request(4)]
    table, source_df, quarantine = store(stored, exported)
    with tasks_run(spark) as tasks:
        report = repair.repair_requests(table, source_df, quarantine)
    assert report == repair.RepairReport(
        kept=3_004, restored=1, removed=8, unusable_records=0
    )
    assert (
        sum(task.rows_read for task in tasks)
        < 3 * len(stored) + 2 * len(exported) + 300
    )
    table.vacuum()
    assert table.superseded() == [] and table.read().count() == 3_005


def test_rows_are_deleted_by_id_only_in_affected_date_partitions(store):
    stored = [
        *[request(0, record_id=1)] * 2,
        request(1, ip=None, record_id=2),
        request(2, record_id=2),
        request(DAY, record_id=2),
        request(3, ip="", endpoint="", record_id=3),
        request(4, endpoint=None, record_id=None),
        request(5, record_id=None),
        request(5, record_id=4),
    ]
    table, source_df, quarantine = store(
        stored, [request(0), request(5), request(6, ip="")]
    )
    assert repair.repair_requests(table, source_df, quarantine) == repair.RepairReport(
        4, 0, 5, 1
    )
    expected_remaining = [(at(3), 3), (at(4), None), (at(5), None), (at(DAY), 2)]
    assert rows(table.read().select("request_time", "record_id")) == expected_remaining
    expected_quarantined = [(at(0), "surplus")] * 2 + [
        (at(1), "incomplete"),
        (at(4), "incomplete"),
        (at(5), "surplus"),
    ]
    assert (
        rows(quarantine.read().select("request_time", "reason")) == expected_quarantined
    )


@pytest.mark.parametrize("stored", [[], [request(None, ip=None)]])
def test_restores_all_source_rows_when_table_has_no_complete_rows(store, stored):
    table, source_df, quarantine = store(stored, [request(0)] * 2)
    assert repair.repair_requests(table, source_df, quarantine) == repair.RepairReport(
        0, 2, len(stored), 0
    )
    assert rows(table.read().select("record_id", "request_time")) == [(None, at(0))] * 2
