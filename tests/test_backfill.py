"""Test that a backfill reads and writes each line once. All malformed lines and corrupt files are synthetic."""

import pytest

from logweir.operators.parsing import clean_lines
from logweir.schemas import REQUEST
from logweir.sources.log_files import LogFiles
from logweir.sources.storage import Storage
from logweir.sources.stores import ParquetTable, request_table
from logweir.streaming import ingest
from tests.builders import at, remove_last_checkpoint_commit, make_lines_df, log_line
from tests.compare import sorted_column_values, rows
from tests.metrics import tasks_run

DAY = 86_400


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that writes named log files, runs a backfill, and reads the request and quarantine tables."""
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    table = request_table(spark, str(tmp_path / "requests"))
    quarantine = ParquetTable(
        spark, str(tmp_path / "quarantine"), ingest.REJECTED_LINE_SCHEMA
    )

    def run_backfill(**files: list[str]):
        for name, lines in files.items():
            (log_dir / name).write_text("\n".join(lines))
        ingest.backfill(
            LogFiles(str(log_dir)).read_stream(spark),
            table,
            quarantine,
            str(tmp_path / "progress"),
        )
        return table.read(), quarantine.read()

    return run_backfill


def test_only_rejected_lines_are_reread_and_no_task_buffers_rows(spark, load):
    with tasks_run(spark) as tasks:
        requests_df, quarantined_df = load(
            a=[*map(log_line, range(-500, 500)), "junk", "junk"]
        )
    assert (requests_df.count(), quarantined_df.count()) == (1_000, 2)
    assert sum(task.rows_read for task in tasks) == 1_002 + 2
    assert max(task.memory_bytes for task in tasks) == 0


def test_malformed_lines_are_quarantined_verbatim_and_excluded_from_request_table(
    spark, load, tmp_path
):
    valid_lines = [log_line(), log_line(), log_line(-1, size="-", referer="", agent="")]
    rejected_lines = {
        " junk\t": "unparsed",
        log_line(time="never"): "bad_time",
        log_line(size="9" * 12): "bad_size",
        log_line(client="host"): "bad_address",
        log_line(method="FETCH"): "bad_method",
    }
    _, quarantined_df = load(
        a=[*valid_lines, "", " \t", *rejected_lines, *rejected_lines], empty=[]
    )
    assert rows(quarantined_df) == sorted(
        [("a", line, reason) for line, reason in rejected_lines.items()] * 2
    )
    stored_df = spark.read.parquet(
        str(tmp_path / "requests"), recursiveFileLookup=True, mergeSchema=True
    )
    assert stored_df.drop("event_date").columns == REQUEST.names
    assert rows(stored_df.drop("event_date")) == rows(
        clean_lines(make_lines_df(spark, valid_lines)).drop("line_id")
    )


@pytest.mark.parametrize("files", [{}, {"a": ["", " "]}, {"a": ["junk"]}])
def test_request_table_is_empty_until_first_valid_line(load, files):
    requests_df, quarantined_df = load(**files)
    assert rows(requests_df) == [] and quarantined_df.count() == files.get(
        "a", []
    ).count("junk")
    requests_df, _ = load(b=[log_line()])
    assert sorted_column_values(requests_df, "request_time") == [at(0)]


def test_rerun_completes_interrupted_backfill_and_ignores_failed_task_files(
    load, tmp_path, monkeypatch
):
    original_rename = Storage.rename

    def rename_then_fail(*args):
        original_rename(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Storage, "rename", rename_then_fail)
        load(a=[log_line(0), log_line(DAY), "junk"])
    (
        tmp_path / f"progress/staged/event_date={at(0).date()}/part-failed.parquet"
    ).write_text("half a file")
    for query in ("requests", "quarantine"):
        remove_last_checkpoint_commit(tmp_path / "progress" / query)
        requests_df, quarantined_df = load()
        assert sorted_column_values(requests_df, "request_time") == [at(0), at(DAY)]
        assert rows(quarantined_df) == [("a", "junk", "unparsed")]


def test_backfill_appends_new_files_to_table_created_by_stream(spark, load, tmp_path):
    (tmp_path / "logs/a").write_text(log_line(0))
    table = request_table(spark, str(tmp_path / "requests"))
    ingest.load_new_files(
        LogFiles(str(tmp_path / "logs")).read_stream(spark),
        table,
        str(tmp_path / "progress"),
    )
    requests_df, quarantined_df = load(b=[log_line(1), "junk"])
    assert sorted_column_values(requests_df, "request_time") == [at(0), at(1)]
    assert rows(quarantined_df) == [("b", "junk", "unparsed")]
