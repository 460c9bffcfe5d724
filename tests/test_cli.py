import json

import pytest

from logweir.cli import main
from logweir.plans.catalog import jobs
from tests.builders import log_line


@pytest.fixture
def logweir(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that uses a temporary LOGWEIR_HOME and returns the exit code and parsed JSON rows."""
    monkeypatch.setenv("LOGWEIR_HOME", str(tmp_path / "home"))

    def run_cli(*args):
        exit_code = main(list(map(str, args)), spark)
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_end_to_end_from_publish_to_dashboard_to_reset(logweir, tmp_path):
    log_path = tmp_path / "access.log"
    log_path.write_text(
        "\n".join([log_line(1)] * 101 + [log_line(100, client="10.0.0.1")])
    )
    logweir("publish", log_path)
    assert len(logweir("preview")[1]) == 10
    logweir("process", "--once")

    for _ in range(2):
        assert [notice["ip_address"] for notice in logweir("notify", "--once")[1]] == [
            "192.0.2.1"
        ]

    _, panels = logweir("dashboard")
    assert {"panel": "total_requests", "item": "all", "amount": 102} in panels
    assert {"panel": "top_attackers", "item": "192.0.2.1", "amount": 101} in panels
    assert logweir("check-loss", log_path, "--no-header")[0] == 0

    _, panels = logweir(
        "dashboard",
        "--subnet",
        "10.0.0.0/8",
        "--word",
        "Probe",
        "--between",
        "status_code=[200,null]",
    )
    assert {"panel": "total_requests", "item": "all", "amount": 1} in panels
    assert (
        len(logweir("run", "search_user_agent", "--set", 'terms=["probe"]')[1]) == 102
    )
    assert sorted(
        row["requests"]
        for row in logweir("run", "client_sessions", tmp_path / "home")[1]
    ) == [1, 101]
    assert [row["verdict"] for row in logweir("run", "alert_audit")[1]] == ["confirmed"]
    assert [row["missing"] for row in logweir("run", "topic_offset_audit")[1]] == [
        0,
        0,
        0,
    ]

    logweir("reset")
    exit_code, (result,) = logweir("check-loss", log_path, "--no-header")
    assert (exit_code, result["loss"], result["verdict"]) == (1, 102, "loss")


def test_selected_sinks_are_written_and_compacted(logweir, tmp_path):
    log_path = tmp_path / "access.log"
    log_path.write_text(log_line())
    for _ in range(2):
        logweir("publish", log_path)
        logweir("process", "--once", "--sink", "first_deliveries", "--sink", "requests")
    for sink in ("first_deliveries", "requests"):
        _, (report,) = logweir("maintain", sink, "--keep-days", 0)
        assert (report["files_before"], report["files_after"]) == (2, 1)


def test_job_accepts_parameters_and_writes_output(logweir, spark, sample_dir, tmp_path):
    assert len(logweir("run", "top_endpoints", sample_dir, "--set", "k=3")[1]) == 3
    output_dir = tmp_path / "alerts"
    logweir(
        "run",
        "batch_flood_alerts",
        sample_dir,
        "--set",
        'rule={"label": "burst"}',
        "--output",
        output_dir,
    )
    assert spark.read.parquet(str(output_dir)).first().alert_type == "burst"


@pytest.mark.parametrize(
    "arguments",
    [
        ("publish", "no/such.log"),
        ("run", "alert_count", "no/such"),
        ("run", "alert_count", ".", "--set=k=1"),
    ],
)
def test_invalid_input_exits_with_code_2(logweir, arguments):
    with pytest.raises(SystemExit) as exc_info:
        logweir(*arguments)
    assert exc_info.value.code == 2


def test_jobs_and_mappings_are_listed_without_a_session(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )
    main(["mapping", "requests"])
    assert json.loads(capsys.readouterr().out)["mappings"]["properties"][
        "timestamp"
    ] == {"type": "date"}
