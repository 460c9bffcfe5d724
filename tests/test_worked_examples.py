"""Boundary-condition tests for jobs, using small inputs with hand-computed expected results."""

import pytest

from logweir.plans.catalog import jobs
from tests.builders import (
    make_alert,
    at,
    log_line,
    make_message,
    with_sequential_ids,
    request,
    write_tables,
)
from tests.compare import rows

DAY = 86_400
ID_COLUMNS = {
    "stored_requests": "record_id",
    "stored_alerts": "alert_id",
    "access_lines": "line_id",
    "source_csv_lines": "line_id",
    "network_blocks": "block_id",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that assigns sequential IDs to input rows, runs a job and collects the selected columns."""

    def run_job(job_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        inputs = {
            name: (
                with_sequential_ids(table, ID_COLUMNS[name])
                if name in ID_COLUMNS
                else table
            )
            for name, table in tables.items()
        }
        return rows(
            jobs()[job_name](spark, write_tables(tmp_path, **inputs)).select(
                *columns or "*"
            )
        )

    return run_job


def make_file_rows(lines: list[str]) -> list[dict]:
    return with_sequential_ids(
        [{"file_name": "a", "line": line} for line in lines], "line_no"
    )


def make_csv_export_rows(*targets: str) -> list[dict]:
    return make_file_rows(
        [
            "ip,time,method,target,status",
            *[f"192.0.2.1,2024-03-05T00:00:00Z,GET,{t},200" for t in targets],
        ]
    )


def test_alert_audit_uses_latest_duplicate_and_skips_unverifiable_alerts(run):
    requests = (
        [request(0)] * 101
        + [request(10)] * 101
        + [request(20)] * 100
        + [request(30)] * 101
    )
    alerts = [
        make_alert(-10),
        make_alert(0, count=150),
        make_alert(0),
        make_alert(10, count=102),
        make_alert(20),
        make_alert(40),
    ]
    assert run(
        "alert_audit",
        "attack_time",
        "copies",
        "verdict",
        stored_requests=requests,
        stored_alerts=alerts,
    ) == [
        (at(0), 2, "confirmed"),
        (at(10), 1, "miscounted"),
        (at(20), 1, "unsupported"),
        (at(30), 0, "missed"),
    ]


def test_episode_continues_across_midnight_after_gap_of_exactly_one_minute(run):
    alerts = [
        make_alert(-30, count=900),
        make_alert(-30, count=110),
        make_alert(30, count=120),
        make_alert(100, count=130),
    ]
    result = run("attack_episodes", stored_alerts=alerts)
    assert [row[1:] for row in result] == [
        (at(-30), at(40), 2, 230, 120),
        (at(100), at(110), 1, 130, 130),
    ]


def test_evidence_window_end_is_exclusive(run):
    requests = [
        request(-1),
        request(0, endpoint="/b", status_code=400),
        request(9, endpoint="/a"),
        request(10),
    ]
    requests += [
        request(5, endpoint=None, response_size_bytes=None),
        request(5, "10.0.0.1"),
    ]
    result = run(
        "alert_forensics",
        stored_requests=requests,
        stored_alerts=[make_alert(0), make_alert(0), make_alert(50)],
    )
    assert [row[2:] for row in result] == [(3, 1, 200, 2, "/a"), (0, 0, 0, 0, None)]


def test_block_period_starts_after_70_seconds_and_overlaps_count_once(run):
    requests = [
        request(69),
        request(70),
        request(500, status_code=403),
        request(DAY + 79),
        request(DAY + 80),
    ]
    alerts = [make_alert(0), make_alert(10), make_alert(0, "10.0.0.1")]
    result = run("requests_after_alert", stored_requests=requests, stored_alerts=alerts)
    assert result == [("10.0.0.1", 0, 0, 0), ("192.0.2.1", 3, 2, 300)]


def test_failed_logins_are_counted_in_five_minute_lookback_window(run):
    def make_login_attempt(second, status):
        return request(
            second, http_method="POST", endpoint="/login", status_code=status
        )

    requests = [
        make_login_attempt(4, 200),
        make_login_attempt(300, 302),
        make_login_attempt(301, 200),
        make_login_attempt(200, 500),
    ]
    requests += [make_login_attempt(second, 401) for second in range(5)]
    assert run("login_guessing", stored_requests=requests) == [
        (2, "192.0.2.1", at(300), 5, at(0))
    ]


def test_subnet_residual_count_excludes_heavy_child_subnets(run):
    addresses = ["10.0.0.1"] * 195 + [
        "10.0.0.2",
        "10.0.0.15",
        "10.0.0.16",
        "10.0.15.1",
        "11.0.0.1",
        "10.0.0.01",
    ]
    result = run(
        "heavy_subnets", stored_requests=[request(ip=address) for address in addresses]
    )
    assert result == [
        ("10.0.0.0/20", 2, 199),
        ("10.0.0.0/28", 2, 197),
        ("10.0.0.1/32", 195, 195),
    ]


def test_session_continues_after_gap_of_exactly_30_minutes_and_breaks_ties_by_id(run):
    requests = [
        request(-900, endpoint="/z"),
        request(-900, endpoint="/a"),
        request(900, endpoint=None),
        request(2_701),
    ]
    assert [row[1:] for row in run("client_sessions", stored_requests=requests)] == [
        (at(-900), at(900), 3, 0, 300, "/z", None),
        (at(2_701), at(2_701), 1, 0, 100, "/", "/"),
    ]


def test_route_size_percentiles_are_observed_values(run):
    requests = [
        request(endpoint=f"/p/{size}?q", response_size_bytes=size)
        for size in range(1, 21)
    ]
    codes = 399, 400, 599, 600, 999
    requests += [
        request(ip=None, endpoint="/p/0", status_code=code, response_size_bytes=None)
        for code in codes
    ]
    assert run("route_health", stored_requests=requests) == [
        ("/p/:id", 25, 1, 1, 1, 0.16, 10, 19)
    ]


def test_network_lookup_uses_longest_prefix_match_and_first_block_on_ties(run):
    blocks = [
        ("10.0.0.0/8", "wide"),
        ("10.1.2.3/16", "narrow"),
        ("10.1.0.0/16", "twin"),
        ("11.0.0.0/08", "broken"),
    ]
    result = run(
        "traffic_by_network",
        network_blocks=[{"cidr": cidr, "network_name": name} for cidr, name in blocks],
        stored_requests=[
            request(ip=ip) for ip in ("10.1.0.0", "10.1.255.255", "11.0.0.1", None)
        ],
        stored_alerts=[make_alert(ip="10.2.0.0")],
    )
    assert result == [
        ("narrow", 2, 2, 200, 0),
        ("unmatched", 2, 1, 200, 0),
        ("wide", 0, 0, 0, 1),
    ]


def test_offset_audit_reports_gaps_and_duplicates(run):
    messages = [make_message(None, offset) for offset in (62, 63, 63, 64, 66, 200)]
    assert run("topic_offset_audit", topic_messages=messages) == [
        (0, 62, 200, 6, 1, 134, 2, 133)
    ]


def test_row_is_late_when_window_end_equals_watermark(run):
    times = [(70, 0), (0, 0), (9, 1), (10, 1)]
    messages = [
        make_message(log_line(second), offset, arrival)
        for offset, (second, arrival) in enumerate(times)
    ]
    result = run("lateness_profile", topic_messages=messages)
    assert result == [
        (0, 2, 0.5),
        (10, 2, 0.5),
        (60, 1, 0.25),
        (300, 0, 0),
        (3_600, 0, 0),
        (DAY, 0, 0),
    ]


def test_empty_string_is_not_missing_and_row_can_violate_multiple_rules(run):
    requests = [request(None, "1.2.3.04", http_method="get", endpoint="/?", referer="")]
    requests += [request(ip="::ffff:1.2.3.4"), request(ip=None)]
    result = dict(run("contract_violations", stored_requests=requests))
    violated_rules = [
        "ip_syntax",
        "missing_ip_address",
        "missing_request_time",
        "query_in_endpoint",
        "unknown_method",
    ]
    assert len(result) == 12 and {
        rule: count for rule, count in result.items() if count
    } == dict.fromkeys(violated_rules, 1)


def test_reconciliation_ignores_duplicates_with_matching_counts(run):
    source = make_csv_export_rows(
        "/same", "/same?x", "/lost", "/lost", '"/a,b"', "/too,many"
    )
    requests = [
        request(endpoint=path)
        for path in ("/same", "/same", "/lost", "/a,b", "/a,b", None)
    ]
    columns = "endpoint", "source_rows", "sink_rows"
    result = run(
        "reconcile_requests",
        *columns,
        source_csv_lines=source,
        stored_requests=requests,
    )
    assert result == [("/a,b", 1, 2), ("/lost", 2, 1)]


def test_repair_restores_missing_rows_and_drops_newest_surplus_duplicates(run):
    requests = [
        request(endpoint=path)
        for path in ("/twice", "/lost", "/twice", "/twice", "/unlisted", None)
    ]
    source = make_csv_export_rows("/twice", "/twice", "/lost", "/lost", "/lost")
    columns = "record_id", "endpoint", "restored"
    result = run(
        "repair_request_store",
        *columns,
        source_csv_lines=source,
        stored_requests=requests,
    )
    expected_remaining = [
        (1, "/twice", False),
        (2, "/lost", False),
        (3, "/twice", False),
        (5, "/unlisted", False),
    ]
    assert result == [(None, "/lost", True)] * 2 + expected_remaining


def test_funnel_steps_count_only_in_order_and_within_one_session(run):
    def make_client_requests(ip, *steps):
        return [request(second, ip, endpoint=path) for second, path in steps]

    requests = make_client_requests(
        "slow",
        (-1, "/product/1"),
        (1_799, "/cart"),
        (3_599, "/checkout"),
        (3_600, "/order/done"),
    )
    requests += make_client_requests(
        "tied", (-9, "/cart"), (-9, "/product/1"), (-8, "/checkout")
    )
    requests += make_client_requests(
        "paused", (-5_000, "/product/1"), (-3_199, "/cart")
    )
    requests += [request(-7, "refused", endpoint="/product/1", status_code=400)]
    assert run(
        "checkout_funnel",
        "step",
        "step_name",
        "sessions",
        "conversion",
        stored_requests=requests,
    ) == [
        (0, "visit", 5, None),
        (1, "product", 3, 0.6),
        (2, "cart", 1, 1 / 3),
        (3, "checkout", 1, 1),
        (4, "order", 1, 1),
    ]
