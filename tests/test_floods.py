from collections import Counter
from random import Random
from statistics import fmean, pstdev

import pytest

from logweir.operators.blocking import build_block_list
from logweir.operators.flood_tuning import normal_rate_threshold
from logweir.operators.floods import (
    FloodRule,
    detect_floods,
    requests_per_window,
    rolling_peaks,
)
from tests.builders import make_alert, make_alerts_df, at, request, make_requests_df
from tests.compare import records, rows

DAY = 86_400


@pytest.mark.parametrize(
    "sent, expected",
    [
        ([request(n % 10) for n in range(100)], []),
        ([request(7)] * 101, [(at(0), 101)]),
        ([request(9.999999)] * 100 + [request(10)], []),
        ([request(9)] * 60 + [request(10)] * 60, []),
        ([request(1)] * 60 + [request(1, "192.0.2.2")] * 60, []),
        ([request(None)] * 200 + [request(1, None)] * 200, []),
        ([request(3)] * 101 + [request(19)] * 150, [(at(0), 101), (at(10), 150)]),
    ],
    ids=[
        "at the limit",
        "equal rows",
        "half-open",
        "split burst",
        "two addresses",
        "nulls",
        "two windows",
    ],
)
def test_detect_floods_with_default_rule(spark, sent, expected):
    assert (
        rows(
            detect_floods(make_requests_df(spark, sent)).select(
                "attack_time", "request_count"
            )
        )
        == expected
    )


def test_window_threshold_and_label_are_configurable(spark):
    requests_df = make_requests_df(
        spark, [request(second) for second in (0, 30, 59, 60)]
    )
    alerts_df = detect_floods(
        requests_df, FloodRule(window_seconds=60, threshold=2, label="burst")
    )
    assert rows(alerts_df) == [(at(0), "192.0.2.1", 3, "burst")]


def test_sliding_windows_detect_burst_across_window_boundary(spark):
    requests_df = make_requests_df(spark, [request(9)] * 60 + [request(10)] * 60)
    assert rows(detect_floods(requests_df, FloodRule(slide_seconds=5))) == [
        (at(5), "192.0.2.1", 120, "DDoS_Attack")
    ]


@pytest.mark.parametrize(
    "wrong", [{"window_seconds": 0}, {"threshold": -1}, {"slide_seconds": 11}]
)
def test_flood_rule_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError):
        FloodRule(**wrong)


@pytest.mark.parametrize("threshold", [0, 8, 11])
def test_rolling_peaks_match_brute_force_counts(spark, threshold):
    rng = Random(threshold)
    times_by_ip = {
        f"10.0.0.{n}": [rng.randrange(240) / 4 for _ in range(rng.randint(1, 60))]
        for n in range(80)
    }
    expected = []
    for ip, times in times_by_ip.items():
        counts = {
            start: sum(start <= time < start + 10 for time in times)
            for start in sorted(times)
        }
        start, fixed_peak = max(counts, key=counts.get), max(
            Counter(time // 10 for time in times).values()
        )
        if counts[start] > threshold:
            expected.append(
                (ip, at(start), counts[start], fixed_peak, fixed_peak <= threshold)
            )
    requests_df = make_requests_df(
        spark,
        [request(time, ip) for ip, times in times_by_ip.items() for time in times],
    )
    assert rows(rolling_peaks(requests_df, FloodRule(threshold=threshold))) == sorted(
        expected
    )


def test_normal_rate_threshold_excludes_small_and_large_outliers(spark):
    normal_counts = [1, 2, 3] * 40
    counts = [*normal_counts, 12, 150, 2_000]
    requests_df = make_requests_df(
        spark, [request(10 * n) for n, count in enumerate(counts) for _ in range(count)]
    )
    (daily_stats,) = records(normal_rate_threshold(requests_df))
    assert (daily_stats["windows"], daily_stats["outliers"], daily_stats["rounds"]) == (
        123,
        3,
        3,
    )
    assert daily_stats["threshold"] == pytest.approx(
        fmean(normal_counts) + 4 * pstdev(normal_counts)
    )


def test_block_list_groups_by_subnet_and_reports_affected_traffic(spark):
    recent = [
        make_alert(0, ip)
        for ip in (
            "10.1.1.1",
            "10.1.1.1",
            "10.1.1.2",
            "10.2.2.1",
            "2001:db8::1",
            "host.example",
        )
    ]
    alerts_df = make_alerts_df(spark, [*recent, make_alert(-31 * DAY, "10.2.2.2")])
    normal_requests = [request(50, ip) for ip in ("10.1.1.1", "10.1.1.9", "10.2.2.2")]
    requests_df = make_requests_df(
        spark, normal_requests + [request(0, "10.1.1.1")] * 101
    )
    assert rows(build_block_list(alerts_df, requests_df).drop("last_alert")) == [
        ("10.1.1.0/24", 2, 2, 1, 2),
        ("10.2.2.1", 1, 1, 0, 0),
        ("2001:db8::1", 1, 1, 0, 0),
    ]


def test_requests_per_window_rejects_sliding_rule(spark):
    with pytest.raises(ValueError, match="slide_seconds"):
        requests_per_window(
            make_requests_df(spark, [request()]), FloodRule(slide_seconds=5)
        )
