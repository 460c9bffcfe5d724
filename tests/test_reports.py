"""Tests for dashboard panels and source reconciliation, using inputs small enough to verify by hand."""

import pytest

from logweir.functions.times import DAY, HOUR, MICROS_PER_SECOND, TimeRange
from logweir.operators import panels
from logweir.operators.dashboard import dashboard
from logweir.operators.histograms import auto_width
from logweir.operators.reconciliation import reconcile_totals
from tests.builders import make_alert, make_alerts_df, at, request, make_requests_df
from tests.compare import rows


@pytest.mark.parametrize(
    "span, width",
    [
        (0, 1),
        (75, 1),
        (76, 5),
        (900, 30),
        (30 * DAY, 12 * HOUR),
        (50_000 * DAY, 365 * DAY),
    ],
)
def test_bucket_width_scales_with_time_span(span, width):
    assert auto_width(TimeRange(0, span * MICROS_PER_SECOND)) == width


def test_rankings_skip_nulls_break_ties_by_key_and_total_only_top_k(spark):
    requests_df = make_requests_df(
        spark, [request(ip=key, http_method=key) for key in [*"ccbbaaa", *[None] * 5]]
    )
    assert rows(panels.top_clients(requests_df, k=2)) == [("a", 3, 5), ("b", 2, 5)]
    assert rows(panels.method_distribution(requests_df, k=2)) == [
        ("a", 3, 0.6),
        ("b", 2, 0.4),
    ]


def test_attackers_rank_by_request_count_not_alert_count(spark):
    alerts_df = make_alerts_df(
        spark, [make_alert(0, "a"), make_alert(0, "a"), make_alert(0, "b", 500)]
    )
    assert rows(panels.top_attackers(alerts_df, k=1)) == [("b", 500, 500)]
    assert rows(panels.alert_count(alerts_df)) == [(3,)]


def test_time_series_fill_gaps_and_sum_without_int32_overflow(spark):
    large_responses = [
        request(second, response_size_bytes=2_000_000_000) for second in (1, 2)
    ]
    requests_df = make_requests_df(
        spark,
        [
            *large_responses,
            request(25, status_code=500, response_size_bytes=None),
            request(None),
        ],
    )
    assert rows(panels.traffic_over_time(requests_df, 10)) == [
        (at(0), 2),
        (at(10), 0),
        (at(20), 1),
    ]
    assert rows(panels.bandwidth_over_time(requests_df, 10)) == [
        (at(0), 4_000_000_000),
        (at(10), 0),
        (at(20), 0),
    ]
    assert rows(panels.errors_over_time(requests_df, 10)) == [(at(20), 1)]
    rates_df = panels.error_rate_over_time(requests_df, 10).select(
        "bucket", "error_rate"
    )
    assert rows(rates_df) == [(at(0), 0.0), (at(10), None), (at(20), 1.0)]


def test_dashboard_has_twelve_panels_and_reports_zero_counts_for_empty_range(spark):
    input_dfs = make_requests_df(spark, [request(5, status_code=404)]), make_alerts_df(
        spark, [make_alert(0)]
    )
    assert (
        dashboard(*input_dfs, TimeRange.of(at(0), at(60)))
        .select("panel")
        .distinct()
        .count()
        == 12
    )
    no_traffic_df = dashboard(*input_dfs, TimeRange.of(at(10), at(60)))
    assert rows(no_traffic_df) == [
        ("alert_count", "all", 0),
        ("total_requests", "all", 0),
    ]


@pytest.mark.parametrize(
    "expected",
    [
        (100, 100, 0, 0.0, "no_loss"),
        (3, 1, 2, 66.6667, "loss"),
        (3_200, 3_201, -1, -0.0313, "surplus"),
        (0, 0, 0, 0.0, "no_loss"),
        (0, 5, -5, 0.0, "surplus"),
    ],
)
def test_reconcile_totals_reports_loss_and_surplus(spark, expected):
    assert rows(
        reconcile_totals(spark.range(expected[0]), spark.range(expected[1]))
    ) == [expected]
