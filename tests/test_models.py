"""Test the accuracy of the ML jobs on held-out data and injected patterns."""

from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.functions.times import epoch_micros, timestamp_literal
from logweir.models import abuse, anomalies, forecast, templates
from logweir.plans import learning
from logweir.plans.common_sql import WINDOW_COUNTS_CTE
from logweir.sources.datasets import read_table, stored_requests
from tests.builders import at, request, make_requests_df, write_tables
from tests.compare import sorted_column_values, connect_duckdb, records, rows

HOUR, DAY = 3_600, 86_400

FEATURES_SQL = f"""
WITH {WINDOW_COUNTS_CTE}, peaks AS (SELECT ip_address, max(n) AS peak FROM window_counts GROUP BY 1)
SELECT ip_address, count(*), ln(count(*)), ln(1 + count(DISTINCT endpoint)),
    count(*) FILTER (status_code >= 400) / count(*), count(*) FILTER (http_method = 'POST') / count(*),
    coalesce(ln(max(peak)), 0)
FROM stored LEFT JOIN peaks USING (ip_address) WHERE ip_address IS NOT NULL GROUP BY 1"""

HELD_OUT_LABELS_SQL = """
SELECT ip_address, last(abusive ORDER BY reviewed_at, review_id) FROM address_reviews WHERE abusive IN (0, 1)
GROUP BY 1 HAVING min(reviewed_at) >= TIMESTAMPTZ '2024-03-25 00:00:00+00'"""


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    return rows(connect_duckdb(data_dir).sql(sql).to_arrow_table())


def test_every_ip_address_has_valid_abuse_score(spark, data_dir):
    scores = rows(learning.abusive_client_scores(spark, data_dir))
    assert [row[:2] for row in scores] == [
        row[:2] for row in run_duckdb_query(data_dir, FEATURES_SQL)
    ]
    assert all(0 <= score <= 1 for *_, score in scores)


def test_abuse_scores_meet_auc_threshold_on_held_out_labels(spark, large_sample_dir):
    scores_df = learning.abusive_client_scores(spark, large_sample_dir)
    scores = dict(rows(scores_df.drop("requests")))
    labels = run_duckdb_query(large_sample_dir, HELD_OUT_LABELS_SQL)
    benign, abusive = (
        [scores[ip] for ip, label in labels if label == target and ip in scores]
        for target in (0, 1)
    )
    auc = (np.sign(np.subtract.outer(abusive, benign)).mean() + 1) / 2
    assert min(len(abusive), len(benign)) >= 10 and auc >= 0.75
    metrics = abuse.evaluate_ranking(
        scores_df, spark.createDataFrame(labels, "ip_address string, abusive int")
    )
    assert metrics == abuse.RankingQuality(
        len(abusive), len(benign), pytest.approx(auc)
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    reviews = records(read_table(spark, sample_dir, "address_reviews"))
    relabelled = [
        row | {"abusive": 1} if row["reviewed_at"] >= datetime(2024, 3, 25) else row
        for row in reviews
    ]
    write_tables(
        tmp_path,
        stored_requests=records(stored_requests(spark, sample_dir)),
        address_reviews=relabelled,
    )
    scores = [
        rows(learning.abusive_client_scores(spark, input_dir))
        for input_dir in (sample_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def test_clusters_have_low_inertia_and_assign_clients_to_nearest_centroid(
    spark, data_dir
):
    clustered = rows(learning.client_behaviour_clusters(spark, data_dir))
    features = run_duckdb_query(data_dir, FEATURES_SQL)
    assert [row[:2] for row in clustered] == [row[:2] for row in features]
    if not features:
        return
    points, labels = np.array([row[2:] for row in features]), np.array(
        [row[2] for row in clustered]
    )
    points = (points - points.mean(0)) / np.where(points.std(0) > 0, points.std(0), 1)
    cluster_ids = np.unique(labels)
    distances = np.array(
        [
            ((points - points[labels == cluster_id].mean(0)) ** 2).sum(1)
            for cluster_id in cluster_ids
        ]
    ).T
    assigned_distances = distances[
        np.arange(len(points)), np.searchsorted(cluster_ids, labels)
    ]
    assert set(cluster_ids) <= set(range(6))
    assert assigned_distances.sum() <= 0.45 * (points**2).sum()
    assert (assigned_distances <= distances.min(1)).mean() >= 0.95


def test_forecast_mae_is_within_tolerance_of_hourly_mean_baseline(spark, data_dir):
    hourly_sql = "SELECT date_trunc('hour', make_timestamp(w)), sum(n)::BIGINT FROM window_counts WHERE n <= 100 GROUP BY 1"
    load_by_hour = dict(
        run_duckdb_query(data_dir, f"WITH {WINDOW_COUNTS_CTE} {hourly_sql}")
    )
    series = np.array(
        [load_by_hour.get(at(hour * HOUR - DAY), 0) for hour in range(14 * 24)]
    )
    baseline = np.tile(series[:-48].reshape(12, 24).mean(0), 2)
    hours, actual, predicted = zip(*rows(learning.traffic_forecast(spark, data_dir)))
    assert list(hours) == [at(11 * DAY + hour * HOUR) for hour in range(48)]
    assert list(actual) == list(series[-48:]) and min(predicted) >= 0
    assert (
        np.abs(series[-48:] - predicted).mean()
        <= 1.2 * np.abs(series[-48:] - baseline).mean() + 1
    )


def test_future_data_does_not_leak_into_forecast(spark, sample_dir):
    requests_df = stored_requests(spark, sample_dir)
    history_df = requests_df.filter(
        F.col("request_time") < timestamp_literal(epoch_micros("2024-03-16"))
    )
    actual_df, expected_df = (
        forecast.forecast_load(df, "2024-03-16").drop("actual")
        for df in (requests_df, history_df)
    )
    assert rows(actual_df) == rows(expected_df)


def test_forecast_uses_history_older_than_baseline_window(spark):
    def forecast_hour(days_ago):
        requests = [
            request(-day * DAY + n)
            for day in days_ago
            for n in range(10 if day <= 12 else 30)
        ]
        return forecast.forecast_load(
            make_requests_df(spark, requests), at(0), hours=1
        ).first()

    recent = forecast_hour(range(1, 13))
    full = forecast_hour(range(1, 41))
    with_outlier = forecast_hour([*range(1, 13), 19_000])
    assert (recent.forecast, with_outlier.forecast, full.yardstick) == pytest.approx(
        (10, 10, 10)
    )
    assert 15 < full.forecast < 30


def test_flags_only_injected_anomalies_and_reports_main_signal(spark):
    rng = Random(1)
    burst_minute = 30
    error_minute = 70
    outage_minute = 150
    requests = [
        request(
            60 * minute,
            f"10.0.0.{rng.randrange(99)}",
            status_code=503 if minute == error_minute else 200,
        )
        for minute in range(180)
        for _ in range(0 if minute == outage_minute else rng.randint(35, 45))
    ]
    signals_df = anomalies.minute_signals(
        make_requests_df(
            spark, requests + [request(60 * burst_minute)] * 500 + [request(None)]
        )
    )
    flagged_df = anomalies.score_minutes(
        signals_df, anomalies.build_baseline_profile(signals_df)
    ).filter("anomalous")
    assert rows(
        flagged_df.select("minute_start", "main_signal", F.col("main_deviation") > 0)
    ) == [
        (at(60 * burst_minute), "requests", True),
        (at(60 * error_minute), "server_errors", True),
        (at(60 * outage_minute), "requests", False),
    ]


def test_anomaly_scores_cover_all_timestamped_requests(spark, data_dir):
    scored_minutes = records(learning.traffic_anomaly_scores(spark, data_dir))
    assert all(minute["score"] >= 0 for minute in scored_minutes)
    assert [
        (sum(minute["requests"] for minute in scored_minutes),)
    ] == run_duckdb_query(data_dir, "SELECT count(request_time) FROM stored_requests")


def test_infers_templates_from_generated_paths(spark):
    rng = Random(2)

    def generate_path(template: str) -> str:
        slug = "-".join("".join(rng.choices("klmnopqrstu", k=5)) for _ in range(2))
        return template.format(
            id=rng.randrange(10**5), hash=f"a1{rng.getrandbits(40):010x}", slug=slug
        )

    source_templates = [
        "/",
        "/cart",
        "/api/v1/cart",
        "/api/v1/login",
        "/product/{id}",
        "/img/{id}/main.jpg",
    ]
    source_templates += [
        "/guide/{slug}",
        "/guide/{slug}/print.html",
        "/static/app.{hash}.js",
    ]
    expected = {
        generate_path(template): template
        for template in source_templates
        for _ in range(30)
    }
    requests = [request(endpoint=path) for path in [*expected, None]]
    templates_df = templates.endpoint_templates(make_requests_df(spark, requests))
    assert dict(rows(templates_df.select("endpoint", "template"))) == expected


@pytest.mark.parametrize("probe_status", [404, 200])
def test_templates_preserve_busy_routes_under_scanning_and_merge_popular_slugs(
    spark, probe_status
):
    rng = Random(3)
    names = ["".join(rng.choices("klmnopqrstu", k=8)) for _ in range(150)]
    routes = [f"/api/v1/{name}" for name in names[:10]]
    probes = [f"/api/v1/{name}" for name in names[10:110]]
    guides = [f"/guide/{name}" for name in names[110:]]
    requests = [
        request(endpoint=path) for path in routes * 100 + guides * 3 + guides[:2] * 50
    ]
    requests += [request(endpoint=path, status_code=probe_status) for path in probes]
    actual = dict(
        rows(
            templates.endpoint_templates(make_requests_df(spark, requests)).select(
                "endpoint", "template"
            )
        )
    )
    slug_templates = dict.fromkeys(probes, "/api/v1/{slug}") | dict.fromkeys(
        guides, "/guide/{slug}"
    )
    assert actual == slug_templates | {route: route for route in routes}


def test_templates_account_for_every_path_and_request(spark, data_dir):
    report_df = learning.template_traffic(spark, data_dir)
    totals = sum(sorted_column_values(report_df, "endpoints")), sum(
        sorted_column_values(report_df, "requests")
    )
    assert [totals] == run_duckdb_query(
        data_dir,
        "SELECT count(DISTINCT endpoint), count(endpoint) FROM stored_requests",
    )
