"""Tests comparing sketch estimates with exact results on sample, adversarial and empty data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logweir.operators.sketches import (
    HEAVY_HITTER_FIELDS,
    SIZE_QUANTILES,
    heavy_hitters,
    size_percentiles,
)
from logweir.plans import traffic
from logweir.sources.datasets import stored_requests
from tests.compare import records, rows


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return records(stored_requests(spark, data_dir))


def test_distinct_client_estimates_are_within_five_percent(spark, data_dir, stored):
    ips_by_date = defaultdict(list)
    for row in stored:
        if row["request_time"] and row["ip_address"] is not None:
            ips_by_date[row["request_time"].date()].append(row["ip_address"])
    estimates = rows(traffic.approx_distinct_clients(spark, data_dir))
    assert [date for date, *_ in estimates] == sorted(ips_by_date)
    for date, request_count, daily, weekly in estimates:
        weekly_ips = {
            ip
            for days_ago in range(7)
            for ip in ips_by_date.get(date - timedelta(days_ago), ())
        }
        assert request_count == len(ips_by_date[date])
        assert (daily, weekly) == pytest.approx(
            (len(set(ips_by_date[date])), len(weekly_ips)), rel=0.05, abs=2
        )


def test_size_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, stored
):
    groups = defaultdict(list)
    for row in stored:
        if None not in (
            row["request_time"],
            row["http_method"],
            row["response_size_bytes"],
        ):
            groups[row["request_time"].date(), row["http_method"]].append(
                row["response_size_bytes"]
            )
    estimates = records(traffic.approx_size_percentiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        sizes = sorted(groups[estimate["event_date"], estimate["http_method"]])
        tolerance = 0.002 * len(sizes) + 1
        assert estimate["requests"] == len(sizes)
        for name, quantile in SIZE_QUANTILES.items():
            min_rank = bisect_left(sizes, estimate[name]) + 1
            max_rank = bisect_right(sizes, estimate[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sizes)
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_items_and_exclude_rare_items(
    spark, data_dir, stored
):
    result = rows(traffic.approx_heavy_hitters(spark, data_dir))
    for field in HEAVY_HITTER_FIELDS:
        counts = Counter(row[field] for row in stored if row[field] is not None)
        reported = {
            item: (estimate, total)
            for name, item, estimate, total in result
            if name == field
        }
        assert {
            item for item, count in counts.items() if count >= 0.005 * counts.total()
        } <= reported.keys()
        for item, (estimate, total) in reported.items():
            assert total == counts.total()
            assert (
                counts[item] >= 0.003 * total
                and abs(estimate - counts[item]) <= 0.001 * total
            )


def test_error_bounds_hold_when_cardinality_far_exceeds_sketch_size(spark):
    num_rows, row_id = 1_000_000, F.col("id")
    requests_df = spark.range(num_rows, numPartitions=16).select(
        F.timestamp_seconds(F.lit(0)).alias("request_time"),
        F.lit("GET").alias("http_method"),
        (row_id * 7_919 % num_rows).cast("int").alias("response_size_bytes"),
        F.when(row_id % 200 == 0, "")
        .when(row_id % 400 == 1, "/light")
        .otherwise(F.hex(row_id))
        .alias("endpoint"),
    )
    (estimates,) = rows(size_percentiles(requests_df).select(*SIZE_QUANTILES))
    assert estimates == pytest.approx(
        [quantile * num_rows for quantile in SIZE_QUANTILES.values()],
        abs=0.002 * num_rows,
    )
    assert rows(heavy_hitters(requests_df, ["endpoint"])) == [
        ("endpoint", "", pytest.approx(5_000, abs=500), num_rows)
    ]
