"""Tests that request reconciliation is exact and shuffles little data. Edge-case strings and bytes are synthetic."""

from itertools import product
from random import Random

from pyspark.sql import functions as F

from logweir.functions.text import get_tab_field, join_tab_fields
from logweir.operators.reconciliation import (
    REQUEST_KEY,
    compare_counts,
    reconcile_requests,
)
from logweir.schemas import SOURCE_RECORD, STRING, schema
from tests.builders import at, make_df, request, make_requests_df
from tests.compare import rows
from tests.metrics import tasks_run


def make_csv_records(spark, requests: list[dict]):
    """Build a DataFrame of source CSV records matching `requests`."""
    records = [
        {
            "ip": row["ip_address"],
            "time": f"{row['request_time']:%Y-%m-%dT%H:%M:%SZ}",
            "method": row["http_method"],
            "target": row["endpoint"],
            "status": str(row["status_code"]),
        }
        for row in requests
    ]
    return make_df(spark, records, schema(SOURCE_RECORD, malformed=STRING))


def test_shuffles_fewer_bytes_than_grouping_by_five_columns(spark):
    randrange = Random(1).randrange
    requests = [
        request(
            second,
            f"10.0.{randrange(256)}.{randrange(256)}",
            endpoint=f"/p/{randrange(2_000)}",
        )
        for second in range(20_000)
    ]
    source_df = make_csv_records(spark, requests)
    sink_df = make_requests_df(spark, requests)
    with tasks_run(spark) as baseline_tasks:
        assert (
            rows(compare_counts(sink_df, sink_df, *REQUEST_KEY).filter("loss != 0"))
            == []
        )
    with tasks_run(spark) as reconcile_tasks:
        assert rows(reconcile_requests(source_df, sink_df)[0]) == []
    assert sum(task.bytes_shuffled for task in reconcile_tasks) < 0.9 * sum(
        task.bytes_shuffled for task in baseline_tasks
    )


def test_duplicate_requests_are_aggregated_before_shuffle(spark):
    source_df = make_csv_records(spark, [request()] * 5_000)
    sink_df = make_requests_df(spark, [request()] * 6_000)
    with tasks_run(spark) as tasks:
        diff_df, _ = reconcile_requests(source_df, sink_df)
    assert rows(diff_df) == [
        ("192.0.2.1", at(0), "GET", "/", 200, 5_000, 6_000, "surplus")
    ]
    assert max(task.rows_shuffled for task in tasks) == 1


def test_keys_with_tabs_backslashes_or_empty_strings_round_trip_without_collisions(
    spark,
):
    keys = list(
        product(
            ["", "a", "\t", "a\t", "\ta", "\\", r"\x09", r"\x5c", r"\x5cx09", " é\n"],
            repeat=3,
        )
    )
    requests = [
        request(0, ip, http_method=method, endpoint=endpoint)
        for ip, method, endpoint in keys
    ]
    diff_df, unusable_count = reconcile_requests(
        make_csv_records(spark, requests), make_requests_df(spark, requests * 2)
    )
    result_df = diff_df.select(
        "ip_address", "http_method", "endpoint", "source_rows", "sink_rows"
    )
    assert rows(result_df) == sorted((*key, int(all(key)), 2) for key in keys)
    assert unusable_count == sum(not all(key) for key in keys)


def test_null_keys_are_excluded_and_duplicate_ids_count_twice(spark):
    incomplete = [
        request(ip=None),
        request(http_method=None),
        request(endpoint=None),
        request(status_code=None),
    ]
    sink_df = make_requests_df(
        spark, [*incomplete, request(None), *[request(0.5, record_id=1)] * 2]
    )
    diff_df, unusable_count = reconcile_requests(
        make_csv_records(spark, [*incomplete, request(0)]), sink_df
    )
    assert rows(diff_df.select("request_time", "source_rows", "sink_rows")) == [
        (at(0), 1, 0),
        (at(0.5), 0, 2),
    ]
    assert unusable_count == 4


def test_tab_joined_fields_preserve_invalid_utf8_bytes(spark):
    fields = (b"a\xe2", b"\x82\t\xf0\\", b"\xff")
    joined = join_tab_fields(*[F.lit(field).cast("string") for field in fields])
    assert (
        spark.range(1)
        .select(
            *[get_tab_field(joined, position).cast("binary") for position in (1, 2, 3)]
        )
        .first()
        == fields
    )
