"""Scalability tests for jobs: scan pruning, bounded top-k queries and intermediate results on shared storage."""

import re

import pytest
from pyspark.sql import functions as F

from logweir import frames
from logweir.functions.times import TimeRange
from logweir.operators.alerts import requests_after_alert
from logweir.operators.filters import in_time_range
from logweir.operators.floods import detect_floods
from logweir.operators.topic_health import preview
from logweir.plans import dashboard, search, security, traffic
from logweir.plans.catalog import jobs
from logweir.session import unless_set
from logweir.settings import Settings
from logweir.sources.scratch import checkpoint, materialize, shared_root
from logweir.sources.storage import OwnFolder, Storage
from logweir.sources.stores import request_table
from logweir.streaming.processor import Processor
from tests.builders import (
    make_alert,
    make_alerts_df,
    at,
    make_message,
    make_messages_df,
    request,
    make_requests_df,
)
from tests.compare import rows

REPORT_MODULES = [module.__name__ for module in (dashboard, search, security, traffic)]
REPORTS = [name for name, job in jobs().items() if job.__module__ in REPORT_MODULES]


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cartesian_joins(
    spark, hostile_dir, plan_of, name
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", plan_of(jobs()[name](spark, hostile_dir))
    )


def test_top_k_reads_one_column_and_avoids_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.top_endpoints(spark, sample_dir))
    assert "ReadSchema: struct<endpoint:string>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


def test_dashboard_scans_and_filters_each_table_once(spark, sample_dir, plan_of):
    assert (
        plan_of(dashboard.dashboard_drilldown(spark, sample_dir)).count("ReadSchema:")
        == 2
    )


def test_dashboard_aggregates_requests_in_four_grouping_sets(
    spark, sample_dir, plan_of
):
    plan = plan_of(dashboard.dashboard_refresh(spark, sample_dir))
    expansions = re.findall(r"\) Expand\nInput .*\nArguments: \[(.*)\]\], ", plan)
    assert sorted(projections.count("[") for projections in expansions) == [2, 4]


def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    pushed_filters = re.search(
        "PushedFilters: .*", plan_of(search.error_requests_in_range(spark, sample_dir))
    )[0]
    assert (
        "GreaterThanOrEqual(status_code,400)" in pushed_filters
        and "LessThanOrEqual(request_time" in pushed_filters
    )


def test_time_range_filter_prunes_date_partitions(spark, tmp_path):
    table = request_table(spark, str(tmp_path))
    table.append(make_requests_df(spark, [request(0), request(86_400)]))
    for pruned_file in tmp_path.glob("event_date=2024-03-06/*.parquet"):
        pruned_file.write_text("made unreadable for the test")
    assert (
        in_time_range(table.read(), "request_time", TimeRange.of(at(0), at(60))).count()
        == 1
    )


def test_range_reports_and_live_dashboard_prune_processor_date_partitions(
    spark, tmp_path, plan_of
):
    requests = [request(-86_400), request(None), request(40_000, status_code=500)]
    processor = Processor(spark, Settings(str(tmp_path)))
    processor.requests.append(make_requests_df(spark, requests))
    with pytest.raises(FileNotFoundError, match="generation-1/alerts"):
        dashboard.alert_count(spark, str(tmp_path))
    processor.alerts.create()
    for pruned_file in {*tmp_path.rglob("*.parquet")} - {
        *tmp_path.rglob("part=2024-03-05/*.parquet")
    }:
        pruned_file.write_text("made unreadable for the test")
    errors_df = search.error_requests_in_range(spark, str(tmp_path))
    assert errors_df.count() == 1 and re.search(
        r"PartitionFilters: \[.*2024-03-05", plan_of(errors_df)
    )
    assert ("total_requests", "all", 1) in rows(
        dashboard.dashboard_last_15_minutes(spark, str(tmp_path))
    )


def test_preview_reads_only_earliest_payloads_despite_leading_nulls(spark):
    messages_df = make_messages_df(
        spark,
        [
            make_message(None if n < 20 else "text", n, arrival=60 * n)
            for n in range(200)
        ],
    )
    guarded_payload = F.when(F.col("msg_offset") < 40, F.col("payload")).otherwise(
        F.raise_error("a later payload was read")
    )
    preview_df = preview(
        materialize(messages_df).withColumn("payload", guarded_payload), count=2
    )
    assert rows(preview_df) == [(1, 0, 20, "text"), (2, 0, 21, "text")]


def test_sketches_are_merged_with_tree_aggregation(spark, sample_dir, plan_of):
    plan = plan_of(traffic.approx_heavy_hitters(spark, sample_dir))
    assert (
        plan.count("Arguments: hashpartitioning") == 3 and "SinglePartition" not in plan
    )


def test_alert_blocks_are_broadcast_without_explode(spark, plan_of):
    requests_df = make_requests_df(spark, [request(69), request(70), request(86_400)])
    result_df = requests_after_alert(
        make_alerts_df(spark, [make_alert(0)]), requests_df
    )
    plan = plan_of(result_df)
    assert "BroadcastHashJoin" in plan and "Generate" not in plan
    assert rows(result_df) == [("192.0.2.1", 2, 2, 200)]


def test_skew_join_skips_broadcast_above_row_limit_and_spreads_hot_key(
    spark, plan_of, monkeypatch
):
    skewed_df = materialize(
        spark.range(400).select("id", F.when(F.col("id") < 390, 1).alias("key"))
    )
    lookup_df = materialize(
        spark.createDataFrame(
            [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, name string"
        )
    )
    expected = [(1, row_id, name) for row_id in range(390) for name in "ab"]
    assert rows(frames.skew_join(skewed_df, lookup_df, ["key"], "id")) == expected
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 3)
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = frames.skew_join(skewed_df, lookup_df, ["key"], "id")
        assert rows(joined_df) == expected and "Broadcast" not in plan_of(joined_df)
        assert len(set(rows(joined_df.select(F.spark_partition_id())))) > 4


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(5)).inputFiles()
    )
    assert (
        checkpoint(spark.range(5)).count() == 5
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


def test_shared_root_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(spark)


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnFolder(Storage(spark), str(tmp_path))


def test_unless_set_respects_and_restores_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with unless_set(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
