"""Test I/O for files, topics, documents and search indexes. All malformed lines and bytes are synthetic."""

import gzip
import json
import logging

import pytest
from py4j.protocol import Py4JJavaError
from logweir.operators.publishing import publish_lines
from logweir.operators.topic_health import offset_audit
from logweir.plans import quality
from logweir.schemas import ALERT, MESSAGE, REQUEST
from logweir.sources import csv_exports, search_index
from logweir.sources.datasets import read_table
from logweir.sources.log_files import LogFiles, restore_log_files
from logweir.sources.search_index import SearchIndex, index_mapping
from logweir.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tests.builders import (
    at,
    make_lines_df,
    with_sequential_ids,
    request,
    make_requests_df,
    write_tables,
)
from tests.compare import sorted_column_values, records, rows


def test_reads_nested_compressed_and_invalid_utf8_log_files(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old/a.log.gz").write_bytes(gzip.compress(b"one\r\ntwo"))
    (tmp_path / "b.log").write_bytes(b"thr\xffee\n")
    lines_df = LogFiles(str(tmp_path)).read(spark)
    assert rows(lines_df) == [
        ("a.log.gz", "one"),
        ("a.log.gz", "two"),
        ("b.log", "thr\ufffdee"),
    ]


def test_restored_files_match_archive_when_split_into_parts(
    spark, hostile_dir, tmp_path
):
    logs_df, exports_df = (
        read_table(spark, hostile_dir, name)
        for name in ("access_lines", "source_csv_lines")
    )
    restored = restore_log_files(logs_df, str(tmp_path / "logs"), lines_per_part=50)
    expected_lines = [
        (name, line.removesuffix("\r"))
        for name, line in rows(logs_df.select("file_name", "line"))
    ]
    assert rows(restored.read(spark)) == sorted(expected_lines)
    exports_dir = csv_exports.restore_exports(exports_df, str(tmp_path / "exports"))
    assert rows(csv_exports.read_exports(spark, exports_dir)) == rows(
        csv_exports.parse_archived_exports(exports_df)
    )


def test_publish_lines_raises_on_delivery_error(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        publish_lines(
            make_lines_df(spark, ["one"]), FolderTopic(str(tmp_path / "file/topic"))
        )


def test_offsets_are_contiguous_and_increase_across_batches(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for text in ("earlier", "later"):
        assert (
            publish_lines(make_lines_df(spark, [text] * 10).repartition(2), topic).lines
            == 10
        )
    messages = rows(
        topic.read(spark).select("msg_offset", "partition_id", "payload").distinct()
    )
    assert [payload for *_, payload in messages] == [b"earlier"] * 10 + [b"later"] * 10
    audit_df = offset_audit(topic.read(spark)).select(
        "partition_id", "received", "redelivered", "missing"
    )
    assert rows(audit_df) == [(0, 7, 0, 0), (1, 7, 0, 0), (2, 6, 0, 0)]


def test_total_and_hourly_source_counts_include_control_character_lines(
    spark, tmp_path
):
    lines = ["ip,time,method,target,status", "192.0.2.1,2024-03-05T00:00:00Z,GET,/,200"]
    lines += ["\x0c", " \x1a", "\0\0\0", "", " \t", "\0x"]
    archive = with_sequential_ids(
        with_sequential_ids(
            [{"file_name": "a", "line": line} for line in lines], "line_no"
        ),
        "line_id",
    )
    data_dir = write_tables(tmp_path, source_csv_lines=archive)
    assert sorted_column_values(
        quality.data_loss_check(spark, data_dir), "source_rows"
    ) == [5]
    assert sorted_column_values(
        quality.reconcile_by_hour(spark, data_dir), "source_rows"
    ) == [1, 4]


def test_kafka_reads_from_earliest_offset_and_writes_with_gzip(spark):
    topic = KafkaTopic("broker.test:9092", "weblogs")
    assert {
        "subscribe": "weblogs",
        "startingOffsets": "earliest",
    }.items() <= topic.reader_options(8).items()
    assert {
        "topic": "weblogs",
        "kafka.compression.type": "gzip",
    }.items() <= topic.writer_options().items()
    kafka_df = spark.sql(
        "SELECT NULL AS key, X'61' AS value, 2 AS partition, 7L AS offset, now() AS timestamp"
    )
    messages_df = from_kafka_records(kafka_df)
    assert messages_df.schema.simpleString() == MESSAGE.simpleString()
    assert rows(messages_df.drop("broker_time")) == [(2, 7, b"a")]


def test_search_index_writes_mapped_fields_with_stable_ids_on_retry(
    spark, tmp_path, monkeypatch
):
    index = SearchIndex(
        spark, "search.test", 9200, "weblogs", REQUEST, id_columns=["record_id"]
    )
    id_field = index.options()["es.mapping.id"]
    # Use Parquet in place of the connector, which needs a running search cluster.
    monkeypatch.setattr(search_index, "CONNECTOR", "parquet")
    monkeypatch.setattr(SearchIndex, "options", lambda index: {"path": str(tmp_path)})
    requests_df = make_requests_df(spark, [request(), request()])
    index.append(requests_df)
    assert records(index.read()) == records(requests_df.drop("record_id"))
    index.append(requests_df)
    documents_df = spark.read.parquet(str(tmp_path))
    assert documents_df.columns == [
        *index_mapping(REQUEST)["mappings"]["properties"],
        id_field,
    ]
    assert sorted_column_values(documents_df.groupBy(id_field).count(), "count") == [
        2,
        2,
    ]
    assert index_mapping(ALERT)["mappings"]["properties"]["ip_address"] == {
        "type": "ip",
        "ignore_malformed": True,
    }
