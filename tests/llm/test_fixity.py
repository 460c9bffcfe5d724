"""Fixity tests using synthetic, deliberately corrupted archives."""

import gzip
import hashlib
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from logweir.llm.fixity import audit_replicas, build_trees, find_mismatched_nodes
from logweir.llm.warc import RECORD_END, read_manifest, resource_record
from logweir.session import unless_set
from tests.llm.corpus import sort_rows, collect_sorted_tuples, with_colliding_columns

MANIFEST_SCHEMA = "replica string, archive string, offset long, length long, digest binary, url string"


def record(index: int) -> bytes:
    body = Random(index).randbytes(20 + index % 50)
    header = f"WARC/1.0\r\nWARC-Target-URI: http://site.test/{index}\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


RECORDS = [record(index) for index in range(200)]
OFFSETS = [0, *accumulate(map(len, RECORDS))]


def corrupt_record(index: int) -> list[bytes]:
    corrupted = bytearray(RECORDS[index])
    corrupted[-10] ^= 1
    return [*RECORDS[:index], bytes(corrupted), *RECORDS[index + 1 :]]


def read_replica_manifests(spark, base_dir, **replicas: dict[str, list[bytes]]):
    for replica, files in replicas.items():
        (base_dir / replica / "2024").mkdir(parents=True)
        for name, records in files.items():
            chunks = map(gzip.compress, records) if name.endswith(".gz") else records
            (base_dir / replica / name).write_bytes(b"".join(chunks))
    return read_manifest(
        spark, {replica: str(base_dir / replica) for replica in replicas}
    )


def collect_audit_verdicts(trees, replicas):
    return collect_sorted_tuples(
        audit_replicas(trees, replicas).select(
            "archive", "replica", "verdict", "offset", "votes"
        )
    )


def test_manifest_has_exact_offsets_and_digests_for_split_and_gzipped_files(
    spark, tmp_path
):
    files = {"2024/a.warc": RECORDS, "b.warc.gz": RECORDS, "empty.warc": []}
    with unless_set(spark, {"spark.sql.files.maxPartitionBytes": "3001"}):
        actual = collect_sorted_tuples(
            read_replica_manifests(
                spark, tmp_path / "with space", one=files, none={}
            ).drop("replica")
        )
    assert actual == sort_rows(
        (
            name,
            offset,
            len(data),
            hashlib.sha256(data).digest(),
            f"http://site.test/{index}",
        )
        for name in ("2024/a.warc", "b.warc.gz")
        for index, (offset, data) in enumerate(zip(OFFSETS, RECORDS))
    )


def test_resource_records_round_trip(spark, tmp_path):
    pages = [
        (1, "http://site.test/a\nb", "é" * 500_000),
        (None, None, None),
        (3, "http://site.test/", ""),
    ]
    record_col = resource_record(
        F.col("id"), F.col("url"), F.col("html"), "2024-01-01T00:00:00Z"
    )
    records = spark.createDataFrame(pages, "id long, url string, html string").select(
        record_col
    )
    records.coalesce(1).write.text(str(tmp_path / "out"), lineSep=RECORD_END)
    actual = (
        read_manifest(spark, {"only": str(tmp_path / "out")})
        .orderBy("offset")
        .collect()
    )
    expected = [(text + RECORD_END).encode() for (text,) in records.collect()]
    assert [row.digest for row in actual] == [
        hashlib.sha256(data).digest() for data in expected
    ]
    assert [row.url for row in actual] == [
        "http://site.test/a%0Ab",
        None,
        "http://site.test/",
    ]
    assert b"Content-Length: 1000000\r\n" in expected[0]


def test_audit_reports_replica_and_offset_for_each_corruption_type(spark, tmp_path):
    intact_files = {
        name: RECORDS for name in ("fine", "rot", "cut", "gap", "grown")
    } | {"lost": RECORDS[:1]}
    corrupted_files = {
        "fine": RECORDS,
        "rot": corrupt_record(77),
        "cut": RECORDS[:-1],
        "gap": RECORDS[:197] + RECORDS[198:],
    }
    manifest = read_replica_manifests(
        spark,
        tmp_path,
        a=corrupted_files | {"grown": [*RECORDS, record(999)]},
        b=intact_files,
        c=intact_files,
    )
    verdicts = collect_audit_verdicts(
        build_trees(manifest, range_bytes=1024, fan_out=8), ["a", "b", "c"]
    )
    assert [row for row in verdicts if row[1] == "a"] == [
        ("cut", "a", "missing", OFFSETS[199], 2),
        ("fine", "a", "intact", None, None),
        ("gap", "a", "missing", OFFSETS[197], 2),
        ("gap", "a", "moved", OFFSETS[198], 2),
        ("gap", "a", "moved", OFFSETS[199], 2),
        ("grown", "a", "extra", OFFSETS[200], 2),
        ("lost", "a", "missing", 0, 2),
        ("rot", "a", "altered", OFFSETS[77], 2),
    ]
    assert [row[2] for row in verdicts if row[1] != "a"] == ["intact"] * 12


def test_corrupt_gzip_reports_remaining_records_as_missing_without_failing(
    spark, tmp_path
):
    members = [gzip.compress(data) for data in RECORDS]
    for replica, chunks in {
        "a": members,
        "b": [*members[:150], members[150][:10] + bytes([255]) * 50],
    }.items():
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "x.warc.gz").write_bytes(b"".join(chunks))
    trees = build_trees(
        read_manifest(spark, {replica: str(tmp_path / replica) for replica in "ab"})
    )
    missing_offsets = {
        offset
        for _, _, verdict, offset, _ in collect_audit_verdicts(trees, ["a", "b"])
        if verdict == "missing"
    }
    assert set(OFFSETS[150:200]) <= missing_offsets <= set(OFFSETS[149:200])


def test_only_corrupted_branch_mismatches_and_ties_favor_first_replica(spark, tmp_path):
    manifest = read_replica_manifests(
        spark, tmp_path, a={"x": RECORDS}, b={"x": corrupt_record(150)}
    )
    trees = build_trees(manifest, range_bytes=512, fan_out=4)
    assert [level.count() for level in find_mismatched_nodes(trees, ["a", "b"])] == [
        1
    ] * 5
    assert collect_audit_verdicts(trees, ["b", "a"]) == [
        ("x", "a", "altered", OFFSETS[150], 1),
        ("x", "b", "intact", None, None),
    ]


def test_root_hash_depends_on_record_order_but_not_on_other_archives(spark):
    def compute_root_hashes(*rows):
        return dict(
            build_trees(spark.createDataFrame(rows, MANIFEST_SCHEMA), 10, 2)
            .roots.drop("replica")
            .collect()
        )

    original_rows = [("a", "x", 0, 10, b"1", None), ("a", "x", 10, 10, b"2", None)]
    swapped_rows = [("a", "y", 0, 10, b"2", None), ("a", "y", 10, 10, b"1", None)]
    root_hashes = compute_root_hashes(
        *original_rows, *swapped_rows, ("a", "z", 50, 1, b"3", None)
    )
    assert (
        root_hashes["x"] == compute_root_hashes(*original_rows)["x"] != root_hashes["y"]
    )


def test_handles_nulls_duplicates_and_empty_manifest(spark):
    rows = [("a", "x", 0, None, None, None)] * 2 + [
        ("b", "x", 0, None, None, None),
        ("c", "x", 0, 1, b"1", None),
    ]
    null_key_rows = [
        (None, "x", 5, 1, b"1", None),
        ("a", None, 5, 1, b"1", None),
        ("a", "x", None, 1, b"1", None),
    ]
    trees = build_trees(
        with_colliding_columns(
            spark.createDataFrame(rows + null_key_rows, MANIFEST_SCHEMA)
        )
    )
    assert [row[2] for row in collect_audit_verdicts(trees, ["a", "b", "c"])] == [
        "intact",
        "intact",
        "altered",
    ]
    assert (
        collect_audit_verdicts(
            build_trees(spark.createDataFrame([], MANIFEST_SCHEMA)), ["a"]
        )
        == []
    )
    with pytest.raises(ValueError):
        audit_replicas(trees, ["a", "a"])
