"""WARC (ISO 28500) utilities: serialize records and build manifests of record offsets and digests."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.running import with_running_sum
from logweir.sources.scratch import materialize
from logweir.sources.storage import Storage

MAGIC = "WARC/1."
RECORD_END = "\r\n\r\n"
# Number of leading bytes searched for a record's target URI. The digest always covers the whole record.
HEADER_BYTES = 4096


def resource_record(record_key: Column, url: Column, html: Column, date: str) -> Column:
    """Build a WARC/1.1 resource record without the trailing `RECORD_END`, which a text writer adds as `lineSep`.

    The record id is derived from `record_key`. A null `url` or `html` is treated as empty. URL line breaks are escaped.
    """
    body = F.coalesce(html, F.lit(""))
    target_uri = F.replace(
        F.replace(F.coalesce(url, F.lit("")), F.lit("\r"), F.lit("%0D")),
        F.lit("\n"),
        F.lit("%0A"),
    )
    header = [
        F.lit(f"{MAGIC}1"),
        F.lit("WARC-Type: resource"),
        F.concat(
            F.lit("WARC-Record-ID: <urn:md5:"),
            F.md5(F.concat_ws("", record_key.cast("string"))),
            F.lit(">"),
        ),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), target_uri),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    return F.concat_ws("\r\n", *header, F.lit(""), body)


def read_manifest(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Return `replica, archive, offset, length, digest, url` for every record under each replica's folder.

    `archive` is the file path relative to the folder, and `digest` is the record's SHA-256. Files may be plain or
    gzipped, and offsets are in uncompressed bytes. Files are streamed, and large plain files are split across tasks.

    Records are delimited by their WARC version line rather than by Content-Length, so a corrupt header affects
    one record instead of the rest of the file. A payload that contains such a line produces two rows.
    An empty file or folder has no records. Reading a file stops at the first read or decompression error,
    and an audit then reports the remaining records as missing.
    """
    fragments = materialize(
        reduce(
            DataFrame.union,
            [
                _read_record_fragments(spark, name, folder)
                for name, folder in replicas.items()
            ],
        )
    )
    file_keys = ["replica", "archive"]
    with_offsets = with_running_sum(
        fragments,
        "end",
        "step",
        order="piece",
        block=F.col("split"),
        keys=file_keys,
        total="size",
    )
    # The reader strips the delimiter: a record's trailing newline and the next record's magic bytes.
    start = F.greatest(F.col("end") - F.col("step") - len(MAGIC), F.lit(0))
    end = F.col("end") - len(MAGIC) - (F.col("end") == F.col("size")).cast("int")
    return with_offsets.select(
        *file_keys,
        start.alias("offset"),
        (end - start).alias("length"),
        "digest",
        "url",
    )


def _read_record_fragments(spark: SparkSession, replica: str, folder: str) -> DataFrame:
    fragments = spark.read.option("ignoreCorruptFiles", True).text(
        folder, lineSep=f"\n{MAGIC}", recursiveFileLookup=True
    )
    fragment = F.col("value").cast("binary")
    empty_bytes = F.lit(b"")
    prefix = F.when(F.col("value").startswith(MAGIC), empty_bytes).otherwise(
        F.lit(MAGIC.encode())
    )
    suffix = F.when(F.col("value").endswith("\r"), F.lit(b"\n")).otherwise(empty_bytes)
    header = F.substring_index(
        F.substring(fragment, 1, HEADER_BYTES).cast("string"), RECORD_END, 1
    )
    depth = Storage(spark).depth(folder)
    return fragments.select(
        F.lit(replica).alias("replica"),
        F.regexp_replace(
            "_metadata.file_path", rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
        ).alias("archive"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("piece"),
        (F.length(fragment) + len(MAGIC) + 1).cast("long").alias("step"),
        F.unhex(F.sha2(F.concat(prefix, fragment, suffix), 256)).alias("digest"),
        F.nullif(
            F.regexp_extract(header, r"\nWARC-Target-URI: *([^\r\n]*)", 1), F.lit("")
        ).alias("url"),
    )
