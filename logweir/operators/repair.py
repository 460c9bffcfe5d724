"""Repair a request table from its source files by restoring missing requests and removing surplus duplicates."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweir.frames import (
    filter_not_null,
    skew_join,
    mark_by_hash,
    create_single_row_df,
    split_by_hash,
)
from logweir.functions.times import utc_date
from logweir.operators.reconciliation import REQUEST_KEY, reconcile_requests
from logweir.operators.running import with_running_sum
from logweir.schemas import STORED_REQUEST, STRING, schema
from logweir.sources.scratch import materialize
from logweir.sources.versioned import NO_PARTITION, BatchId, VersionedTable

log = logging.getLogger(__name__)

_COPIES_PER_ARRAY = 10_000
# Skew threshold: a request key with more stored rows than this is spread across several tasks in a join.
_FLOOD_COPIES = 10_000
# Sentinel hash for any key that contains a null.
_INCOMPLETE_TAG = 0


@dataclass(frozen=True)
class RepairReport:
    """Row counts from a repair run."""

    kept: int
    restored: int
    removed: int
    unusable_records: int


def quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the quarantine table for rows removed by `repair_requests`, each with its `reason`."""
    return VersionedTable(spark, path, schema(STORED_REQUEST, reason=STRING))


def repair_requests(
    table: VersionedTable, records: DataFrame, quarantine: VersionedTable
) -> RepairReport:
    """Repair a table partitioned by request date so that its per-request counts match the CSV `records`.

    Restored rows have only the five source fields and no ID. Deduplication keeps the rows with the lowest
    IDs. Requests absent from the source are also kept, because the source line may be corrupt. Rows with a
    null in any of the five fields are removed.

    Only affected partitions are rewritten, in one commit after the quarantine write, so an interrupted run
    loses no data and the repair is idempotent. Only removal candidates are shuffled as full rows; the rest
    are copied without a shuffle. The table is scanned three times: to reconcile it, to select the
    candidates and to rewrite it.
    """
    version = table.version()
    stored = table.read(version.folders)
    differences, invalid_count = reconcile_requests(records, stored)
    surplus_keys = differences.filter(
        (F.col("source_rows") > 0) & (F.col("source_rows") < F.col("sink_rows"))
    )
    candidates, stored_count = _find_removal_candidates(stored, surplus_keys)
    incomplete = candidates.filter(_any_key_null(*REQUEST_KEY)).withColumn(
        "reason", F.lit("incomplete")
    )
    removed = materialize(
        _surplus_rows(candidates, surplus_keys)
        .withColumn("reason", F.lit("surplus"))
        .unionByName(incomplete)
    )
    restored = _missing_rows(differences)

    changes = removed.select("request_time", F.lit(False)).union(
        restored.select("request_time", F.lit(True))
    )
    date_counts = (
        changes.toDF("time", "is_new")
        .groupBy(utc_date("time").alias("date"), "is_new")
        .count()
        .collect()
    )
    restored_count, removed_count = (
        sum(row["count"] for row in date_counts if row.is_new == is_new)
        for is_new in (True, False)
    )
    report = RepairReport(
        stored_count - removed_count, restored_count, removed_count, invalid_count
    )
    if date_counts:
        quarantine.append(removed, BatchId(table.path, version.number))
        affected_folders = version.folders_of(
            {str(row.date or NO_PARTITION) for row in date_counts}
        )
        _rewrite_folders(table, affected_folders, removed.select("record_id"), restored)
    log.info("%s: %s", table.path, report)
    return report


def _find_removal_candidates(
    stored: DataFrame, surplus_keys: DataFrame
) -> tuple[DataFrame, int]:
    """Return the removal candidates and the total row count from a single scan."""
    observation = Observation()
    candidates, _ = _split_by_keys(
        stored.observe(observation, F.count("*").alias("rows")),
        surplus_keys,
        *REQUEST_KEY,
    )
    return materialize(candidates), observation.get["rows"]


def _rewrite_folders(
    table: VersionedTable,
    folders: list[str],
    removed_ids: DataFrame,
    restored: DataFrame,
) -> None:
    """Rewrite `folders` in a single scan, dropping the rows in `removed_ids` and adding the `restored` rows."""
    id_hash = F.xxhash64("record_id").alias("tag")
    marked = mark_by_hash(
        table.read(folders).select("*", id_hash),
        removed_ids.select(id_hash),
        "tag",
        "may_go",
    )
    copied, candidates = table.copy_except(marked, F.col("may_go"))
    retained = candidates.join(removed_ids, "record_id", "left_anti")
    table.replace(
        folders,
        retained.unionByName(restored, allowMissingColumns=True),
        carried=copied,
    )


def _any_key_null(*keys: str) -> Column:
    return F.greatest(*map(F.isnull, keys))


def _split_by_keys(
    rows: DataFrame, wanted: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `keys` contain a null or may match `wanted`, and the rest. Neither is shuffled."""
    raw_hash = F.xxhash64(
        *[F.col(key).cast(wanted.schema[key].dataType) for key in keys]
    )
    key_hash = (
        F.when(_any_key_null(*keys), _INCOMPLETE_TAG).otherwise(raw_hash).alias("tag")
    )
    lookup_hashes = wanted.select(key_hash).union(
        create_single_row_df(rows.sparkSession, tag=_INCOMPLETE_TAG)
    )
    candidates, unmatched = split_by_hash(
        rows.select("*", key_hash), lookup_hashes, "tag"
    )
    return candidates.drop("tag"), unmatched.drop("tag")


def _surplus_rows(candidates: DataFrame, surplus_keys: DataFrame) -> DataFrame:
    """Return the duplicates in excess of the source count. Rows are ranked in ID ranges to handle skewed keys."""
    candidates = filter_not_null(candidates, "record_id")
    is_skewed = F.col("sink_rows") > _FLOOD_COPIES
    skewed_rows = skew_join(
        candidates, surplus_keys.filter(is_skewed), REQUEST_KEY, "record_id"
    )
    duplicates = materialize(
        candidates.join(surplus_keys.filter(~is_skewed), list(REQUEST_KEY)).unionByName(
            skewed_rows
        )
    )
    id_range = F.shiftright("record_id", 20)
    counted = duplicates.withColumn("one", F.lit(1))
    ranked = with_running_sum(
        counted,
        "copy",
        "one",
        order="record_id",
        block=id_range,
        keys=REQUEST_KEY,
        total="ids",
    )
    # Previously restored rows have no ID. They are always kept, so they count toward the source total.
    keep_count = F.col("source_rows") - (F.col("sink_rows") - F.col("ids"))
    return ranked.filter(F.col("copy") > keep_count).select(*candidates.columns)


def _missing_rows(differences: DataFrame) -> DataFrame:
    """Generate one row for each request occurrence missing from the table."""
    missing_count = F.col("source_rows") - F.col("sink_rows")
    chunk_starts = F.sequence(F.lit(1), missing_count, F.lit(_COPIES_PER_ARRAY))
    chunks = differences.filter(missing_count > 0).withColumn(
        "first", F.explode(chunk_starts)
    )
    copy_numbers = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_ARRAY - 1, missing_count)
    )
    return chunks.withColumn("copy", F.explode(copy_numbers)).select(*REQUEST_KEY)
