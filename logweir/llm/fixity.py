"""Fixity (integrity) audit of replicated web archives using Merkle trees (Merkle, 1987).

An archive's records are hashed by offset range, and range hashes are combined level by level up to a root.
Replicas with equal roots are identical. Where roots differ, the audit descends only into mismatched ranges,
so the comparison cost is proportional to the amount of corruption.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import filter_not_null
from logweir.sources.scratch import materialize


class MerkleTrees(NamedTuple):
    """Merkle trees for every replica and archive, stored by level from the leaf records up to the roots.

    Each level has `replica, archive, node, parent, hash`. A record's node id is its offset, and the leaf level
    also has `length, digest, url`.
    """

    levels: list[DataFrame]

    @property
    def roots(self) -> DataFrame:
        """Hex-encoded root hashes (`replica, archive, root`). Each root depends only on its own archive."""
        return self.levels[-1].select(
            "replica", "archive", F.lower(F.hex("hash")).alias("root")
        )


def build_trees(
    manifest: DataFrame, range_bytes: int = 1 << 16, fan_out: int = 16
) -> MerkleTrees:
    """Hash records (`replica, archive, offset, length, digest, url`) into one tree per replica and archive.

    Regardless of archive size, a node hashes at most the records starting within `range_bytes`, or `fan_out`
    children. Rows without a replica, an archive or a non-negative offset are dropped. A null digest or length
    is treated as a distinct value. For duplicate offsets, the minimum row is kept. Other columns are ignored.
    """
    if range_bytes < 1 or fan_out < 2:
        raise ValueError(
            "a range needs at least one byte, and a node at least two children"
        )
    valid_rows = filter_not_null(manifest, "replica", "archive").filter(
        F.col("offset") >= 0
    )
    records = valid_rows.groupBy(
        "replica", "archive", F.col("offset").cast("long").alias("node")
    )
    records = records.agg(F.min(F.struct("digest", "length", "url")).alias("record"))
    serialized = F.format_string(
        "record:%s:%s:%s", "node", "record.length", F.hex("record.digest")
    )
    leaves = records.select(
        "replica", "archive", "node", "record.*", _sha256(serialized).alias("hash")
    )
    levels = [
        materialize(leaves.withColumn("parent", F.expr(f"node div {range_bytes}")))
    ]
    max_node = levels[0].agg(F.max("parent")).first()[0] or 0
    while True:
        levels.append(
            materialize(
                _build_parent_level(levels[-1]).withColumn(
                    "parent", F.expr(f"node div {fan_out}")
                )
            )
        )
        if max_node == 0:
            return MerkleTrees(levels)
        max_node //= fan_out


def find_mismatched_nodes(
    trees: MerkleTrees, replicas: Sequence[str]
) -> list[DataFrame]:
    """Return the nodes (`archive, node`) that are missing or differ in any replica, by level from the roots down."""
    mismatches = []
    for level in reversed(trees.levels):
        level = level.filter(F.col("replica").isin(*replicas))
        if mismatches:
            level = level.join(
                mismatches[-1].withColumnRenamed("node", "parent"),
                ["archive", "parent"],
                "left_semi",
            )
        hashes = level.groupBy("archive", "node").agg(
            F.collect_list("hash").alias("hashes")
        )
        is_mismatch = (F.size("hashes") < len(replicas)) | (
            F.size(F.array_distinct("hashes")) > 1
        )
        mismatches.append(hashes.filter(is_mismatch).select("archive", "node"))
    return mismatches


def audit_replicas(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Return `archive, replica, root, verdict, offset, length, url, votes` for each corrupt record and intact copy.

    At each offset, `replicas` vote on the expected record, or its absence. `votes` is the winning count, and ties
    go to the replica listed first. The verdict is 'intact' for an uncorrupted copy, and otherwise per record:

    - 'altered': the content at the offset differs from the expected record.
    - 'missing': the record is absent. If the replica lacks the archive, all records are missing and `root` is null.
    - 'extra': the copy has a record where none is expected.
    - 'moved': the record is intact but at a different offset, e.g. after data loss earlier in the file.

    Offset, length and URL describe the expected record, or the extra one. Empty input returns no rows.
    """
    if not replicas or len(set(replicas)) < len(replicas):
        raise ValueError("name at least one replica, and none twice")
    is_audited = F.col("replica").isin(*replicas)
    mismatched_leaves = find_mismatched_nodes(trees, replicas)[-1]
    records = (
        trees.levels[0]
        .filter(is_audited)
        .join(mismatched_leaves, ["archive", "node"], "left_semi")
    )
    mismatches = materialize(
        _classify_mismatches(_find_majority_mismatches(records, list(replicas)))
    )
    report = trees.roots.filter(is_audited).join(
        mismatches, ["archive", "replica"], "left"
    )
    missing_archive_rows = mismatches.join(
        trees.roots, ["archive", "replica"], "left_anti"
    )
    return report.unionByName(missing_archive_rows, allowMissingColumns=True).fillna(
        {"verdict": "intact"}
    )


def _build_parent_level(level: DataFrame) -> DataFrame:
    """Build the parent level. A single child's hash propagates unchanged, so roots do not depend on tree height."""
    groups = level.select(
        "replica", "archive", "parent", F.struct("node", "hash").alias("child")
    )
    groups = groups.groupBy("replica", "archive", F.col("parent").alias("node"))
    nodes = groups.agg(F.sort_array(F.collect_list("child"))["hash"].alias("hashes"))
    concatenated = F.aggregate(
        "hashes", F.lit(b"range:"), lambda acc, child: F.concat(acc, child)
    )
    parent_hash = F.when(F.size("hashes") == 1, F.get("hashes", 0)).otherwise(
        _sha256(concatenated)
    )
    return nodes.select("replica", "archive", "node", parent_hash.alias("hash"))


def _find_majority_mismatches(records: DataFrame, replicas: list[str]) -> DataFrame:
    """Return `archive, offset, replica, found, expected, votes` wherever a replica differs from the majority."""
    record = F.struct("digest", "length", "url")
    records_by_replica = F.map_from_entries(F.collect_list(F.struct("replica", record)))
    by_offset = records.groupBy("archive", F.col("node").alias("offset")).agg(
        records_by_replica.alias("held")
    )
    by_offset = by_offset.withColumn(
        "held", F.array(*[F.col("held")[replica] for replica in replicas])
    )

    def has_same_content(left: Column, right: Column) -> Column:
        return left.dropFields("url").eqNullSafe(right.dropFields("url"))

    votes = F.transform(
        "held",
        lambda left: F.size(
            F.filter("held", lambda right: has_same_content(left, right))
        ),
    )
    with_votes = by_offset.withColumn("support", votes).withColumn(
        "votes", F.array_max("support")
    )
    expected = F.element_at(
        "held", F.array_position("support", F.col("votes")).cast("int")
    )
    replica_records = F.inline(
        F.arrays_zip(F.lit(replicas).alias("replica"), F.col("held").alias("found"))
    )
    comparisons = with_votes.select(
        "archive", "offset", "votes", expected.alias("expected"), replica_records
    )
    return comparisons.filter(~has_same_content(F.col("found"), F.col("expected")))


def _classify_mismatches(mismatches: DataFrame) -> DataFrame:
    """Assign verdicts by matching a replica's missing records to its unexpected ones, by content and then offset."""
    records = mismatches.select(
        "*", F.posexplode(F.array("expected", "found")).alias("is_found", "record")
    )
    records = filter_not_null(records, "record").select(
        "archive", "replica", "offset", "votes", "is_found", "record.*"
    )
    keys = ["archive", "replica", "digest", "length"]
    numbered = records.withColumn(
        "copy",
        F.row_number().over(Window.partitionBy(*keys, "is_found").orderBy("offset")),
    )
    paired = numbered.withColumn(
        "is_moved", F.count("*").over(Window.partitionBy(*keys, "copy")) == 2
    )
    unmatched_count = F.count_if(~F.col("is_moved")).over(
        Window.partitionBy("archive", "replica", "offset")
    )
    is_expected = F.col("is_found") == 0
    verdict = (
        F.when(F.col("is_moved"), "moved")
        .when(unmatched_count == 2, "altered")
        .when(is_expected, "missing")
    )
    result = paired.withColumn("verdict", verdict.otherwise("extra")).filter(
        is_expected | (F.col("verdict") == "extra")
    )
    return result.select(
        "archive", "replica", "verdict", "offset", "length", "url", "votes"
    )


def _sha256(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))
