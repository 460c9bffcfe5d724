"""Generic DataFrame helpers with no access-log-specific logic."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.functions.times import TimeRange
from logweir.session import unless_set

# Maximum number of lookup rows that `skew_join` will broadcast.
BROADCAST_ROWS = 500_000
# Maximum number of 64-bit words in the `split_by_hash` bitmap: 8 MB including the word indices.
BITMAP_WORDS = 1 << 19


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return rows.filter(
        reduce(operator.and_, [F.col(column).isNotNull() for column in columns])
    )


def conform_to_schema(rows: DataFrame, columns: StructType) -> DataFrame:
    """Select, reorder and cast columns to match the given schema."""
    return rows.selectExpr(
        *[
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in columns
        ]
    )


def create_empty_df(spark: SparkSession, columns: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in columns
    ]
    return spark.range(0).select(*null_columns).limit(0)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single row of literals, used to seed aggregation groups that must appear even without data."""
    return spark.range(1, numPartitions=1).select(
        *[F.lit(value).alias(name) for name, value in values.items()]
    )


def get_time_range(rows: DataFrame, time_column: str) -> TimeRange | None:
    """Return the min-to-max timestamp range, or None if there are no timestamps. Eagerly scans one column."""
    start, end = rows.agg(
        F.unix_micros(F.min(time_column)), F.unix_micros(F.max(time_column))
    ).first()
    return None if start is None else TimeRange(start, end)


def get_latest_time(rows: DataFrame, time_column: str) -> int | None:
    """Return the latest timestamp in epoch microseconds, or None if there are no timestamps.

    For tables partitioned by `event_date`, scanning stops at the latest partition that has a timestamp.
    """
    if "event_date" not in rows.columns:
        return (time_range := get_time_range(rows, time_column)) and time_range.end
    # The dates come from partition directory names, so a listed partition may be empty.
    with unless_set(rows.sparkSession, {"spark.sql.optimizer.metadataOnly": "true"}):
        partition_dates = rows.select("event_date").distinct().collect()
    for date in sorted((date for (date,) in partition_dates if date), reverse=True):
        if time_range := get_time_range(
            rows.filter(F.col("event_date") == date), time_column
        ):
            return time_range.end
    return None


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    num_salts: int = 16,
) -> DataFrame:
    """Inner join on skewed keys using a broadcast or salted join. Eagerly counts `lookup`.

    A small `lookup` is broadcast to avoid shuffling `rows`. Otherwise each join key is split into up to
    `num_salts` buckets by hashing `salt_by`. `lookup` is replicated once per salt value, so it should be
    much smaller than `rows`.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys))
    salted = rows.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it would otherwise build
    # a hash table of the entire replicated lookup.
    return salted.join(replicated_lookup.hint("merge"), [*keys, "salt"]).drop("salt")


def split_by_hash(
    rows: DataFrame, wanted: DataFrame, hash_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidate matches and definite non-matches for `wanted`, without shuffling `rows`.

    The 64-bit `hash_column` is tested against a bounded-size bitmap, so the false positive rate grows with
    the number of hashes in `wanted`.
    """
    bitmap, join_condition = _build_hash_bitmap(wanted, hash_column)
    return rows.join(bitmap, join_condition, "left_semi"), rows.join(
        bitmap, join_condition, "left_anti"
    )


def mark_by_hash(
    rows: DataFrame, wanted: DataFrame, hash_column: str, name: str
) -> DataFrame:
    """Flag `split_by_hash` candidates in a boolean column `name`, so both subsets come from a single scan."""
    bitmap, join_condition = _build_hash_bitmap(wanted, hash_column)
    return rows.join(bitmap, join_condition, "left").select(
        *rows.columns, F.col("bitmap_word").isNotNull().alias(name)
    )


def _build_hash_bitmap(wanted: DataFrame, hash_column: str) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of the hashes in `wanted` and a join condition matching rows whose bit is set."""
    word_index = F.pmod(F.shiftright(hash_column, 6), F.lit(BITMAP_WORDS))
    mask = F.expr(f"shiftleft(1L, int({hash_column} & 63))")
    bitmap = wanted.groupBy(word_index.alias("bitmap_word")).agg(
        F.bit_or(mask).alias("bitmap_bits")
    )
    return F.broadcast(bitmap), (word_index == F.col("bitmap_word")) & (
        mask.bitwiseAND(F.col("bitmap_bits")) != 0
    )


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has fewer than half that many partitions.

    Use only before transformations whose per-row cost far exceeds the cost of the shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() < parallelism
        else rows
    )
