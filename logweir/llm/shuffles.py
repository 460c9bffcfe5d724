"""Joins and aggregations that keep partitions balanced under key skew."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.frames import split_by_hash
from logweir.sources.scratch import materialize

FAN_IN = 16


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup_df` on `key`, salting `df` to spread hot keys across partitions.

    The salt is a hash of the `salt_by` columns. Each `lookup_df` row is replicated only for the salts its key uses.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_by), F.lit(shuffle_partition_count(df)))
    )
    replicated = salted.select(key, "salt").distinct().join(lookup_df, key)
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def prefilter_by_hash(df: DataFrame, keys_df: DataFrame, hash_col: str) -> DataFrame:
    """Keep rows whose 64-bit `hash_col` appears in `keys_df`, plus some false positives, without shuffling `df`.

    The filter is a bitmap of bounded size, so the false positive rate grows with the number of hashes in `keys_df`.
    """
    return split_by_hash(df, keys_df, hash_col)[0]


def materialize_sorted(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort and materialize `df`, adding increasing ids for rows (`place`) and roughly equal partitions (`stretch`)."""
    id_cols = {
        "stretch": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*sort_cols).withColumns(id_cols))


def vector_row(shard: int, vector: np.ndarray) -> pa.Table:
    """Serialize a task's partial vector as a single-row table for `sum_vectors`."""
    return pa.table(
        {
            "shard": pa.array([shard], pa.int64()),
            "vector": [vector.astype(np.float64).tobytes()],
        }
    )


def sum_vectors(df: DataFrame, num_shards: int) -> np.ndarray | None:
    """Sum `vector_row` rows, whose shard ids must be below `num_shards`. Return None for empty input.

    Uses a fixed-order tree reduction, so each merge holds at most `FAN_IN` vectors and the result is deterministic.
    """

    def sum_group(key: tuple, group: pa.Table) -> pa.Table:
        vectors = (
            group["vector"][i].as_buffer()
            for i in np.argsort(group["shard"].to_numpy())
        )
        return vector_row(
            key[0].as_py(), sum(np.frombuffer(vector, np.float64) for vector in vectors)
        )

    while num_shards > 1:
        with_parent = df.withColumn("parent", F.expr(f"shard div {FAN_IN}"))
        df = with_parent.groupBy("parent").applyInArrow(sum_group, df.schema)
        num_shards = math.ceil(num_shards / FAN_IN)
    rows = df.collect()
    return np.frombuffer(rows[0].vector, np.float64) if rows else None
