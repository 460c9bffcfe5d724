"""Running sums and maxima over groups that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    *,
    order: str,
    block: Column,
    keys: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add `output_col`, the running sum of `value_col` per `keys`, up to and including each row's `order` value.

    `block` splits each group into blocks and must be non-decreasing in `order`. Rows are scanned one block
    at a time, and only the block totals are scanned per group. Keys and blocks must not be null.
    If `total` is set, the group total is added as a column with that name.
    """
    scanned = _blockwise_prefix_scan(
        df, F.sum, value_col, order, block, keys, Window.currentRow
    )
    running_sum = (F.col("within") + F.coalesce("carried", F.lit(0))).alias(output_col)
    return scanned.select(
        *df.columns, running_sum, *([F.col("overall").alias(total)] if total else [])
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value_col: str,
    *,
    order: str,
    block: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the maximum `value_col` over rows with a strictly smaller integer `order`, or null if none.

    See `with_running_sum` for `block` and `keys`.
    """
    scanned = _blockwise_prefix_scan(df, F.max, value_col, order, block, keys, -1)
    return scanned.select(
        *df.columns, F.greatest("within", "carried").alias(output_col)
    )


def _blockwise_prefix_scan(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value_col: str,
    order: str,
    block: Column,
    keys: Sequence[str],
    frame_end: int,
) -> DataFrame:
    block_keys = [*keys, "block"]
    blocked_df = df.withColumn("block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_aggs = (
        blocked_df.groupBy(*block_keys)
        .agg(agg_func(value_col).alias("block_total"))
        .select(
            *block_keys,
            agg_func("block_total").over(preceding_blocks).alias("carried"),
            agg_func("block_total").over(Window.partitionBy(*keys)).alias("overall"),
        )
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, frame_end)
    )
    return blocked_df.withColumn("within", agg_func(value_col).over(block_window)).join(
        block_aggs, block_keys
    )
