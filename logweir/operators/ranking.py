"""Top-k reports. Ties are broken by ascending key, so results are deterministic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import filter_not_null


def top_terms(
    df: DataFrame, key_col: str, requests_agg: Column, k: int, *extra_aggs: Column
) -> DataFrame:
    """Return the top `k` non-null values of `key_col` by `requests_agg`, without a full sort."""
    totals = (
        filter_not_null(df, key_col)
        .groupBy(key_col)
        .agg(requests_agg.alias("requests"), *extra_aggs)
    )
    return totals.orderBy(F.desc("requests"), key_col).limit(k)


def with_total(top_df: DataFrame, value_col: str = "requests") -> DataFrame:
    """Add `total`, the sum of `value_col` over all rows. Use only on top-k results, as the window is unpartitioned."""
    return top_df.withColumn("total", F.sum(value_col).over(Window.partitionBy()))


def with_share(top_df: DataFrame, value_col: str = "requests") -> DataFrame:
    """Add `share`, each row's fraction of the `value_col` total. Use only on top-k results."""
    return (
        with_total(top_df, value_col)
        .withColumn("share", F.try_divide(value_col, "total"))
        .drop("total")
    )


def top_per_group(
    counts: DataFrame, group_col: str, key_col: str, k: int, value_col: str = "requests"
) -> DataFrame:
    """Return the top `k` rows per group by `value_col`, with their rank as `place`.

    Each task keeps its local top k per group before the shuffle, which avoids sorting entire groups.
    """
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(F.desc(value_col), key_col)
    )
    return counts.withColumn("place", rank).filter(F.col("place") <= k)


def share_within(value_col: str, group_col: str) -> Column:
    """Return each row's fraction of its group total. Intended for small groups of aggregated rows."""
    return F.col(value_col) / F.sum(value_col).over(Window.partitionBy(group_col))
