"""Approximate aggregations using bounded-size sketches."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import filter_not_null
from logweir.functions.http import request_count, sum_columns
from logweir.functions.times import utc_date

HEAVY_HITTER_FIELDS = ("ip_address", "endpoint", "referer")
SIZE_QUANTILES = {"p50_bytes": 0.5, "p95_bytes": 0.95, "p99_bytes": 0.99}

_MERGE_FAN_IN = 32


def daily_client_sketches(requests: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog `sketch` of IP addresses per date (8 KB and 0.8% error at 14 bits)."""
    # Hash the address first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("ip_address"), precision_bits)
    by_date = filter_not_null(requests, "ip_address", "request_time").groupBy(
        utc_date("request_time").alias("event_date")
    )
    return by_date.agg(request_count(), sketch.alias("sketch"))


def distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct clients from the output of `daily_client_sketches`."""
    is_current_day = F.col("days_ahead") == 0
    estimates = (
        sketches.withColumn("days_ahead", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("event_date", "days_ahead").alias("event_date"))
        .agg(
            F.sum(F.when(is_current_day, F.col("requests"))).alias("requests"),
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_current_day, F.col("sketch")), True)
            ).alias("daily_clients"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "weekly_clients"
            ),
        )
    )
    return filter_not_null(estimates, "requests")


def size_percentiles(requests: DataFrame, sketch_size: int = 4_096) -> DataFrame:
    """Estimate response size quantiles per date and method, using one KLL sketch per group.

    Every quantile is an observed size. At the default sketch size, the normalized rank error is within 0.07%
    with 99% confidence. Results are exact for groups of up to `sketch_size` requests.
    """
    sketch = F.kll_sketch_agg_bigint(
        F.col("response_size_bytes").cast("long"), sketch_size
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint(sketch, F.lit(rank)).cast("int").alias(name)
        for name, rank in SIZE_QUANTILES.items()
    ]
    return (
        filter_not_null(requests, "request_time", "http_method", "response_size_bytes")
        .groupBy(utc_date("request_time").alias("event_date"), "http_method")
        .agg(request_count(), *quantiles)
    )


def heavy_hitters(
    requests: DataFrame,
    fields: Sequence[str] = HEAVY_HITTER_FIELDS,
    min_share: float = 0.005,
) -> DataFrame:
    """Find values that account for at least `min_share` of each string field's non-null rows, in one pass.

    Uses one frequent-items sketch per field. The count error is below 0.1 * `min_share` of the rows, so the
    reporting threshold is lowered to 0.9 * `min_share` to rule out false negatives.
    Partial sketches are merged in a three-level tree aggregation, so no single task receives all of them.
    """
    if not 0.000_1 <= min_share <= 1:
        raise ValueError("the share must lie from 0.0001 to 1")
    max_candidates = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(35 / min_share)
    sketch_capacity = F.lit(max_items_tracked)
    sketch_aggs = [
        F.struct(
            F.lit(field).alias("field"),
            F.count(field).alias("field_rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col(field), sketch_capacity
            ).alias("sketch"),
        )
        for field in fields
    ]
    bucketed_requests = requests.select(
        *fields, (F.spark_partition_id() % _MERGE_FAN_IN**2).alias("branch")
    )
    sketches = bucketed_requests.groupBy("branch").agg(
        F.array(*sketch_aggs).alias("summaries")
    )
    sketches = sketches.select("branch", F.inline("summaries"))
    for num_branches in (_MERGE_FAN_IN, 1):
        sketches = sketches.groupBy(
            "field", (F.col("branch") % num_branches).alias("branch")
        ).agg(
            *sum_columns("field_rows"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), sketch_capacity
            ).alias("sketch"),
        )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_candidates)
    )
    candidates = sketches.select(
        "field", F.inline(top_items).alias("item", "estimate"), "field_rows"
    )
    return filter_not_null(candidates, "item").filter(
        F.col("estimate") >= 0.9 * min_share * F.col("field_rows")
    )


def exact_heavy_hitters(
    requests: DataFrame,
    fields: Sequence[str] = HEAVY_HITTER_FIELDS,
    min_share: float = 0.005,
) -> DataFrame:
    """Find exactly the values that reach `min_share` of a field, with exact counts, in bounded memory.

    A second pass counts the candidates from `heavy_hitters` (at most 2 / `min_share` per field) and
    aggregates all other values into a single group.
    """
    candidates = heavy_hitters(requests, fields, min_share).collect()

    def build_candidate_struct(field: str) -> Column:
        value = F.col(field)
        item = F.when(
            value.isin([row.item for row in candidates if row.field == field]), value
        )
        return F.struct(
            F.when(value.isNotNull(), field).alias("field"), item.alias("item")
        )

    counts = (
        filter_not_null(
            requests.select(F.inline(F.array(*map(build_candidate_struct, fields)))),
            "field",
        )
        .groupBy("field", "item")
        .agg(request_count())
        .withColumn("field_rows", F.sum("requests").over(Window.partitionBy("field")))
    )
    return filter_not_null(counts, "item").filter(
        F.col("requests") >= F.col("field_rows") * Decimal(str(min_share))
    )
