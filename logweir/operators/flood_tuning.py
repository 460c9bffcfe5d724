"""Reports for tuning the flood rule: parameter sweeps and baseline request rates."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import filter_not_null, create_single_row_df
from logweir.functions.http import request_count
from logweir.functions.times import bucket_start, floor_to, utc_date
from logweir.operators.floods import DEFAULT_RULE, FloodRule, window_counts

WINDOW_LENGTHS = (5, 10, 30, 60)
THRESHOLDS = (50, 100, 200, 500)

_EXACT_TYPE = "decimal(38,0)"


def threshold_sweep(
    requests: DataFrame,
    lengths: Sequence[int] = WINDOW_LENGTHS,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Count alerts, alerted addresses and their requests for each window length and threshold.

    Needs only one large shuffle, with one row per address and period (the LCM of the window lengths).
    Each row holds request counts per time slot, which are summed to get the windows of every length.
    """
    lengths = sorted(set(lengths))
    thresholds = sorted(set(thresholds))
    slot_seconds = math.gcd(*lengths)
    period_seconds = math.lcm(*lengths)
    exploded_lengths = F.explode(F.lit(lengths))
    exploded_thresholds = F.explode(F.lit(thresholds))
    slot = floor_to(
        F.pmod(F.unix_seconds("request_time"), F.lit(period_seconds)), slot_seconds
    )
    slot_counts = [
        F.count_if(F.col("slot") == start)
        for start in range(0, period_seconds, slot_seconds)
    ]
    period_counts = (
        filter_not_null(requests, "ip_address", "request_time")
        .withColumn("slot", slot)
        .groupBy("ip_address", bucket_start("request_time", period_seconds))
        .agg(request_count(), F.array(*slot_counts).alias("slots"))
        .filter(F.col("requests") > thresholds[0])
    )
    slots_per_window = (F.col("window_seconds") / slot_seconds).cast("int")
    alerts = (
        period_counts.withColumn("window_seconds", exploded_lengths)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("slots"), slots_per_window))
        )
        .withColumn(
            "requests",
            F.aggregate(
                F.slice("slots", "first", slots_per_window), F.lit(0).cast("long"), _add
            ),
        )
        .select(
            "window_seconds",
            exploded_thresholds.alias("threshold"),
            "ip_address",
            "requests",
        )
        .filter(F.col("requests") > F.col("threshold"))
    )
    settings = create_single_row_df(
        requests.sparkSession, window_seconds=exploded_lengths
    )
    return (
        alerts.unionByName(
            settings.withColumn("threshold", exploded_thresholds),
            allowMissingColumns=True,
        )
        .groupBy("window_seconds", "threshold")
        .agg(
            F.count("requests").alias("alerts"),
            F.count_distinct("ip_address").alias("addresses"),
            F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
        )
    )


def normal_rate_threshold(
    requests: DataFrame, deviations: int = 4, rule: FloodRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each day's upper threshold for normal window counts by sigma clipping to convergence.

    Clipping only removes the largest counts, so it runs on the day's histogram of counts, whose
    length is at most sqrt(2 * daily requests). Cumulative sums give the mean and standard deviation
    up to each cutoff, and a single fold over the cutoffs in descending order performs all passes.
    """
    histogram = (
        window_counts(requests, rule)
        .groupBy(
            utc_date("window_start").alias("event_date"), F.col("requests").alias("top")
        )
        .agg(F.count("*").alias("windows"))
    )
    cumulative_window = Window.partitionBy("event_date").orderBy("top")
    cutoff, frequency = F.col("top"), F.col("windows")
    cutoff_stats = F.struct(
        cutoff,
        F.sum(frequency).over(cumulative_window).alias("kept"),
        F.sum(cutoff * frequency).over(cumulative_window).alias("total"),
        F.sum(cutoff.cast(_EXACT_TYPE) * (cutoff * frequency))
        .over(cumulative_window)
        .alias("squares"),
        F.lit(0).alias("passes"),
    )
    daily_cutoffs = (
        histogram.select("event_date", cutoff_stats.alias("cut"))
        .groupBy("event_date")
        .agg(F.sort_array(F.collect_list("cut"), asc=False).alias("cuts"))
    )

    def clip(current: Column, candidate: Column) -> Column:
        ends_pass = _is_outlier(current["top"], current, deviations) & ~_is_outlier(
            candidate["top"], current, deviations
        )
        return F.when(
            ends_pass, candidate.withField("passes", current["passes"] + 1)
        ).otherwise(current)

    initial_stats = F.get("cuts", 0)
    final_stats = F.col("final")
    mean = final_stats["total"] / final_stats["kept"]
    scaled_variance = F.coalesce(
        _scaled_variance(final_stats, _EXACT_TYPE).cast("double"),
        _scaled_variance(final_stats, "double"),
    )
    return daily_cutoffs.withColumn(
        "final", F.aggregate("cuts", initial_stats, clip)
    ).select(
        "event_date",
        initial_stats["kept"].alias("windows"),
        (initial_stats["kept"] - final_stats["kept"]).alias("outliers"),
        final_stats["passes"].alias("rounds"),
        mean.alias("normal_mean"),
        (mean + deviations * F.sqrt(scaled_variance) / final_stats["kept"]).alias(
            "threshold"
        ),
    )


def _add(total: Column, count: Column) -> Column:
    return total + count


def _scaled_variance(stats: Column, data_type: str) -> Column:
    """Return the variance multiplied by the squared sample size, or null if `data_type` overflows."""
    sample_size, total, sum_of_squares = (
        stats[name].cast(data_type) for name in ("kept", "total", "squares")
    )
    return F.try_multiply(sample_size, sum_of_squares) - F.try_multiply(total, total)


def _is_outlier(count: Column, stats: Column, deviations: int) -> Column:
    """Check whether `count` exceeds the clipping threshold. Prefers exact arithmetic, as the two can be equal."""

    def exceeds_threshold(data_type: str) -> Column:
        excess = count.cast(data_type) * stats["kept"].cast(data_type) - stats[
            "total"
        ].cast(data_type)
        max_squared_excess = F.try_multiply(
            _scaled_variance(stats, data_type), F.lit(deviations**2)
        )
        return (excess > 0) & (F.try_multiply(excess, excess) > max_squared_excess)

    return F.coalesce(exceeds_threshold(_EXACT_TYPE), exceeds_threshold("double"))
