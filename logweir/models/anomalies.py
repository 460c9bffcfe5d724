"""Per-minute traffic anomaly scores, for detecting incidents that no rule covers."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.frames import filter_not_null, get_time_range
from logweir.functions.http import (
    byte_count,
    client_count,
    error_count,
    request_count,
    server_error_count,
    sum_columns,
)
from logweir.functions.times import (
    DAY,
    MINUTE,
    TimeRange,
    bucket_start,
    hour_of_day,
    add_seconds,
)
from logweir.operators.filters import in_time_range
from logweir.sources.scratch import checkpoint

SIGNALS = ("requests", "clients", "errors", "server_errors", "bytes")

_TAIL_QUANTILE = 0.1
# The square root of a Poisson count has about this standard deviation, so use it as the floor for every signal.
_MIN_DEVIATION = 0.5


def minute_signals(requests: DataFrame) -> DataFrame:
    """Aggregate signals per minute. On dates with traffic, missing minutes are zero-filled to represent outages."""
    minutes = checkpoint(
        filter_not_null(requests, "request_time")
        .groupBy(bucket_start("request_time", MINUTE).alias("minute_start"))
        .agg(
            request_count(),
            client_count(),
            error_count(),
            server_error_count(),
            byte_count(),
        )
    )
    zero_rows = (
        minutes.select(bucket_start("minute_start", DAY).alias("midnight"))
        .distinct()
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(DAY - 1), F.lit(MINUTE)))
        )
        .select(add_seconds("midnight", F.col("offset")).alias("minute_start"))
        .withColumns(dict.fromkeys(SIGNALS, F.lit(0)))
    )
    observed_range = get_time_range(minutes, "minute_start") or TimeRange(0, 0)
    filled = minutes.unionByName(
        in_time_range(zero_rows, "minute_start", observed_range)
    )
    return filled.groupBy("minute_start").agg(*sum_columns(*SIGNALS))


def build_baseline_profile(minutes: DataFrame) -> DataFrame:
    """Compute the baseline `level` and `deviation` of every signal for each hour of the day.

    Both are estimated from quantiles, so past incidents do not inflate the baseline.
    """
    quantile_distance = 2 * NormalDist().inv_cdf(1 - _TAIL_QUANTILE)

    def estimate_baseline(signal: str) -> Column:
        quantiles = F.percentile_approx(
            _stabilize_variance(signal), [_TAIL_QUANTILE, 0.5, 1 - _TAIL_QUANTILE]
        )
        deviation = F.greatest(
            (quantiles[2] - quantiles[0]) / quantile_distance, F.lit(_MIN_DEVIATION)
        )
        return F.struct(
            quantiles[1].alias("level"), deviation.alias("deviation")
        ).alias(f"usual_{signal}")

    return minutes.groupBy(hour_of_day("minute_start").alias("hour")).agg(
        *map(estimate_baseline, SIGNALS)
    )


def score_minutes(
    minutes: DataFrame, profile: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Score each minute against a profile from `build_baseline_profile` and flag scores above `threshold`.

    `score` is the Euclidean norm of the signals' z-scores. `main_signal` is the signal furthest from its
    baseline, and `main_deviation` is its signed z-score.
    """

    def compute_z_score(signal: str) -> Column:
        baseline = F.col(f"usual_{signal}")
        z_score = (_stabilize_variance(signal) - baseline["level"]) / baseline[
            "deviation"
        ]
        return F.struct(
            F.abs(z_score).alias("size"),
            F.lit(signal).alias("signal"),
            z_score.alias("deviations"),
        )

    with_z_scores = (
        minutes.withColumn("hour", hour_of_day("minute_start"))
        .join(F.broadcast(profile), "hour", "left")
        .withColumn("departures", F.array(*map(compute_z_score, SIGNALS)))
    )
    score = F.sqrt(
        sum(F.col("departures")[i]["size"] ** 2 for i in range(len(SIGNALS)))
    )
    top_contributor = F.array_max("departures")
    return with_z_scores.select(
        *minutes.columns,
        score.alias("score"),
        (score > threshold).alias("anomalous"),
        top_contributor["signal"].alias("main_signal"),
        top_contributor["deviations"].alias("main_deviation"),
    )


def _stabilize_variance(signal: str) -> Column:
    """Apply a variance-stabilizing transform: square root for counts, log for the heavier-tailed byte totals."""
    return (
        F.log1p(F.col(signal) / 10_000)
        if signal == "bytes"
        else F.sqrt(F.col(signal) + 3 / 8)
    )
