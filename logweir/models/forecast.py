"""Hourly non-flood load forecasting from a daily seasonal profile, scaled for weekdays and weekends."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import create_single_row_df
from logweir.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    TimeRange,
    bucket_start,
    epoch_micros,
    hour_of_day,
    timestamp_literal,
    add_seconds,
    utc_date,
)
from logweir.operators.floods import DEFAULT_RULE, FloodRule, window_counts
from logweir.operators.histograms import bucket_starts
from logweir.sources.scratch import checkpoint

log = logging.getLogger(__name__)

BASELINE_DAYS = 12
# Hours of history at which a day type's level (weekday or weekend) has the same weight as the overall level.
_LEVEL_PRIOR_HOURS = 12


@dataclass(frozen=True)
class ForecastErrors:
    """Mean absolute errors of the model (`forecast`) and the hour-of-day mean baseline (`yardstick`)."""

    forecast: float
    yardstick: float


def hourly_non_flood_load(
    requests: DataFrame, horizon: TimeRange, rule: FloodRule = DEFAULT_RULE
) -> DataFrame:
    """Return `hour_start, load`: hourly requests up to the end of `horizon`, excluding flooded address windows.

    Missing hours are zero-filled within `horizon` and on every earlier date that has requests.
    """
    observed = requests.filter(F.col("request_time") <= timestamp_literal(horizon.end))
    non_flood_count = F.when(rule.is_exceeded("requests"), 0).otherwise(
        F.col("requests")
    )
    hourly = window_counts(observed, rule).groupBy(
        bucket_start("window_start", HOUR).alias("hour_start")
    )
    hourly = checkpoint(hourly.agg(F.sum(non_flood_count).alias("load")))
    history = hourly.filter(F.col("hour_start") < timestamp_literal(horizon.start))
    dates = history.select(bucket_start("hour_start", DAY).alias("first"))
    periods = (
        dates.distinct()
        .withColumn("hours", F.lit(24))
        .union(
            create_single_row_df(
                requests.sparkSession,
                first=timestamp_literal(horizon.start),
                hours=len(bucket_starts(horizon, HOUR)),
            )
        )
    )
    steps = periods.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("hours") - 1))
    )
    zero_rows = steps.select(add_seconds("first", F.col("step") * HOUR), F.lit(0))
    filled = (
        hourly.union(zero_rows).groupBy("hour_start").agg(F.sum("load").alias("load"))
    )
    return filled.filter(F.col("hour_start") <= timestamp_literal(horizon.end))


def forecast_load(
    requests: DataFrame,
    start: datetime | str,
    hours: int = 48,
    half_life_days: float = 28,
) -> DataFrame:
    """Return `hour_start, actual, forecast, yardstick` for `hours` hours from `start`, fitted on all earlier rows.

    The profile for each hour of day is an exponentially weighted mean of its full history, with a half-life
    of `half_life_days`. With three or more days of history, the minimum and maximum are trimmed so that a
    single outage or scanning burst does not distort it. The fit uses one row per hour regardless of table
    size. `yardstick` is the baseline: the unweighted mean for that hour over the last `BASELINE_DAYS` days.
    """
    origin = epoch_micros(start)
    if origin % (HOUR * MICROS_PER_SECOND) or hours < 1 or half_life_days <= 0:
        raise ValueError(
            "a forecast starts on the hour, covers an hour or more and needs a positive half-life"
        )
    is_past = F.col("hour_start") < timestamp_literal(origin)
    past_load = F.when(is_past, F.col("load"))
    age_days = (origin - F.unix_micros("hour_start")) / (DAY * MICROS_PER_SECOND)
    by_hour = Window.partitionBy(hour_of_day("hour_start"))
    ranked = hourly_non_flood_load(
        requests, TimeRange(origin, origin + hours * HOUR * MICROS_PER_SECOND - 1)
    ).withColumns(
        {
            "days": F.count(past_load).over(by_hour),
            "rank": F.row_number().over(
                by_hour.orderBy(past_load.asc_nulls_last(), "hour_start")
            ),
        }
    )
    is_inlier = is_past & (
        (F.col("days") < 3) | F.col("rank").between(2, F.col("days") - 1)
    )
    weight = F.when(is_inlier, F.pow(0.5, age_days / half_life_days))
    # Sum in chronological order to keep floating-point results deterministic across runs.
    history = by_hour.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    profile = F.try_divide(
        F.sum(weight * F.col("load")).over(history), F.sum(weight).over(history)
    )
    baseline = (
        F.sum(F.when(age_days <= BASELINE_DAYS, past_load)).over(by_hour)
        / BASELINE_DAYS
    )
    with_profile = ranked.withColumns(
        {"profile": profile, "yardstick": baseline}
    ).fillna(0, ["profile", "yardstick"])

    by_day_type = Window.partitionBy(F.weekday(utc_date("hour_start")) >= 5)
    ratio = F.try_divide(past_load, F.col("profile"))
    sample_count = F.count(ratio).over(by_day_type)
    day_type_level = F.coalesce(F.median(ratio).over(by_day_type), F.lit(1.0))
    level = 1 + (day_type_level - 1) * sample_count / (
        sample_count + _LEVEL_PRIOR_HOURS
    )
    return (
        with_profile.withColumn("forecast", F.col("profile") * level)
        .filter(~is_past)
        .select("hour_start", F.col("load").alias("actual"), "forecast", "yardstick")
    )


def forecast_errors(forecast: DataFrame) -> ForecastErrors:
    """Compute the mean absolute errors of a `forecast_load` result once the actual load is available."""
    mae_exprs = [
        F.avg(F.abs(F.col(name) - F.col("actual")))
        for name in ("forecast", "yardstick")
    ]
    errors = ForecastErrors(*forecast.agg(*mae_exprs).first())
    log.info(
        "mean absolute error: forecast %.2f, yardstick %.2f",
        errors.forecast,
        errors.yardstick,
    )
    return errors
