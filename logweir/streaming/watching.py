"""Flag streaming requests from IP addresses that recently triggered an alert."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import filter_not_null, skew_join
from logweir.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    TimeRange,
    epoch_day,
    floor_to,
)
from logweir.operators.filters import in_time_range
from logweir.schemas import INT, LONG, MESSAGE_ID, STRING, TIMESTAMP, schema
from logweir.sources.scratch import temporary_folder
from logweir.sources.versioned import VersionedTable

FLAGGED_REQUEST_SCHEMA = schema(
    MESSAGE_ID,
    ip_address=STRING,
    request_time=TIMESTAMP,
    endpoint=STRING,
    recent_alerts=LONG,
    last_alert=TIMESTAMP,
)
_WATCHED_DAY_SCHEMA = schema(ip_address=STRING, day=INT, width=LONG)
_PERIOD_SCHEMA = schema(
    _WATCHED_DAY_SCHEMA,
    slot=LONG,
    start=LONG,
    end=LONG,
    recent_alerts=LONG,
    last_alert=TIMESTAMP,
)

_DAY_MICROS = DAY * MICROS_PER_SECOND
_SKEWED_DAY_PERIOD_THRESHOLD = 64
_SKEWED_DAY_SLOT_MICROS = 5 * MINUTE * MICROS_PER_SECOND


class WatchList:
    """Lookup of the periods during which each IP address's set of alerts from the last `lookback_days` is constant.

    A request matches at most one period, which holds precomputed alert statistics, so it is never joined to
    individual alerts. Periods are split at midnight and bucketed into slots: one day wide, or five minutes
    on days with many periods. Each day is computed when its first request arrives and persisted for later batches.
    """

    def __init__(self, alerts: DataFrame, lookback_days: int = 30) -> None:
        spark = alerts.sparkSession
        temp_dir = temporary_folder(alerts.sparkSession, "watch-list")
        self.periods = VersionedTable(
            spark, f"{temp_dir}/periods", _PERIOD_SCHEMA, F.col("day")
        )
        self._widths = VersionedTable(
            spark, f"{temp_dir}/widths", _WATCHED_DAY_SCHEMA, F.col("day")
        )
        self._alerts = alerts
        self._lookback_days = lookback_days
        self._known_days: set[int] = set()

    def flag(self, requests: DataFrame) -> DataFrame:
        """Return requests that fall within an alert period, including late ones. Only the partitions for their days are read."""
        timed_df = filter_not_null(requests, "request_time").withColumn(
            "day", epoch_day("request_time")
        )
        days = {day for (day,) in timed_df.select("day").distinct().collect()}
        if new_days := days - self._known_days:
            self.periods.append(
                _build_alert_periods(self._alerts, new_days, self._lookback_days)
            )
            self._widths.append(
                _read_date_partitions(self.periods, new_days)
                .select(*_WATCHED_DAY_SCHEMA.names)
                .distinct()
            )
            self._known_days |= new_days
        request_micros = F.unix_micros("request_time")
        candidates_df = skew_join(
            timed_df,
            _read_date_partitions(self._widths, days),
            ["ip_address", "day"],
            "msg_offset",
        )
        periods = _read_date_partitions(self.periods, days).drop("day", "width")
        bucketed_df = candidates_df.withColumn(
            "slot", floor_to(request_micros, F.col("width"))
        )
        joined_df = skew_join(
            bucketed_df, periods, ["ip_address", "slot"], "msg_offset"
        )
        return joined_df.filter(
            (request_micros >= F.col("start")) & (request_micros < F.col("end"))
        ).select(*FLAGGED_REQUEST_SCHEMA.names)


def _read_date_partitions(table: VersionedTable, days: Collection[int]) -> DataFrame:
    return table.read(table.version().folders_of(set(map(str, days))))


def _build_alert_periods(
    alerts: DataFrame, days: Collection[int], lookback_days: int
) -> DataFrame:
    scan_days = {day - offset for day in days for offset in range(lookback_days + 2)}
    scan_range = TimeRange(
        min(scan_days) * _DAY_MICROS, (max(scan_days) + 1) * _DAY_MICROS
    )
    relevant_alerts = in_time_range(alerts, "attack_time", scan_range).filter(
        epoch_day("attack_time").isin(scan_days)
    )
    distinct_alerts = relevant_alerts.select("ip_address", "attack_time").distinct()
    # An alert is active from its timestamp (exclusive) to the end of the lookback (inclusive).
    active_from = F.unix_micros("attack_time") + 1
    expires_at = active_from + lookback_days * _DAY_MICROS
    day_start = floor_to(active_from, _DAY_MICROS) + F.col("days_on") * _DAY_MICROS
    increments = distinct_alerts.withColumn(
        "days_on", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
    ).select(
        "ip_address",
        F.greatest(active_from, day_start).alias("start"),
        F.lit(1).alias("change"),
        "attack_time",
    )
    decrements = distinct_alerts.select(
        "ip_address",
        expires_at.alias("start"),
        F.lit(-1).alias("change"),
        "attack_time",
    )
    day_window = Window.partitionBy("ip_address", "day")
    running_window = day_window.orderBy("start")
    periods = (
        increments.union(decrements)
        .withColumn("day", epoch_day(F.timestamp_micros("start")))
        .filter(F.col("day").isin(list(days)))
        .groupBy("ip_address", "day", "start")
        .agg(F.sum("change").alias("change"), F.max("attack_time").alias("attack_time"))
        .select(
            "ip_address",
            "day",
            "start",
            F.coalesce(
                F.lead("start").over(running_window), (F.col("day") + 1) * _DAY_MICROS
            ).alias("end"),
            F.sum("change").over(running_window).alias("recent_alerts"),
            F.max("attack_time").over(running_window).alias("last_alert"),
            F.when(
                F.count("*").over(day_window) > _SKEWED_DAY_PERIOD_THRESHOLD,
                _SKEWED_DAY_SLOT_MICROS,
            )
            .otherwise(_DAY_MICROS)
            .alias("width"),
        )
    )
    slots = F.sequence(
        floor_to(F.col("start"), F.col("width")), F.col("end") - 1, "width"
    )
    return periods.filter(F.col("recent_alerts") > 0).withColumn(
        "slot", F.explode(slots)
    )
