"""Streaming queries for alert evidence and notifications."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from logweir.frames import filter_not_null
from logweir.functions.times import MICROS_PER_SECOND, MINUTE
from logweir.operators.floods import (
    DEFAULT_RULE,
    FloodRule,
    flooded_windows,
    unshift_time,
    with_watermark,
)
from logweir.schemas import INT, LONG, MESSAGE_ID, STRING, TIMESTAMP, schema

EVIDENCE_SCHEMA = schema(
    schema(attack_time=TIMESTAMP, ip_address=STRING, request_count=LONG),
    MESSAGE_ID,
    request_time=TIMESTAMP,
    endpoint=STRING,
    status_code=INT,
)
NOTIFICATION_SCHEMA = schema(
    ip_address=STRING, notified_at=TIMESTAMP, notice_no=LONG, suppressed_before=LONG
)

COOLDOWN_SECONDS = 5 * MINUTE


def alert_evidence(
    requests: DataFrame, rule: FloodRule = DEFAULT_RULE, num_shards: int = 64
) -> DataFrame:
    """Return the requests that triggered each alert, emitted when the alert fires.

    The stream is joined to its own alerts on the window, so the watermark that closes a window also
    evicts its buffered requests. The join key is salted to spread a flood that spans many input tasks
    over up to `num_shards` state partitions. Do not change `num_shards` between restarts.
    """
    salted_requests = with_watermark(
        requests, rule.lateness_seconds, rule.step_seconds
    ).select(
        rule.window(),
        "ip_address",
        F.pmod(F.spark_partition_id(), F.lit(num_shards)).alias("shard"),
        *MESSAGE_ID.names,
        "request_time",
        "endpoint",
        "status_code",
    )
    alerts = flooded_windows(requests, rule).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    return (
        salted_requests.join(alerts, ["window", "ip_address", "shard"])
        .withColumn("attack_time", unshift_time("window.start", rule.step_seconds))
        .select(*EVIDENCE_SCHEMA.names)
    )


def notifications(
    alerts: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Throttle a time-ordered alert stream to at most one notification per IP address per cooldown period.

    Whether an alert notifies depends on earlier notifications, which a window cannot express. The state is
    four integers per IP and never expires, because notifications are numbered sequentially. A task buffers
    only an IP's distinct timestamps, at most one per flood window. Alerts no newer than the IP's last
    alert are dropped as duplicates.
    """
    if cooldown_seconds <= 0:
        raise ValueError("the cooldown must be a positive number of seconds")
    cooldown_micros = cooldown_seconds * MICROS_PER_SECOND

    def throttle_alerts(key, pdf_iter, state):
        times = np.sort(list({ts for pdf in pdf_iter for ts in pdf["at"].unique()}))
        last_alert, cooldown_end, num_sent, num_suppressed = (
            state.get if state.exists else (times[0] - 1, times[0], 0, 0)
        )
        times = times[times > last_alert]
        output_rows, num_processed = [], 0
        while (index := int(np.searchsorted(times, cooldown_end))) < len(times):
            num_sent += 1
            output_rows.append(
                (key[0], times[index], num_sent, num_suppressed + index - num_processed)
            )
            cooldown_end = times[index] + cooldown_micros
            num_suppressed = 0
            num_processed = index + 1
        if len(times):
            state.update(
                (
                    int(times[-1]),
                    int(cooldown_end),
                    num_sent,
                    num_suppressed + len(times) - num_processed,
                )
            )
        if output_rows:
            yield pd.DataFrame(
                output_rows,
                columns=["ip_address", "at", "notice_no", "suppressed_before"],
            )

    throttled_df = (
        filter_not_null(alerts, "ip_address", "attack_time")
        .select("ip_address", F.unix_micros("attack_time").alias("at"))
        .groupBy("ip_address")
        .applyInPandasWithState(
            throttle_alerts,
            outputStructType=schema(
                ip_address=STRING, at=LONG, notice_no=LONG, suppressed_before=LONG
            ),
            stateStructType=schema(
                last_alert=LONG, due=LONG, notices=LONG, suppressed=LONG
            ),
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    return throttled_df.withColumn("notified_at", F.timestamp_micros("at")).select(
        *NOTIFICATION_SCHEMA.names
    )
