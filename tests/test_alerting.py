"""Test notifications and the watch list against in-memory reference implementations."""

from random import Random

from logweir.operators.parsing import clean_messages
from logweir.schemas import ALERT
from logweir.sources.stores import ParquetTable
from logweir.streaming.alerting import NOTIFICATION_SCHEMA, notifications
from logweir.streaming.control import catch_up
from logweir.streaming.watching import WatchList
from tests.builders import (
    add_parquet_file,
    make_alert,
    make_alerts_df,
    at,
    remove_last_checkpoint_commit,
    log_line,
    make_message,
    make_messages_df,
)
from tests.compare import rows

DAY = 86_400


def expected_notices(ip: str, alert_times: set[int]) -> list[tuple]:
    notices, cooldown_end, suppressed_count = [], 0, 0
    for time in sorted(alert_times):
        if time >= cooldown_end:
            notices.append((ip, at(time), len(notices) + 1, suppressed_count))
            cooldown_end, suppressed_count = time + 300, 0
        else:
            suppressed_count += 1
    return notices


def test_notifications_do_not_depend_on_batches_restarts_or_retries(spark, tmp_path):
    rng = Random(1)
    alerts = sorted(
        [(50 * rng.randrange(60), rng.choice("abc")) for _ in range(80)] * 2
    )
    input_dir = tmp_path / "inbox"
    table = ParquetTable(spark, str(tmp_path / "notices"), NOTIFICATION_SCHEMA)
    for batch in (alerts[:31], alerts[31:95], alerts[95:]):
        add_parquet_file(
            input_dir, [make_alert(time, ip) for time, ip in reversed(batch)], ALERT
        )
        writer = table.stream_writer(
            notifications(spark.readStream.schema(ALERT).parquet(str(input_dir)))
        )
        catch_up(spark, str(tmp_path), progress_of_notices=writer)
        remove_last_checkpoint_commit(tmp_path / "progress_of_notices")
    expected = [
        notice
        for ip in "abc"
        for notice in expected_notices(
            ip, {time for time, alert_ip in alerts if alert_ip == ip}
        )
    ]
    assert rows(table.read()) == expected


def test_watch_list_counts_alerts_in_lookback_window_on_sparse_and_dense_days(spark):
    rng = Random(2)
    alert_times = {0, DAY, *(DAY + 10 * rng.randrange(500) for _ in range(80))}
    boundary_times = {
        time + offset + delta
        for time in alert_times
        for offset in (0, 2 * DAY)
        for delta in (-1, 0, 1)
    }
    requests_df = clean_messages(
        make_messages_df(
            spark, [make_message(log_line(time)) for time in boundary_times]
        )
    )
    watch_list = WatchList(
        make_alerts_df(spark, [make_alert(time) for time in alert_times] * 2),
        lookback_days=2,
    )
    recent_alerts = {
        time: [ts for ts in alert_times if time - 2 * DAY <= ts < time]
        for time in sorted(boundary_times)
    }
    flagged_df = watch_list.flag(requests_df).select(
        "request_time", "recent_alerts", "last_alert"
    )
    assert rows(flagged_df) == [
        (at(time), len(alerts), at(max(alerts)))
        for time, alerts in recent_alerts.items()
        if alerts
    ]


def test_watch_list_computes_each_day_once_and_reads_only_days_in_batch(spark):
    def flag_day(day):
        return watch_list.flag(
            clean_messages(
                make_messages_df(spark, [make_message(log_line(day * DAY + 5))])
            )
        )

    watch_list = WatchList(
        make_alerts_df(spark, [make_alert(day * DAY) for day in range(-100, 3)])
    )
    flag_day(1), flag_day(2)
    rerun_df = flag_day(1)
    assert rows(rerun_df.select("recent_alerts")) == [(30,)]
    assert len(watch_list.periods.version().folders) == 2
    assert len({path.split("/")[-2] for path in rerun_df.inputFiles()}) == 1
