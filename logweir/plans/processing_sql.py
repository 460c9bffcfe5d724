"""DuckDB reference queries for the expected output of the stream processor jobs."""

from logweir.plans.common_sql import (
    TOTAL_BYTES,
    CLEAN_TOPIC_CTE,
    LOG_LINE_PATTERN,
    REQUEST_COLUMNS,
    WINDOW_START,
    bucket,
    closed_window_alerts,
    ipv4_to_int,
    stripped,
)
from logweir.plans.dashboard_sql import panel_rows


def _sink_totals(condition: str) -> str:
    return f"""
    WITH {CLEAN_TOPIC_CTE}, taken AS (FROM clean WHERE {condition})
    SELECT 'requests' AS sink, request_time::DATE AS event_date, count(*) AS row_count, {TOTAL_BYTES} AS total
    FROM taken GROUP BY 2
    UNION ALL
    SELECT 'alerts', attack_time::DATE, count(*), sum(request_count)::BIGINT
    FROM ({closed_window_alerts("taken")}) GROUP BY 2"""


def _daily_batches_cte(condition: str) -> str:
    return f"""{CLEAN_TOPIC_CTE},
    taken AS (SELECT *, broker_time::DATE AS delivery_date FROM clean WHERE {condition}),
    cutoffs AS (
        SELECT delivery_date,
            max(max(t)) OVER (ORDER BY delivery_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 60000000 AS cutoff
        FROM taken GROUP BY 1),
    delivered AS (
        SELECT *, coalesce({WINDOW_START} + 10000000 <= cutoff, false) AS late
        FROM taken JOIN cutoffs USING (delivery_date)),
    counted AS (FROM delivered WHERE NOT late)"""


STREAM_CLEAN_REQUESTS = f"WITH {CLEAN_TOPIC_CTE} SELECT {REQUEST_COLUMNS} FROM clean"

STREAM_FLOOD_ALERTS = f"WITH {CLEAN_TOPIC_CTE} {closed_window_alerts('clean')}"

STREAM_SLIDING_FLOOD_ALERTS = f"""
WITH {CLEAN_TOPIC_CTE}, windows AS (
    SELECT ip_address, unnest([{bucket("t", 5)}, {bucket("t", 5)} - 5000000]) AS w FROM clean)
SELECT make_timestamp(w) AS attack_time, ip_address, count(*) AS request_count, 'DDoS_Attack' AS alert_type
FROM windows WHERE w + 10000000 <= (SELECT max(t) - 60000000 FROM clean)
GROUP BY w, ip_address HAVING count(*) > 100"""

STREAM_PROCESSOR_TWO_SINKS = _sink_totals("true")

RESET_AND_REPLAY = _sink_totals("broker_time >= TIMESTAMP '2024-03-20'")

STREAM_RESTART_RESUME = (
    f"WITH {_daily_batches_cte('true')} {closed_window_alerts('counted')}"
)

STREAM_CLOCK_GUARD_ALERTS = f"""
WITH {_daily_batches_cte("request_time <= broker_time + INTERVAL 60 SECONDS")} {closed_window_alerts("counted")}"""

STREAM_LATE_REQUESTS = f"""
WITH {_daily_batches_cte("true")}
SELECT delivery_date, partition_id, msg_offset, ip_address, request_time, make_timestamp(cutoff) AS cutoff
FROM delivered WHERE late"""

STREAM_DROP_REDELIVERIES = f"""
WITH {CLEAN_TOPIC_CTE} SELECT DISTINCT ON (partition_id, msg_offset) partition_id, msg_offset, {REQUEST_COLUMNS}
FROM clean"""

STREAM_DEAD_LETTERS = f"""
WITH {CLEAN_TOPIC_CTE}, rejected AS (
    SELECT broker_time, payload, CASE
        WHEN {stripped("line")} = '' THEN 'blank'
        WHEN encode(line) <> payload THEN 'undecodable'
        WHEN regexp_matches({stripped("line")}, '{LOG_LINE_PATTERN}') THEN 'padded'
        ELSE 'unparsed' END AS reason
    FROM parsed WHERE client = ''
    UNION ALL
    SELECT make_timestamp(epoch_us(broker_time)), ''::BLOB, 'no_payload' FROM topic_messages WHERE payload IS NULL)
SELECT broker_time::DATE AS event_date, reason, count(*) AS messages, sum(octet_length(payload))::BIGINT AS bytes
FROM rejected GROUP BY 1, 2"""

STREAM_PROGRESS_LOG = f"""
WITH {_daily_batches_cte("true")}, raised AS ({closed_window_alerts("counted")}),
sent AS (SELECT make_timestamp(epoch_us(broker_time))::DATE AS delivery_date, count(*) AS messages
    FROM topic_messages GROUP BY 1),
days AS (
    SELECT delivery_date, messages, messages - count(delivered.late) AS rejected,
        count(delivered.late) - count(t) AS untimed, count(t) FILTER (delivered.late) AS late,
        count(t) FILTER (NOT delivered.late) AS counted, max(request_time) AS newest
    FROM sent LEFT JOIN delivered USING (delivery_date) GROUP BY 1, 2),
running AS (
    SELECT * EXCLUDE (newest), (sum(messages) OVER so_far)::BIGINT AS cumulative_messages,
        (sum(late) OVER so_far)::BIGINT AS cumulative_late, max(newest) OVER so_far - INTERVAL 1 MINUTE AS closed_until
    FROM days WINDOW so_far AS (ORDER BY delivery_date))
SELECT *, (SELECT count(*) FROM raised WHERE attack_time + INTERVAL 10 SECONDS <= closed_until) AS cumulative_alerts
FROM running"""

STREAM_TO_INCIDENT_REPORT = f"""
WITH {_daily_batches_cte("true")}, raised AS ({closed_window_alerts("counted")}),
timed AS (
    SELECT *, http_method = 'POST' AND endpoint = '/login' AS is_login, t - lag(t) OVER by_time AS gap,
        count(*) FILTER (is_login AND status_code IN (401, 403))
            OVER (by_time RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING) AS failures
    FROM clean WHERE t IS NOT NULL WINDOW by_time AS (PARTITION BY ip_address ORDER BY t)),
traffic AS (
    SELECT ip_address, count(*) AS requests, min(request_time) AS first_seen, max(request_time) AS last_seen,
        1 + count(*) FILTER (gap > 1800000000) AS sessions,
        count(*) FILTER (is_login AND status_code BETWEEN 200 AND 399 AND failures >= 5) AS guessed_logins
    FROM timed GROUP BY 1),
floods AS (
    SELECT ip_address, make_timestamp({WINDOW_START}) AS attack_time, count(*) AS n FROM timed GROUP BY ALL HAVING n > 100),
alerted AS (SELECT *, attack_time - lag(attack_time) OVER (PARTITION BY ip_address ORDER BY attack_time) AS pause
    FROM raised)
SELECT ip_address, requests, first_seen, last_seen, sessions, count(request_count) AS alerts,
    alerts - count(*) FILTER (pause <= INTERVAL 1 MINUTE) AS episodes, count(n) - alerts AS missed,
    count(*) FILTER (n <> request_count) AS miscounted, guessed_logins
FROM traffic LEFT JOIN floods USING (ip_address) LEFT JOIN alerted USING (ip_address, attack_time)
GROUP BY 1, 2, 3, 4, 5, guessed_logins HAVING count(n) + guessed_logins > 0"""


def dashboard_after_batch(delivery_date: str) -> str:
    """Build the reference query for the `stream_to_dashboard` snapshot after one daily batch."""
    period_filter = "BETWEEN '2024-03-18 18:00:00' AND '2024-03-21 18:00:00'"
    word_pattern = r"[\pL\pM\p{Nd}_]+"
    return rf"""
    WITH {_daily_batches_cte(f"broker_time::DATE <= DATE '{delivery_date}'")},
    shown AS (
        FROM taken WHERE request_time {period_filter} AND http_method IN ('GET', 'POST')
            AND {ipv4_to_int("ip_address")} >> 24 = 10
            AND regexp_extract_all(lower(user_agent), '{word_pattern}(\.{word_pattern})*') && ['mobile', 'bot']),
    raised AS (SELECT *, epoch_us(attack_time) AS t FROM ({closed_window_alerts("counted")}) WHERE attack_time {period_filter})
    SELECT DATE '{delivery_date}' AS delivery_date, * FROM ({panel_rows(3600)})"""
