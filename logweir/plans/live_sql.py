"""DuckDB reference queries for the expected output of the live jobs."""

from logweir.plans.common_sql import (
    STORED_ALERTS_CTE,
    TOTAL_BYTES,
    CLEAN_TOPIC_CTE,
    ERROR_COUNT,
    WINDOW_START,
    bucket,
    closed_window_alerts,
)

STREAM_LIVE_METRICS = f"""
WITH {CLEAN_TOPIC_CTE}
SELECT make_timestamp({bucket("t", 60)}) AS minute_start, count(*) AS requests, {ERROR_COUNT} AS errors, {TOTAL_BYTES} AS bytes
FROM clean WHERE t IS NOT NULL GROUP BY 1"""

STREAM_HOURLY_TOP_CLIENTS = f"""
WITH {CLEAN_TOPIC_CTE}, hours AS (SELECT {bucket("t", 3600)} AS h, ip_address, count(*) AS requests FROM clean GROUP BY ALL)
SELECT make_timestamp(h) AS hour_start,
    (row_number() OVER (PARTITION BY h ORDER BY requests DESC, ip_address))::INT AS place, ip_address, requests
FROM hours WHERE h + 3600000000 <= (SELECT max(t) - 60000000 FROM clean) QUALIFY place <= 10"""

STREAM_CLIENT_SESSIONS = f"""
WITH {CLEAN_TOPIC_CTE}, gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY ip_address ORDER BY t) AS gap FROM clean WHERE t IS NOT NULL),
visits AS (SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY ip_address ORDER BY t) AS visit FROM gaps)
SELECT ip_address, min(request_time) AS session_start, max(request_time) AS session_end, count(*) AS requests,
    {ERROR_COUNT} AS errors, {TOTAL_BYTES} AS bytes
FROM visits GROUP BY ip_address, visit HAVING max(t) + 1800000000 <= (SELECT max(t) - 60000000 FROM clean)"""

STREAM_ALERT_COOLDOWN = f"""
WITH RECURSIVE {STORED_ALERTS_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ip_address ORDER BY t) AS n
    FROM (SELECT DISTINCT ip_address, t FROM alerted)),
notices AS (
    SELECT ip_address, t, n, 1::BIGINT AS notice_no, 0::BIGINT AS suppressed_before FROM numbered WHERE n = 1
    UNION ALL
    SELECT sent.ip_address, min(later.t), min(later.n), sent.notice_no + 1, min(later.n) - sent.n - 1
    FROM notices sent JOIN numbered later ON later.ip_address = sent.ip_address AND later.t >= sent.t + 300000000
    GROUP BY sent.ip_address, sent.notice_no, sent.n)
SELECT ip_address, make_timestamp(t) AS notified_at, notice_no, suppressed_before FROM notices"""

STREAM_KNOWN_ATTACKERS = f"""
WITH {CLEAN_TOPIC_CTE}, {STORED_ALERTS_CTE}, history AS (
    SELECT seen.ip_address, seen.t, count(DISTINCT alerted.t) AS recent_alerts, max(attack_time) AS last_alert
    FROM (SELECT DISTINCT ip_address, t FROM clean) seen JOIN alerted ON alerted.ip_address = seen.ip_address
        AND alerted.t >= seen.t - 720 * 3600000000 AND alerted.t < seen.t
    GROUP BY ALL)
SELECT partition_id, msg_offset, ip_address, request_time, endpoint, recent_alerts, last_alert
FROM clean JOIN history USING (ip_address, t)"""

STREAM_ALERT_EVIDENCE = f"""
WITH {CLEAN_TOPIC_CTE}, floods AS ({closed_window_alerts("clean")})
SELECT attack_time, floods.ip_address, request_count, partition_id, msg_offset, request_time, endpoint, status_code
FROM floods JOIN clean ON clean.ip_address = floods.ip_address AND {WINDOW_START} = epoch_us(attack_time)"""
