"""DuckDB reference queries for the expected output of the data quality jobs."""

from logweir.plans.common_sql import (
    STORED_ALERTS_CTE,
    CLEAN_ARCHIVE_CTE,
    CLEAN_TOPIC_CTE,
    METHODS,
    LINE_OUTCOMES_CTE,
    REQUEST_COLUMNS,
    STORED_REQUESTS_CTE,
    WINDOW_START,
    WINDOW_COUNTS_CTE,
    is_ip_address,
    parse_utc_timestamp,
)

_RECORDS_CTE = "records AS (FROM source_csv_lines WHERE line_no <> 1 AND trim(line, ' ' || chr(9)) <> '')"
_VERDICT = (
    "CASE WHEN loss = 0 THEN 'no_loss' WHEN loss > 0 THEN 'loss' ELSE 'surplus' END"
)
_CSV_FIELD = '("(?:[^"]|"")+"|[^",][^,]*)'
_RULES = {
    **{f"missing_{name}": f"{name} IS NULL" for name in REQUEST_COLUMNS.split(", ")},
    "ip_syntax": f"NOT {is_ip_address('ip_address')}",
    "unknown_method": f"http_method NOT IN {METHODS}",
    "query_in_endpoint": "contains(endpoint, '?')",
}

DATA_LOSS_CHECK = f"""
WITH {_RECORDS_CTE}, counts AS (
    SELECT (SELECT count(*) FROM records) AS source_rows, (SELECT count(*) FROM stored_requests) AS sink_rows)
SELECT *, source_rows - sink_rows AS loss,
    if(source_rows = 0, 0, sign(loss) * ((2000000 * abs(loss) + source_rows) // (2 * source_rows)) / 10000) AS loss_pct,
    {_VERDICT} AS verdict
FROM counts"""

RECONCILE_BY_HOUR = f"""
WITH {_RECORDS_CTE}, {STORED_REQUESTS_CTE}, sides AS (
    SELECT {parse_utc_timestamp("split_part(line, ',', 2)")} AS moment, true AS in_source FROM records
    UNION ALL SELECT request_time, false FROM stored)
SELECT date_trunc('hour', moment) AS hour_start, count(*) FILTER (in_source) AS source_rows,
    count(*) FILTER (NOT in_source) AS sink_rows, source_rows - sink_rows AS loss, {_VERDICT} AS verdict
FROM sides GROUP BY 1"""

RECONCILE_REQUESTS = f"""
WITH {_RECORDS_CTE}, {STORED_REQUESTS_CTE}, fields AS (
    SELECT [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line, '{_CSV_FIELD}')] AS f
    FROM records WHERE regexp_full_match(line, '{",".join([_CSV_FIELD] * 5)}')),
sides AS (
    SELECT f[1] AS ip_address, {parse_utc_timestamp("f[2]")} AS request_time, f[3] AS http_method,
        split_part(f[4], '?', 1) AS endpoint,
        CASE WHEN regexp_full_match(f[5], '[0-9]{{1,3}}') THEN f[5]::INT END AS status_code, true AS in_source
    FROM fields
    UNION ALL SELECT ip_address, request_time, http_method, endpoint, status_code, false FROM stored)
SELECT ip_address, request_time, http_method, endpoint, status_code, count(*) FILTER (in_source) AS source_rows,
    count(*) FILTER (NOT in_source) AS sink_rows, if(source_rows > sink_rows, 'loss', 'surplus') AS verdict
FROM sides WHERE COLUMNS(*) IS NOT NULL GROUP BY 1, 2, 3, 4, 5 HAVING source_rows <> sink_rows"""

CONTRACT_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) AS violations FROM stored_requests WHERE {violation_condition}"
    for rule, violation_condition in _RULES.items()
)

LOSS_BY_CAUSE = f"""
WITH {CLEAN_ARCHIVE_CTE}, {LINE_OUTCOMES_CTE}
SELECT file_name, outcome, count(*) AS line_count, min(line_no) AS first_line_no,
    count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM outcomes GROUP BY 1, 2"""

TOPIC_OFFSET_AUDIT = """
WITH steps AS (
    SELECT *, coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1, 0) AS gap
    FROM topic_messages)
SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS received,
    count(*) - count(DISTINCT msg_offset) AS redelivered, sum(greatest(gap, 0))::BIGINT AS missing,
    count(*) FILTER (gap > 0) AS gaps, max(gap) AS longest_gap
FROM steps GROUP BY 1"""

LATENESS_PROFILE = f"""
WITH {CLEAN_TOPIC_CTE}, fronts AS (
    SELECT {WINDOW_START} + 10000000 AS window_end,
        max(t) OVER (ORDER BY epoch_us(broker_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM clean WHERE t IS NOT NULL),
late AS (
    SELECT delay_seconds,
        (SELECT count(*) FROM fronts WHERE window_end <= front - delay_seconds * 1000000::BIGINT) AS late_rows
    FROM (SELECT unnest([0, 10, 60, 300, 3600, 86400]) AS delay_seconds))
SELECT *, late_rows / greatest((SELECT count(*) FROM fronts), 1) AS late_share FROM late"""

ALERT_AUDIT = f"""
WITH {WINDOW_COUNTS_CTE}, {STORED_ALERTS_CTE}, checkable AS (
    SELECT ip_address, t AS w, count(*) AS alerts, arg_max(request_count, alert_id) AS stored_count
    FROM alerted WHERE t BETWEEN (SELECT min(w) FROM window_counts) AND (SELECT max(w) FROM window_counts)
    GROUP BY ALL)
SELECT make_timestamp(w) AS attack_time, ip_address, coalesce(alerts, 0) AS copies, stored_count,
    coalesce(n, 0) AS actual_count, CASE
        WHEN copies = 0 THEN 'missed'
        WHEN actual_count <= 100 THEN 'unsupported'
        WHEN actual_count <> stored_count THEN 'miscounted'
        ELSE 'confirmed' END AS verdict
FROM checkable FULL JOIN window_counts USING (ip_address, w) WHERE alerts > 0 OR n > 100"""

DELIVERY_LAG_BY_HOUR = f"""
WITH {CLEAN_TOPIC_CTE}, lags AS (SELECT *, date_diff('second', request_time, broker_time) AS lag FROM clean)
SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS requests, count(*) FILTER (lag > 60) AS delayed,
    count(*) FILTER (lag < 0) AS early, avg(lag) FILTER (lag >= 0) AS mean_lag_seconds,
    max(lag) FILTER (lag >= 0) AS max_lag_seconds
FROM lags WHERE t IS NOT NULL GROUP BY 1"""
