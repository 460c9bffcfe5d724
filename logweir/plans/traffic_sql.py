"""DuckDB reference queries that define the expected results of the exact (non-approximate) traffic jobs."""

from logweir.plans.common_sql import (
    TOTAL_BYTES,
    ERROR_COUNT,
    SERVER_ERROR_COUNT,
    STORED_REQUESTS_CTE,
    TIMED_REQUESTS_CTE,
    ipv4_to_int,
)

_REFERRER_PATH = r"regexp_extract(referer, '^https://shop\.example([^?#]*)', 1)"
_IS_INTERNAL_REFERRAL = (
    "endpoint IS NOT NULL AND starts_with(referer, 'https://shop.example/')"
)

TRAFFIC_BY_NETWORK = f"""
WITH blocks AS (
    SELECT block_id, network_name, {ipv4_to_int("split_part(cidr, '/', 1)")} AS base,
        32 - TRY_CAST(split_part(cidr, '/', 2) AS INT) AS host_bits
    FROM network_blocks WHERE regexp_full_match(cidr, '[^/]*/([12]?[0-9]|3[012])')),
events AS (
    SELECT ip_address, response_size_bytes, true AS is_request FROM stored_requests
    UNION ALL SELECT ip_address, 0, false FROM stored_alerts),
owners AS (
    SELECT ip_address, first(network_name ORDER BY host_bits, block_id) AS owner
    FROM (SELECT ip_address, {ipv4_to_int("ip_address")} AS number FROM (SELECT DISTINCT ip_address FROM events))
    JOIN blocks ON number >> host_bits = base >> host_bits GROUP BY 1)
SELECT coalesce(owner, 'unmatched') AS network_name, count(*) FILTER (is_request) AS requests,
    count(DISTINCT ip_address) FILTER (is_request) AS clients, {TOTAL_BYTES} AS bytes,
    count(*) FILTER (NOT is_request) AS alerts
FROM events LEFT JOIN owners USING (ip_address) GROUP BY 1"""

ROUTE_HEALTH = f"""
WITH routes AS (
    SELECT array_to_string([if(regexp_full_match(segment, '[0-9]+'), ':id', segment)
            FOR segment IN string_split(split_part(endpoint, '?', 1), '/')], '/') AS route,
        count(*) AS requests, count(DISTINCT ip_address) AS clients,
        count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors, {SERVER_ERROR_COUNT} AS server_errors,
        {ERROR_COUNT} / count(*) AS error_rate,
        list(response_size_bytes ORDER BY response_size_bytes) FILTER (response_size_bytes IS NOT NULL) AS sizes
    FROM stored_requests WHERE endpoint IS NOT NULL GROUP BY 1)
SELECT * EXCLUDE (sizes), sizes[(50 * len(sizes) + 99) // 100] AS median_bytes,
    sizes[(95 * len(sizes) + 99) // 100] AS p95_bytes
FROM routes"""

SERVER_ERROR_SPIKES = f"""
WITH {STORED_REQUESTS_CTE}, hours AS (
    SELECT date_trunc('hour', request_time) AS hour_start, count(*) AS requests, {SERVER_ERROR_COUNT} AS server_errors
    FROM stored WHERE t IS NOT NULL GROUP BY 1),
baselines AS (
    SELECT *, sum(requests) OVER day_before AS earlier_requests, sum(server_errors) OVER day_before AS earlier_errors
    FROM hours
    WINDOW day_before AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING))
SELECT hour_start, requests, server_errors, server_errors / requests AS error_rate,
    earlier_errors / earlier_requests AS baseline_rate
FROM baselines WHERE server_errors >= 5 AND server_errors * earlier_requests > 3 * earlier_errors * requests"""

DAILY_TOP_ENDPOINTS = f"""
WITH {STORED_REQUESTS_CTE}, counts AS (
    SELECT request_time::DATE AS event_date, endpoint, count(*) AS requests
    FROM stored WHERE t IS NOT NULL AND endpoint IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY requests DESC, endpoint) AS place FROM counts)
SELECT today.event_date, today.place::INT AS place, today.endpoint, today.requests, earlier.place AS previous_place,
    coalesce(earlier.requests, 0) AS previous_requests
FROM ranked today
LEFT JOIN ranked earlier ON earlier.endpoint = today.endpoint AND earlier.event_date = today.event_date - 1
WHERE today.place <= 10"""

TRAFFIC_SUMMARY_LEVELS = f"""
WITH {STORED_REQUESTS_CTE}, described AS (
    SELECT *, request_time::DATE::VARCHAR AS event_day, status_code::VARCHAR AS status FROM stored)
SELECT ['dms', 'dm', 'ds', 'd', 'ms', 'm', 's', 'total'][grouping(event_day, http_method, status) + 1] AS grouped_by,
    event_day, http_method, status, count(*) AS requests, count(DISTINCT ip_address) AS clients, {TOTAL_BYTES} AS bytes
FROM described GROUP BY CUBE (event_day, http_method, status)"""

REFERRER_HOSTS = r"""
WITH hosts AS (
    SELECT ip_address, referer, regexp_extract(referer, '^[Hh][Tt][Tt][Pp][Ss]?://([^/?#]*)', 1)
        .string_split('@').list_last().regexp_replace(':[0-9]*$', '').lower().regexp_replace('^www\.', '') AS host
    FROM stored_requests)
SELECT CASE WHEN referer IS NULL OR referer IN ('', '-') THEN '(direct)' WHEN host = '' THEN '(other)'
        WHEN host = 'shop.example' THEN '(internal)' ELSE host END AS origin,
    count(*) AS requests, count(DISTINCT ip_address) AS clients, count(*) / sum(count(*)) OVER () AS share
FROM hosts GROUP BY 1"""

BROKEN_LINKS = f"""
WITH {STORED_REQUESTS_CTE}, links AS (SELECT *, status_code IN (404, 410) AS failed FROM stored WHERE {_IS_INTERNAL_REFERRAL})
SELECT {_REFERRER_PATH} AS from_page, endpoint, count(*) FILTER (failed) AS failures, count(*) AS requests,
    count(DISTINCT ip_address) FILTER (failed) AS clients, max(request_time) FILTER (failed) AS last_failure
FROM links GROUP BY 1, 2 HAVING failures > 0"""

ENDPOINT_RANK = f"""
WITH RECURSIVE steps AS (
    SELECT source, endpoint AS target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (SELECT {_REFERRER_PATH} AS source, endpoint FROM stored_requests
        WHERE {_IS_INTERNAL_REFERRAL} AND status_code BETWEEN 200 AND 399)
    WHERE source <> endpoint GROUP BY 1, 2),
paths AS (
    SELECT endpoint, endpoint NOT IN (SELECT source FROM steps) AS dead_end, count(*) OVER () AS n
    FROM (SELECT source AS endpoint FROM steps UNION SELECT target FROM steps)),
scores AS (
    SELECT 0 AS pass, *, 1 / n AS score FROM paths
    UNION ALL
    SELECT pass + 1, endpoint, dead_end, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT target, sum(score * share) AS received FROM scores JOIN steps ON source = endpoint GROUP BY 1
    ) ON target = endpoint
    WHERE pass < 20)
SELECT endpoint, score FROM scores WHERE pass = 20"""

AGENT_CLASS_TRAFFIC = f"""
WITH {STORED_REQUESTS_CTE}, agents AS (
    SELECT *, request_time::DATE AS event_date,
        translate(trim(user_agent, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS agent
    FROM stored WHERE t IS NOT NULL)
SELECT event_date, CASE WHEN agent IS NULL OR agent IN ('', '-') THEN 'unknown'
        WHEN regexp_matches(agent, 'bot|spider|crawler') THEN 'crawler'
        WHEN starts_with(agent, 'viewer/') THEN 'browser' ELSE 'script' END AS agent_class,
    count(*) AS requests, count(DISTINCT ip_address) AS clients, {ERROR_COUNT} AS errors, {TOTAL_BYTES} AS bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM agents GROUP BY 1, 2"""

_SESSIONS_CTE = f"""{TIMED_REQUESTS_CTE}, gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY ip_address ORDER BY t) AS gap FROM timed),
visits AS (SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY ip_address ORDER BY t) AS visit FROM gaps)"""

CLIENT_SESSIONS = f"""
WITH {_SESSIONS_CTE}
SELECT ip_address, min(request_time) AS session_start, max(request_time) AS session_end, count(*) AS requests,
    {ERROR_COUNT} AS errors, {TOTAL_BYTES} AS bytes, first(endpoint ORDER BY t, record_id) AS entry_endpoint,
    last(endpoint ORDER BY t, record_id) AS exit_endpoint
FROM visits GROUP BY ip_address, visit"""

CHECKOUT_FUNNEL = f"""
WITH {_SESSIONS_CTE}, trails AS (
    SELECT min(request_time)::DATE AS event_date, string_agg(CASE
        WHEN status_code IS NULL OR status_code NOT BETWEEN 200 AND 399 THEN '' WHEN endpoint ^@ '/product/' THEN 'p'
        WHEN endpoint = '/cart' THEN 'c' WHEN endpoint = '/checkout' THEN 'k' WHEN endpoint = '/order/done' THEN 'o'
        ELSE '' END, '' ORDER BY t, record_id) AS trail
    FROM visits GROUP BY ip_address, visit),
steps(step, step_name, shape) AS (VALUES
    (0, 'visit', '%'), (1, 'product', '%p%'), (2, 'cart', '%p%c%'), (3, 'checkout', '%p%c%k%'),
    (4, 'order', '%p%c%k%o%'))
SELECT event_date, step, step_name, count(*) FILTER (trail LIKE shape) AS sessions,
    sessions / nullif(lag(sessions) OVER (PARTITION BY event_date ORDER BY step), 0) AS conversion
FROM trails, steps GROUP BY 1, 2, 3"""

EXACT_HEAVY_HITTERS = """
SELECT field, item, count(*) AS requests, (sum(count(*)) OVER (PARTITION BY field))::BIGINT AS field_rows
FROM (UNPIVOT (SELECT ip_address, endpoint, referer FROM stored_requests) ON * INTO NAME field VALUE item)
GROUP BY 1, 2 QUALIFY 200 * requests >= field_rows"""
