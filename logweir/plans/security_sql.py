"""DuckDB reference queries that define the expected results of the security jobs."""

from logweir.plans.common_sql import (
    STORED_ALERTS_CTE,
    TOTAL_BYTES,
    CLEAN_ARCHIVE_CTE,
    ERROR_COUNT,
    LATEST_ALERTS_CTE,
    SERVER_ERROR_COUNT,
    STORED_REQUESTS_CTE,
    TIMED_REQUESTS_CTE,
    WINDOW_START,
    WINDOW_COUNTS_CTE,
    bucket,
    ipv4_to_int,
    is_ip_address,
    is_ipv4,
)

BATCH_FLOOD_ALERTS = f"""
WITH {CLEAN_ARCHIVE_CTE}
SELECT make_timestamp({WINDOW_START}) AS attack_time, ip_address, count(*) AS request_count, 'DDoS_Attack' AS alert_type
FROM clean WHERE t IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 100"""

REQUESTS_PER_WINDOW = f"""
WITH {WINDOW_COUNTS_CTE}
SELECT ip_address, make_timestamp(w) AS window_start, make_timestamp(w + 10000000) AS window_end, n AS requests,
    n > 100 AS over_threshold
FROM window_counts"""

FLOOD_THRESHOLD_SWEEP = f"WITH {TIMED_REQUESTS_CTE} " + " UNION ALL ".join(
    f"""
    SELECT {seconds} AS window_seconds, {threshold} AS threshold, count(*) AS alerts,
        count(DISTINCT ip_address) AS addresses, coalesce(sum(n), 0)::BIGINT AS requests
    FROM (SELECT ip_address, {bucket("t", seconds)}, count(*) AS n FROM timed GROUP BY 1, 2) WHERE n > {threshold}"""
    for seconds in (5, 10, 30, 60)
    for threshold in (50, 100, 200, 500)
)

NORMAL_RATE_THRESHOLD = f"""
WITH RECURSIVE {WINDOW_COUNTS_CTE}, counts AS (SELECT make_timestamp(w)::DATE AS event_date, n FROM window_counts),
passes AS (
    SELECT event_date, 0 AS pass, count(*) AS kept, sum(n) AS total, sum(n * n) AS squares, max(n) AS top
    FROM counts GROUP BY 1
    UNION ALL
    SELECT event_date, pass + 1, count(*), sum(n), sum(n * n), max(n)
    FROM passes JOIN counts USING (event_date)
    WHERE n <= top AND NOT (n * kept > total
        AND (n * kept - total) * (n * kept - total) > 16 * (kept * squares - total * total))
    GROUP BY event_date, pass, kept HAVING count(*) < kept)
SELECT event_date, max(kept) AS windows, max(kept) - min(kept) AS outliers, max(pass) AS rounds,
    arg_max(total / kept, pass) AS normal_mean,
    arg_max(total / kept + 4 * sqrt(kept * squares - total * total) / kept, pass) AS threshold
FROM passes GROUP BY 1"""

ROLLING_FLOOD_PEAKS = f"""
WITH {TIMED_REQUESTS_CTE}, counted AS (
    SELECT ip_address, request_time, count(*) OVER (PARTITION BY ip_address, {WINDOW_START}) AS fixed,
        count(*) OVER (PARTITION BY ip_address ORDER BY t RANGE BETWEEN CURRENT ROW AND 9999999 FOLLOWING) AS rolling
    FROM timed)
SELECT ip_address, first(request_time ORDER BY rolling DESC, request_time) AS peak_start,
    max(rolling) AS peak_requests, max(fixed) AS fixed_peak, max(fixed) <= 100 AS evaded
FROM counted GROUP BY 1 HAVING max(rolling) > 100"""

SUBNET_FLOODS = f"""
WITH {WINDOW_COUNTS_CTE}
SELECT make_timestamp(w) AS attack_time, regexp_replace(ip_address, '[0-9]+$', '0/24') AS subnet,
    sum(n)::BIGINT AS request_count, count(*) AS addresses, max(n) AS busiest, max(n) <= 100 AS hidden
FROM window_counts WHERE {is_ipv4("ip_address")} GROUP BY 1, 2 HAVING sum(n) > 100 AND count(*) >= 2"""

DISTRIBUTED_ENDPOINT_FLOODS = f"""
WITH {TIMED_REQUESTS_CTE}, senders AS (
    SELECT make_timestamp({WINDOW_START}) AS attack_time, endpoint, ip_address, count(*) AS n
    FROM timed WHERE endpoint IS NOT NULL GROUP BY ALL)
SELECT attack_time, endpoint, sum(n)::BIGINT AS request_count, count(*) AS addresses, max(n) / sum(n) AS top_share
FROM senders GROUP BY 1, 2 HAVING sum(n) > 100 AND count(*) >= 10"""

FLOOD_IMPACT_BY_DAY = f"""
WITH {TIMED_REQUESTS_CTE}, rates AS (SELECT *, count(*) OVER (PARTITION BY ip_address, {WINDOW_START}) AS n FROM timed),
roles AS (
    SELECT *, CASE WHEN n > 100 THEN 'attacker' WHEN max(n) OVER (PARTITION BY {WINDOW_START}) > 100 THEN 'bystander'
        ELSE 'calm' END AS role, request_time::DATE AS event_date
    FROM rates)
SELECT event_date, role, count(*) AS requests, {TOTAL_BYTES} AS bytes, {SERVER_ERROR_COUNT} AS server_errors,
    server_errors / count(*) AS server_error_rate, count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM roles GROUP BY 1, 2"""

ATTACK_EPISODES = f"""
WITH {LATEST_ALERTS_CTE}, gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY ip_address ORDER BY t) AS gap FROM latest),
runs AS (SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY ip_address ORDER BY t) AS episode FROM gaps)
SELECT ip_address, min(attack_time) AS episode_start, max(attack_time) + INTERVAL 10 SECONDS AS episode_end,
    count(*) AS alerts, sum(request_count)::BIGINT AS requests, max(request_count) AS peak_requests
FROM runs GROUP BY ip_address, episode"""

ALERT_FORENSICS = f"""
WITH {STORED_ALERTS_CTE}, {STORED_REQUESTS_CTE}, evidence AS (
    SELECT attack_time, pairs.ip_address, record_id, endpoint, status_code, response_size_bytes,
        count(endpoint) OVER (PARTITION BY attack_time, pairs.ip_address, endpoint) AS hits
    FROM (SELECT DISTINCT attack_time, ip_address, t FROM alerted) pairs
    LEFT JOIN stored ON stored.ip_address = pairs.ip_address AND stored.t >= pairs.t AND stored.t < pairs.t + 10000000)
SELECT attack_time, ip_address, count(record_id) AS requests, {ERROR_COUNT} AS errors, {TOTAL_BYTES} AS bytes,
    count(DISTINCT endpoint) AS endpoints, first(endpoint ORDER BY hits DESC, endpoint) AS top_endpoint
FROM evidence GROUP BY 1, 2"""

REQUESTS_AFTER_ALERT = f"""
WITH {STORED_ALERTS_CTE}, {STORED_REQUESTS_CTE}, covered AS (
    FROM stored WHERE EXISTS (
        FROM alerted WHERE alerted.ip_address = stored.ip_address
            AND stored.t >= alerted.t + 70000000 AND stored.t < alerted.t + 70000000 + 86400000000))
SELECT ip_address, count(record_id) AS covered_requests, count(*) FILTER (status_code < 400) AS served, {TOTAL_BYTES} AS bytes
FROM (SELECT DISTINCT ip_address FROM alerted) LEFT JOIN covered USING (ip_address) GROUP BY 1"""

ATTACKER_GROUPS = f"""
WITH RECURSIVE {STORED_ALERTS_CTE}, links AS (
    SELECT one.ip_address, other.ip_address AS partner
    FROM alerted one JOIN alerted other ON one.t = other.t AND one.ip_address <> other.ip_address
    GROUP BY ALL HAVING count(DISTINCT one.attack_time::DATE) >= 2),
reached AS (
    SELECT ip_address, ip_address AS member FROM alerted
    UNION
    SELECT reached.ip_address, partner FROM reached JOIN links ON links.ip_address = member)
SELECT ip_address, min(member) AS group_id, count(DISTINCT member) AS group_size,
    (SELECT count(*) FROM links WHERE links.ip_address = reached.ip_address) AS partners
FROM reached GROUP BY ip_address"""

PATH_SCANNERS = f"""
WITH {TIMED_REQUESTS_CTE}
SELECT ip_address, date_trunc('hour', request_time) AS hour_start, count(*) AS requests,
    count(*) FILTER (status_code = 404) AS not_found,
    count(DISTINCT endpoint) FILTER (status_code = 404) AS missing_paths
FROM timed GROUP BY 1, 2 HAVING missing_paths >= 10 AND 2 * not_found >= requests"""

LOGIN_GUESSING = f"""
WITH {TIMED_REQUESTS_CTE}, attempts AS (FROM timed WHERE http_method = 'POST' AND endpoint = '/login')
SELECT success.record_id, success.ip_address, success.request_time, count(*) AS failures,
    min(failure.request_time) AS first_failure
FROM attempts success JOIN attempts failure ON failure.ip_address = success.ip_address
    AND failure.t >= success.t - 300000000 AND failure.t < success.t
WHERE success.status_code BETWEEN 200 AND 399 AND failure.status_code IN (401, 403)
GROUP BY ALL HAVING count(*) >= 5"""

HEAVY_SUBNETS = f"""
WITH RECURSIVE addresses AS (
    SELECT {ipv4_to_int("ip_address")} AS number, count(*) AS n FROM stored_requests
    WHERE {is_ipv4("ip_address")} GROUP BY 1),
claims AS (
    SELECT 36 AS length, number, n, NULL::INT AS claimed_at FROM addresses
    UNION ALL
    SELECT length - 4, number, n, coalesce(claimed_at, CASE WHEN
        100 * sum(n) FILTER (claimed_at IS NULL) OVER (PARTITION BY number >> (36 - length)) >= sum(n) OVER ()
        THEN length - 4 END)
    FROM claims WHERE length > 8),
ranges AS (
    SELECT length, (number >> (32 - length)) << (32 - length) AS network,
        (sum(n) FILTER (claimed_at = length))::BIGINT AS own_requests, sum(n)::BIGINT AS all_requests
    FROM claims WHERE length <= 32 GROUP BY 1, 2)
SELECT concat_ws('.', network >> 24, (network >> 16) & 255, (network >> 8) & 255, network & 255) || '/' || length
    AS cidr, own_requests, all_requests
FROM ranges WHERE own_requests > 0"""

ATTACKER_BLOCK_LIST = f"""
WITH {STORED_ALERTS_CTE}, {WINDOW_COUNTS_CTE}, addresses AS (
    SELECT *, CASE WHEN {is_ipv4("ip_address")} THEN regexp_replace(ip_address, '[0-9]+$', '0/24') END AS subnet
    FROM (SELECT ip_address, count(DISTINCT t) AS raised, max(attack_time) AS latest FROM alerted
        WHERE attack_time >= (SELECT max(attack_time) - INTERVAL 30 DAYS FROM alerted) AND {is_ip_address("ip_address")}
        GROUP BY 1)
    FULL JOIN (SELECT ip_address, sum(n) AS calm FROM window_counts WHERE n <= 100 GROUP BY 1) USING (ip_address)),
ranges AS (SELECT subnet, subnet AS whole FROM addresses GROUP BY 1 HAVING count(raised) >= 2)
SELECT coalesce(whole, ip_address) AS entry, count(raised) AS attackers, sum(raised)::BIGINT AS alerts,
    max(latest) AS last_alert, count(*) - count(raised) AS bystanders, coalesce(sum(calm), 0)::BIGINT AS calm_requests
FROM addresses LEFT JOIN ranges USING (subnet) GROUP BY 1 HAVING attackers > 0"""
