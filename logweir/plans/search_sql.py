"""DuckDB reference queries for the expected output of the search jobs."""

from logweir.plans.common_sql import (
    STORED_ALERTS_CTE,
    REQUEST_COLUMNS,
    STORED_REQUESTS_CTE,
    is_ipv4,
)

ERROR_REQUESTS_IN_RANGE = f"""
WITH {STORED_REQUESTS_CTE} SELECT record_id, {REQUEST_COLUMNS} FROM stored
WHERE status_code >= 400 AND request_time BETWEEN '2024-03-05 09:30:00' AND '2024-03-09 18:00:00'"""

FILTER_BY_FIELDS = f"""
WITH {STORED_REQUESTS_CTE} SELECT record_id, {REQUEST_COLUMNS} FROM stored
WHERE http_method IN ('POST', 'PUT', 'DELETE') AND protocol = 'HTTP/1.1'
    AND status_code BETWEEN 200 AND 399 AND response_size_bytes >= 100"""

FILTER_BY_SUBNET = f"""
WITH {STORED_REQUESTS_CTE}, {STORED_ALERTS_CTE}, seen AS (
    SELECT 'requests' AS origin, record_id AS row_id, ip_address, request_time AS seen_at FROM stored
    UNION ALL SELECT 'alerts', alert_id, ip_address, attack_time FROM alerted)
SELECT * EXCLUDE (octet) FROM (SELECT *, TRY_CAST(string_split(ip_address, '.') AS INT[]) AS octet FROM seen)
WHERE ip_address IN ('192.0.2.10', '2001:db8:1::a') OR {is_ipv4("ip_address")} AND (
    octet[1] = 10 AND (octet[2] BETWEEN 64 AND 127 OR octet[2] BETWEEN 160 AND 191)
    OR octet[1] = 100 AND octet[2] BETWEEN 64 AND 95)"""

SEARCH_USER_AGENT = r"""
SELECT record_id, user_agent, len(list_intersect(['bot', 'fetchkit', 'über'],
    regexp_extract_all(lower(user_agent), '[\pL\pM\p{Nd}_]+(\.[\pL\pM\p{Nd}_]+)*')))::INT AS terms_matched
FROM stored_requests WHERE user_agent IS NOT NULL AND terms_matched > 0"""
