"""DuckDB reference queries for the expected output of the maintenance jobs."""

from logweir.plans.common_sql import (
    TOTAL_BYTES,
    CLEAN_TOPIC_CTE,
    ERROR_COUNT,
    LATEST_ALERTS_CTE,
    REQUEST_COLUMNS,
    STORED_REQUESTS_CTE,
    WINDOW_COUNTS_CTE,
)
from logweir.plans.quality_sql import RECONCILE_REQUESTS

_REQUEST_KEY = "ip_address, request_time, http_method, endpoint, status_code"
_COMBINED_REQUESTS_CTE = f"""{STORED_REQUESTS_CTE}, {CLEAN_TOPIC_CTE}, together AS (
    FROM (SELECT {REQUEST_COLUMNS} FROM stored UNION ALL SELECT {REQUEST_COLUMNS} FROM clean)
    WHERE request_time IS NOT NULL)"""

ALERT_UPSERT = f"""
WITH {LATEST_ALERTS_CTE}, {WINDOW_COUNTS_CTE}, floods AS (
    SELECT make_timestamp(w) AS attack_time, ip_address, n FROM window_counts WHERE n > 100)
SELECT attack_time, ip_address, coalesce(n, latest.request_count) AS request_count,
    coalesce(alert_type, 'DDoS_Attack') AS alert_type,
    CASE WHEN alert_id IS NULL THEN 'inserted' WHEN n <> latest.request_count THEN 'updated' ELSE 'kept' END AS change
FROM latest FULL JOIN floods USING (attack_time, ip_address)"""

HOURLY_ROLLUP_MERGE = f"""
WITH {_COMBINED_REQUESTS_CTE}
SELECT date_trunc('hour', request_time) AS hour_start, coalesce(status_code, -1) AS status_code,
    count(*) AS requests, {TOTAL_BYTES} AS bytes
FROM together GROUP BY 1, 2"""

CLIENT_PROFILE_UPSERT = f"""
WITH {_COMBINED_REQUESTS_CTE}
SELECT ip_address, min(request_time) AS first_seen, max(request_time) AS last_seen, count(*) AS requests,
    {ERROR_COUNT} AS errors, {TOTAL_BYTES} AS bytes,
    last(user_agent ORDER BY request_time, user_agent) FILTER (user_agent IS NOT NULL) AS last_agent
FROM together WHERE ip_address IS NOT NULL GROUP BY 1"""

COMPACT_REQUEST_TABLE = f"""
WITH {STORED_REQUESTS_CTE}
SELECT request_time::DATE AS event_date, count(*) AS requests, {TOTAL_BYTES} AS bytes, min(record_id) AS first_id,
    max(record_id) AS last_id
FROM stored WHERE t IS NULL OR request_time::DATE >= (SELECT max(request_time)::DATE - 9 FROM stored) GROUP BY 1"""

REPAIR_REQUEST_STORE = f"""
WITH {STORED_REQUESTS_CTE}, differences AS ({RECONCILE_REQUESTS})
SELECT record_id, {REQUEST_COLUMNS}, false AS restored
FROM stored LEFT JOIN differences USING ({_REQUEST_KEY}) WHERE {_REQUEST_KEY.replace(",", " IS NOT NULL AND")} IS NOT NULL
QUALIFY coalesce(source_rows, 0) = 0 OR row_number() OVER (PARTITION BY {_REQUEST_KEY} ORDER BY record_id) <= source_rows
UNION ALL BY NAME
SELECT {_REQUEST_KEY}, true AS restored FROM (SELECT *, unnest(range(sink_rows, source_rows)) FROM differences)"""
