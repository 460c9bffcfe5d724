"""DuckDB reference queries for the dashboard jobs."""

from logweir.plans.common_sql import (
    STORED_ALERTS_CTE,
    TOTAL_BYTES,
    ERROR_COUNT,
    SERVER_ERROR_COUNT,
    STORED_REQUESTS_CTE,
    bucket,
    ipv4_to_int,
)

_WIDTHS = [
    1,
    5,
    10,
    30,
    60,
    300,
    600,
    1800,
    3600,
    10800,
    43200,
    86400,
    604800,
    2592000,
    31536000,
]


def _top_k_sql(relation: str, key: str, k: int = 10, amount: str = "count(*)") -> str:
    return f"""SELECT {key}, {amount}::BIGINT AS requests FROM {relation} WHERE {key} IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT {k}"""


def _time_series_sql(
    relation: str, alias: str, amount: str = "count(*)", width: int | None = None
) -> str:
    auto_width = f"coalesce(list_min([w FOR w IN {_WIDTHS} IF w::BIGINT * 75000000 >= latest - earliest]), {_WIDTHS[-1]})"
    return f"""
    WITH span AS (SELECT *, {width or auto_width} AS width FROM (SELECT min(t) AS earliest, max(t) AS latest FROM {relation})),
    buckets AS (
        SELECT unnest(generate_series({bucket("earliest", "width")}, latest, width * 1000000::BIGINT)) AS b FROM span),
    amounts AS (SELECT {bucket("t", "(SELECT width FROM span)")} AS b, * FROM {relation})
    SELECT make_timestamp(b) AS bucket, coalesce(amount, 0) AS {alias}
    FROM buckets LEFT JOIN (SELECT b, {amount} AS amount FROM amounts GROUP BY b) USING (b)"""


def panel_rows(width: int) -> str:
    """Return SQL that unions all panels. Requires the `shown` (requests) and `raised` (alerts) CTEs."""
    panel_queries = {
        "total_requests": "SELECT 'all', count(*) FROM shown",
        "traffic_over_time": _time_series_sql("shown", "n", width=width),
        "status_distribution": _top_k_sql("shown", "status_code"),
        "top_endpoints": _top_k_sql("shown", "endpoint"),
        "top_clients": _top_k_sql("shown", "ip_address"),
        "method_distribution": _top_k_sql("shown", "http_method", 5),
        "alert_count": "SELECT 'all', count(*) FROM raised",
        "top_attackers": _top_k_sql(
            "raised", "ip_address", amount="sum(request_count)"
        ),
        "alerts_over_time": _time_series_sql("raised", "n", width=width),
        "bandwidth_over_time": _time_series_sql("shown", "n", TOTAL_BYTES, width),
        "errors_over_time": _time_series_sql(
            "(FROM shown WHERE status_code >= 400)", "n", width=width
        ),
        "top_referrers": _top_k_sql("shown", "referer"),
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS panel, item::VARCHAR AS item, amount FROM ({sql}) AS panel_rows(item, amount)"
        for name, sql in panel_queries.items()
    )


def _dashboard_sql(
    start: str, end: str, width: int, request_filter: str = "true"
) -> str:
    return f"""
    WITH {STORED_REQUESTS_CTE}, {STORED_ALERTS_CTE},
    shown AS (FROM stored WHERE request_time BETWEEN {start} AND {end} AND {request_filter}),
    raised AS (FROM alerted WHERE attack_time BETWEEN {start} AND {end})
    {panel_rows(width)}"""


def _with_share(top_k_query: str) -> str:
    return f"SELECT *, requests / sum(requests) OVER () AS share FROM ({top_k_query})"


def _with_total(top_k_query: str) -> str:
    return f"SELECT *, (sum(requests) OVER ())::BIGINT AS total FROM ({top_k_query})"


_LATEST_REQUEST_TIME = "(SELECT max(request_time) FROM stored)"

DASHBOARD_REFRESH = _dashboard_sql(
    "'2024-02-15 06:30:00'", "'2024-03-15 18:00:00'", 12 * 3600
)
DASHBOARD_LAST_15_MINUTES = _dashboard_sql(
    f"{_LATEST_REQUEST_TIME} - INTERVAL 15 MINUTES", _LATEST_REQUEST_TIME, 30
)
DASHBOARD_DRILLDOWN = _dashboard_sql(
    "'2024-03-11 00:00:00'",
    "'2024-03-17 23:59:59'",
    3 * 3600,
    f"http_method = 'GET' AND status_code >= 400 AND {ipv4_to_int('ip_address')} >> 24 = 10",
)

TOTAL_REQUESTS = "SELECT count(*) AS requests FROM stored_requests"
TRAFFIC_OVER_TIME = (
    f"WITH {STORED_REQUESTS_CTE} FROM ({_time_series_sql('stored', 'requests')})"
)
STATUS_DISTRIBUTION = _with_share(_top_k_sql("stored_requests", "status_code"))
TOP_ENDPOINTS = _top_k_sql("stored_requests", "endpoint")
TOP_CLIENTS = _with_total(_top_k_sql("stored_requests", "ip_address"))
METHOD_DISTRIBUTION = _with_share(_top_k_sql("stored_requests", "http_method", 5))
ALERT_COUNT = "SELECT count(*) AS alerts FROM stored_alerts"
TOP_ATTACKERS = _with_total(
    _top_k_sql("stored_alerts", "ip_address", amount="sum(request_count)")
)
ALERTS_OVER_TIME = (
    f"WITH {STORED_ALERTS_CTE} FROM ({_time_series_sql('alerted', 'alerts')})"
)
BANDWIDTH_OVER_TIME = f"WITH {STORED_REQUESTS_CTE} FROM ({_time_series_sql('stored', 'bytes', TOTAL_BYTES)})"
ERRORS_OVER_TIME = f"WITH {STORED_REQUESTS_CTE} FROM ({_time_series_sql('(FROM stored WHERE status_code >= 400)', 'errors')})"
TOP_REFERRERS = _top_k_sql("stored_requests", "referer")

FIXED_WIDTH_HISTOGRAM = f"""
WITH {STORED_REQUESTS_CTE}, buckets AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-03-03 22:00', TIMESTAMP '2024-03-10 12:00', INTERVAL 10 MINUTES))
        AS bucket),
shown AS (FROM stored WHERE request_time BETWEEN '2024-03-03 22:05:00' AND '2024-03-10 12:04:59')
SELECT bucket, count(t) AS requests, count(*) FILTER (status_code >= 400) AS errors, {TOTAL_BYTES} AS bytes
FROM buckets LEFT JOIN shown ON {bucket("t", 600)} = epoch_us(bucket) GROUP BY 1"""

ERROR_RATE_OVER_TIME = f"""
WITH {STORED_REQUESTS_CTE}
SELECT *, errors / nullif(requests, 0) AS error_rate
FROM ({_time_series_sql("stored", "requests")})
JOIN ({_time_series_sql("stored", "errors", ERROR_COUNT)}) USING (bucket)
JOIN ({_time_series_sql("stored", "server_errors", SERVER_ERROR_COUNT)}) USING (bucket)"""
