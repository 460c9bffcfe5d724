"""DuckDB reference queries for the expected output of the ingest jobs."""

from logweir.plans.common_sql import (
    ARCHIVE_LINES_CTE,
    TOTAL_BYTES,
    CLEAN_ARCHIVE_CTE,
    LINE_OUTCOMES_CTE,
    REQUEST_COLUMNS,
    STORED_REQUESTS_CTE,
    TOPIC_LINES_CTE,
    closed_window_alerts,
)

FILES_TO_TOP_ATTACKERS = f"""
WITH {CLEAN_ARCHIVE_CTE}, floods AS ({closed_window_alerts("clean")}), worst AS (
    SELECT ip_address, sum(request_count)::BIGINT AS requests, count(*) AS alerts
    FROM floods GROUP BY ALL ORDER BY requests DESC, ip_address LIMIT 10)
SELECT *, (sum(requests) OVER ())::BIGINT AS total FROM worst"""

PARSE_LOG_LINES = f"""
WITH {CLEAN_ARCHIVE_CTE}
SELECT line_id, client <> '' AS matched, client, time_text, http_method, target, protocol, status_text, size_text,
    referer, user_agent
FROM parsed WHERE line <> ''"""

CLEAN_LOG_LINES = (
    f"WITH {CLEAN_ARCHIVE_CTE} SELECT line_id, {REQUEST_COLUMNS} FROM clean"
)

BACKFILL_REQUEST_TABLE = f"""
WITH {CLEAN_ARCHIVE_CTE}, {LINE_OUTCOMES_CTE}
SELECT request_time::DATE AS event_date, count(*) AS requests, count(DISTINCT ip_address) AS clients,
    {TOTAL_BYTES} AS bytes, min(request_time) AS first_time, max(request_time) AS last_time
FROM outcomes WHERE outcome = 'valid' GROUP BY 1"""

STREAM_LOG_FOLDER = f"""
WITH {CLEAN_ARCHIVE_CTE}
SELECT file_name, count(*) AS requests, count(*) - count(t) AS untimed, {TOTAL_BYTES} AS bytes,
    max(request_time) AS last_time
FROM clean GROUP BY 1"""

INGEST_PROGRESS = f"""
WITH {ARCHIVE_LINES_CTE}, files AS (
    SELECT file_name, count(*) AS lines_read, count(*) FILTER (line <> '') AS lines_sent,
        sum(strlen(line))::BIGINT AS bytes_sent
    FROM lines GROUP BY 1)
SELECT *, (sum(lines_sent) OVER (ORDER BY file_name))::BIGINT AS cumulative_sent FROM files"""

PREVIEW_TOPIC = f"""
WITH {TOPIC_LINES_CTE}
SELECT (row_number() OVER (ORDER BY broker_time, partition_id, msg_offset))::INT AS place, partition_id, msg_offset,
    substring(line, 1, 120) AS preview
FROM (SELECT DISTINCT * FROM lines) QUALIFY place <= 10"""

EXPORT_CONTRACT_JSON = f"""
WITH {STORED_REQUESTS_CTE}, written AS (SELECT *, strftime(request_time, '%Y-%m-%dT%H:%M:%SZ') AS iso_time FROM stored)
SELECT record_id,
    json_object('ip_address', ip_address, 'timestamp', iso_time, 'http_method', http_method, 'endpoint', endpoint,
        'protocol', protocol, 'status_code', status_code, 'response_size_bytes', response_size_bytes,
        'referer', referer, 'user_agent', user_agent)::VARCHAR AS document,
    iso_time,
    {" + ".join(f"({name} IS NULL)::INT" for name in REQUEST_COLUMNS.split(", "))} AS null_fields
FROM written"""

IMPORT_CONTRACT_JSON = r"""
WITH objects AS (
    SELECT document_id, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS body
    FROM request_documents
    -- DuckDB's reader forgives trailing commas, NaN and Infinity. Strings are blanked to look for them.
    WHERE NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')),
members AS (
    SELECT document_id, key, type, value ->> '$' AS text,
        if(key IN ('status_code', 'response_size_bytes'),
            type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(text AS INT) IS NOT NULL, type = 'VARCHAR') AS well_typed
    FROM objects, json_each(body)
    WHERE key IN ('ip_address', 'timestamp', 'http_method', 'endpoint', 'protocol', 'status_code',
        'response_size_bytes', 'referer', 'user_agent')
    QUALIFY row_number() OVER (PARTITION BY document_id, key ORDER BY id DESC) = 1),
gathered AS (
    SELECT document_id, count(*) AS present, bool_and(well_typed) AS well_typed, map(list(key), list(text)) AS field
    FROM members WHERE type <> 'NULL' GROUP BY 1),
dated AS (
    SELECT *, field['timestamp'] AS written, CASE WHEN written NOT LIKE '0000%' AND regexp_full_match(written,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
        THEN make_timestamp(epoch_us(TRY_CAST(written AS TIMESTAMPTZ))) END AS instant
    FROM gathered),
judged AS (
    SELECT document_id, instant, CASE
        WHEN objects.body IS NULL THEN 'malformed'
        WHEN coalesce(present, 0) < 9 THEN 'missing_field'
        WHEN NOT well_typed THEN 'wrong_type'
        WHEN instant IS NULL THEN 'bad_time'
        ELSE 'ok' END AS verdict, if(verdict = 'ok', field, NULL) AS accepted
    FROM request_documents LEFT JOIN objects USING (document_id) LEFT JOIN dated USING (document_id))
SELECT document_id, verdict, accepted['ip_address'] AS ip_address, if(verdict = 'ok', instant, NULL) AS request_time,
    accepted['http_method'] AS http_method, accepted['endpoint'] AS endpoint, accepted['protocol'] AS protocol,
    accepted['status_code']::INT AS status_code, accepted['response_size_bytes']::INT AS response_size_bytes,
    accepted['referer'] AS referer, accepted['user_agent'] AS user_agent
FROM judged"""
