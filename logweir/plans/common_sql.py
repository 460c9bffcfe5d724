"""Shared SQL fragments for the DuckDB reference queries that the tests compare the jobs against.

The queries favor readability over scalability and share no code with the Spark jobs. They read views
named after the tables, operate on `t` (microseconds since the epoch) and return timestamps in UTC.
"""


def bucket(micros: str, width_seconds: int | str) -> str:
    """Return SQL for the start, in microseconds, of the epoch-aligned bucket containing `micros`."""
    width_micros = f"({width_seconds} * 1000000::BIGINT)"
    return f"({micros} - ({micros} % {width_micros} + {width_micros}) % {width_micros})"


def parse_utc_timestamp(text: str) -> str:
    """Return SQL that parses a timestamp formatted exactly like 2024-03-04T09:05:00Z, or yields null."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
        THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ') END"""


def stripped(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace from `text`."""
    whitespace = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def is_ipv4(text: str) -> str:
    """Return SQL that checks whether `text` is a well-formed IPv4 address."""
    return rf"""(regexp_full_match({text}, '(0|[1-9]\d{{0,2}})(\.(0|[1-9]\d{{0,2}})){{3}}')
        AND list_max(TRY_CAST(string_split({text}, '.') AS INT[])) <= 255)"""


def ipv4_to_int(text: str) -> str:
    """Return SQL that converts an IPv4 address to an integer, or yields null for invalid input."""
    octets = " + ".join(
        f"split_part({text}, '.', {position})::BIGINT * {256 ** (4 - position)}"
        for position in (1, 2, 3, 4)
    )
    return f"(CASE WHEN {is_ipv4(text)} THEN {octets} END)"


def is_ip_address(text: str) -> str:
    """Return SQL that checks whether `text` is an IPv4 or IPv6 address by counting its groups."""
    last_group = f"string_split({text}, ':')[-1]"
    hex_address = f"(CASE WHEN {is_ipv4(last_group)} THEN regexp_replace({text}, '[^:]*$', '0:0') ELSE {text} END)"
    groups_pattern = "[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})*"
    group_count = f"len(regexp_extract_all({hex_address}, '[^:]+'))"
    return f"""({is_ipv4(text)}
        OR regexp_full_match({hex_address}, '{groups_pattern}') AND {group_count} = 8
        OR regexp_full_match({hex_address}, '({groups_pattern})?::({groups_pattern})?') AND {group_count} <= 7)"""


WINDOW_START = bucket("t", 10)
TOTAL_BYTES = "coalesce(sum(response_size_bytes), 0)::BIGINT"
ERROR_COUNT = "count(*) FILTER (status_code >= 400)"
SERVER_ERROR_COUNT = "count(*) FILTER (status_code BETWEEN 500 AND 599)"
METHODS = (
    "('GET', 'HEAD', 'POST', 'PUT', 'DELETE', 'CONNECT', 'OPTIONS', 'TRACE', 'PATCH')"
)
REQUEST_COLUMNS = "ip_address, request_time, http_method, endpoint, protocol, status_code, response_size_bytes, referer, user_agent"

STORED_REQUESTS_CTE = """stored AS (
    SELECT * REPLACE (make_timestamp(epoch_us(request_time)) AS request_time), epoch_us(request_time) AS t
    FROM stored_requests)"""

TIMED_REQUESTS_CTE = f"{STORED_REQUESTS_CTE}, timed AS (FROM stored WHERE ip_address IS NOT NULL AND t IS NOT NULL)"

WINDOW_COUNTS_CTE = f"{TIMED_REQUESTS_CTE}, window_counts AS (SELECT ip_address, {WINDOW_START} AS w, count(*) AS n FROM timed GROUP BY ALL)"

STORED_ALERTS_CTE = """alerted AS (
    SELECT * REPLACE (make_timestamp(epoch_us(attack_time)) AS attack_time), epoch_us(attack_time) AS t
    FROM stored_alerts)"""

LATEST_ALERTS_CTE = f"""{STORED_ALERTS_CTE}, latest AS (
    FROM alerted QUALIFY row_number() OVER (PARTITION BY t, ip_address ORDER BY alert_id DESC) = 1)"""

ARCHIVE_LINES_CTE = f"""lines AS (
    SELECT line_id, file_name, line_no, {stripped("line")} AS line FROM access_lines)"""

# DuckDB cannot substitute U+FFFD while decoding, so bytes that are never valid in UTF-8 are replaced first.
TOPIC_LINES_CTE = r"""lines AS (
    SELECT partition_id, msg_offset, make_timestamp(epoch_us(broker_time)) AS broker_time, payload,
        decode(regexp_replace(payload::VARCHAR, '\\x(C[01]|F[5-9A-F])', '\\xEF\\xBF\\xBD', 'g')::BLOB, 'replace')
            AS line
    FROM topic_messages WHERE payload IS NOT NULL)"""

_TOKEN = r"[^\t-\r ]+"
LOG_LINE_PATTERN = (
    rf"^({_TOKEN}) {_TOKEN} {_TOKEN} \[([^\]]+)\] "
    r'"([A-Z]+) ([^ "]+) (HTTP/[0-9.]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"'
)

# Requires the `lines` CTE and defines `parsed` and `clean`.
CLEAN_LINES_CTE = rf"""parsed AS (
    SELECT *, unnest(regexp_extract(line, '{LOG_LINE_PATTERN}', ['client', 'time_text', 'http_method', 'target',
        'protocol', 'status_text', 'size_text', 'referer', 'user_agent']))
    FROM lines),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(time_text,
            '\d\d/[A-Za-z]{{3}}/\d{{4}}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d\d[0-5]\d')
        AND time_text[23:26] <= '1800' AND time_text[8:11] <> '0000'
        THEN epoch_us(try_strptime(time_text[1:20], '%d/%b/%Y:%H:%M:%S'))
            - if(time_text[22] = '-', -1, 1) * (time_text[23:24]::BIGINT * 60 + time_text[25:26]::BIGINT) * 60000000
        END AS t
    FROM parsed WHERE client <> ''),
clean AS (
    SELECT *, client AS ip_address, make_timestamp(t) AS request_time, split_part(target, '?', 1) AS endpoint,
        TRY_CAST(status_text AS INT) AS status_code,
        if(size_text = '-', 0, TRY_CAST(size_text AS INT)) AS response_size_bytes
    FROM dated)"""

CLEAN_ARCHIVE_CTE = f"{ARCHIVE_LINES_CTE}, {CLEAN_LINES_CTE}"
CLEAN_TOPIC_CTE = f"{TOPIC_LINES_CTE}, {CLEAN_LINES_CTE}"


def closed_window_alerts(requests: str) -> str:
    """Return SQL for the alerts that a stream of `requests` has emitted once it has caught up."""
    return f"""
    SELECT make_timestamp(w) AS attack_time, ip_address, count(*) AS request_count, 'DDoS_Attack' AS alert_type
    FROM (SELECT ip_address, {WINDOW_START} AS w FROM {requests})
    WHERE w + 10000000 <= (SELECT max(t) - 60000000 FROM {requests})
    GROUP BY w, ip_address HAVING count(*) > 100"""


# Requires the archive's `lines` and `clean` CTEs.
LINE_OUTCOMES_CTE = f"""outcomes AS (
    SELECT lines.file_name, lines.line_no, ip_address, request_time, response_size_bytes, CASE
        WHEN lines.line = '' THEN 'blank'
        WHEN clean.line_id IS NULL THEN 'unparsed'
        WHEN request_time IS NULL THEN 'bad_time'
        WHEN response_size_bytes IS NULL THEN 'bad_size'
        WHEN NOT {is_ip_address("ip_address")} THEN 'bad_address'
        WHEN http_method NOT IN {METHODS} THEN 'bad_method'
        ELSE 'valid' END AS outcome
    FROM lines LEFT JOIN clean ON lines.line_id = clean.line_id)"""
