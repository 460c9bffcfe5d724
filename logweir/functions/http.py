"""Expressions for HTTP status codes, paths, referrers and user agents, plus shared report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_ERROR_STATUS = 400
BROWSER_PREFIX = "viewer/"


def is_error(min_status: int = FIRST_ERROR_STATUS) -> Column:
    """Check whether the status is at least `min_status`. There is no upper bound, so 999 is also an error."""
    return F.col("status_code") >= min_status


def is_server_error() -> Column:
    """Check whether the status is 5xx."""
    return F.col("status_code").between(500, 599)


def is_success() -> Column:
    """Check whether the status is 2xx (success) or 3xx (redirect)."""
    return F.col("status_code").between(200, 399)


def is_auth_failure() -> Column:
    """Check whether the status is 401 (Unauthorized) or 403 (Forbidden)."""
    return F.col("status_code").isin(401, 403)


def response_bytes() -> Column:
    """Return the response size as a long, treating null as 0."""
    return F.coalesce(F.col("response_size_bytes"), F.lit(0)).cast("long")


def request_count() -> Column:
    """Count all rows, including duplicates, as `requests`."""
    return F.count("*").alias("requests")


def error_count() -> Column:
    """Count rows with a status of 400 or higher as `errors`."""
    return F.count_if(is_error()).alias("errors")


def server_error_count() -> Column:
    """Count rows with a 5xx status as `server_errors`."""
    return F.count_if(is_server_error()).alias("server_errors")


def byte_count() -> Column:
    """Sum response sizes as `bytes`, treating null as 0."""
    return F.sum(response_bytes()).alias("bytes")


def client_count() -> Column:
    """Compute the exact distinct count of IP address strings as `clients`."""
    return F.count_distinct("ip_address").alias("clients")


def sum_columns(*columns: str) -> list[Column]:
    """Build sum expressions that roll up partial aggregates, preserving their column names."""
    return [F.sum(column).alias(column) for column in columns]


def strip_query(target: Column) -> Column:
    """Strip the query string from a request target, without URL decoding or case folding."""
    return F.substring_index(target, "?", 1)


def route(endpoint: Column) -> Column:
    """Return the endpoint's path with every all-digit segment replaced by ':id'."""
    prefixed_path = F.concat(F.lit("/"), strip_query(endpoint))
    return F.substr(F.regexp_replace(prefixed_path, r"/\d++(?![^/])", "/:id"), F.lit(2))


def internal_referrer_path(referer: Column, origin: str) -> Column:
    """Extract the referrer's path if it belongs to `origin` (scheme and host); otherwise return null."""
    path = F.substr(referer, F.lit(len(origin) + 1))
    return F.when(
        referer.startswith(f"{origin}/"), F.substring_index(strip_query(path), "#", 1)
    )


def referrer_host(referer: Column) -> Column:
    """Extract the lowercase host of an HTTP(S) URL without credentials, port or 'www.'; empty if there is none."""
    authority = F.regexp_extract(referer, r"(?i)^https?://([^/?#]*)", 1)
    return F.lower(
        F.regexp_replace(
            F.substring_index(authority, "@", -1), r"(?i)^www\.|:\d*\z", ""
        )
    )


def normalize_user_agent(user_agent: Column) -> Column:
    """Trim and lowercase the user agent, replacing null with an empty string."""
    return F.lower(F.trim(F.coalesce(user_agent, F.lit(""))))


def agent_class(user_agent: Column, browser_prefix: str = BROWSER_PREFIX) -> Column:
    """Classify the output of `normalize_user_agent` as 'unknown', 'crawler', 'browser' or 'script'."""
    return (
        F.when(user_agent.isin("", "-"), "unknown")
        .when(
            user_agent.contains("bot")
            | user_agent.contains("spider")
            | user_agent.contains("crawler"),
            "crawler",
        )
        .when(user_agent.startswith(browser_prefix.lower()), "browser")
        .otherwise("script")
    )
