"""Regex patterns and field parsers for the Combined Log Format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a Combined Log Format line. Capture groups: client, timestamp, method, target, protocol, status,
# size, referer and user agent. Anything after the user agent is ignored.
COMBINED_LOG_PATTERN = r'^(\S+) \S+ \S+ \[([^\]]+)\] "([A-Z]+) ([^ "]+) (HTTP/[0-9.]+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"'

# Datetime format and strict validation regex for the bracketed timestamp.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
LOG_TIME_PATTERN = r"^\d\d/[A-Za-z]{3}/(?!0000)\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\z"


def extract_time_text(line: Column) -> Column:
    """Extract the raw timestamp, or an empty string if the line does not match the log format."""
    return F.regexp_extract(line, COMBINED_LOG_PATTERN, 2)


def extract_after_time(line: Column, time_text: Column) -> Column:
    """Extract the part of a valid line after its timestamp, where double quotes occur only as field delimiters."""
    byte_offset = (
        F.octet_length(F.substring_index(line, " ", 3))
        + len(" [")
        + F.octet_length(time_text)
        + len('] "')
    )
    return F.substr(line.cast("binary"), byte_offset + 1).cast("string")


def parse_log_time(text: Column) -> Column:
    """Parse a log timestamp; return null if it is malformed, out of range or has a UTC offset over 18 hours."""
    return F.when(
        text.rlike(LOG_TIME_PATTERN), F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))
    )


def status_to_int(text: Column) -> Column:
    """Cast the status code to an integer. There is no range check, so 000 and 999 are accepted."""
    return F.when(text != "", text.try_cast("int"))


def size_to_int(text: Column) -> Column:
    """Cast the response size to an integer, returning 0 for '-' and null on 32-bit overflow."""
    return F.when(text == "-", 0).when(text != "", text.try_cast("int"))
