"""Parse raw log lines and messages into typed request rows, for both batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.evaluation import evaluate_once
from logweir.functions.http import strip_query
from logweir.functions.log_format import (
    extract_after_time,
    extract_time_text,
    parse_log_time,
    size_to_int,
    status_to_int,
)
from logweir.functions.text import decode_utf8, strip_line


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Trim `line` and drop blank lines."""
    return lines.withColumn("line", evaluate_once(strip_line(F.col("line")))).filter(
        F.col("line") != ""
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Replace `payload` with its decoded, untrimmed text as `line`. Null payloads are dropped."""
    decoded = messages.filter(F.col("payload").isNotNull()).withColumn(
        "line", decode_utf8(F.col("payload"))
    )
    return decoded.drop("payload")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` with `matched` and nine string fields, all empty if it does not match the log format.

    The pattern is matched once per line, not once per field. Fields are then extracted from matching
    lines by delimiter, and only if they are used downstream.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    line = F.col("line")
    time_text = F.col("time_text")
    matched = time_text != ""
    tokenized = (
        lines.withColumn("time_text", evaluate_once(extract_time_text(line)))
        .withColumn(
            "quoted",
            F.when(matched, F.split(extract_after_time(line, time_text), '"', 6)),
        )
        .withColumn(
            "words", F.split(F.concat(F.get("quoted", 0), F.get("quoted", 1)), " ")
        )
    )
    fields = {
        "client": F.when(matched, F.substring_index(line, " ", 1)),
        "time_text": time_text,
        "http_method": F.get("words", 0),
        "target": F.get("words", 1),
        "protocol": F.get("words", 2),
        "status_text": F.get("words", 3),
        "size_text": F.get("words", 4),
        "referer": F.get("quoted", 2),
        "user_agent": F.get("quoted", 4),
    }
    field_cols = [
        F.coalesce(value, F.lit("")).alias(name) for name, value in fields.items()
    ]
    return tokenized.select(*passthrough_cols, matched.alias("matched"), *field_cols)


def request_columns() -> list[Column]:
    """Return the nine typed columns to select from `parse_lines`. Invalid timestamps and sizes become null."""
    return [
        F.col("client").alias("ip_address"),
        evaluate_once(parse_log_time(F.col("time_text"))).alias("request_time"),
        F.col("http_method"),
        strip_query(F.col("target")).alias("endpoint"),
        F.col("protocol"),
        status_to_int(F.col("status_text")).alias("status_code"),
        size_to_int(F.col("size_text")).alias("response_size_bytes"),
        F.col("referer"),
        F.col("user_agent"),
    ]


def to_requests(lines: DataFrame) -> DataFrame:
    """Return one request per `line` that matches the log format without trimming. Other columns pass through."""
    passthrough_cols = [name for name in lines.columns if name != "line"]
    return (
        parse_lines(lines)
        .filter("matched")
        .select(*passthrough_cols, *request_columns())
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Trim log file lines and parse them into requests."""
    return to_requests(normalize_lines(lines))


def clean_messages(messages: DataFrame) -> DataFrame:
    """Decode topic messages and parse them into requests."""
    return to_requests(decode_messages(messages))
