"""Data contract validation for requests, and classification of log lines by outcome."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.addresses import is_ip_address
from logweir.functions.evaluation import evaluate_once
from logweir.functions.log_format import extract_time_text
from logweir.functions.text import decode_utf8, strip_line
from logweir.operators.parsing import parse_lines, request_columns
from logweir.operators.ranking import share_within
from logweir.schemas import REQUEST

# The HTTP methods defined in RFC 9110, plus PATCH.
STANDARD_METHODS = (
    "GET",
    "HEAD",
    "POST",
    "PUT",
    "DELETE",
    "CONNECT",
    "OPTIONS",
    "TRACE",
    "PATCH",
)


def violation_conditions(
    allowed_methods: Collection[str] = STANDARD_METHODS,
) -> dict[str, Column]:
    """Map each rule name to its violation condition. A null value violates only its `missing_` rule."""
    return {
        **{f"missing_{name}": F.col(name).isNull() for name in REQUEST.names},
        "ip_syntax": ~is_ip_address(F.col("ip_address")),
        "unknown_method": ~F.col("http_method").isin(*allowed_methods),
        "query_in_endpoint": F.col("endpoint").contains("?"),
    }


def contract_violations(
    requests: DataFrame, allowed_methods: Collection[str] = STANDARD_METHODS
) -> DataFrame:
    """Count `violations` per `rule` in a single scan. A request can violate multiple rules."""
    rules = violation_conditions(allowed_methods)
    counts = requests.agg(
        *[F.count_if(is_violated).alias(rule) for rule, is_violated in rules.items()]
    )
    return counts.unpivot([], list(rules), "rule", "violations")


def classify_lines(
    lines: DataFrame, allowed_methods: Collection[str] = STANDARD_METHODS
) -> DataFrame:
    """Add the parsed request columns and an `outcome` to each line: 'valid', or the first failed check."""
    rules = violation_conditions(allowed_methods)
    outcome = (
        F.when(
            ~F.col("matched"),
            F.when(strip_line(F.col("line")) == "", "blank").otherwise("unparsed"),
        )
        .when(rules["missing_request_time"], "bad_time")
        .when(rules["missing_response_size_bytes"], "bad_size")
        .when(rules["ip_syntax"], "bad_address")
        .when(rules["unknown_method"], "bad_method")
        .otherwise("valid")
    )
    parsed = parse_lines(
        lines.withColumns(
            {"as_written": F.col("line"), "line": strip_line(F.col("line"))}
        )
    )
    typed = parsed.withColumnRenamed("as_written", "line").select(
        *lines.columns, "matched", *request_columns()
    )
    return typed.withColumn("outcome", evaluate_once(outcome)).drop("matched")


def loss_by_cause(lines: DataFrame) -> DataFrame:
    """Report the line count, first line number and share of the file's lines per file and outcome."""
    outcome_counts = (
        classify_lines(lines)
        .groupBy("file_name", "outcome")
        .agg(F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )
    return outcome_counts.withColumn("share", share_within("line_count", "file_name"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages that cannot be parsed as requests, with a rejection `reason`.

    The reason is 'no_payload', 'blank', 'undecodable', 'padded' (the line would parse once stripped), or
    otherwise 'unparsed'.
    """
    payload = F.col("payload")
    stripped = F.col("stripped")
    rejected = messages.filter(
        payload.isNull() | (extract_time_text(decode_utf8(payload)) == "")
    )
    reason = (
        F.when(payload.isNull(), "no_payload")
        .when(stripped == "", "blank")
        .when(~F.is_valid_utf8(payload.cast("string")), "undecodable")
        .when(extract_time_text(stripped) != "", "padded")
        .otherwise("unparsed")
    )
    classified = rejected.withColumn(
        "stripped", strip_line(decode_utf8(payload))
    ).withColumn("reason", reason)
    return classified.drop("stripped")
