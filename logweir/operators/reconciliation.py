"""Source-to-sink reconciliation: overall, per hour and per request.

Both sides are unioned and counted in one aggregation, which accounts for duplicates and avoids join skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.frames import filter_not_null
from logweir.functions.http import strip_query
from logweir.functions.text import get_tab_field, join_tab_fields
from logweir.functions.times import HOUR, bucket_start, parse_utc_second
from logweir.session import unless_set
from logweir.sources.scratch import materialize

REQUEST_KEY = ("ip_address", "request_time", "http_method", "endpoint", "status_code")
_KEY_TEXTS = ("ip_address", "http_method", "endpoint")
# Request keys are mostly unique, so a task holds a count for nearly every input row. Larger partitions would spill.
_SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


def compare_counts(source: DataFrame, sink: DataFrame, *keys: str) -> DataFrame:
    """Return `source_rows, sink_rows, loss, verdict` for each value of `keys` on either side, including nulls."""
    combined = source.select(*keys, F.lit(True).alias("in_source")).unionByName(
        sink.select(*keys, F.lit(False).alias("in_source"))
    )
    counts = combined.groupBy(*keys).agg(
        F.count_if("in_source").alias("source_rows"),
        F.count_if(~F.col("in_source")).alias("sink_rows"),
    )
    loss = F.col("source_rows") - F.col("sink_rows")
    verdict = F.when(loss == 0, "no_loss").when(loss > 0, "loss").otherwise("surplus")
    return counts.withColumns({"loss": loss, "verdict": verdict})


def reconcile_totals(source: DataFrame, sink: DataFrame) -> DataFrame:
    """Return one row comparing the source and sink row counts. Missing rows and duplicates can cancel out."""
    percent = F.try_divide(
        F.col("loss").cast("decimal(18,0)") * 100,
        F.col("source_rows").cast("decimal(18,0)"),
    )
    loss_pct = F.coalesce(F.round(percent, 4).cast("double"), F.lit(0.0)).alias(
        "loss_pct"
    )
    return compare_counts(source, sink).select(
        "source_rows", "sink_rows", "loss", loss_pct, "verdict"
    )


def reconcile_by_hour(csv_lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare row counts per UTC hour. The second CSV field is the timestamp; other fields are not validated."""
    times = csv_lines.select(F.get(F.split("line", ",", 3), 1).alias("time"))
    source = times.select(parse_utc_second(F.col("time")).alias("request_time"))
    hour = bucket_start("request_time", HOUR).alias("hour_start")
    return compare_counts(source.select(hour), requests.select(hour), "hour_start")


def reconcile_requests(records: DataFrame, stored: DataFrame) -> tuple[DataFrame, int]:
    """Return the requests whose counts differ between the CSV `records` and `stored`, and the invalid record count.

    Invalid records are grouped under a null key, so a single pass produces both results.
    """
    counts = _compare_request_counts(
        _parse_request_keys(records), filter_not_null(stored, *REQUEST_KEY)
    )
    with unless_set(stored.sparkSession, _SMALL_PARTITION_CONF):
        differences = materialize(counts.filter(F.col("loss") != 0).drop("loss"))
    invalid_count = (
        differences.filter(F.col("ip_address").isNull())
        .agg(F.sum("source_rows"))
        .first()[0]
    )
    return filter_not_null(differences, "ip_address"), invalid_count or 0


def _compare_request_counts(source: DataFrame, sink: DataFrame) -> DataFrame:
    """Run `compare_counts` by `REQUEST_KEY`. A row's key columns must be all non-null or all null.

    Nearly every row is shuffled, and each string column adds an offset, a length and padding. The three
    string columns are therefore concatenated to reduce shuffle size.
    """
    packed_key = (
        join_tab_fields(*map(F.col, _KEY_TEXTS)).alias("texts"),
        "request_time",
        "status_code",
    )
    source = source.select(*packed_key)
    sink = sink.select(*packed_key)
    unpacked_cols = {
        name: get_tab_field(F.col("texts"), position)
        for position, name in enumerate(_KEY_TEXTS, 1)
    }
    counts = compare_counts(source, sink, *source.columns).withColumns(unpacked_cols)
    return counts.select(*REQUEST_KEY, "source_rows", "sink_rows", "loss", "verdict")


def _parse_request_keys(records: DataFrame) -> DataFrame:
    """Parse each record's request key, which is all null unless the record has five valid, non-empty fields."""
    is_valid = (
        F.col("malformed").isNull()
        & (
            F.least(
                *[
                    F.coalesce(F.octet_length(name), F.lit(0))
                    for name in ("ip", "method", "target")
                ]
            )
            > 0
        )
        & F.col("request_time").isNotNull()
        & F.col("status").rlike(r"^\d{1,3}\z")
    )
    key = F.struct(
        F.col("ip").alias("ip_address"),
        "request_time",
        F.col("method").alias("http_method"),
        strip_query(F.col("target")).alias("endpoint"),
        F.col("status").try_cast("int").alias("status_code"),
    )
    timestamped = records.withColumn("request_time", parse_utc_second(F.col("time")))
    return timestamped.select(F.when(is_valid, key).alias("key")).select("key.*")
