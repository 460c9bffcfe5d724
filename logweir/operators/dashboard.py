"""Compute all twelve dashboard panels for a time range with a single scan of each table.

Every panel row is a cell: `panel`, a key in either `number` or `text`, and `amount`. Numeric keys are only
cast to strings at the end, so that status code ties are broken numerically and bucket gaps can be filled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import get_latest_time, create_single_row_df
from logweir.functions.http import byte_count, error_count, request_count
from logweir.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    TimeRange,
    floor_to,
    format_utc,
)
from logweir.operators.filters import RequestFilter, in_time_range
from logweir.operators.histograms import auto_width, bucket_starts
from logweir.operators.panels import TOP_METHODS, TOP_ROWS

COUNTS = ("total_requests", "alert_count")
SERIES = (
    "traffic_over_time",
    "bandwidth_over_time",
    "errors_over_time",
    "alerts_over_time",
)
LIVE_SECONDS = 15 * MINUTE


def dashboard(requests: DataFrame, alerts: DataFrame, period: TimeRange) -> DataFrame:
    """Return `panel, item, amount` rows for all panels, using the requests and alerts within `period`.

    The bucket width is derived from `period`. Each series spans its own first to last non-empty bucket.
    To drill down, filter `requests` first.
    """
    width = auto_width(period)
    zero_counts = create_single_row_df(
        requests.sparkSession,
        panel=F.explode(F.lit(list(COUNTS))),
        text="all",
        amount=0,
    )
    cells = (
        _request_cells(in_time_range(requests, "request_time", period), width)
        .unionByName(_alert_cells(in_time_range(alerts, "attack_time", period), width))
        .unionByName(zero_counts, allowMissingColumns=True)
    )
    visible_cells = _select_visible_cells(cells, len(bucket_starts(period, width)))
    item = F.when(
        F.col("panel").isin(*SERIES), format_utc(F.timestamp_seconds("number"))
    ).otherwise(F.coalesce("text", F.col("number").cast("string")))
    return (
        _with_gaps_filled(visible_cells, width)
        .groupBy("panel", item.alias("item"))
        .agg(F.sum("amount").alias("amount"))
    )


def live_dashboard(
    requests: DataFrame,
    alerts: DataFrame,
    seconds: int = LIVE_SECONDS,
    wanted: RequestFilter = RequestFilter(),
) -> DataFrame:
    """Return the dashboard for the `seconds` ending at the latest unfiltered request, independent of wall-clock time."""
    latest_time = get_latest_time(requests, "request_time")
    if latest_time is None:
        return dashboard(requests.limit(0), alerts.limit(0), TimeRange(0, 0))
    return dashboard(
        wanted.apply(requests),
        alerts,
        TimeRange(latest_time - seconds * MICROS_PER_SECOND, latest_time),
    )


def _request_cells(requests: DataFrame, width: int) -> DataFrame:
    """Build the nine request panels. Low-cardinality keys share a grouping set, so only four sets are needed."""
    low_cardinality_keys = ["bucket", "status_code", "http_method"]
    high_cardinality_keys = ["endpoint", "ip_address", "referer"]
    totals = (
        requests.withColumn("bucket", floor_to(F.unix_seconds("request_time"), width))
        .groupingSets(
            [low_cardinality_keys, *[[key] for key in high_cardinality_keys]],
            *low_cardinality_keys,
            *high_cardinality_keys
        )
        .agg(request_count(), error_count(), byte_count())
    )
    bucket = F.col("bucket")
    cells = _explode_cells(
        totals,
        _make_cell(
            "total_requests", "requests", text=F.when(bucket.isNotNull(), "all")
        ),
        _make_cell("traffic_over_time", "requests", number=bucket),
        _make_cell("bandwidth_over_time", "bytes", number=bucket),
        _make_cell(
            "errors_over_time", "errors", number=F.when(F.col("errors") > 0, bucket)
        ),
        _make_cell("status_distribution", "requests", number=F.col("status_code")),
        _make_cell("top_endpoints", "requests", text=F.col("endpoint")),
        _make_cell("top_clients", "requests", text=F.col("ip_address")),
        _make_cell("method_distribution", "requests", text=F.col("http_method")),
        _make_cell("top_referrers", "requests", text=F.col("referer")),
    )
    return cells.groupBy("panel", "number", "text").agg(F.sum("amount").alias("amount"))


def _alert_cells(alerts: DataFrame, width: int) -> DataFrame:
    totals = (
        alerts.withColumn("bucket", floor_to(F.unix_seconds("attack_time"), width))
        .groupingSets([["bucket"], ["ip_address"]], "bucket", "ip_address")
        .agg(F.count("*").alias("alerts"), F.sum("request_count").alias("requests"))
    )
    bucket = F.col("bucket")
    return _explode_cells(
        totals,
        _make_cell("alert_count", "alerts", text=F.when(bucket.isNotNull(), "all")),
        _make_cell("alerts_over_time", "alerts", number=bucket),
        _make_cell("top_attackers", "requests", text=F.col("ip_address")),
    )


def _make_cell(
    panel: str,
    amount_column: str,
    number: Column | None = None,
    text: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(panel).alias("panel"),
        F.lit(number).cast("long").alias("number"),
        F.lit(text).cast("string").alias("text"),
        F.col(amount_column).alias("amount"),
    )


def _explode_cells(totals: DataFrame, *cells: Column) -> DataFrame:
    """Explode cells into rows, dropping those whose key is null, as it is for columns outside the row's grouping set."""
    return totals.select(F.inline(F.array(*cells))).filter(
        F.col("number").isNotNull() | F.col("text").isNotNull()
    )


def _select_visible_cells(cells: DataFrame, num_buckets: int) -> DataFrame:
    """Keep the top N rows of ranking panels and all rows of other panels (at most `num_buckets` + 1 each)."""
    rank = F.row_number().over(
        Window.partitionBy("panel").orderBy(F.desc("amount"), "number", "text")
    )
    # A constant rank limit lets each task drop excess rows before the shuffle.
    ranked_cells = cells.withColumn("place", rank).filter(
        F.col("place") <= max(num_buckets + 1, TOP_ROWS)
    )
    row_limit = F.when(F.col("panel") == "method_distribution", TOP_METHODS).otherwise(
        TOP_ROWS
    )
    return ranked_cells.filter(
        F.col("panel").isin(*COUNTS, *SERIES) | (F.col("place") <= row_limit)
    )


def _with_gaps_filled(cells: DataFrame, width: int) -> DataFrame:
    next_bucket = F.lead("number").over(Window.partitionBy("panel").orderBy("number"))
    number = F.col("number")
    bucket_range = F.when(
        F.col("panel").isin(*SERIES) & F.col("following").isNotNull(),
        F.sequence(number, F.col("following") - width, F.lit(width).cast("long")),
    ).otherwise(F.array(number))
    exploded_cells = cells.withColumn("following", next_bucket).select(
        "panel", "text", "amount", F.posexplode(bucket_range).alias("step", "number")
    )
    return exploded_cells.withColumn(
        "amount", F.when(F.col("step") == 0, F.col("amount")).otherwise(0)
    )
