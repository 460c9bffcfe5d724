"""Filter rows by status, time range, field values, subnet and search terms."""

import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.frames import filter_not_null
from logweir.functions.addresses import in_subnets
from logweir.functions.evaluation import evaluate_once
from logweir.functions.http import FIRST_ERROR_STATUS, is_error
from logweir.functions.text import words
from logweir.functions.times import TimeRange, timestamp_literal, utc_date

# Conditions by field name, as a mapping or as pairs.
FieldValues = (
    Mapping[str, Collection | str | int] | Iterable[tuple[str, Collection | str | int]]
)
FieldRanges = (
    Mapping[str, Sequence[float | None]] | Iterable[tuple[str, Sequence[float | None]]]
)


@dataclass(frozen=True)
class RequestFilter:
    """Match requests on all `filter_fields` conditions, any of the `subnets` and any of the user agent `words`."""

    equals: FieldValues = ()
    ranges: FieldRanges = ()
    subnets: Sequence[str] | None = None
    words: Sequence[str] | None = None

    def apply(self, requests: DataFrame) -> DataFrame:
        """Return the requests that match this filter."""
        filtered_df = filter_fields(requests, self.equals, self.ranges)
        if self.subnets is not None:
            filtered_df = filter_addresses(filtered_df, self.subnets)
        return (
            filtered_df
            if self.words is None
            else filtered_df.filter(_has_any_word(F.col("user_agent"), self.words))
        )


def only_errors(requests: DataFrame, min_status: int = FIRST_ERROR_STATUS) -> DataFrame:
    """Return the requests with a status code of at least `min_status`."""
    return requests.filter(is_error(min_status))


def in_time_range(df: DataFrame, time_column: str, period: TimeRange) -> DataFrame:
    """Return the rows within `period`, with partition pruning for tables partitioned by `event_date`."""
    filtered_df = df.filter(period.contains(F.col(time_column)))
    if "event_date" not in df.columns:
        return filtered_df
    return filtered_df.filter(
        F.col("event_date").between(
            utc_date(timestamp_literal(period.start)),
            utc_date(timestamp_literal(period.end)),
        )
    )


def filter_fields(
    df: DataFrame, equals: FieldValues = (), ranges: FieldRanges = ()
) -> DataFrame:
    """Return the rows that match every condition. Rows with a null in a filtered field are excluded.

    `equals` maps a field to one or more exact values. `ranges` maps a field to inclusive lower and
    upper bounds; None leaves that side unbounded.
    """
    for name, allowed_values in dict(equals).items():
        df = df.filter(
            F.col(name).isin(
                [allowed_values]
                if isinstance(allowed_values, (str, int))
                else list(allowed_values)
            )
        )
    for name, (lower_bound, upper_bound) in dict(ranges).items():
        df = filter_not_null(df, name)
        if lower_bound is not None:
            df = df.filter(F.col(name) >= lower_bound)
        if upper_bound is not None:
            df = df.filter(F.col(name) <= upper_bound)
    return df


def filter_addresses(df: DataFrame, subnets: Iterable[str]) -> DataFrame:
    """Return the rows whose `ip_address` matches any of the given addresses or IPv4 ranges."""
    return df.filter(in_subnets(F.col("ip_address"), subnets))


def search_words(
    df: DataFrame, terms: Iterable[str], column: str = "user_agent"
) -> DataFrame:
    """Return rows where `column` has a case-insensitive whole-word match for any of `terms`, adding `terms_matched`."""
    is_candidate, match_count = _word_search(F.col(column), terms)
    return (
        df.filter(is_candidate)
        .withColumn("terms_matched", evaluate_once(match_count))
        .filter(F.col("terms_matched") > 0)
    )


def _has_any_word(text: Column, terms: Iterable[str]) -> Column:
    is_candidate, match_count = _word_search(text, terms)
    return is_candidate & (match_count > 0)


def _word_search(text: Column, terms: Iterable[str]) -> tuple[Column, Column]:
    """Return a cheap substring prefilter that rejects most rows, and the number of `terms` matched as whole words."""
    normalized_terms = sorted({term.lower() for term in terms})
    if not normalized_terms:
        raise ValueError("give at least one search term")
    text = F.lower(text)
    is_candidate = reduce(
        operator.or_, [text.contains(term) for term in normalized_terms]
    )
    return is_candidate, F.size(F.array_intersect(F.lit(normalized_terms), words(text)))
