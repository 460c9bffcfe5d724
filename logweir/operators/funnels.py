"""Funnel analysis: how far each session gets through a sequence of steps, such as from product page to order.

Each session segment is summarized by a transition array (`moves`) that maps every possible entry step to
an exit step. Transitions compose, so segments are computed independently and an unbounded session,
such as a gateway's, does not overload a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import filter_not_null
from logweir.functions.http import is_success
from logweir.functions.times import DAY, bucket_start, utc_date
from logweir.operators.sessions import SESSION_GAP_SECONDS, merge_spans

FIRST_STEP = "visit"


def checkout_steps() -> dict[str, Column]:
    """Return the checkout funnel steps, each mapped to the condition a request must match."""
    endpoint = F.col("endpoint")
    return {
        "product": endpoint.startswith("/product/"),
        "cart": endpoint == "/cart",
        "checkout": endpoint == "/checkout",
        "order": endpoint == "/order/done",
    }


def funnel(
    requests: DataFrame,
    steps: Mapping[str, Column],
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Count the sessions reaching each step by start date, with the conversion rate from the previous step.

    Every session starts at step 0. It reaches a later step if successful requests match all steps up to it
    in order, regardless of any requests in between. Timestamp ties are broken by `record_id`.
    """
    if not steps or gap_seconds <= 0:
        raise ValueError(
            "a funnel needs a step, and the gap must be a positive number of seconds"
        )
    sorted_transitions = F.sort_array(F.collect_list(F.struct("start", "moves")))[
        "moves"
    ]
    identity_transitions = F.sequence(F.lit(0), F.lit(len(steps))).cast("array<int>")
    composed_transitions = F.aggregate(
        sorted_transitions, identity_transitions, _compose_transitions
    )
    segments = _session_segments(requests, list(steps.values()), gap_seconds)
    sessions = merge_spans(
        segments, "ip_address", gap_seconds, [composed_transitions.alias("moves")]
    )
    step_counts = F.array(
        *[F.count_if(F.get("moves", 0) >= step) for step in range(len(steps) + 1)]
    )
    daily_counts = sessions.groupBy(utc_date("start").alias("event_date")).agg(
        step_counts.alias("reached")
    )
    return daily_counts.select(
        "event_date", "reached", F.posexplode("reached").alias("step", "sessions")
    ).select(
        "event_date",
        "step",
        F.get(F.lit([FIRST_STEP, *steps]), "step").alias("step_name"),
        "sessions",
        F.try_divide("sessions", F.get("reached", F.col("step") - 1)).alias(
            "conversion"
        ),
    )


def _compose_transitions(so_far: Column, moves: Column) -> Column:
    return F.transform(so_far, lambda step: F.get(moves, step))


def _session_segments(
    requests: DataFrame, conditions: Sequence[Column], gap_seconds: int
) -> DataFrame:
    """Return `ip_address, start, end, moves` per segment. Each spans at most `gap_seconds`, so it lies in one session."""
    step = F.when(
        is_success(),
        F.coalesce(
            *[F.when(condition, index) for index, condition in enumerate(conditions, 1)]
        ),
    )
    slot = F.greatest(
        bucket_start("request_time", gap_seconds), bucket_start("request_time", DAY)
    )
    sort_key = F.when(step.isNotNull(), F.struct("request_time", "record_id"))
    # Requests that match no step only affect the segment's start and end, so aggregate them into one row.
    events = (
        filter_not_null(requests, "ip_address", "request_time")
        .groupBy(
            "ip_address",
            slot.alias("slot"),
            step.alias("step"),
            sort_key.alias("place"),
        )
        .agg(F.min("request_time").alias("start"), F.max("request_time").alias("end"))
    )
    slot_window = Window.partitionBy("ip_address", "slot")
    num_steps = len(conditions)

    def find_first_match(entry_step: int, offset: int) -> Column:
        is_after_previous = (
            F.col("place") > F.col(f"taken_{entry_step}_{offset - 1}")
            if offset > 1
            else F.lit(True)
        )
        return F.min(
            F.when(
                (F.col("step") == entry_step + offset) & is_after_previous,
                F.col("place"),
            )
        ).over(slot_window)

    def get_exit_step(entry_step: int) -> Column:
        match_flags = (
            F.bool_or(F.isnotnull(f"taken_{entry_step}_{offset}"))
            for offset in range(1, num_steps - entry_step + 1)
        )
        return sum((flag.cast("int") for flag in match_flags), F.lit(entry_step))

    for offset in range(1, num_steps + 1):
        entry_steps = range(num_steps - offset + 1)
        events = events.withColumns(
            {
                f"taken_{entry_step}_{offset}": find_first_match(entry_step, offset)
                for entry_step in entry_steps
            }
        )
    transitions = F.array(*map(get_exit_step, range(num_steps + 1))).alias("moves")
    return events.groupBy("ip_address", "slot").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), transitions
    )
