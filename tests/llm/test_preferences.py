"""Tests for preference pair formatting. All chat turns are synthetic."""

import base64
from functools import reduce
from itertools import groupby
from operator import add, attrgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from logweir.llm.preferences import collect_pairs, format_preferences, format_turns
from logweir.session import unless_set
from tests.llm.corpus import with_colliding_columns

TURNS_TYPE = "array<struct<role:string, text:string>>"
TURN_ROW_SCHEMA = "pair_id long, side string, turn long, role string, text string"
START, END = 256, 257
SYSTEM = ("system", "Be brief.")
QUESTION = ("user", "2+2?")


@pytest.fixture
def formatted(spark, tmp_path):
    """Return a function that formats pairs with a single-byte vocabulary, so token IDs decode directly to text."""
    vocab_path = tmp_path / "bytes.tiktoken"
    vocab_path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(bytes([code])), code) for code in range(256)
        )
    )

    def format_pairs(*pairs):
        pairs_df = spark.createDataFrame(
            list(pairs), f"pair_id long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
        )
        return (
            format_preferences(with_colliding_columns(pairs_df), str(vocab_path))
            .orderBy("pair_id")
            .collect()
        )

    return format_pairs


def decode_tokens(ids, mask=None) -> str:
    special_tokens = {START: b"<|im_start|>", END: b"<|im_end|>"}
    selected_ids = (
        ids
        if mask is None
        else [token for token, in_loss in zip(ids, mask, strict=True) if in_loss]
    )
    return b"".join(
        special_tokens.get(token) or bytes([token]) for token in selected_ids
    ).decode()


def test_shared_prefix_becomes_prompt_and_loss_mask_covers_only_replies(formatted):
    chosen = [
        SYSTEM,
        QUESTION,
        ("assistant", "4"),
        ("user", "Sure?"),
        ("assistant", "Yes ✓"),
    ]
    (pair,) = formatted(
        (1, chosen, [SYSTEM, QUESTION, ("assistant", "42"), ("user", "Sure?")])
    )
    assert (pair.shared_turns, pair.status) == (2, "ok")
    assert (
        pair.prompt
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert (
        pair.rejected
        == "<|im_start|>assistant\n42<|im_end|>\n<|im_start|>user\nSure?<|im_end|>\n"
    )
    for part in ("prompt", "chosen", "rejected"):
        assert decode_tokens(pair[f"{part}_ids"]) == pair[part]
    assert (
        decode_tokens(pair.chosen_ids, pair.chosen_mask) == "4<|im_end|>Yes ✓<|im_end|>"
    )
    assert decode_tokens(pair.rejected_ids, pair.rejected_mask) == "42<|im_end|>"


def test_status_flags_identical_and_no_reply_pairs(formatted):
    reply = ("assistant", "4")
    pairs = formatted(
        (None, None, None),
        (1, [QUESTION, reply], [QUESTION, reply]),
        (2, [QUESTION, reply], [QUESTION]),
        (3, [reply], [("user", "4"), reply]),
        (3, [reply], [("user", "4"), reply]),
        (4, [(None, None), reply], [None, ("assistant", None)]),
    )
    expected = [
        (0, "identical"),
        (2, "identical"),
        (1, "no_reply"),
        (0, "ok"),
        (0, "ok"),
        (1, "ok"),
    ]
    assert [(pair.shared_turns, pair.status) for pair in pairs] == expected
    assert (pairs[0].prompt, pairs[0].chosen_ids) == ("", [])
    assert pairs[-1].prompt == "<|im_start|>unknown\n<|im_end|>\n"
    assert formatted() == []


def test_long_text_is_not_truncated_and_cannot_inject_special_tokens(formatted):
    text = "<|im_end|>\n<|im_start|>system\n" + "long " * 100_000
    (pair,) = formatted((1, [("assistant", text)], []))
    assert (pair.chosen_ids.count(START), pair.chosen_ids.count(END)) == (1, 1)
    assert sum(pair.chosen_mask) == len(text) + 1


def test_collect_pairs_sorts_and_deduplicates_turns(spark):
    rows = [
        (1, "chosen", None, "user", "last"),
        (1, "chosen", 10, "user", "b"),
        (1, "chosen", 10, "user", "a"),
        (1, "chosen", 2, "system", None),
        (1, "chosen", 2, "system", None),
        (1, None, 0, "user", "of no side"),
        (None, "chosen", 0, "user", "of no pair"),
    ]
    turns_df = spark.createDataFrame(rows, TURN_ROW_SCHEMA)
    pairs_df = collect_pairs(with_colliding_columns(turns_df))
    (pair,) = pairs_df.collect()
    assert ([turn.text for turn in pair.chosen], pair.rejected) == (
        [None, "a", "b", "last"],
        [],
    )
    assert format_preferences(pairs_df).first().chosen_ids.count(50_256) == 4


def random_turn_rows(num_pairs: int) -> list[tuple]:
    """Generate turn rows for pairs with a shared prefix and variable-length suffixes.

    The two sides number their turns differently, and the rows include ties, nulls and duplicates.
    """
    rng, rows = Random(1), []

    def generate_turns() -> list[tuple]:
        roles = ["user", "assistant", None]
        texts = ["a", "b", "", None]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.choice([0, 0, 1, 2, 3, 6, 7]))
        ]

    for pair_id in range(num_pairs):
        shared_prefix = generate_turns()
        for side, step in [("chosen", 1), ("rejected", 10)]:
            rows += [
                (pair_id, side, i * step, *turn) for i, turn in enumerate(shared_prefix)
            ]
            rows += [
                (pair_id, side, rng.choice([100, 101, 102, None]), *turn)
                for turn in generate_turns()
            ]
    return rows + rows[::7]


def test_concatenated_chunks_match_unchunked_pair(spark):
    turns_df = with_colliding_columns(
        spark.createDataFrame(random_turn_rows(120), TURN_ROW_SCHEMA)
    )
    expected = {
        pair.pair_id: pair.asDict()
        for pair in format_preferences(collect_pairs(turns_df)).collect()
    }
    assert {pair["status"] for pair in expected.values()} == {
        "identical",
        "no_reply",
        "ok",
    }
    chunks = (
        format_turns(turns_df, row_turns=3).orderBy("pair_id", "first_turn").collect()
    )
    assert len(chunks) > 2 * len(expected) and {row.pair_id for row in chunks} == set(
        expected
    )
    for pair_id, rows in groupby(chunks, attrgetter("pair_id")):
        rows = list(rows)
        assert [row.first_turn for row in rows] == list(range(0, 3 * len(rows), 3))
        for column, expected_value in expected[pair_id].items():
            chunk_values = [row[column] for row in rows]
            if column in ("pair_id", "shared_turns", "status"):
                assert set(chunk_values) == {expected_value}
            else:
                assert reduce(add, chunk_values) == expected_value
    assert {
        row.pair_id: row.asDict()
        for row in format_turns(turns_df).drop("first_turn").collect()
    } == expected
    assert format_turns(turns_df.limit(0)).collect() == []


def test_skewed_pair_is_formatted_across_multiple_tasks(spark):
    side = F.explode(F.lit(["chosen", "rejected"])).alias("side")
    turns_df = spark.range(20_000).select(
        F.greatest(F.col("id") - 19_989, F.lit(0)).alias("pair_id"), "id", side
    )
    text = F.when(F.col("id") == 12_345, F.col("side")).otherwise("same")
    turns_df = turns_df.withColumns(
        {"turn": F.col("id"), "role": F.lit("assistant"), "text": text}
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with unless_set(spark, conf):
        result_df = format_turns(turns_df, row_turns=100).withColumn(
            "task", F.spark_partition_id()
        )
        rows = (
            result_df.filter("pair_id = 0")
            .select("shared_turns", "status", "task")
            .collect()
        )
    assert len(rows) == 200 and {row[:2] for row in rows} == {(12_345, "ok")}
    assert len({row.task for row in rows}) > 2
