"""Preference pairs for DPO-style training: one shared prompt and two completions with loss masks."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.frames import split_by_hash
from logweir.llm.arrays import sizes_to_offsets, iter_slices
from logweir.llm.shuffles import materialize_sorted, salted_join
from logweir.operators.running import with_running_sum
from logweir.sources.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
UNKNOWN_ROLE = "unknown"
SIDES = ("chosen", "rejected")
PARTS = ("prompt", *SIDES)
TURNS_PER_BATCH = 2048


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders a turn as `start`, its role, a newline, its text, `end` and a newline.

    `start` and `end` are special tokens with the first two ids after the vocabulary. Inside a message they are
    encoded as ordinary text, so a message cannot inject a turn boundary into the token ids.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        start = F.lit(self.start)
        end = F.lit(self.end + "\n")
        return F.array_join(
            F.transform(
                turns, lambda t: F.concat(start, t["role"], F.lit("\n"), t["text"], end)
            ),
            "",
        )


def format_turns(
    turns: DataFrame,
    vocabulary_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    row_turns: int = 1024,
) -> DataFrame:
    """Like `format_preferences`, but take the turn rows of `collect_pairs` and support pairs of any length.

    Each output row covers up to `row_turns` turns from its zero-based `first_turn`, so most pairs fit in one row.
    Longer pairs span several rows, so no task has to hold a whole pair. Concatenating their texts, ids and masks
    in order reconstructs the pair, and every row carries the pair-level `shared_turns` and `status`.
    Nulls, ties and duplicates are handled as in `collect_pairs`. Empty input returns no rows.
    """
    if row_turns < 1:
        raise ValueError("a row must hold at least one turn")
    valid_turns = _valid_pair_turns(turns).withColumn("tag", F.xxhash64("pair_id"))
    oversized_keys = materialize(
        valid_turns.groupBy("tag", "side").count().filter(F.col("count") > row_turns)
    )
    if oversized_keys.isEmpty():
        return _render_segments(
            _to_single_segments(collect_pairs(valid_turns), template),
            vocabulary_path,
            template,
        )
    oversized, regular = split_by_hash(valid_turns, oversized_keys, "tag")
    segments = _to_single_segments(collect_pairs(regular), template).unionByName(
        _split_into_segments(oversized, row_turns, template)
    )
    return _render_segments(segments, vocabulary_path, template)


def collect_pairs(turns: DataFrame) -> DataFrame:
    """Aggregate turn rows (`pair_id, side, turn, role, text`) into `pair_id, chosen, rejected`.

    `side` is 'chosen' or 'rejected'; rows with any other side or a null `pair_id` are dropped. Turns are
    deduplicated and ordered by `turn`, nulls last, then by role and text. Other columns are ignored.
    Each pair becomes one row, so use `format_turns` when pair length is unbounded.
    """
    return _collect_turns(_valid_pair_turns(turns), "pair_id")


def format_preferences(
    pairs: DataFrame,
    vocabulary_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Split each pair (`pair_id`, and `chosen, rejected` as arrays of `role, text`) into a prompt and completions.

    Returns one row per input row, including duplicates, without a shuffle:

    - `pair_id`, and `shared_turns`, the length of the longest common prefix of whole turns.
    - `status`: 'identical' if the conversations are equal, 'no_reply' if a completion has no turn from a
      trained role, otherwise 'ok'. Only 'ok' pairs express a preference.
    - `prompt, chosen, rejected` as text, and `prompt_ids, chosen_ids, rejected_ids` as tokens. The prompt
      followed by a completion is the whole conversation, in text and in tokens. Nothing is truncated.
    - `chosen_mask, rejected_mask`: loss masks, true for the text and end tokens of trained roles.

    A null conversation or text is treated as empty and a null role as 'unknown'. Other columns are
    ignored. `vocabulary_path` is a file of BPE ranks, by default the multilingual one in `TOKENIZER_DIR`.
    """
    return _render_segments(
        _to_single_segments(pairs, template), vocabulary_path, template
    ).drop("first_turn")


def _valid_pair_turns(turns: DataFrame) -> DataFrame:
    df = turns.select("pair_id", "side", "turn", "role", "text")
    return df.filter(F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES))


def _turn_order() -> Column:
    return F.struct(F.isnull("turn"), "turn", "role", "text")


def _collect_turns(turns: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by `keys` and collect each side's distinct turns into a sorted array."""

    def collect_side(side: str) -> Column:
        sorted_turns = F.sort_array(
            F.collect_set(F.when(F.col("side") == side, _turn_order()))
        )
        return F.transform(
            sorted_turns,
            lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")),
        ).alias(side)

    return turns.groupBy(*keys).agg(*map(collect_side, SIDES))


def _to_single_segments(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    """Convert each pair to a single segment annotated with turn positions."""
    return _with_turn_positions(
        pairs.select("pair_id", F.lit(0).cast("long").alias("first_turn"), *SIDES),
        template,
    )


def _split_into_segments(
    turns: DataFrame, row_turns: int, template: ChatTemplate
) -> DataFrame:
    """Split pairs into segments of up to `row_turns` turns, each annotated with pair-level turn positions."""
    sorted_turns = materialize_sorted(
        turns.distinct(), "pair_id", "side", _turn_order()
    ).withColumn("one", F.lit(1))
    numbered = with_running_sum(
        sorted_turns,
        "count",
        "one",
        order="place",
        block=F.col("stretch"),
        keys=["pair_id", "side"],
    )
    position = F.col("count") - 1
    grouped = _collect_turns(
        numbered, "pair_id", (position - position % row_turns).alias("first_turn")
    )
    segments = materialize(_with_turn_positions(grouped, template))
    max_exprs = [
        F.max(name).alias(name) for name in ("turns", "chosen_reply", "rejected_reply")
    ]
    pair_stats = segments.groupBy("pair_id").agg(
        F.min("fork").alias("fork"), *max_exprs
    )
    return salted_join(
        segments.select("pair_id", "first_turn", *SIDES),
        pair_stats,
        "pair_id",
        ["first_turn"],
    )


def _with_turn_positions(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add the cumulative `turns` count and the positions of the first mismatch (`fork`) and each side's last reply."""
    first_turn = F.col("first_turn")

    def last_reply_position(side: str) -> Column:
        reply_indices = F.transform(
            side, lambda turn, i: F.when(turn["role"].isin(*template.trained_roles), i)
        )
        return (first_turn + F.array_max(reply_indices)).alias(f"{side}_reply")

    turns_equal = F.zip_with(
        *SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    first_mismatch = first_turn + F.nullifzero(F.array_position(turns_equal, False)) - 1
    filled = segments.withColumns(
        {side: _fill_null_turns(F.col(side)) for side in SIDES}
    )
    return filled.select(
        "*",
        (first_turn + F.size("chosen")).alias("turns"),
        first_mismatch.alias("fork"),
        *map(last_reply_position, SIDES),
    )


def _render_segments(
    segments: DataFrame, vocabulary_path: str | None, template: ChatTemplate
) -> DataFrame:
    """Split annotated segments at their pair's first mismatch, then render and tokenize each part."""
    bpe_ranks = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()
    first_mismatch = F.col("fork")
    shared_turns = F.coalesce("fork", "turns")
    prompt_len = F.greatest(
        F.least(shared_turns - F.col("first_turn"), F.size("chosen")), F.lit(0)
    ).cast("int")
    parts = {"prompt": F.slice("chosen", 1, prompt_len)} | {
        side: F.slice(side, prompt_len + 1, F.size(side)) for side in SIDES
    }
    tokenized = segments.withColumns(parts).withColumn(
        "ids", _make_tokenizer(bpe_ranks, template.trained_roles)(F.struct(*PARTS))
    )
    both_have_reply = (F.col("chosen_reply") >= first_mismatch) & (
        F.col("rejected_reply") >= first_mismatch
    )
    status = (
        F.when(first_mismatch.isNull(), "identical")
        .when(both_have_reply, "ok")
        .otherwise("no_reply")
    )
    summary_cols = shared_turns.alias("shared_turns"), status.alias("status")
    text_cols = [template.render(F.col(part)).alias(part) for part in PARTS]
    return tokenized.select(
        "pair_id", "first_turn", *summary_cols, *text_cols, "ids.*"
    ).drop("prompt_mask")


def _fill_null_turns(turns: Column) -> Column:
    def fill_defaults(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(UNKNOWN_ROLE))
        text = F.coalesce(turn["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.coalesce(F.transform(turns, fill_defaults), F.array())


def _make_tokenizer(bpe_ranks: bytes, trained_roles: tuple[str, ...]):
    """Build an Arrow UDF that maps a struct of `PARTS` to each part's token ids and loss mask."""

    @F.arrow_udf(
        ", ".join(
            f"{part}_ids array<int>, {part}_mask array<boolean>" for part in PARTS
        )
    )
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, bpe_ranks.splitlines())
        }
        encoding = tiktoken.Encoding(
            "chat", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
        )
        field_names = [
            f"{part}_{suffix}" for part in PARTS for suffix in ("ids", "mask")
        ]
        for batch in batches:
            turn_counts = sum(
                part.value_lengths().to_numpy() for part in batch.flatten()
            )
            for chunk in iter_slices(turn_counts, TURNS_PER_BATCH):
                parts = batch[chunk].flatten()
                columns = [
                    column
                    for part in parts
                    for column in _encode(part, encoding, trained_roles)
                ]
                yield pa.StructArray.from_arrays(columns, field_names)

    return tokenize


def _encode(
    conversations: pa.ListArray,
    encoding: tiktoken.Encoding,
    trained_roles: tuple[str, ...],
) -> tuple[pa.ListArray, pa.ListArray]:
    start_id = encoding.n_vocab
    end_id = encoding.n_vocab + 1
    newline_ids = encoding.encode_ordinary("\n")
    ids, mask, sizes = [], bytearray(), []
    for turns in conversations.to_pylist():
        start_offset = len(ids)
        for turn in turns:
            header = [start_id, *encoding.encode_ordinary(turn["role"]), *newline_ids]
            body = [*encoding.encode_ordinary(turn["text"]), end_id]
            ids += header + body + newline_ids
            mask += (
                bytes(len(header))
                + bytes([turn["role"] in trained_roles]) * len(body)
                + bytes(len(newline_ids))
            )
        sizes.append(len(ids) - start_offset)
    offsets = sizes_to_offsets(sizes).astype(np.int32)
    return (
        pa.ListArray.from_arrays(offsets, np.array(ids, np.int32)),
        pa.ListArray.from_arrays(offsets, np.frombuffer(mask, bool)),
    )
