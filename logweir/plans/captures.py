"""Run the stream processor on a data directory's captured topic, as a single backlog or in incremental batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from logweir.operators.floods import DEFAULT_RULE, FloodRule
from logweir.settings import Settings
from logweir.sources.datasets import read_table, table_path
from logweir.sources.scratch import temporary_folder, work_folder
from logweir.streaming.processor import Processor
from logweir.streaming.replay import DeliveryReplay
from logweir.streaming.sinks import Sink


def process_backlog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    outputs: Sequence[Sink],
    rule: FloodRule = DEFAULT_RULE,
) -> Processor:
    """Process all messages in one batch, so none are late. Reruns with the same `work_dir` are idempotent."""
    settings = Settings(
        work_dir or work_folder(spark, "processor"),
        table_path(data_dir, "topic_messages"),
    )
    processor = Processor(spark, settings, rule, outputs)
    processor.run()
    return processor


def build_replay_processor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    outputs: Sequence[Sink],
    cut: Callable[[DataFrame, str], Column],
    **settings: str | int | None,
) -> tuple[DeliveryReplay, Processor]:
    """Build a replay, batched by `cut` on broker time, and a processor that reads batches as they are released.

    Without a `work_dir` to resume from, the staged copy of the messages is deleted when the application exits.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    replay = DeliveryReplay(
        messages,
        cut(messages, "broker_time"),
        f"{work_dir or temporary_folder(spark, 'topic')}/replay",
    )
    processor_dir = work_dir or work_folder(spark, "processor")
    return replay, Processor(
        spark, Settings(processor_dir, replay.inbox, **settings), outputs=outputs
    )


def process_deliveries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    outputs: Sequence[Sink],
    cut: Callable[[DataFrame, str], Column],
    **settings: str | int | None,
) -> Processor:
    """Process the batches from `build_replay_processor`, stopping and restarting the processor between them."""
    replay, processor = build_replay_processor(
        spark, data_dir, work_dir, outputs, cut, **settings
    )
    for _ in replay:
        processor.run()
    return processor
