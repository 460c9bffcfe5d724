"""Publish logs, run the stream processor, and report on the stored data.

Sources and sinks are configured through environment variables; see `logweir.settings`. Results are printed
as JSON lines, or written as Parquet with --output.
"""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from logweir.functions.times import TimeRange
from logweir.operators.dashboard import dashboard, live_dashboard
from logweir.operators.filters import RequestFilter
from logweir.operators.floods import DEFAULT_RULE, FloodRule
from logweir.operators.maintenance import maintain
from logweir.operators.publishing import publish_lines
from logweir.operators.reconciliation import reconcile_totals
from logweir.operators.topic_health import preview
from logweir.plans.catalog import jobs
from logweir.schemas import ALERT, REQUEST
from logweir.session import build_session
from logweir.sources.csv_exports import read_exports
from logweir.sources.log_files import LogFiles
from logweir.sources.scratch import checkpoint
from logweir.sources.search_index import index_mapping
from logweir.sources.versioned import VersionedTable
from logweir.streaming import sinks
from logweir.streaming.alerting import COOLDOWN_SECONDS
from logweir.streaming.processor import Processor

_INDEXED = {"requests": REQUEST, "alerts": ALERT}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _parser()
    options = parser.parse_args(argv)
    if options.command in (_list_jobs, _print_mapping):
        options.command(options)
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    try:
        return options.command(spark or build_session(options.master), options) or 0
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logweir", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit gives"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, has_result: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if has_result:
            subparser.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
            subparser.add_argument(
                "--rows", type=int, help="give at most this many rows; by default all"
            )
        return subparser

    publish_cmd = add_command("publish", _publish)
    publish_cmd.add_argument(
        "path", nargs="?", default=os.environ.get("DATASET_PATH", "data/access.log")
    )

    process_cmd = add_command("process", _run_processor)
    process_cmd.add_argument(
        "--once", action="store_true", help="stop after catching up with the topic"
    )
    process_cmd.add_argument(
        "--window", type=int, default=DEFAULT_RULE.window_seconds, help="seconds"
    )
    process_cmd.add_argument(
        "--threshold",
        type=int,
        default=DEFAULT_RULE.threshold,
        help="requests per window",
    )
    process_cmd.add_argument(
        "--lateness", type=int, default=DEFAULT_RULE.lateness_seconds, help="seconds"
    )
    process_cmd.add_argument(
        "--sink",
        action="append",
        choices=sinks.get_sinks_by_name(),
        help="may be repeated",
    )

    notify_cmd = add_command("notify", _run_notifier, has_result=True)
    notify_cmd.add_argument(
        "--once",
        action="store_true",
        help="stop after catching up with the alert table",
    )
    notify_cmd.add_argument(
        "--cooldown", type=int, default=COOLDOWN_SECONDS, help="seconds"
    )

    maint_cmd = add_command("maintain", _maintain_table)
    maint_cmd.add_argument("sink", choices=sinks.get_sinks_by_name())
    maint_cmd.add_argument(
        "--keep-days",
        type=int,
        required=True,
        help="how far back from its latest date to keep it",
    )

    add_command("reset", _reset)
    add_command("preview", _preview, has_result=True)

    dash_cmd = add_command("dashboard", _run_dashboard, has_result=True)
    dash_cmd.add_argument(
        "--range",
        nargs=2,
        metavar=("START", "END"),
        help="ISO 8601 times; UTC without an offset",
    )
    dash_cmd.add_argument(
        "--equals",
        action="append",
        default=[],
        metavar="FIELD=VALUE",
        help="a value or a JSON list",
    )
    dash_cmd.add_argument(
        "--between",
        action="append",
        default=[],
        metavar="FIELD=[LEAST,GREATEST]",
        help="null is open",
    )
    dash_cmd.add_argument(
        "--subnet", action="append", help="an address or an IPv4 range; may be repeated"
    )
    dash_cmd.add_argument(
        "--word", action="append", help="a word of the user agent; may be repeated"
    )

    check_cmd = add_command("check-loss", _check_loss, has_result=True)
    check_cmd.add_argument("path", help="the source CSV files")
    check_cmd.add_argument(
        "--no-header",
        action="store_true",
        help="the first line of each file is a record too",
    )

    add_command("mapping", _print_mapping).add_argument("store", choices=_INDEXED)

    add_command("jobs", _list_jobs)
    run_cmd = add_command("run", _run_job, has_result=True)
    run_cmd.add_argument("job", choices=jobs(), metavar="job")
    run_cmd.add_argument(
        "data_dir", nargs="?", help="by default the processor's own tables"
    )
    run_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, as JSON or text",
    )
    return parser


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish log file lines to the topic."""
    lines = LogFiles(options.path).read(spark)
    publish_lines(lines, Processor(spark).topic)


def _run_processor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream from the topic to the request and alert stores, or to the sinks selected with --sink."""
    rule = FloodRule(options.window, options.threshold, options.lateness)
    outputs = [
        sink
        for name, sink in sinks.get_sinks_by_name().items()
        if name in (options.sink or ())
    ]
    Processor(spark, rule=rule, outputs=outputs).run(follow=not options.once)


def _run_notifier(spark: SparkSession, options: argparse.Namespace) -> None:
    """Generate notifications from alerts, at most one per IP address per cooldown period."""
    _output_result(
        Processor(spark).notify(options.cooldown, follow=not options.once), options
    )


def _maintain_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Expire old date partitions and compact small files in a sink's table."""
    table = Processor(spark).store(sinks.get_sinks_by_name()[options.sink])
    if not isinstance(table, VersionedTable):
        raise ValueError(
            f"{options.sink} go to a search index, which its own cluster maintains"
        )
    report = maintain(table, options.keep_days, today=datetime.now(UTC).date())
    print(json.dumps(asdict(report) | {"removable": table.superseded()}))


def _reset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clear all messages, tables and streaming progress. Stop the processor first."""
    Processor(spark).reset()


def _preview(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the ten earliest messages in the topic."""
    _output_result(
        preview(Processor(spark).topic.read(spark)).orderBy("place"), options
    )


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute all twelve dashboard panels, by default over the last 15 minutes of requests."""
    processor = Processor(spark)
    requests = processor.requests.read()
    alerts = processor.alerts.read()
    field_filters = (
        dict(map(_parse_parameter, conditions))
        for conditions in (options.equals, options.between)
    )
    request_filter = RequestFilter(*field_filters, options.subnet, options.word)
    if options.range:
        panels = dashboard(
            request_filter.apply(requests), alerts, TimeRange.of(*options.range)
        )
    else:
        panels = live_dashboard(requests, alerts, wanted=request_filter)
    _output_result(panels.orderBy("panel", "item"), options)


def _check_loss(spark: SparkSession, options: argparse.Namespace) -> int:
    """Reconcile record counts between the source and the request store; exit with 1 if they differ."""
    source = read_exports(spark, options.path, header=not options.no_header)
    result = checkpoint(reconcile_totals(source, Processor(spark).requests.read()))
    _output_result(result, options)
    return int(result.first().loss != 0)


def _print_mapping(options: argparse.Namespace) -> None:
    """Print the JSON request body for creating a store's search index."""
    print(json.dumps(index_mapping(_INDEXED[options.store]), indent=2))


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in jobs().items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on the processor's output tables or on a directory of tables."""
    job = jobs()[options.job]
    supported_params = list(inspect.signature(job).parameters)[2:]
    params = dict(map(_parse_parameter, options.set))
    if unknown := params.keys() - supported_params:
        raise ValueError(
            f"{options.job} has no parameter {', '.join(sorted(unknown))}; it takes {supported_params}"
        )
    _output_result(
        job(spark, options.data_dir or Processor(spark).tables_folder, **params),
        options,
    )


def _parse_parameter(assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        value = raw_value
    return name, (
        FloodRule(**value) if name == "rule" and isinstance(value, dict) else value
    )


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.rows is not None:
        df = df.limit(options.rows)
    if options.output:
        df.write.parquet(options.output)
        return
    for (line,) in df.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).toLocalIterator():
        print(line)
