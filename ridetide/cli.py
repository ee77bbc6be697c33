"""Surge pricing for ride events: run the stream, backfill prices, publish events and query the results."""

import argparse
import inspect
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridetide.operators import board
from ridetide.operators.legacy_logs import to_typed_log
from ridetide.operators.log_history import compacted, log_pages
from ridetide.operators.pricing import price_events
from ridetide.operators.wire import encode_events
from ridetide.plans import all_jobs
from ridetide.rules import LOG_RETENTION, STANDARD_RULE, PricingRule
from ridetide.schemas import PRICE, RIDE_EVENT, RIDE_MESSAGE
from ridetide.session import get_cluster_session, get_local_session
from ridetide.sources import tables
from ridetide.sources.batch_log import BatchLog
from ridetide.sources.feed import write_feed
from ridetide.sources.log_files import import_log_file, read_log_files
from ridetide.sources.price_table import PriceTable
from ridetide.sources.result_log import ResultLog
from ridetide.sources.scratch import release_scratch
from ridetide.sources.topics import (
    DEFAULT_TOPIC,
    ArchivedTopic,
    FolderTopic,
    KafkaTopic,
    Source,
    Target,
)
from ridetide.sources.versioned_table import VersionedTable
from ridetide.streaming.acceptances import MATCH_SCHEMA, acceptances_job
from ridetide.streaming.fleet import (
    DRIVER_STATUS_SCHEMA,
    session_table,
    sessions_job,
    status_job,
)
from ridetide.streaming.job import StreamJob, request_stop
from ridetide.streaming.late_events import (
    LATE_MESSAGE_SCHEMA,
    build_lossless_pricing_job,
)
from ridetide.streaming.pricing import (
    board_job,
    closed_windows_job,
    deduplicated_job,
    build_pricing_job,
    sliding_job,
)
from ridetide.streaming.sinks import PREVIEW_ROWS, preview

Command = Callable[[SparkSession, argparse.Namespace], None]

RESULT_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "cards": lambda log: board.build_cards(
        board.get_last_appended_per_zone(log), board.zone_order()
    ),
    "cards-by-surge": lambda log: board.build_cards(
        board.get_lowest_multiplier_per_zone(log), board.surge_order()
    ),
    "leaderboard": lambda log: board.build_cards(
        board.newest_window(log), board.surge_order()
    ),
    "table": board.table_by_zone,
    "table-by-surge": board.table_by_surge,
    "json-pages": log_pages,
    "compacted": compacted,
}

# For each kind of follower: how to open its output, and the job that writes to it.
STREAMING_JOBS = {
    "closed-windows": (partial(BatchLog, schema=PRICE), closed_windows_job),
    "deduplicated": (ResultLog, deduplicated_job),
    "sliding": (ResultLog, sliding_job),
    "board": (partial(VersionedTable, schema=PRICE), board_job),
    "driver-status": (partial(BatchLog, schema=DRIVER_STATUS_SCHEMA), status_job),
    "driver-sessions": (session_table, sessions_job),
    "acceptances": (partial(BatchLog, schema=MATCH_SCHEMA), acceptances_job),
}


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Price a stream of messages into a result log, until it is asked to stop."""
    messages = _build_source(args).stream(spark)
    log = ResultLog(spark, args.log)
    settings = {
        "rule": _build_pricing_rule(args),
        "preview_rows": args.preview,
        "strict_time": args.strict_time,
    }
    if args.late_log:
        late_log = BatchLog(spark, args.late_log, LATE_MESSAGE_SCHEMA)
        job = build_lossless_pricing_job(
            messages, log, late_log, args.checkpoint, **settings
        )
    else:
        job = build_pricing_job(messages, log, args.checkpoint, **settings)
    _run_until_signalled(job, args)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep another kind of price, or a live view of the fleet, up to date from a stream of messages."""
    if args.kind == "acceptances" and args.folder:
        raise SystemExit(
            "Acceptances are told apart by partition and offset, which a folder's messages lack."
        )
    open_output, build_job = STREAMING_JOBS[args.kind]
    offered = {"rule": _build_pricing_rule(args), "lateness": args.lateness}
    settings = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(build_job).parameters
    }
    messages = _build_source(args).stream(spark)
    output = open_output(spark, args.output)
    _run_until_signalled(build_job(messages, output, args.checkpoint, **settings), args)


def stop(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ask a running stream to finish its batch and stop, wherever it runs."""
    request_stop(spark, args.checkpoint)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Price an archive of events into a price table, replacing the windows that it covers."""
    prices = price_events(
        tables.read(spark, args.events, RIDE_EVENT), _build_pricing_rule(args)
    )
    table = PriceTable(spark, args.prices)
    if args.whole_dates:
        table.replace_dates(prices, args.whole_dates, _build_pricing_rule(args))
    else:
        table.backfill(prices, _build_pricing_rule(args))


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add to a price table those of a table's messages that it has not counted yet."""
    PriceTable(spark, args.prices).merge_messages(
        tables.read(spark, args.messages, RIDE_MESSAGE), _build_pricing_rule(args)
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send an archive of events to a topic as JSON messages."""
    _build_target(args).publish(
        encode_events(tables.read(spark, args.events, RIDE_EVENT, spread=True))
    )


def view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build one of the dashboard's views from a result log."""
    log = (
        ResultLog(spark, args.log).read()
        if args.log
        else to_typed_log(read_log_files(spark, args.legacy_log))
    )
    rows = RESULT_VIEWS[args.view](log)
    _deliver(rows.orderBy(rows.columns[0]), args)


def feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the lines of a result log as the JSON array that dashboards poll, in ordered pieces."""
    write_feed(ResultLog(spark, args.log), args.output)


def import_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy one log file of JSON lines, of any size, to a typed table that keeps its line order."""
    import_log_file(spark, args.file, args.output)


def clear_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Empty a result log. A running stream keeps its counts and goes on appending."""
    ResultLog(spark, args.log).clear()


def tidy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire and roll up a result log. Print the folders of a log or price table that are no longer read."""
    stored = ResultLog(spark, args.log) if args.log else PriceTable(spark, args.prices)
    if args.log:
        stored.upkeep(args.as_of or datetime.now(UTC), timedelta(days=args.keep_days))
    for folder in stored.retired_folders():
        print(folder)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of input tables."""
    job = all_jobs()[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} stores nothing of its own; use --save to keep its result."
        )
    _deliver(
        job(spark, args.data_dir, **({"output": args.output} if args.output else {})),
        args,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    spark = get_local_session() if args.local else get_cluster_session()
    try:
        args.command(spark, args)
    finally:
        release_scratch()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridetide", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="use a session tuned for this one machine"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *shared: argparse.ArgumentParser, **details
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared, **details
        )
        options.set_defaults(command=command)
        return options

    options = add(stream, _stream_options(), _rule_options())
    options.add_argument("--log", required=True, help="folder of the result log")
    options.add_argument(
        "--late-log",
        help="folder in which to keep the messages that come too late to count",
    )
    options.add_argument(
        "--preview",
        type=int,
        default=PREVIEW_ROWS,
        metavar="ROWS",
        help="rows to print per batch",
    )
    options.add_argument(
        "--strict-time", action="store_true", help="fail on an unreadable event time"
    )

    options = add(follow, _stream_options(), _rule_options())
    options.add_argument("kind", choices=STREAMING_JOBS)
    options.add_argument(
        "--output", required=True, help="folder of the log or table to keep"
    )

    options = add(stop)
    options.add_argument(
        "--checkpoint", required=True, help="the stream's checkpoint folder"
    )

    options = add(backfill, _rule_options())
    options.add_argument("--events", required=True, help="Parquet table of events")
    options.add_argument("--prices", required=True, help="folder of the price table")
    options.add_argument(
        "--whole-dates",
        nargs="+",
        type=date.fromisoformat,
        metavar="DATE",
        help="replace just these dates, entirely",
    )

    options = add(merge, _rule_options())
    options.add_argument("--messages", required=True, help="Parquet table of messages")
    options.add_argument("--prices", required=True, help="folder of the price table")

    options = add(publish, _topic_options(archive=False))
    options.add_argument("--events", required=True, help="Parquet table of events")

    options = add(view, _result_options())
    options.add_argument("view", choices=RESULT_VIEWS)
    place = options.add_mutually_exclusive_group(required=True)
    place.add_argument("--log", help="folder of the result log")
    place.add_argument(
        "--legacy-log", help="an older log's JSON file, or a folder of them"
    )

    options = add(feed)
    options.add_argument("--log", required=True, help="folder of the result log")
    options.add_argument(
        "--output", required=True, help="new folder for the pieces of the array"
    )

    options = add(import_log)
    options.add_argument("--file", required=True, help="the log file")
    options.add_argument(
        "--output", required=True, help="new folder for the Parquet table"
    )

    options = add(clear_log)
    options.add_argument("--log", required=True, help="folder of the result log")

    options = add(tidy)
    place = options.add_mutually_exclusive_group(required=True)
    place.add_argument("--log", help="folder of the result log")
    place.add_argument("--prices", help="folder of the price table")
    options.add_argument(
        "--keep-days",
        type=float,
        default=LOG_RETENTION.days,
        help="age at which log batches expire",
    )
    options.add_argument(
        "--as-of",
        type=_instant,
        metavar="TIME",
        help="when to judge ages, in UTC; by default now",
    )

    jobs = all_jobs()
    listing = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in sorted(jobs.items())
    )
    options = add(
        run,
        _result_options(),
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    options.add_argument("job", choices=jobs, metavar="JOB")
    options.add_argument("--data-dir", required=True, help="folder of the input tables")
    options.add_argument(
        "--output",
        help="folder for the tables, logs and checkpoints that the job itself stores",
    )
    return parser


def _topic_options(archive: bool) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    place = options.add_mutually_exclusive_group(required=True)
    place.add_argument("--brokers", help="Kafka bootstrap servers")
    place.add_argument(
        "--folder", help="folder of text files with one message per line"
    )
    if archive:
        place.add_argument("--archive", help="Parquet table of messages")
    options.add_argument("--topic", default=DEFAULT_TOPIC, help="Kafka topic")
    options.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="passed on to the connector",
    )
    return options


def _stream_options() -> argparse.ArgumentParser:
    options = _topic_options(archive=True)
    options.add_argument(
        "--checkpoint", required=True, help="folder for the stream's position and state"
    )
    options.add_argument(
        "--once", action="store_true", help="stop when the present backlog is done"
    )
    options.add_argument(
        "--every", type=float, default=5, metavar="SECONDS", help="time between batches"
    )
    return options


def _rule_options() -> argparse.ArgumentParser:
    def minutes(text: str) -> timedelta:
        return timedelta(minutes=float(text))

    options = argparse.ArgumentParser(add_help=False)
    rule = options.add_argument_group("pricing rule")
    rule.add_argument(
        "--window", type=minutes, default=STANDARD_RULE.window, metavar="MINUTES"
    )
    rule.add_argument(
        "--lateness", type=minutes, default=STANDARD_RULE.lateness, metavar="MINUTES"
    )
    rule.add_argument(
        "--cap", type=float, default=STANDARD_RULE.cap, metavar="MULTIPLIER"
    )
    rule.add_argument(
        "--hotspot-above",
        type=float,
        default=STANDARD_RULE.hotspot_above,
        metavar="MULTIPLIER",
    )
    return options


def _result_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet table"
    )
    options.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="rows to print otherwise"
    )
    return options


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_source(args: argparse.Namespace) -> Source:
    return (
        ArchivedTopic(args.archive, dict(args.option))
        if args.archive
        else _build_target(args)
    )


def _build_target(args: argparse.Namespace) -> Target:
    options = dict(args.option)
    return (
        KafkaTopic(args.brokers, args.topic, options)
        if args.brokers
        else FolderTopic(args.folder, options)
    )


def _build_pricing_rule(args: argparse.Namespace) -> PricingRule:
    return PricingRule(
        window=args.window,
        lateness=args.lateness,
        cap=args.cap,
        hotspot_above=args.hotspot_above,
    )


def _run_until_signalled(job: StreamJob, args: argparse.Namespace) -> None:
    if args.once:
        job.drain()
        return
    signalled = threading.Event()
    for request in (signal.SIGINT, signal.SIGTERM):
        signal.signal(request, lambda *_: signalled.set())
    job.run_until(signalled, timedelta(seconds=args.every))


def _deliver(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        tables.write_table(rows, args.save)
    else:
        preview(rows, args.rows)
