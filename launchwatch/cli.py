"""The command line: run a job or a stream on an input and an output folder, or show a query's result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from launchwatch.plans import (
    alerts,
    cycle,
    enrich,
    ingest,
    keyed_access,
    outbox,
    refresh,
    upkeep,
)
from launchwatch.queries.catalog import all_queries
from launchwatch.rules import (
    DIRECTORY_PREFIX,
    FEED_TIME_ZONE,
    SEND_INTERVAL_SECONDS,
    SOCIAL_HOST,
    THRESHOLDS,
    AlertRules,
)
from launchwatch.session import build_session
from launchwatch.sources.backlog import BatchLimits
from launchwatch.sources.feed_files import land_feed_pages
from launchwatch.sources.poll_archive import archive_polls
from launchwatch.sources.signup_log import append_signups
from launchwatch.sources.store import TableStore
from launchwatch.sources.tables import (
    API_RESPONSES,
    LINK_LOOKUPS,
    POST_POLLS,
    SIGNUPS,
    Table,
)
from launchwatch.streaming import activity, people
from launchwatch.streaming import alerts as alert_streams
from launchwatch.streaming import ingest as ingest_streams
from launchwatch.streaming.runner import read_stream

JOBS: dict[str, Callable[[TableStore, argparse.Namespace], object]] = {
    "ingest": lambda store, args: ingest.run_ingest(store, args.admission),
    "apply-batch": lambda store, args: keyed_access.apply_batch(
        store, args.batch_number, store.read(POST_POLLS)
    ),
    "daily-ingest": lambda store, args: ingest.run_daily_ingest(
        store, args.max_days, args.admission
    ),
    "land-feed": lambda store, args: land_feed_pages(
        store.read(API_RESPONSES), _get_feed_dir(args)
    ),
    "backfill": lambda store, args: ingest.run_backfill(
        store,
        _get_feed_dir(args),
        args.as_of,
        args.from_days_ago,
        args.to_days_ago,
        args.time_zone,
    ),
    "resolve-urls": lambda store, args: ingest.run_url_resolution(store),
    "match": lambda store, args: enrich.run_match(store, args.directory_prefix),
    "stakeholders": lambda store, args: refresh.run_stakeholder_refresh(
        store, social_host=args.social_host
    ),
    "stakeholder-backlog": lambda store, args: enrich.run_stakeholder_backlog(
        store, social_host=args.social_host
    ),
    "alert": lambda store, args: alerts.run_alerts(store, args.as_of, args.rules),
    "queue": lambda store, args: alerts.run_alerts(store, args.as_of, args.rules),
    "dispatch": lambda store, args: outbox.run_dispatch(
        store, args.handover or f"{args.output}/handover", args.as_of, args.rules
    ),
    "hourly-history": lambda store, args: alerts.run_hourly_history(store, args.rules),
    "cycle": lambda store, args: cycle.run_cycle(
        store,
        args.as_of,
        args.rules,
        args.directory_prefix,
        args.social_host,
        args.admission,
    ),
    "check": lambda store, args: cycle.check_integrity(store),
    "compact": lambda store, args: upkeep.run_compaction(store),
    "count-history": lambda store, args: upkeep.run_count_history(store),
    "reach-sketches": lambda store, args: upkeep.run_reach_sketches(store),
    "export": lambda store, args: upkeep.run_export(store, f"{args.output}/export"),
    "archive": lambda store, args: archive_polls(
        store.read(POST_POLLS), f"{args.output}/poll_archive"
    ),
    "list-superseded": lambda store, args: print(*store.superseded_folders(), sep="\n"),
    "signup-log": lambda store, args: append_signups(
        store.read(SIGNUPS), f"{args.output}/signup_log"
    ),
}

# Maps each stream name to its start function and the landing tables it reads as streaming sources.
STREAMS: dict[str, tuple[Callable[..., StreamingQuery], list[Table]]] = {
    "ingest": (ingest_streams.start_ingest, [POST_POLLS]),
    "first-seen": (ingest_streams.start_first_seen, [POST_POLLS]),
    "alerts": (alert_streams.start_alerts, [POST_POLLS]),
    "outbox": (alert_streams.start_outbox, [POST_POLLS]),
    "trending": (activity.start_trending, [POST_POLLS]),
    "sessions": (activity.start_sessions, [POST_POLLS]),
    "redirect-latency": (activity.start_redirect_latency, [POST_POLLS, LINK_LOOKUPS]),
    "profiles": (people.start_profile_refresh, [API_RESPONSES]),
    "mailing-list": (people.start_mailing_list, [SIGNUPS]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if (
        args.command == "job"
        and args.name == "apply-batch"
        and args.batch_number is None
    ):
        parser.error("apply-batch needs a --batch-number")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("launchwatch").setLevel(logging.INFO)
    try:
        args.rules = AlertRules(args.time_zone, args.thresholds, args.spacing)
        if args.command == "job":
            args.admission = BatchLimits(args.max_files, args.max_bytes)
    except ValueError as error:
        parser.error(str(error))
    # Without --as-of, a stream uses the run time of each micro-batch.
    if args.as_of is None and args.command != "stream":
        args.as_of = datetime.now(UTC)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (cycle.IntegrityError, NotADirectoryError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    landing = {POST_POLLS.name: args.polls} if args.polls else None
    JOBS[args.name](TableStore(spark, args.input, args.output, landing=landing), args)


def _show_products(spark: SparkSession, args: argparse.Namespace) -> None:
    products = keyed_access.read_products(TableStore(spark, args.input), args.ids)
    products.orderBy("product_id").show(len(args.ids), truncate=100, vertical=True)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    store = TableStore(spark, args.input, args.output)
    start_stream, tables = STREAMS[args.name]
    sources = [
        read_stream(spark, table, store.input_path(table), args.files_per_batch)
        for table in tables
    ]
    start_stream(
        store, *sources, **_get_options_for(start_stream, args)
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    result: DataFrame = query(spark, args.input, **_get_options_for(query, args))
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(args.rows, truncate=60)


def _get_options_for(function: Callable, args: argparse.Namespace) -> dict[str, object]:
    """Return the CLI options whose names match a parameter of ``function``."""
    return {
        name: value
        for name, value in vars(args).items()
        if name in inspect.signature(function).parameters
    }


def _get_feed_dir(args: argparse.Namespace) -> str:
    return args.feed or f"{args.output}/feed"


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError("give an offset, as in 2024-03-11T20:00Z")
    return timestamp


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input",
        required=True,
        help="folder of the landed and the stored tables; only read",
    )
    common.add_argument(
        "--as-of", type=_parse_timestamp, help="run time (default: now)"
    )
    common.add_argument(
        "--time-zone",
        default=FEED_TIME_ZONE,
        help="zone of the feed's days (default: %(default)s)",
    )
    common.add_argument(
        "--thresholds",
        type=int,
        nargs="+",
        default=THRESHOLDS,
        help="votes that raise an alert",
    )
    common.add_argument(
        "--spacing",
        type=int,
        default=SEND_INTERVAL_SECONDS,
        help="seconds between two messages",
    )
    common.add_argument(
        "--social-host", default=SOCIAL_HOST, help="host of the social profiles"
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[common])
    output_parser.add_argument(
        "--output",
        required=True,
        help="folder that takes the changed tables; may be the input",
    )

    parser = argparse.ArgumentParser(prog="launchwatch", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    job = commands.add_parser("job", parents=[output_parser], help="run a batch job")
    job.add_argument("name", choices=JOBS)
    job.add_argument(
        "--polls",
        help="file or folder of the polls (default: INPUT/post_polls.parquet)",
    )
    job.add_argument(
        "--max-files",
        type=int,
        default=BatchLimits.max_files,
        help="ingest: files in one commit",
    )
    job.add_argument(
        "--max-bytes",
        type=int,
        default=BatchLimits.max_bytes,
        help="ingest: their size in one commit",
    )
    job.add_argument(
        "--batch-number",
        type=int,
        help="apply-batch: the number under which the polls are logged",
    )
    job.add_argument(
        "--handover",
        help="dispatch: folder that the sender reads (default: OUTPUT/handover)",
    )
    job.add_argument(
        "--directory-prefix",
        default=DIRECTORY_PREFIX,
        help="match: what company pages start with",
    )
    job.add_argument(
        "--max-days", type=int, help="daily-ingest: stop after this many feed days"
    )
    job.add_argument(
        "--feed",
        help="land-feed, backfill: folder of the raw feed files (default: OUTPUT/feed)",
    )
    job.add_argument(
        "--from-days-ago", type=int, help="backfill: the first day to load"
    )
    job.add_argument("--to-days-ago", type=int, help="backfill: the last day to load")
    job.set_defaults(run=_run_job)

    stream = commands.add_parser(
        "stream",
        parents=[output_parser],
        help="run a stream over the files that have landed",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="read at most this many files in one batch"
    )
    stream.set_defaults(run=_run_stream)

    get = commands.add_parser(
        "get", parents=[common], help="show stored products and their counts by id"
    )
    get.add_argument("ids", type=int, nargs="+")
    get.set_defaults(run=_show_products)

    query = commands.add_parser(
        "query", parents=[common], help="show or save the result of a query"
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument(
        "--split-at",
        type=_parse_timestamp,
        default=argparse.SUPPRESS,
        help="models: learn up to this time",
    )
    query.add_argument("--to", help="write the whole result to this new Parquet folder")
    query.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to show otherwise (default: %(default)s)",
    )
    query.set_defaults(run=_run_query)
    return parser
