"""Command-line interface."""

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from laplake.analysis.comparison import compare_drivers
from laplake.archive.backfill import backfill_archive
from laplake.archive.importing import import_archive
from laplake.archive.writer import export_archive, export_partitioned, export_records
from laplake.catalog import find_queries
from laplake.datasets.single import open_session
from laplake.functions.columns import explode_literals
from laplake.ingest.compaction import compact
from laplake.ingest.jobs import (
    backfill,
    preview_backfill,
    report_written,
    store_schedules,
    store_sessions,
)
from laplake.keys import ALL_DATASETS, SESSION_TYPES
from laplake.operators.frames import single_row_frame
from laplake.plans.requests import DEFAULT_ROUNDS, download_requests
from laplake.session import build_session
from laplake.sources.feeds import Feeds
from laplake.storage.lake import ARTIFACT, Lake
from laplake.streaming import landing, leaderboard, monitors
from laplake.streaming.batches import TriggerConfig

STREAMING_JOBS = {
    "sessions": landing.follow_catalogue,
    "samples": landing.land_samples,
    "positions": landing.label_positions,
    "leaderboard": leaderboard.keep_leaderboard,
    "speed-windows": monitors.keep_speed_windows,
    "running-spells": monitors.keep_running_spells,
    "red-flags": monitors.watch_red_flags,
}


def _build_work_list(
    feeds: Feeds, args: argparse.Namespace
) -> tuple[DataFrame, bool | Column]:
    """Return the weekends requested in ``args``, or else by the source, and the force condition."""
    if not args.years:
        return download_requests(feeds), args.force or col("force_rewrite")
    seasons = single_row_frame(feeds.spark, series_id=args.series).withColumn(
        "year", explode_literals(args.years)
    )
    return (
        seasons.withColumn(
            "round_number", explode_literals(args.rounds or DEFAULT_ROUNDS)
        ),
        args.force,
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    feeds = Feeds(spark, args.source, args.attributes)
    requests, force = _build_work_list(feeds, args)
    if args.dry_run:
        _output_result(
            preview_backfill(feeds, requests, args.folder, force).orderBy(*ARTIFACT),
            args,
        )
        return
    if args.schedule_only:
        outcomes = store_schedules(feeds, requests, args.folder, force)
    elif args.sessions:
        sessions = requests.withColumn("session_type", explode_literals(args.sessions))
        outcomes = store_sessions(feeds, sessions, args.folder, force)
    elif args.flat:
        outcomes = backfill_archive(
            feeds, requests, args.folder, force, force_schedules=args.force
        )
    else:
        outcomes = backfill(feeds, requests, args.folder, force)
    _output_result(report_written(outcomes), args)
    outcomes.groupBy("status").count().orderBy("status").show()


def _run_compare(spark: SparkSession, args: argparse.Namespace) -> None:
    fields = ("series_id", "year", "event_name", "session_type", "driver_a", "driver_b")
    request = single_row_frame(
        spark, request_id=1, **{name: getattr(args, name) for name in fields}
    )
    feeds = Feeds(spark, args.source)
    try:
        open_session(
            feeds, args.series_id, args.year, args.event_name, args.session_type
        )
    except LookupError as error:
        raise SystemExit(str(error)) from None
    laps = compare_drivers(feeds, request)
    _output_result(laps.drop("request_id").orderBy("lap_number"), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_result(find_queries()[args.name](spark, args.source), args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    elif args.rows:
        result.show(args.rows, truncate=False)
    else:
        print(*result.columns, sep="\t")
        for row in result.toLocalIterator():
            print(*row, sep="\t")


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    feeds = Feeds(spark, args.source, args.attributes)
    requests, force = None, args.force
    if args.years or args.requested:
        requests, force = _build_work_list(feeds, args)
    if args.partitioned:
        export_partitioned(feeds, args.datasets, args.folder, requests)
    elif args.records:
        export_records(feeds, args.folder, requests)
    else:
        export_archive(feeds, args.datasets, args.folder, requests, force)


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    outcomes = import_archive(spark, args.archive, args.folder, args.series)
    _output_result(outcomes.orderBy(*ARTIFACT), args)
    outcomes.groupBy("outcome").count().orderBy("outcome").show()


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    trigger = TriggerConfig(args.every, args.files_per_batch)
    STREAMING_JOBS[args.job](
        Feeds(spark, args.source), args.folder, trigger
    ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    for dataset in args.datasets:
        compact(Lake(spark, args.folder), dataset)
    print(f"what is no longer used is in {args.folder}/*/_replaced")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="laplake", description="Motor-racing timing on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, **options
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **options
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest_parser = add_command(
        "ingest", _run_ingest, "store what is new in a save folder"
    )
    ingest_parser.add_argument("source", help="folder of the feeds")
    ingest_parser.add_argument("folder", help="save folder")
    mode_group = ingest_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--sessions", nargs="+", choices=SESSION_TYPES, help="only these types"
    )
    mode_group.add_argument("--schedule-only", action="store_true")
    mode_group.add_argument(
        "--dry-run", action="store_true", help="only list what would be tried"
    )
    mode_group.add_argument(
        "--flat", action="store_true", help="the folder is a flat archive"
    )

    compare_parser = add_command(
        "compare", _run_compare, "compare two drivers lap by lap"
    )
    compare_parser.add_argument("source")
    compare_parser.add_argument("series_id", type=int)
    compare_parser.add_argument("year", type=int)
    compare_parser.add_argument("event_name")
    compare_parser.add_argument("session_type", choices=SESSION_TYPES)
    compare_parser.add_argument("driver_a", help="three-letter code or car number")
    compare_parser.add_argument("driver_b")

    queries = find_queries()
    query_help = "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    help_options = {
        "epilog": query_help,
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    query_parser = add_command(
        "query", _run_query, "run a ready-made query", **help_options
    )
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument("source")

    export_parser = add_command(
        "export", _run_export, "add what is new to a flat archive"
    )
    export_parser.add_argument("source")
    export_parser.add_argument("folder")
    export_parser.add_argument(
        "--requested", action="store_true", help="only the source's work list"
    )
    format_group = export_parser.add_mutually_exclusive_group()
    format_group.add_argument(
        "--partitioned", action="store_true", help="new partitioned tables instead"
    )
    format_group.add_argument(
        "--records", action="store_true", help="the drivers' whole records instead"
    )

    import_parser = add_command(
        "import", _run_import, "copy a flat archive into a save folder"
    )
    import_parser.add_argument("archive")
    import_parser.add_argument("folder", help="save folder")
    import_parser.add_argument(
        "--series", type=int, help="the archive is the flat folder of this series"
    )

    follow_parser = add_command(
        "follow", _run_streaming_job, "run a job on the live feeds"
    )
    follow_parser.add_argument("job", choices=STREAMING_JOBS)
    follow_parser.add_argument("source")
    follow_parser.add_argument("folder")
    follow_parser.add_argument(
        "--every", help="keep running, with a batch every, say, '10 seconds'"
    )
    follow_parser.add_argument("--files-per-batch", type=int)

    compact_parser = add_command(
        "compact", _compact, "gather each table of a save folder into one load"
    )
    compact_parser.add_argument("folder")

    for subparser in (ingest_parser, export_parser):
        subparser.add_argument("--series", type=int)
        subparser.add_argument(
            "--years", type=int, nargs="+", help="only these seasons of the series"
        )
        subparser.add_argument(
            "--rounds", type=int, nargs="+", help="by default 0 to 29"
        )
        subparser.add_argument(
            "--force", action="store_true", help="rewrite what is already stored"
        )
        subparser.add_argument(
            "--attributes", nargs="+", default=(), help="more driver attributes"
        )
    for subparser, default_rows in (
        (ingest_parser, 0),
        (import_parser, 0),
        (compare_parser, 0),
        (query_parser, 100),
    ):
        subparser.add_argument(
            "--rows", type=int, default=default_rows, help="rows to show; 0 for all"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    for subparser in (export_parser, compact_parser):
        subparser.add_argument(
            "--datasets", nargs="+", choices=ALL_DATASETS, default=ALL_DATASETS
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run in (_run_ingest, _run_export):
        has_series_and_years = args.series is not None and args.years
        if (
            args.series is not None or args.years or args.rounds
        ) and not has_series_and_years:
            parser.error("naming seasons or rounds takes both --series and --years")
    args.run(build_session(args.master), args)
