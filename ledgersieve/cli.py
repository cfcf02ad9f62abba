"""Command-line interface: run a job on a delivery folder, or a query on a warehouse folder."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgersieve.functions.paths import DATE_PATTERN
from ledgersieve.plans.compaction import ROWS_PER_FILE, compact_dates
from ledgersieve.plans.daily import Settings, read_findings, run_analysis, run_daily
from ledgersieve.plans.findings import Findings
from ledgersieve.plans.ingest import ingest, run_combine
from ledgersieve.plans.latest_table import LatestTable
from ledgersieve.plans.quarantine import run_quarantine
from ledgersieve.plans.run_history import RunHistory
from ledgersieve.plans.verification import run_verification
from ledgersieve.queries.catalog import available_queries
from ledgersieve.session import build_session
from ledgersieve.sinks.dated_table import DatePartitionedTable
from ledgersieve.sinks.export import export_parquet
from ledgersieve.sources.combined import read_deliveries
from ledgersieve.sources.deliveries import DeliveryFolder
from ledgersieve.sources.landings import LandingLog
from ledgersieve.streaming import exports, monitors

log = logging.getLogger(__name__)

LATEST_NAME = "latest"
CURRENT_NAME = "current"
LANDINGS_NAME = "landings"
HISTORY_NAME = "history"

# Exit codes.
OUT_OF_DATE = 1
UNUSABLE_INPUT = 2


def _folder(spark: SparkSession, args: argparse.Namespace) -> DeliveryFolder:
    return DeliveryFolder(
        spark,
        args.input,
        args.date_pattern,
        args.date_in_root,
        dict(args.rename),
        args.check_pages,
    )


def _build_settings(args: argparse.Namespace) -> Settings:
    options = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    options["schema"] = StructType.fromDDL(args.schema) if args.schema else None
    return Settings(
        **{name: value for name, value in options.items() if value is not None}
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the deliveries, report their duplicates and write one combined export."""
    run_daily(_folder(spark, args), args.output, _build_settings(args))
    if args.record_as:
        history = RunHistory(spark, f"{args.output}/{HISTORY_NAME}")
        history.record(
            args.record_as, read_findings(spark, args.output).filter("warning")
        )
        changes = history.changes(args.record_as).filter("change != 'unchanged'")
        for change in sorted(changes.collect()):
            log.warning("Since the last run, %s %r went from %s to %s: %s.", *change)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the duplicate report only."""
    run_analysis(_folder(spark, args), args.output, _build_settings(args))


def _combine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export files with schema drift, flagging rows from files with a mismatched schema."""
    run_combine(_folder(spark, args), args.output, _build_settings(args).schema)


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reconcile the export with the current deliveries; exit with 1 if they differ."""
    result = run_verification(
        _folder(spark, args), args.output, _build_settings(args).schema
    )
    return 0 if result.is_exact else OUT_OF_DATE


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the rows that pass the key, date and schema checks, and quarantine the rest."""
    settings = _build_settings(args)
    folder = _folder(spark, args)
    output = folder.safe_output(args.output)
    df, schema_check, *_ = ingest(folder, output, Findings(), settings.schema)
    run_quarantine(df, schema_check, settings.feed(df.columns).key, output.path)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert one batch into the output table, which holds the latest version of each record."""
    settings = _build_settings(args)
    folder = _folder(spark, args)
    output = folder.safe_output(args.output).path
    batch_df = read_deliveries(folder, settings.schema)
    LatestTable(spark, output, settings.feed(batch_df.columns)).merge(
        batch_df, args.name
    )


def _retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back one date's delivery from a latest-version table."""
    LatestTable.open(spark, args.table).retract(args.date)


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a latest-version table for faster reads, and optionally export it."""
    table = LatestTable.open(spark, args.table)
    table.compact()
    if args.export:
        export_parquet(table.read(), args.export)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files of a date-partitioned export."""
    compact_dates(DatePartitionedTable(spark, args.table), args.rows_per_file)


def _await_query(
    query: StreamingQuery, landings: LandingLog, args: argparse.Namespace
) -> None:
    if args.interval:
        landings.follow(query, args.interval)
    query.awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update an output with the files that have landed since the last run."""
    settings = _build_settings(args)
    folder = _folder(spark, args)
    if settings.schema is None:
        raise ValueError("A stream needs its columns declared with --schema.")
    output = folder.safe_output(args.output).path
    landings = LandingLog(
        folder, f"{output}/{LANDINGS_NAME}", settings.schema, args.files_per_batch
    )
    landings.scan()
    stream_df = landings.new_rows()
    feed = settings.feed(stream_df.columns)
    match args.keep:
        case "current":
            mirror = DatePartitionedTable(spark, f"{output}/{CURRENT_NAME}")
            query = exports.start_mirror(landings, mirror, output, args.interval)
        case "latest":
            table = LatestTable(spark, f"{output}/{LATEST_NAME}", feed)
            query = exports.start_latest_table(stream_df, table, output, args.interval)
        case "distinct":
            query = exports.start_deduplication(stream_df, feed, output, args.interval)
        case "timeline":
            query = monitors.start_timeline(stream_df, feed.key, output, args.interval)
        case "health":
            query = monitors.start_delivery_health(
                stream_df, feed.key, output, args.interval
            )
        case _:
            query = exports.start_export(stream_df, feed.key, output, args.interval)
    _await_query(query, landings, args)


def _watch_schemas(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count incoming files that are unreadable or have schema drift, per top-level input folder."""
    folder = DeliveryFolder(spark, args.input)
    output = folder.safe_output(args.output).path
    landings = LandingLog(
        folder, f"{output}/{LANDINGS_NAME}", files_per_batch=args.files_per_batch
    )
    landings.scan()
    footers = landings.stream().filter("is_new")
    _await_query(
        monitors.start_schema_alerts(footers, output, args.interval), landings, args
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query against a warehouse folder."""
    result = available_queries()[args.name](spark, args.warehouse)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _add_path_options(command: argparse.ArgumentParser) -> None:
    for option, env_var, help_text in [
        ("--input", "LEDGER_PATH", "root of the delivery folders"),
        ("--output", "OUTPUT_PATH", "folder for the outputs"),
    ]:
        default = os.environ.get(env_var)
        command.add_argument(
            option,
            default=default,
            required=not default,
            help=f"{help_text} (default: ${env_var})",
        )


def _add_folder_options(command: argparse.ArgumentParser) -> None:
    _add_path_options(command)
    command.add_argument(
        "--schema", help="columns to read, as in 'entry_id bigint, note string'"
    )
    command.add_argument(
        "--date-pattern", default=DATE_PATTERN, help="finds the date in a path"
    )
    command.add_argument(
        "--ignore-root-date",
        dest="date_in_root",
        action="store_false",
        help="look for dates only below the input root",
    )
    command.add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("OLD", "NEW"),
        help="give a delivered column another name",
    )
    command.add_argument(
        "--check-pages",
        action="store_true",
        help="decode every file first, and leave out those damaged behind an intact footer",
    )


def _add_key_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--key", help="key column (default: transaction_id, else entry_id)"
    )
    command.add_argument(
        "--line", help="column of line numbers (default: line_no, if present)"
    )
    command.add_argument(
        "--tie-break", nargs="+", help="columns that order one day's versions"
    )
    command.add_argument(
        "--ignored", nargs="+", help="columns that may differ in exact copies"
    )


def _add_table_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("--table", required=True, help="folder of the stored table")


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--interval", help="keep running, and look for files as in '5 minutes'"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="the most files to take at once"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgersieve", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_sets: Callable
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for add_options in option_sets:
            add_options(command)
        return command

    run = add_command("run", _run, _add_folder_options, _add_key_options)
    run.add_argument(
        "--remove-duplicates", action="store_true", help="keep each key's latest row"
    )
    run.add_argument(
        "--null-keys", choices=["collapse", "keep"], help="rows without a key"
    )
    run.add_argument("--mandatory", nargs="+", help="columns to check for nulls")
    run.add_argument(
        "--low-ratio", type=float, help="warn below this share of the median volume"
    )
    run.add_argument(
        "--single-file", action="store_true", help="write one part; for small feeds"
    )
    run.add_argument(
        "--record-as", help="keep the warnings under this name, and log what changed"
    )

    add_command("analyse", _analyse, _add_folder_options, _add_key_options)
    add_command("combine", _combine, _add_folder_options)
    add_command("verify", _verify, _add_folder_options)
    add_command("quarantine", _quarantine, _add_folder_options, _add_key_options)

    merge = add_command("merge", _merge, _add_folder_options, _add_key_options)
    merge.add_argument(
        "--name", required=True, help="recorded with the rows this drop writes"
    )

    retract = add_command("retract", _retract, _add_table_option)
    retract.add_argument(
        "--date", required=True, type=date.fromisoformat, help="as YYYY-MM-DD"
    )
    snapshot = add_command("snapshot", _snapshot, _add_table_option)
    snapshot.add_argument(
        "--export", help="folder for the current rows as plain Parquet"
    )
    compact = add_command("compact", _compact, _add_table_option)
    compact.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    watch = add_command(
        "watch", _watch, _add_folder_options, _add_key_options, _add_stream_options
    )
    watch.add_argument(
        "--keep",
        choices=["all", "current", "distinct", "latest", "timeline", "health"],
        default="all",
        help="each file's rows as first landed or as they are now, all but exact copies, "
        "latest versions, repeated keys, or checks per date",
    )
    add_command("watch-schemas", _watch_schemas, _add_path_options, _add_stream_options)

    query = add_command("query", _query)
    queries = available_queries()
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {func.__doc__}" for name, func in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those listed below"
    )
    query.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    query.add_argument(
        "--output", help="new folder for the whole result; else its start is shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code. Data quality warnings still exit with 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    logging.getLogger("ledgersieve").setLevel(logging.INFO)
    try:
        return args.handler(build_session(args.cores), args) or 0
    except (FileExistsError, FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return UNUSABLE_INPUT
