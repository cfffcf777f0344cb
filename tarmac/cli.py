"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tarmac.functions.measures import POPULATIONS
from tarmac.operators.delays import DEFAULT_TOP_K, DEFAULT_CARRIERS
from tarmac.plans import cleaning, incremental, ingest, publish
from tarmac.plans.corrections import FlightStore
from tarmac.plans.end_to_end import run_end_to_end
from tarmac.plans.report import write_chart_tables
from tarmac.queries.catalog import all_queries
from tarmac.session import build_session
from tarmac.sources.curated import DEFAULT_FILE_COUNT, FileCount, StoreFormat
from tarmac.sources.tables import read_flights, save_mode, stream_table
from tarmac.streaming import feed, results
from tarmac.streaming.corrections import start_corrections
from tarmac.streaming.downloads import start_file_ingest

Command = Callable[[SparkSession, argparse.Namespace], None]

# Maps each live table to its source table and the streaming job that maintains it.
_LIVE_TABLES = {
    "monthly-delay": ("flights", results.start_monthly_delay),
    "carrier-ranking": ("flights", results.start_carrier_ranking),
    "archive": ("flight_messages", feed.start_archive),
    "flight-records": ("flight_messages", feed.start_flight_records),
    "delay-windows": ("flight_messages", feed.start_delay_windows),
    "disruption-sessions": ("flight_messages", feed.start_disruption_sessions),
}


def _parse_file_count(text: str) -> FileCount:
    return text if text == "auto" else int(text)


_OPTIONS = {
    "--table": {
        "choices": list(_LIVE_TABLES),
        "required": True,
        "help": "the table to keep",
    },
    "--format": {
        "type": StoreFormat,
        "choices": list(StoreFormat),
        "default": StoreFormat.PARQUET,
        "help": "how the curated store is kept (default: %(default)s)",
    },
    "--files": {
        "type": _parse_file_count,
        "default": DEFAULT_FILE_COUNT,
        "help": "files in the store, or 'auto' for one per GiB of input (default: %(default)s)",
    },
    "--population": {
        "choices": list(POPULATIONS),
        "default": "reported",
        "help": "which flights the figures cover (default: %(default)s)",
    },
    "--carriers": {
        "nargs": "+",
        "default": DEFAULT_CARRIERS,
        "help": "for the monthly result",
    },
    "--top": {"type": int, "default": DEFAULT_TOP_K, "help": "length of the ranking"},
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of passing over it",
    },
    "--overwrite": {
        "action": "store_true",
        "help": "replace output that would be refused",
    },
    "--mixed-headers": {
        "action": "store_true",
        "help": "allow each file a header of its own",
    },
    "--every": {"help": "keep running and look this often, such as '1 minute'"},
}
_PUBLISH_OPTIONS = ("--population", "--carriers", "--top")


def _show_results(published: publish.Published) -> None:
    print(f"{published.n_rows} flight rows")
    published.monthly.show(100, truncate=False)
    published.ranking.show(100, truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest raw monthly files, then publish the monthly delays and carrier ranking."""
    job_args = (
        spark,
        args.input,
        args.output,
        args.format,
        POPULATIONS[args.population],
        args.files,
    )
    _show_results(
        run_end_to_end(
            *job_args,
            carriers=args.carriers,
            ranking_length=args.top,
            strict=args.strict,
        )
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw monthly files into a curated store."""
    job_args = (spark, args.input, args.output, args.files)
    if args.format is StoreFormat.PARQUET:
        ingest.ingest_by_name(
            *job_args, strict=args.strict, mixed_headers=args.mixed_headers
        )
    else:
        ingest.ingest_by_position(
            *job_args, strict=args.strict, overwrite=args.overwrite
        )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the monthly delays and carrier ranking from a curated store."""
    is_parquet = args.format is StoreFormat.PARQUET
    process = publish.process_table if is_parquet else publish.process_text_store
    population = POPULATIONS[args.population]
    config = publish.Edition(
        population, args.carriers, args.top, args.overwrite or None
    )
    _show_results(process(spark, args.input, args.output, config, strict=args.strict))


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate a text store to a typed Parquet store."""
    ingest.convert_text_store(
        spark, args.input, args.output, args.files, strict=args.strict
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split raw monthly files into clean rows and quarantined lines."""
    quarantine = cleaning.validate_folder(spark, args.input, args.output).quarantine
    group_columns = ("reason", "column_name")
    quarantine.groupBy(*group_columns).count().orderBy(*group_columns).show(
        100, truncate=False
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the raw monthly files not yet listed in a table's manifest."""
    n_files = incremental.load_new_files(
        spark, args.input, args.output, strict=args.strict
    )
    print(f"{n_files} new files")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream raw monthly files into a table as they arrive."""
    start_file_ingest(spark, args.input, args.output, args.every).awaitTermination()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build chart tables from published results."""
    config = publish.Edition(POPULATIONS[args.population], args.carriers, args.top)
    write_chart_tables(spark, args.input, args.output, config)


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply streaming corrections to a stored copy of a data directory's flights table."""
    store = FlightStore(spark, args.output)
    store.create_if_missing(read_flights(spark, args.input))
    corrections = stream_table(spark, args.input, "flight_corrections")
    start_corrections(corrections, store, args.every).awaitTermination()


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a live table by streaming a data directory's flights or messages."""
    source_table, start_query = _LIVE_TABLES[args.table]
    start_query(
        stream_table(spark, args.input, source_table), args.output, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on the tables in a data directory."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output, mode=save_mode(args.overwrite))
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tarmac", description="Airline on-time analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    for job_parser in (
        add_command("run", _run, "--format", "--files", *_PUBLISH_OPTIONS, "--strict"),
        add_command(
            "ingest",
            _ingest,
            "--format",
            "--files",
            "--strict",
            "--overwrite",
            "--mixed-headers",
        ),
        add_command(
            "publish",
            _publish,
            "--format",
            *_PUBLISH_OPTIONS,
            "--strict",
            "--overwrite",
        ),
        add_command("report", _report, *_PUBLISH_OPTIONS),
        add_command("convert", _convert, "--files", "--strict"),
        add_command("validate", _validate),
        add_command("load", _load, "--strict"),
        add_command("watch", _watch, "--every"),
        add_command("correct", _correct, "--every"),
        add_command("follow", _follow, "--table", "--every"),
    ):
        job_parser.add_argument("input", help="the folder to read")
        job_parser.add_argument("output", help="the folder to write")

    query_parser = add_command("query", _query, "--overwrite")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see 'tarmac list'"
    )
    query_parser.add_argument(
        "data_dir", help="the folder of flights.parquet and the other tables"
    )
    query_parser.add_argument(
        "--output", help="write the whole result here instead of showing its start"
    )

    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tarmac").setLevel(logging.INFO)
    args.command(build_session(), args)
