"""Run one job or report against a warehouse. Cluster settings come from spark-submit or spark-defaults.conf."""

import argparse
import datetime
import json
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starload import jobs
from starload.models.demand import forecast_units
from starload.operators.parsing import check_headers
from starload.plans import bronze, inbox, ingest, late_rows, load, withdrawal
from starload.plans.corrections import apply_corrections
from starload.reports.source_health import summarize_source
from starload.session import STARTUP_CONF
from starload.sources.database import DatabaseSource
from starload.sources.files import read_whole_files
from starload.sources.partitioned import PartitionLayout
from starload.sources.warehouse import Warehouse
from starload.sources.watermarked import WatermarkedSource
from starload.streaming.batches import read_path_stream
from starload.streaming.layers import stream_files

DEFAULT_LINE_LOAD_MODE = "skip-bad-lines"


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or _start_session(args)
    layout = PartitionLayout(args.block_days, args.buckets)
    result = args.run(
        Warehouse(spark, args.root, args.name, dict(args.inherit), layout), args
    )
    if isinstance(result, bronze.Slice):
        print(
            "Nothing new."
            if result.is_empty
            else f"Loaded date ids above {result.watermark} up to {result.bound}."
        )
    elif isinstance(result, ingest.IngestResult):
        print(
            f"Loaded {result.loaded.count()} rows and quarantined {result.rejected.count()}."
        )
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=60)


def _start_session(args: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName(f"starload {args.command}")
    return builder.config(map=STARTUP_CONF | dict(args.set)).getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starload", description=__doc__)
    _add_warehouse_options(parser)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, *options: argparse.ArgumentParser
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            parents=options,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(run=handler)

    paths = _shared_option("paths", nargs="+", help="files, folders or patterns")
    folder = _shared_option("folder")
    mode = _choice_option(
        "--mode", jobs.LINE_LOAD_MODES, default=DEFAULT_LINE_LOAD_MODE
    )
    database = _shared_option(
        "--database", type=Path, help="a JSON file that describes a source database"
    )
    rebuild_fact = _shared_option(
        "--rebuild-fact",
        action="store_true",
        help="keep one fact per sale instead of merging totals",
    )
    check_date_ids = _shared_option(
        "--check-date-ids",
        action="store_true",
        help="stop if a pending date id has the wrong width",
    )
    cutoff = _shared_option(
        "cutoff",
        type=datetime.date.fromisoformat,
        help="the first day to forecast, as YYYY-MM-01",
    )
    since = _shared_option(
        "since",
        help="the first date id to correct; earlier ones count as archived from the source",
    )
    output = _shared_option(
        "--output",
        help="write the whole result to this new Parquet folder instead of printing",
    )
    output.add_argument("--rows", type=int, default=20, help="how many rows to print")

    add_command(
        "load-files",
        _load_files,
        "append delivered files to the source table",
        paths,
        mode,
        database,
    )
    add_command(
        "load-inbox",
        _stream_inbox,
        "append the files that are new in a folder to the source table",
        folder,
    )
    add_command(
        "account-inbox",
        _load_inbox_with_audit,
        "load new feeds and uploads, and account for each file",
        folder,
        output,
    )
    add_command(
        "load-uploads",
        _load_uploads,
        "append small hand-made files, mapping their columns by header",
        paths,
    )
    add_command(
        "check-headers",
        _check_headers,
        "compare the headers of such files with the column mapping",
        paths,
        output,
    )
    add_command(
        "status",
        _get_status,
        "count the source rows and those that wait for the next load",
        database,
        output,
    )
    add_command(
        "load",
        _load_increment,
        "take the rows above the watermark through bronze, silver and gold",
        database,
        rebuild_fact,
        check_date_ids,
    )
    add_command(
        "load-late-rows",
        _load_late_rows,
        "catch up on the rows that the watermark has missed",
        rebuild_fact,
        output,
    )
    add_command(
        "correct",
        _apply_corrections,
        "let the fact follow the updates and deletes below the watermark",
        since,
        output,
    )
    add_command(
        "withdraw",
        _withdraw_slice,
        "take one slice back out of bronze, silver and gold",
        _shared_option("slice"),
    )
    add_command(
        "copy-to-bronze",
        _copy_to_bronze,
        "only copy the rows above the watermark; follow with 'rebuild'",
        database,
        check_date_ids,
    )
    add_command(
        "rebuild",
        _rebuild_from_bronze,
        "rebuild silver and the fact from all of bronze",
    )
    add_command(
        "reset",
        _reset_bronze,
        "empty the source table, bronze and silver, and set the watermark back",
        database,
    )
    add_command(
        "stream",
        _run_stream,
        "process the new Parquet files of a folder",
        _choice_option("job", jobs.STREAMS),
        folder,
        output,
    )
    add_command(
        "upkeep",
        _make_job_handler(jobs.MAINTENANCE_JOBS),
        "repair, extend or export tables",
        _choice_option("job", jobs.MAINTENANCE_JOBS),
        output,
    )
    add_command(
        "report",
        _make_job_handler(jobs.REPORTS),
        "run a report or check",
        _choice_option("job", jobs.REPORTS),
        output,
    )
    add_command(
        "forecast",
        _run_forecast,
        "forecast six months of units per model category",
        cutoff,
        output,
    )
    add_command(
        "show",
        _make_job_handler(jobs.TABLES),
        "look into a stored table",
        _choice_option("job", jobs.TABLES),
        output,
    )
    add_command(
        "sql",
        _run_sql,
        "query silver and the star by their catalog names",
        _shared_option("statement"),
        output,
    )
    add_command(
        "superseded",
        _print_superseded_folders,
        "list earlier table versions and compacted files, which no job reads any more",
    )
    return parser


def _add_warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--root", required=True, help="the warehouse folder")
    parser.add_argument(
        "--name", default="sales", help="the prefix of the warehouse's catalog schemas"
    )
    parser.add_argument(
        "--inherit",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="existing Parquet data that a table starts from; it is never written to",
    )
    parser.add_argument(
        "--block-days",
        type=int,
        default=PartitionLayout.block_days,
        help="dates per partition of the fact",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=PartitionLayout.buckets,
        help="partitions of each growing dimension",
    )
    parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting",
    )


def _shared_option(name: str, **kwargs) -> argparse.ArgumentParser:
    """Build a parent parser with one argument, for reuse across subcommands."""
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(name, **kwargs)
    return parent_parser


def _choice_option(
    name: str, choices: Mapping[str, jobs.Job], **kwargs
) -> argparse.ArgumentParser:
    width = max(map(len, choices))
    help_text = "\n".join(
        f"{choice:{width}}  {job.purpose}" for choice, job in choices.items()
    )
    return _shared_option(
        name, choices=choices, metavar="NAME", help=help_text, **kwargs
    )


def _make_job_handler(
    choices: Mapping[str, jobs.Job],
) -> Callable[[Warehouse, argparse.Namespace], object]:
    return lambda warehouse, args: choices[args.job].run(warehouse)


def _load_files(warehouse: Warehouse, args: argparse.Namespace) -> ingest.IngestResult:
    database = _get_database_source(warehouse, args)
    if database and args.mode != DEFAULT_LINE_LOAD_MODE:
        raise SystemExit(
            f"A database can only be loaded with --mode {DEFAULT_LINE_LOAD_MODE}."
        )
    lines_df = ingest.read_delivered_lines(warehouse.spark, args.paths)
    if database:
        return ingest.load_lines_to_database(warehouse, lines_df, database)
    return jobs.LINE_LOAD_MODES[args.mode].run(warehouse, lines_df)


def _stream_inbox(warehouse: Warehouse, args: argparse.Namespace) -> None:
    stream_files(warehouse, read_path_stream(warehouse.spark, args.folder))


def _load_inbox_with_audit(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return inbox.load_inbox(warehouse, args.folder)


def _load_uploads(
    warehouse: Warehouse, args: argparse.Namespace
) -> ingest.IngestResult:
    return ingest.load_whole_files(
        warehouse, read_whole_files(warehouse.spark, args.paths)
    )


def _check_headers(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return check_headers(read_whole_files(warehouse.spark, args.paths)).drop(
        "file_text", "header"
    )


def _get_status(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if database := _get_database_source(warehouse, args):
        return database.status()
    source = bronze.own_source(warehouse)
    return summarize_source(source.sales_per_day(), source.watermark())


def _load_increment(warehouse: Warehouse, args: argparse.Namespace) -> bronze.Slice:
    return load.load_increment(
        warehouse, _get_validated_source(warehouse, args), merge=not args.rebuild_fact
    )


def _load_late_rows(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    sales_df = warehouse.source.read()
    return late_rows.load_late_rows(
        warehouse, sales_df, warehouse.watermark(), merge=not args.rebuild_fact
    )


def _apply_corrections(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    facts_df = apply_corrections(
        warehouse, warehouse.source.read(), args.since, warehouse.watermark()
    )
    return facts_df.filter("outcome != 'kept'")


def _withdraw_slice(warehouse: Warehouse, args: argparse.Namespace) -> None:
    print(
        "Withdrawn."
        if withdrawal.roll_back_slice(warehouse, args.slice)
        else "Bronze has no rows in such a slice."
    )


def _copy_to_bronze(warehouse: Warehouse, args: argparse.Namespace) -> bronze.Slice:
    return bronze.copy_to_bronze(warehouse, _get_validated_source(warehouse, args))


def _rebuild_from_bronze(warehouse: Warehouse, _: argparse.Namespace) -> None:
    load.rebuild_from_bronze(warehouse)


def _reset_bronze(warehouse: Warehouse, args: argparse.Namespace) -> None:
    bronze.reset(warehouse, _get_database_source(warehouse, args))


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame | None:
    return jobs.STREAMS[args.job].run(warehouse, args.folder)


def _run_forecast(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return forecast_units(warehouse.silver.read(), args.cutoff)


def _run_sql(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    warehouse.register_tables()
    return warehouse.spark.sql(args.statement)


def _print_superseded_folders(warehouse: Warehouse, _: argparse.Namespace) -> None:
    for folder in warehouse.superseded_folders():
        print(folder)


def _get_validated_source(
    warehouse: Warehouse, args: argparse.Namespace
) -> WatermarkedSource:
    source = _get_source(warehouse, args)
    if args.check_date_ids:
        bronze.require_regular_date_ids(source)
    return source


def _get_source(warehouse: Warehouse, args: argparse.Namespace) -> WatermarkedSource:
    return _get_database_source(warehouse, args) or bronze.own_source(warehouse)


def _get_database_source(
    warehouse: Warehouse, args: argparse.Namespace
) -> DatabaseSource | None:
    """Build the ``--database`` source, if given. Settings come from a file to keep passwords out of the process list."""
    return (
        DatabaseSource(warehouse.spark, **json.loads(args.database.read_text()))
        if args.database
        else None
    )
