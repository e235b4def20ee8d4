"""Run the freight data mart's jobs. Paths may be on any file system that Spark can reach."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from freightmart.dimensions import jobs as dimension_jobs
from freightmart.dimensions.kinds import CARRIER, WAREHOUSE
from freightmart.facts import ledgered_facts
from freightmart.plans import maintenance
from freightmart.plans.bootstrap import bootstrap, describe_tables
from freightmart.plans.defects import inject_defects
from freightmart.plans.incremental_load import LoadStopped, run_load
from freightmart.plans.publish import publish_reports
from freightmart.plans.rehearsal import (
    CITIES,
    FIRST_DAY,
    generate_shipments,
    write_daily_files,
)
from freightmart.plans.replication import replicate_star, report_from_database
from freightmart.plans.tolerant_load import run_tolerant_load
from freightmart.plans.transfer import transfer_facts, transferred_files
from freightmart.quality.files import get_pending_files
from freightmart.quality.jobs import validate_folder
from freightmart.schemas import SHIPMENT_FEED, STAR_TABLES
from freightmart.session import build_session
from freightmart.settings import ISO_DATE, DEFAULT_CALENDAR, Calendar, LoadSettings
from freightmart.sources.csv_reader import list_folder, read_csv_files
from freightmart.sources.database import Database
from freightmart.sources.dataset import read_table
from freightmart.sources.filesystem import escape_glob
from freightmart.sources.scratch import scratch_scope, stage
from freightmart.sources.star_schema import StarSchema

_Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Returns exit code 1 if an invalid file aborted a load."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    try:
        with scratch_scope(spark):
            args.command(spark, args)
    except LoadStopped as exc:
        print(f"The load stopped at {exc}", file=sys.stderr)
        return 1
    return 0


def _bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the star schema and seed its dimensions."""
    quotes = spark.read.parquet(args.rates) if args.rates else None
    star = bootstrap(
        spark, args.namespace, args.star, args.masters, quotes, Calendar(*args.calendar)
    )
    describe_tables(star).select("table_name", "row_count").show(truncate=False)


def _update_dimensions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the history and change files to the dimensions, and show the rejected records."""
    star = _get_star_schema(spark, args)
    dimension_jobs.load_carrier_history(star, args.masters).show(truncate=False)
    for kind in CARRIER, WAREHOUSE:
        dimension_jobs.apply_changes(star, args.masters, kind).show(truncate=False)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run data quality checks on a directory without loading it."""
    counts = validate_folder(
        spark, args.landing, *_get_star_schema(spark, args).dimensions(), args.output
    )
    counts.orderBy("file_name").show(truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new shipment files from the landing directory."""
    star = _get_star_schema(spark, args)
    now = datetime.now(UTC)
    settings = LoadSettings(date_formats=tuple(args.date_formats))
    if args.keep_going:
        pending_files = get_pending_files(
            list_folder(spark, args.landing), star["processed_files"].read()
        )
        files = read_csv_files(
            pending_files, args.landing, SHIPMENT_FEED, settings.required_columns
        )
        run_tolerant_load(files.headers, files.records, star, now, settings).groupBy(
            "outcome"
        ).count().show()
    else:
        result = run_load(args.landing, star, now, settings)
        result.files.filter("outcome NOT IN ('ignored', 'skipped')").orderBy(
            "file_name"
        ).show(truncate=False)
        result.raise_if_stopped()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the five standard reports on the committed facts."""
    star = _get_star_schema(spark, args)
    facts = ledgered_facts(star["fact_shipment"].read(), star["processed_files"].read())
    publish_reports(
        facts, *star.dimensions(), star["dq_run_summary"].read(), args.output
    ).show(truncate=False)


def _transfer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the committed facts to a relational database."""
    star = _get_star_schema(spark, args)
    database = _get_database(spark, args)
    transfer_facts(
        star["fact_shipment"].read(), star["processed_files"].read(), database
    )
    transferred_files(database).orderBy("file_name", ascending=False).show(
        truncate=False
    )


def _replicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replicate the star schema to a relational database and generate the five reports from the replica."""
    star = _get_star_schema(spark, args)
    database = _get_database(spark, args)
    replicate_star(
        {name: star[name].read() for name in STAR_TABLES}, database, args.output
    )
    report_from_database(database, args.output).orderBy("object_name").show(
        truncate=False
    )


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate tables from a dataset directory to the star schema's catalog tables."""
    sources = {name: read_table(spark, args.dataset, name) for name in args.tables}
    star = maintenance.migrate_to_catalog(
        sources, args.namespace or "freight", args.star
    )
    maintenance.build_table_inventory(star, sources).orderBy(
        "table_name", "month"
    ).show(args.rows, truncate=False)


def _extend_calendar(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extend the date dimension so that pending files with later dates can be loaded."""
    dimension_jobs.extend_calendar(_get_star_schema(spark, args), args.through)


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back all loads since a timestamp and reset their files to pending."""
    files = maintenance.roll_back_loads(_get_star_schema(spark, args), args.since)
    files.filter("is_undone").orderBy("file_name").show(args.rows, truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the fact table's small data files by month."""
    months = maintenance.compact_facts(
        _get_star_schema(spark, args)["fact_shipment"], args.rows_per_file
    )
    months.orderBy("month", ascending=False).show(args.rows, truncate=False)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate synthetic daily shipment files for the current warehouses and carriers."""
    warehouses, carriers = _get_star_schema(spark, args).dimensions()
    shipments = generate_shipments(
        warehouses,
        carriers,
        spark.createDataFrame(list(CITIES), "string"),
        days=args.days,
        rows_per_day=args.rows_per_day,
        start=args.start,
        seed=args.seed,
    )
    write_daily_files(shipments, args.output)


def _inject_defects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a directory of shipment files, injecting the five standard defects."""
    files = read_csv_files(
        list_folder(spark, args.landing), args.landing, SHIPMENT_FEED
    )
    inject_defects(stage(files.records), args.output)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of a stored table or report."""
    spark.read.parquet(escape_glob(args.table)).show(args.rows, truncate=False)


def _get_star_schema(spark: SparkSession, args: argparse.Namespace) -> StarSchema:
    return StarSchema(spark, args.star, args.namespace)


def _get_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(
        spark,
        args.url,
        json.loads(args.properties.read_text()) if args.properties else {},
    )


_OPTIONS = {
    "star": {"required": True, "help": "folder of the star schema"},
    "namespace": {"help": "catalog namespace in which SQL sees the star schema"},
    "masters": {
        "required": True,
        "help": "folder of the carrier and warehouse master files",
    },
    "rates": {
        "help": "Parquet table of exchange rate quotes that names the currencies"
    },
    "landing": {"required": True, "help": "folder of incoming shipment files"},
    "output": {"required": True, "help": "folder to write to"},
    "calendar": {
        "nargs": 2,
        "type": date.fromisoformat,
        "default": (DEFAULT_CALENDAR.first_day, DEFAULT_CALENDAR.last_day),
        "metavar": ("FIRST_DAY", "LAST_DAY"),
        "help": "the days on which shipments may lie",
    },
    "date-formats": {
        "nargs": "+",
        "default": [ISO_DATE],
        "help": "formats of which each file uses one for its dates",
    },
    "through": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the last day to add",
    },
    "since": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "time in UTC of the first load to undo",
    },
    "rows-per-file": {"type": int, "default": 1_000_000},
    "dataset": {
        "required": True,
        "help": "folder that holds each table as <name>.parquet",
    },
    "tables": {
        "required": True,
        "nargs": "+",
        "choices": list(STAR_TABLES),
        "metavar": "TABLE",
    },
    "keep-going": {
        "action": "store_true",
        "help": "set faulty rows aside instead of stopping at their file",
    },
    "url": {"required": True, "help": "JDBC URL of the database"},
    "properties": {
        "type": Path,
        "help": "local JSON file with JDBC properties such as user and password",
    },
    "days": {"type": int, "default": 15},
    "rows-per-day": {"type": int, "default": 1000},
    "start": {"type": date.fromisoformat, "default": FIRST_DAY},
    "seed": {"type": int, "default": 0},
    "table": {"required": True, "help": "folder of the table"},
    "rows": {"type": int, "default": 20},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="freightmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: _Command, *option_names: str) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])

    star_options = "star", "namespace"
    add_command("bootstrap", _bootstrap, *star_options, "masters", "rates", "calendar")
    add_command("update-dimensions", _update_dimensions, *star_options, "masters")
    add_command("validate", _validate, *star_options, "landing", "output")
    add_command("load", _load, *star_options, "landing", "date-formats", "keep-going")
    add_command("extend-calendar", _extend_calendar, *star_options, "through")
    add_command("roll-back", _roll_back, *star_options, "since", "rows")
    add_command("compact", _compact, *star_options, "rows-per-file", "rows")
    add_command("migrate", _migrate, *star_options, "dataset", "tables", "rows")
    add_command("publish", _publish, *star_options, "output")
    add_command("transfer", _transfer, *star_options, "url", "properties")
    add_command("replicate", _replicate, *star_options, "url", "properties", "output")
    add_command(
        "generate",
        _generate,
        *star_options,
        "output",
        "days",
        "rows-per-day",
        "start",
        "seed",
    )
    add_command("damage", _inject_defects, "landing", "output")
    add_command("show", _show, "table", "rows")
    return parser
