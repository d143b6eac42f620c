"""Command-line interface with one subcommand per schedulable job."""

import argparse
import json
import os
import tomllib
from collections.abc import Callable, Sequence
from configparser import ConfigParser
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from panelmill.accounts import FARM_OUTPUT, yearly_table
from panelmill.errors import enable_progress_logging
from panelmill.operators.profile import preview_table, profile_table
from panelmill.plans.deliveries import convert_semicolon_files, ingest_deliveries
from panelmill.plans.gold import run_gold, write_statistics
from panelmill.plans.landing import land_deliveries
from panelmill.plans.publish import plan_publication, publish_warehouse, sync_warehouse
from panelmill.plans.refresh import Layers, run_pipeline
from panelmill.plans.silver import read_raw, reload_periods, run_silver
from panelmill.revisions.merge import merge_revisions, revisable_copy
from panelmill.session import get_application_session
from panelmill.sources.csv import csv_export, csv_lines
from panelmill.sources.lake import parquet_overwrite, read_parquet
from panelmill.sources.warehouse import Warehouse
from panelmill.spec import PanelSpec
from panelmill.streaming.corrections import (
    follow_activity,
    follow_alerts,
    follow_leaders,
    follow_totals,
)
from panelmill.streaming.inbox import Inbox
from panelmill.streaming.loads import follow_growth, follow_silver

STREAMS = {
    "silver": follow_silver,
    "growth": follow_growth,
    "activity": follow_activity,
}
SILVER_SOURCE_STREAMS = {
    "totals": follow_totals,
    "leaders": follow_leaders,
    "alerts": follow_alerts,
}


def read_warehouse_config(path: str) -> Warehouse:
    """Read the ``[warehouse]`` section of an INI file: ``url``, ``connections`` and any Spark JDBC options.

    Values of the form ``$NAME`` are read from that environment variable, which keeps passwords out of the file.
    """
    parser = ConfigParser(interpolation=None)
    parser.optionxform = str
    with open(path, encoding="utf-8") as file:
        parser.read_file(file)
    options = {
        key: os.environ[value[1:]] if value.startswith("$") else value
        for key, value in parser.items("warehouse")
    }
    url = options.pop("url")
    connections = int(options.pop("connections", Warehouse.connections))
    return Warehouse(url, options, connections)


def read_panel(path: str) -> PanelSpec:
    """Load a `PanelSpec` from a TOML file."""
    with open(path, "rb") as file:
        return PanelSpec(**tomllib.load(file))


def job_parameter(assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``. The value is decoded as JSON (e.g. a number or list), falling back to a plain string."""
    name, raw_value = assignment.split("=", 1)
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def _run_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the silver table from raw CSV files with identical headers."""
    run_silver(
        spark,
        args.bronze,
        args.silver,
        args.panel,
        args.by_year,
        multiLine=args.multi_line,
    )


def _run_reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild selected years of a silver table partitioned by year."""
    raw_df = read_raw(spark, args.bronze, FARM_OUTPUT, multiLine=args.multi_line)
    reload_periods(
        yearly_table(spark, args.silver, "pib double"), raw_df, args.years, FARM_OUTPUT
    )


def _run_revise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge all revisions to date into a stored copy of the silver table, quarantining invalid ones."""
    target_table = revisable_copy(read_parquet(spark, args.silver), args.output)
    merge_revisions(target_table, read_parquet(spark, args.revisions), args.quarantine)


def _run_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the silver table from CSV files with differing headers, quarantining invalid files."""
    lines_df = csv_lines(spark, args.bronze)
    if args.semicolons:
        lines_df = convert_semicolon_files(lines_df)
    ingest_deliveries(lines_df, args.panel, args.silver, args.quarantine)


def _run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new CSV files with arbitrary headers to one bronze table, storing all values as strings."""
    land_deliveries(csv_lines(spark, args.bronze), args.output)


def _run_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the four gold tables and their statistics from the silver table."""
    tables = run_gold(spark, args.silver, args.gold, args.panel, args.format, args.top)
    write_statistics(tables, args.gold, args.format)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the warehouse copies of the gold tables."""
    publish_warehouse(
        spark,
        args.gold,
        args.panel.gold_tables,
        read_warehouse_config(args.warehouse),
        args.format,
    )


def _dry_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the SQL that publishing to PostgreSQL would execute and the number of rows it would reject."""
    plans_df = plan_publication(spark, args.gold, args.panel.gold_tables, args.format)
    for plan in plans_df.orderBy("publish_order").collect():
        print(
            f"-- {plan.gold_table}: {plan.row_count} rows, {plan.refused_rows} refused"
        )
        print(*plan.statements, sep=";\n", end=";\n")


def _run_sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the existing warehouse copies of the gold tables, sending only changed rows."""
    sync_warehouse(
        spark, args.gold, args.panel, read_warehouse_config(args.warehouse), args.format
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the silver, gold and warehouse tables, or resume an interrupted run given its id."""
    layers = Layers(
        bronze=args.bronze,
        silver=args.silver,
        gold=args.gold,
        runs=args.runs,
        csv_options={"multiLine": args.multi_line},
        gold_format=args.format,
        gold_statistics=True,
        silver_by_period=args.by_year,
    )
    audit_options = {"tolerance": args.tolerance, "audited_periods": args.audit_years}
    run_pipeline(
        spark,
        args.panel,
        layers,
        read_warehouse_config(args.warehouse),
        args.top,
        args.run_id,
        **audit_options,
    )


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query that updates tables as Parquet files arrive in a directory."""
    inbox = Inbox(args.inbox, args.checkpoint, args.interval)
    if args.stream in STREAMS:
        query = STREAMS[args.stream](spark, inbox, args.output)
    elif args.base:
        query = SILVER_SOURCE_STREAMS[args.stream](
            spark, inbox, args.output, read_parquet(spark, args.base)
        )
    else:
        raise SystemExit(f"the {args.stream} stream needs --base")
    query.awaitTermination()


def _run_inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of a table, and the null count and range of each column."""
    df = spark.read.load(args.table, format=args.format)
    columns, preview_df = preview_table(df)
    preview_df.show()
    profile_table(df).show(len(columns))


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the named job on a directory of input tables and write its result."""
    write_output = csv_export if args.csv else parquet_overwrite
    write_output(
        resolve_name(f"panelmill.{args.job}")(spark, args.tables, **dict(args.set)),
        args.output,
    )


ARGUMENTS = {
    "--panel": {
        "type": read_panel,
        "default": FARM_OUTPUT,
        "help": "TOML file of the panel (default: farm output)",
    },
    "--bronze": {"required": True, "help": "file or folder of raw CSV"},
    "--silver": {"required": True, "help": "location of the silver table"},
    "--gold": {"required": True, "help": "folder of the gold tables"},
    "--runs": {"required": True, "help": "folder of the run histories"},
    "--quarantine": {
        "required": True,
        "help": "location for the rows that are set aside",
    },
    "--revisions": {"required": True, "help": "Parquet table of revisions"},
    "--by-year": {
        "action": "store_true",
        "help": "store a folder per year, so that years can be reloaded",
    },
    "--years": {
        "required": True,
        "type": int,
        "nargs": "+",
        "help": "the years to rebuild",
    },
    "--warehouse": {"required": True, "help": "INI file with the connection details"},
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks in quoted cells; files are then not split",
    },
    "--semicolons": {
        "action": "store_true",
        "help": "also read files with semicolons and decimal commas",
    },
    "--format": {
        "default": "parquet",
        "help": "format of the stored tables (default: parquet)",
    },
    "--top": {
        "type": int,
        "default": 10,
        "help": "length of each year's list of leaders (default: 10)",
    },
    "--run-id": {"help": "name of the run, such as its date (default: a new one)"},
    "--tolerance": {
        "type": float,
        "help": "stop before gold if a year's total moves by more than this share",
    },
    "--audit-years": {
        "type": int,
        "nargs": "+",
        "help": "the years that the tolerance applies to (default: all)",
    },
    "table": {"help": "location of a table"},
    "stream": {"choices": [*STREAMS, *SILVER_SOURCE_STREAMS]},
    "--inbox": {"required": True, "help": "folder in which files arrive"},
    "--checkpoint": {
        "required": True,
        "help": "folder for the progress of this stream",
    },
    "--base": {"help": "the silver table that the revisions apply to"},
    "--interval": {
        "help": "keep running with this time between batches, such as '10 minutes'"
    },
    "job": {
        "help": "package, module and function, such as reports.series.moving_average"
    },
    "--tables": {"required": True, "help": "folder of the input tables"},
    "--set": {
        "type": job_parameter,
        "action": "append",
        "default": [],
        "help": "a job's parameter, such as year=2020",
    },
    "--csv": {"action": "store_true", "help": "store CSV files instead of Parquet"},
    "--output": {"required": True, "help": "location of the result"},
}

COMMANDS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], str]] = {
    "silver": (_run_silver, "--bronze --silver --panel --multi-line --by-year"),
    "reload": (_run_reload, "--bronze --silver --multi-line --years"),
    "revise": (_run_revise, "--silver --revisions --output --quarantine"),
    "deliveries": (
        _run_deliveries,
        "--bronze --silver --quarantine --panel --semicolons",
    ),
    "land": (_run_land, "--bronze --output"),
    "gold": (_run_gold, "--silver --gold --panel --format --top"),
    "publish": (_run_publish, "--gold --warehouse --panel --format"),
    "dry-run": (_dry_run, "--gold --panel --format"),
    "sync": (_run_sync, "--gold --warehouse --panel --format"),
    "refresh": (
        _run_refresh,
        "--bronze --silver --gold --runs --warehouse --run-id --tolerance --audit-years "
        "--panel --multi-line --by-year --format --top",
    ),
    "follow": (_run_follow, "stream --inbox --checkpoint --output --base --interval"),
    "inspect": (_run_inspect, "table --format"),
    "report": (_run_report, "job --tables --output --set --csv"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand on the cluster configured by ``spark-submit``, or locally if there is none."""
    parser = argparse.ArgumentParser(
        prog="panelmill", description="Jobs on the panel of municipal accounts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    enable_progress_logging()
    args.run(get_application_session(f"panelmill {args.command}"), args)
