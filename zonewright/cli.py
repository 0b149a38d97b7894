"""Command-line interface for scheduled runs. See ``python -m zonewright --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql import SparkSession

from zonewright.errors import LoadError
from zonewright.jobs.modelling.spec_models import read_mapping_specs
from zonewright.jobs.raw import RawTables
from zonewright.jobs.registry import Job, all_jobs
from zonewright.jobs.schedule import Load
from zonewright.plans.runner import BUILT, run_models, run_with_upstream
from zonewright.plans.spec_files import read_spec_folder
from zonewright.run import Run
from zonewright.session import build_session
from zonewright.sources.warehouse import DEV, Environment, Warehouse

log = logging.getLogger(__name__)


def _create_run(args: argparse.Namespace) -> Run:
    return Run(args.batch_id) if args.batch_id else Run()


def _run_models_command(spark: SparkSession, args: argparse.Namespace) -> bool:
    raw_tables = RawTables(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse, args.environment)
    if not args.stored_staging:
        raw_tables.attach_to(warehouse)
    specs = (
        read_spec_folder(args.specs)
        if args.specs
        else read_mapping_specs(raw_tables, args.spec_tables)
    )
    if args.model:
        run_with_upstream(
            warehouse, specs, args.model, _create_run(args), args.full_refresh
        )
        return True
    outcomes = run_models(warehouse, specs, _create_run(args), args.full_refresh)
    for outcome in outcomes:
        print(
            outcome.model_name,
            outcome.status,
            outcome.row_count,
            outcome.message,
            sep="\t",
        )
    return all(outcome.status == BUILT for outcome in outcomes)


def _get_job_options(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments from CLI options. Raise ``LoadError`` for any it does not accept."""
    parameters = inspect.signature(job).parameters
    options = {
        name: yaml.safe_load(value)
        for name, _, value in (setting.partition("=") for setting in args.set)
    }
    default_env = (
        parameters["environment"].default if "environment" in parameters else None
    )
    if args.warehouse or args.environment or isinstance(default_env, Environment):
        options["environment"] = Environment(
            args.environment or (default_env or DEV).name, args.warehouse, strict=True
        )
    if args.batch_id and "batch_id" in parameters:
        options["batch_id"] = args.batch_id
    elif (
        args.batch_id
        or args.since
        or args.until
        or (args.warehouse and "loads" in parameters)
    ):
        # Never run the default backfill on a persistent warehouse: it would replay old batches over newer rows.
        load = Load(_create_run(args), args.since, args.until)
        options.update({"load": load} if "load" in parameters else {"loads": [load]})
    if args.interval:
        options["interval"] = args.interval
    if unknown_options := sorted(options.keys() - parameters.keys()):
        raise LoadError(f"{args.name} takes no {' or '.join(unknown_options)}")
    return options


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> bool:
    job = all_jobs()[args.name]
    result_df = job(spark, args.data, **_get_job_options(job, args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
    return True


def _run_table_command(spark: SparkSession, args: argparse.Namespace) -> bool:
    warehouse = Warehouse(spark, args.warehouse, args.environment)
    table = warehouse.table(args.name)
    if args.compact:
        table.compact()
    if args.publish:
        warehouse.publish(args.name)
    print("columns", table.schema.simpleString(), sep="\t")
    print("runs", *table.batch_ids, sep="\t")
    for folder in table.unused_folders():
        print("unused", folder, sep="\t")
    return True


def _add_warehouse_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--warehouse", required=required, help="folder that holds the stored tables"
    )
    parser.add_argument(
        "--environment", required=required, help="what {Environment} stands for"
    )


def _add_input_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the raw tables as <table>.parquet",
    )
    parser.add_argument(
        "--batch-id", help="name of the run; give the same name again to resume it"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="zonewright", description="Mapping-driven warehouse loads on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    models_parser = subparsers.add_parser(
        "models", help="run the models of a mapping spec"
    )
    _add_input_arguments(models_parser)
    _add_warehouse_arguments(models_parser, required=True)
    models_parser.add_argument(
        "--model", help="run only this model and those that it reads"
    )
    models_parser.add_argument(
        "--specs",
        type=Path,
        help="folder of YAML, JSON or workbook specs, instead of the spec tables",
    )
    models_parser.add_argument(
        "--spec-tables",
        default="spec",
        help="what the names of the three spec tables start with",
    )
    models_parser.add_argument(
        "--stored-staging",
        action="store_true",
        help="read what the job refresh_staging keeps",
    )
    models_parser.add_argument(
        "--full-refresh", action="store_true", help="build the models as on a first run"
    )
    models_parser.set_defaults(command=_run_models_command)

    job_parser = subparsers.add_parser(
        "job",
        help="run one job; 'job --help' lists them",
        description="Without --warehouse, a job that stores tables makes a trial run in a new warehouse.",
        epilog="\n".join(
            f"{name}\n    {job.__doc__.splitlines()[0]}"
            for name, job in all_jobs().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.add_argument(
        "name", choices=all_jobs(), metavar="name", help="one of the jobs below"
    )
    _add_input_arguments(job_parser)
    _add_warehouse_arguments(job_parser, required=False)
    job_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="run one load, of the rows that arrived from then on",
    )
    job_parser.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="run one load, of the rows that arrived before then",
    )
    job_parser.add_argument(
        "--interval",
        help="keep a feed running, looking for files this often, such as '1 minute'",
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="any other parameter of the job",
    )
    job_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    job_parser.set_defaults(command=_run_job_command)

    table_parser = subparsers.add_parser(
        "table", help="show a stored table's columns, finished runs and unused folders"
    )
    table_parser.add_argument("name", help="a model's name, or schema.table")
    _add_warehouse_arguments(table_parser, required=True)
    table_parser.add_argument(
        "--compact", action="store_true", help="first rewrite it into few files"
    )
    table_parser.add_argument(
        "--publish", action="store_true", help="show it in Spark's catalog from now on"
    )
    table_parser.set_defaults(command=_run_table_command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a load was rejected or a model was not built."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return (
            0
            if args.command(SparkSession.getActiveSession() or build_session(), args)
            else 1
        )
    except LoadError as error:
        log.error("%s", error)
        return 1
