"""Command-line interface. See ``python -m spokewise --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from spokewise import catalog
from spokewise.errors import InputError
from spokewise.plans import export, workflow
from spokewise.policy import FEED_YEARS
from spokewise.session import build_session
from spokewise.sources.commits import CommitLog
from spokewise.sources.files import join_path
from spokewise.sources.outputs import get_current_outputs, find_outputs, publishing

log = logging.getLogger("spokewise")

FAILED, BAD_INPUT = 1, 2


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except InputError as error:
        log.error("%s", error)
        return BAD_INPUT
    except Exception:
        log.exception("the job failed")
        return FAILED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "spokewise", description="Bike-share analytics on Spark."
    )
    parser.add_argument(
        "--master", help="such as 'local[8]'; leave it out under spark-submit"
    )
    parser.add_argument(
        "--spark-log-level", default="ERROR", choices=("ERROR", "WARN", "INFO")
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run consolidation, seasonality and economics"
    )
    run_parser.add_argument(
        "--input", required=True, help="the folder of the trip archive"
    )
    run_parser.add_argument(
        "--rides", help="the folder of the rides' year folders, if it is another"
    )
    run_parser.add_argument("--output", required=True)
    run_parser.add_argument(
        "--jobs", nargs="+", choices=workflow.JOBS, default=list(workflow.JOBS)
    )
    run_parser.add_argument(
        "--years", nargs="+", default=FEED_YEARS, help="the year folders to combine"
    )
    run_parser.add_argument(
        "--report-year", type=int, default=date.today().year, help="for the ages"
    )
    run_parser.add_argument(
        "--force", action="store_true", help="also redo jobs that have finished"
    )
    run_parser.set_defaults(command=_run_jobs)

    export_parser = subparsers.add_parser(
        "export", help="copy their current outputs to a plain folder"
    )
    export_parser.add_argument(
        "--output", required=True, help="the output folder of a finished run"
    )
    export_parser.add_argument("--target", required=True, help="a new or empty folder")
    export_parser.set_defaults(command=_export)

    path_parser = subparsers.add_parser(
        "path", help="print where one of a job's outputs currently is"
    )
    path_parser.add_argument("folder", help="the job's output folder")
    path_parser.add_argument("name", help="the output, such as rides_combined")
    path_parser.set_defaults(command=_path)

    query_parser = subparsers.add_parser(
        "query", help="run any one job or query and show its first rows"
    )
    query_parser.add_argument("name", choices=catalog.discover_plans(), metavar="NAME")
    query_parser.add_argument(
        "--input", required=True, help="the folder of the input tables"
    )
    query_parser.add_argument(
        "--output", help="where to write its outputs, or a query's result as CSV"
    )
    query_parser.add_argument("--show", type=int, default=20, metavar="ROWS")
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter or one of its fields, such as report_year=2026 or rules.min_seconds=60",
    )
    query_parser.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="list all jobs and queries").set_defaults(
        command=_list_plans
    )

    describe_parser = subparsers.add_parser(
        "describe", help="explain one of them and its parameters"
    )
    describe_parser.add_argument(
        "name", choices=catalog.discover_plans(), metavar="NAME"
    )
    describe_parser.set_defaults(command=_describe_plan)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the data that later runs have replaced"
    )
    superseded_parser.add_argument(
        "folder", help="a job's output folder, or a stored table within it"
    )
    superseded_parser.set_defaults(command=_list_superseded)
    return parser


def _run_jobs(options: argparse.Namespace) -> None:
    spark = _get_spark_session(options)
    counts_df = workflow.run_all_jobs(
        spark,
        options.input,
        options.output,
        jobs=options.jobs,
        rides_dir=options.rides,
        years=options.years,
        report_year=options.report_year,
        force=options.force,
    )
    counts_df.show(truncate=False)
    for job in options.jobs:
        _print_location(spark, join_path(options.output, job))


def _export(options: argparse.Namespace) -> None:
    contents_df = export.export_current_outputs(
        _get_spark_session(options), options.output, options.target
    )
    contents_df.show(truncate=False)


def _path(options: argparse.Namespace) -> None:
    outputs = get_current_outputs(_get_spark_session(options), options.folder)
    if options.name not in outputs.datasets and not outputs.folder.is_file(
        options.name
    ):
        raise InputError(
            f"there is no '{options.name}', only: {', '.join(outputs.datasets)}"
        )
    print(outputs.path(options.name))


def _run_query(options: argparse.Namespace) -> None:
    plan = catalog.discover_plans()[options.name]
    accepts_report_year = "report_year" in catalog.build_arguments(plan)
    defaults = [f"report_year={date.today().year}"] if accepts_report_year else []
    arguments = catalog.build_arguments(plan, [*defaults, *options.set])
    writes_outputs = "output_dir" in arguments
    if writes_outputs:
        arguments["output_dir"] = options.output

    spark = _get_spark_session(options)
    result_df = plan(spark, options.input, **arguments)
    if options.output and not writes_outputs:
        with publishing(spark, options.output) as outputs:
            outputs.write_csv(options.name, result_df)
        result_df = outputs.read(options.name)
    result_df.show(options.show, truncate=40)
    if options.output:
        _print_location(spark, options.output)


def _list_plans(_: argparse.Namespace) -> None:
    for name, plan in catalog.discover_plans().items():
        print(f"{name:30}{catalog.get_description(plan).splitlines()[0]}")


def _describe_plan(options: argparse.Namespace) -> None:
    plan = catalog.discover_plans()[options.name]
    print(catalog.get_description(plan), end="\n\n")
    for name, value in catalog.get_default_settings(plan).items():
        print(f"  {name} = {value}")


def _list_superseded(options: argparse.Namespace) -> None:
    for path in CommitLog(_get_spark_session(options), options.folder).superseded():
        print(path)


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    spark = build_session(options.master)
    spark.sparkContext.setLogLevel(options.spark_log_level)
    return spark


def _print_location(spark: SparkSession, output_dir: str) -> None:
    outputs = find_outputs(spark, output_dir)
    print("outputs:", outputs.folder.path if outputs else output_dir)
