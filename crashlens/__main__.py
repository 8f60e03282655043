"""Command-line interface. Run ``python -m crashlens --help`` to list the commands."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.batch import load_tables, run_batch
from crashlens.plans.ingest import log_files
from crashlens.session import build_session
from crashlens.sources.schemas import DATASETS

log = logging.getLogger("crashlens")

JOB_PACKAGES = (
    "analyses",
    "plans",
    "quality",
    "reports",
    "places",
    "linkage",
    "sketches",
    "streaming",
    "models",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"crashlens.{name}.queries") for name in JOB_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate CLI arguments. The result's ``run`` attribute is the command handler."""
    parser = argparse.ArgumentParser(
        prog="crashlens", description="Crash analytics on Spark."
    )
    parser.add_argument("--log-file", help="log to this file instead of the console")
    subparsers = parser.add_subparsers(dest="command", required=True)

    batch_parser = subparsers.add_parser(
        "batch", help="answer and save the analyses of a settings file"
    )
    batch_parser.add_argument(
        "settings", help="a YAML or JSON file like settings.example.yml"
    )
    batch_parser.set_defaults(run=_run_batch)

    load_parser = subparsers.add_parser(
        "load", help="store the inputs of a settings file as four tables"
    )
    load_parser.add_argument(
        "settings", help="a YAML or JSON file like settings.example.yml"
    )
    load_parser.add_argument("store_dir", help="the folder of the tables")
    load_parser.set_defaults(run=_run_load)

    deliver_parser = subparsers.add_parser(
        "deliver", help="add CSV files to the delivery log"
    )
    deliver_parser.add_argument(
        "dataset", choices=DATASETS, help="the table that the files feed"
    )
    deliver_parser.add_argument(
        "files", help="a CSV file, a folder of them or a quoted glob pattern"
    )
    deliver_parser.add_argument("data_dir", help="the folder of the tables")
    deliver_parser.set_defaults(run=_run_deliver)

    jobs = discover_jobs()
    job_parser = subparsers.add_parser(
        "job",
        help="run one job on a folder of Parquet tables",
        epilog="jobs:\n"
        + "\n".join(_format_job_help(name, jobs[name]) for name in jobs),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.add_argument("name", help="one of the jobs below")
    job_parser.add_argument("data_dir", help="the folder of the input tables")
    job_parser.add_argument(
        "more", nargs="*", help="the job's further arguments, in order"
    )
    job_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    job_parser.set_defaults(run=_run_job)

    arguments = parser.parse_args(argv)
    if arguments.command == "job":
        if arguments.name not in jobs:
            job_parser.error(f"unknown job {arguments.name!r}; --help lists them")
        arguments.job = jobs[arguments.name]
        if len(arguments.more) > len(_get_extra_parameters(arguments.job)):
            job_parser.error(
                f"too many arguments for {arguments.name}; --help lists them"
            )
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session. On failure, log the error and exit with status 1."""
    arguments = parse_arguments(argv)
    logging.basicConfig(
        filename=arguments.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    log.setLevel(logging.INFO)
    try:
        with build_session("crashlens") as spark:
            arguments.run(spark, arguments)
    except Exception as error:
        log.exception("The %s command failed", arguments.command)
        raise SystemExit(f"crashlens: {error}") from error


def _run_batch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for result in run_batch(spark, arguments.settings):
        print(
            f"{result.analysis.folder}: {result.headline or f'{result.row_count} rows'}"
        )
        result.rows.show(truncate=False)


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    load_tables(spark, arguments.settings, arguments.store_dir).show(
        1000, truncate=False
    )


def _run_deliver(spark: SparkSession, arguments: argparse.Namespace) -> None:
    log_files(spark, arguments.files, arguments.dataset, arguments.data_dir)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = arguments.job(spark, arguments.data_dir, *arguments.more)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=False)


def _get_extra_parameters(job: Callable[..., DataFrame]) -> list[str]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [
        param.name for param in parameters if param.kind is param.POSITIONAL_OR_KEYWORD
    ]


def _format_job_help(name: str, job: Callable[..., DataFrame]) -> str:
    usage = " ".join([name, *(f"[{param}]" for param in _get_extra_parameters(job))])
    return f"  {usage}\n      {inspect.getdoc(job).splitlines()[0]}"


if __name__ == "__main__":
    main()
