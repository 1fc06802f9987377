"""Command-line interface for running a configured pipeline, or a single job on a data directory."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lodgewatch import jobs
from lodgewatch.config import ConfigError, PipelineConfig
from lodgewatch.operators.cleaning import MissingColumnsError
from lodgewatch.plans.bronze.landing import FailedDownloadError, load_bronze
from lodgewatch.plans.geocoding.service import IncompleteGeocodingError
from lodgewatch.plans.silver.refresh import (
    fetch_missing_addresses,
    refresh_silver,
    resume_refresh,
    run_pipeline,
)
from lodgewatch.session import session_builder

_STAGES = {
    "run": run_pipeline,
    "land": load_bronze,
    "geocode": fetch_missing_addresses,
    "refresh": refresh_silver,
}

# Configuration and feed errors, where a message is more useful than a stack trace.
_USER_ERRORS = (
    ConfigError,
    FailedDownloadError,
    FileNotFoundError,
    MissingColumnsError,
    IncompleteGeocodingError,
)


def _spark() -> SparkSession:
    return session_builder().getOrCreate()


def _get_docstring_summary(func: object) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _run_stage(arguments: argparse.Namespace) -> None:
    config = PipelineConfig.from_file(arguments.config)
    arguments.stage(_spark(), config)


def _resume_refresh(arguments: argparse.Namespace) -> None:
    config = PipelineConfig.from_file(arguments.config)
    resume_refresh(_spark(), config, arguments.root, arguments.run).show()


def _run_job(arguments: argparse.Namespace) -> None:
    job, options = getattr(jobs, arguments.name), {}
    if "output_dir" in inspect.signature(job).parameters:
        if not arguments.output_dir:
            raise ConfigError(
                f"{arguments.name} keeps tables; say where with --output-dir."
            )
        options["output_dir"] = arguments.output_dir
    elif arguments.output_dir:
        raise ConfigError(
            f"{arguments.name} keeps no tables; use --save to store its result."
        )
    result = job(_spark(), arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name in jobs.__all__:
        print(f"{name}: {_get_docstring_summary(getattr(jobs, name))}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lodgewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    for name, stage in _STAGES.items():
        command = subparsers.add_parser(name, help=_get_docstring_summary(stage))
        command.add_argument("config", help="a YAML or JSON file")
        command.set_defaults(action=_run_stage, stage=stage)

    command = subparsers.add_parser(
        "resume", help=_get_docstring_summary(resume_refresh)
    )
    command.add_argument("config", help="a YAML or JSON file")
    command.add_argument(
        "root", help="the folder that holds the editions of the silver tables"
    )
    command.add_argument("run", help="the name of this refresh, such as its date")
    command.set_defaults(action=_resume_refresh)

    command = subparsers.add_parser(
        "job", help="Run one job on the Parquet tables of a data folder."
    )
    command.add_argument(
        "name",
        choices=jobs.__all__,
        metavar="name",
        help="one of those that `list` shows",
    )
    command.add_argument("data_dir")
    command.add_argument(
        "--output-dir", help="where the job keeps its tables; required if it has any"
    )
    command.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder and do not show it",
    )
    command.set_defaults(action=_run_job)

    subparsers.add_parser(
        "list", help="Show every job and what it is for."
    ).set_defaults(action=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lodgewatch").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except _USER_ERRORS as error:
        print(f"lodgewatch: {error}", file=sys.stderr)
        return 1
    return 0
