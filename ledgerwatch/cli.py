"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from ledgerwatch.jobs import get_all_jobs
from ledgerwatch.plans import examples
from ledgerwatch.session import build_session
from ledgerwatch.sources.dataset import DataDir, Stores

_ARG_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the audit jobs."""
    run(build_parser(), argv)


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job, then show its first rows or save the full result."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerwatch").setLevel(logging.INFO)
    spark = build_session(f"ledgerwatch {args.job.__name__}")
    data_dir = (
        Stores(args.data_dir, args.lake, args.database_url)
        if "lake" in args
        else args.data_dir
    )
    result = args.job(spark, data_dir, **get_job_kwargs(args))
    if args.save:
        result.write.save(args.save, format=args.save_format, header=True, escape='"')
    else:
        result.show(args.show, truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for the audit jobs, excluding the examples, whose arguments are fixed."""
    jobs = {
        name: job
        for name, job in get_all_jobs().items()
        if job.__module__ != examples.__name__
    }
    return build_jobs_parser(
        jobs, "ledgerwatch", "Payment audit and fraud detection on Apache Spark."
    )


def build_jobs_parser(
    jobs: Mapping[str, Callable[..., DataFrame]], prog: str, description: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=prog,
        description=description,
        epilog="@FILE reads further arguments from FILE, one per line. Pass secrets that way.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of source tables")
        for parameter in _get_job_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        _add_store_options(subparser, inspect.signature(job).parameters)
        result_group = subparser.add_argument_group("result")
        result_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
        result_group.add_argument(
            "--save", metavar="FOLDER", help="write all rows to this new folder instead"
        )
        result_group.add_argument(
            "--save-format", choices=("parquet", "json", "csv"), default="parquet"
        )
    return parser


def get_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments from the parsed CLI arguments."""
    kwargs = {}
    for parameter in _get_job_parameters(args.job):
        name, param_type = parameter.name, parameter.annotation
        if dataclasses.is_dataclass(param_type):
            values = [
                getattr(args, f"{name}_{field.name}")
                for field in dataclasses.fields(param_type)
            ]
            kwargs[name] = param_type(*values)
        else:
            kwargs[name] = getattr(args, name)
    return kwargs


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters, skipping the Spark session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_store_options(
    parser: argparse.ArgumentParser, parameters: Mapping[str, inspect.Parameter]
) -> None:
    if parameters["data_dir"].annotation == DataDir:
        storage_group = parser.add_argument_group("loaded rows")
        storage_group.add_argument(
            "--lake",
            metavar="FOLDER",
            help="also read what jobs have loaded into this lake",
        )
        if "database_url" not in parameters:
            storage_group.add_argument(
                "--database-url", help="read the audit tables from this database"
            )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    param_type, *_ = typing.get_args(annotation) or (annotation,)
    flag = "--" + name.replace("_", "-")
    if dataclasses.is_dataclass(param_type):
        for field in dataclasses.fields(param_type):
            _add_option(
                parser, f"{name}_{field.name}", field.type, getattr(default, field.name)
            )
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif default is inspect.Parameter.empty:
        parser.add_argument(
            flag, type=_ARG_PARSERS.get(param_type, param_type), required=True
        )
    else:
        help_text = None if default is None else f"default: {default}"
        parser.add_argument(
            flag,
            type=_ARG_PARSERS.get(param_type, param_type),
            default=default,
            help=help_text,
        )
