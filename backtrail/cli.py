"""CLI that exposes each job in `backtrail.plans` as a subcommand and its parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import date, datetime
from types import ModuleType, UnionType

from pyspark.sql import DataFrame, SparkSession

from backtrail import plans
from backtrail.session import build_session
from backtrail.sources.scratch import scratch_scope

Job = Callable[..., DataFrame | None]

_DATA_DIR_HELP = "the folder that holds the input tables, or tables:NAMESPACE"
_OPTION_TYPES = {
    str: {"type": str},
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs in `backtrail.plans`, keyed by name."""
    names = (
        info.name for info in pkgutil.iter_modules(plans.__path__) if not info.ispkg
    )
    return discover_jobs(
        [importlib.import_module(f"{plans.__name__}.{name}") for name in names]
    )


def discover_jobs(modules: Sequence[ModuleType]) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="backtrail", description=None if jobs else plans.__doc__
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for param in _get_job_parameters(job):
            _add_option(subparser, param.name, param.annotation, param.default)
        subparser.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
) -> None:
    """Run a single job, logging the location and counts of each commit."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_path, show_rows = (
        options.pop(name) for name in ("job", "save", "show")
    )
    job_kwargs = {
        param.name: _get_option_value(options, param.name, param.annotation)
        for param in _get_job_parameters(job)
    }
    logging.basicConfig(stream=sys.stderr, format="%(message)s")
    logging.getLogger("backtrail").setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope():
        result = job(spark, **job_kwargs)
        if result is not None and output_path:
            result.write.parquet(output_path)
            result = spark.read.parquet(output_path)
        if result is not None and show_rows:
            result.show(show_rows, truncate=False)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: type, default: object
) -> None:
    """Add a CLI argument, positional if it has no default. Dataclasses get one option per field."""
    if default is inspect.Parameter.empty:
        parser.add_argument(
            name, help=_DATA_DIR_HELP if name.endswith("_dir") else "a table's name"
        )
        return
    if is_dataclass(param_type):
        for field in fields(param_type):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    if name == "now":
        default = datetime.now().replace(microsecond=0)
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag, default=default, help="default: %(default)s", **_OPTION_TYPES[param_type]
    )


def _get_option_value(options: dict, name: str, param_type: type) -> object:
    if is_dataclass(param_type):
        return param_type(
            *(
                _get_option_value(options, field.name, field.type)
                for field in fields(param_type)
            )
        )
    return options[name]
