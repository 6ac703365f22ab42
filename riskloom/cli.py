"""Command-line interface: ``riskloom JOB DATA_DIR [options]``. Each job's parameters are exposed as options."""

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from riskloom import plans, streaming
from riskloom.operators.deployment import NoRelease
from riskloom.operators.quality import ValidationFailed
from riskloom.operators.training import MissingClass
from riskloom.plans.workflow import StepFailed
from riskloom.session import build_session

JobRegistry = dict[str, Callable[..., DataFrame]]

# A failed check should fail the job when it is run from a scheduler.
CLI_DEFAULT_OVERRIDES = {"raise_on_fail": True}


def discover_jobs(module: ModuleType) -> JobRegistry:
    """Find public functions defined in ``module`` that require only ``(spark, data_dir)`` and return a DataFrame."""
    jobs = {}
    for name, func in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(func)
        required_params = [
            param.name
            for param in signature.parameters.values()
            if param.default is param.empty
        ]
        is_job = (
            required_params == ["spark", "data_dir"]
            and signature.return_annotation is DataFrame
        )
        if is_job and func.__module__ == module.__name__ and name[0] != "_":
            jobs[name] = func
    return jobs


def get_available_jobs() -> JobRegistry:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs


def _get_job_defaults(job: Callable) -> dict[str, Any]:
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    return {
        param.name: CLI_DEFAULT_OVERRIDES.get(param.name, param.default)
        for param in optional_params
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if isinstance(default, bool):
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, Mapping):
        option_kwargs = {"type": json.loads, "metavar": "JSON"}
    else:
        value_type = next(iter(typing.get_args(annotation)), annotation)
        option_kwargs = {
            "type": value_type,
            "nargs": "+" if isinstance(default, tuple) else None,
        }
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **option_kwargs,
    )


def build_parser(jobs: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Dataclass parameters are expanded into one option per field."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_available_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.partition("\n\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; by default it is shown",
        )
        for param_name, default in _get_job_defaults(job).items():
            if dataclasses.is_dataclass(default):
                for field in dataclasses.fields(default):
                    _add_option(
                        subparser, field.name, field.type, getattr(default, field.name)
                    )
            else:
                _add_option(
                    subparser, param_name, job.__annotations__[param_name], default
                )
    return parser


def build_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed command line."""

    def resolve_value(name: str, default: Any) -> Any:
        if dataclasses.is_dataclass(default):
            return type(default)(
                **{field: getattr(args, field) for field in vars(default)}
            )
        return getattr(args, name)

    return {
        name: resolve_value(name, default)
        for name, default in _get_job_defaults(args.job).items()
    }


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> int:
    """Run one job and return the exit code."""
    args = build_parser(jobs).parse_args(argv)
    try:
        result_df = args.job(build_session(), args.data_dir, **build_job_kwargs(args))
    except (
        ValidationFailed,
        StepFailed,
        MissingClass,
        NoRelease,
        FileNotFoundError,
    ) as error:
        print(f"riskloom: {error}", file=sys.stderr)
        return 1
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(50, truncate=60)
    return 0
