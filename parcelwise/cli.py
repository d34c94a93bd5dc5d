"""Command-line interface that exposes every query and job in :mod:`parcelwise.plans` as a subcommand.

Subcommand options are generated from each function's optional parameters, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from parcelwise import plans
from parcelwise.functions.numeric import Bounds
from parcelwise.operators.outliers import BoundsRule, CentralRange, QuartileFences
from parcelwise.session import build_session
from parcelwise.sources.csv_tables import write_csv
from parcelwise.sources.published import OutputFolder

Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in ``module`` that take ``spark`` and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        is_local_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if (
            is_local_public
            and "spark" in signature.parameters
            and signature.return_annotation == "DataFrame"
        ):
            jobs[name] = function
    return jobs


def available_jobs() -> dict[str, Job]:
    """Return the jobs from all plan modules, sorted by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return dict(
        sorted(
            job
            for name in module_names
            for job in discover_jobs(importlib.import_module(name)).items()
        )
    )


def _numbers(text: str) -> list[float]:
    return [float(number) for number in text.split(",")]


def _bounds(text: str) -> Bounds:
    return Bounds(*_numbers(text))


def _clip(text: str) -> Bounds | BoundsRule | None:
    if text.startswith("middle"):
        return CentralRange(float(text.removeprefix("middle")))
    if text == "iqr":
        return QuartileFences()
    return None if text == "none" else _bounds(text)


def _count_or_none(text: str) -> int | None:
    return None if text == "none" else int(text)


def _names(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _dates(text: str) -> list[date]:
    return [date.fromisoformat(day) for day in _names(text)]


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


# (parser, metavar) for each option whose value is not a plain string or number.
_OPTION_PARSERS = {
    "clip": (_clip, "middle75|iqr|LOW,HIGH|none"),
    "given": (_bounds, "LOW,HIGH"),
    "on_time_targets": (_numbers, "RATE,..."),
    "patience": (_count_or_none, "EPOCHS|none"),
    "file_names": (_pairs, "TABLE=FILE,..."),
    "feature_cols": (_names, "FEATURE,..."),
    "as_of": (datetime.fromisoformat, "TIME"),
    "cutoffs": (_dates, "DATE,..."),
}

# Help text for options that default to None.
_UNSET_OPTION_HELP = {
    "output_dir": "where this job publishes its tables; scratch space otherwise",
    "model_dir": "the model store to save to or load from",
    "run_name": "the model to use in place of the default one",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
    "file_names": "the CSV files, without extension, that are not named after their table",
    "patience": "stop after this many overfitting epochs in a row; never otherwise",
    "as_of": "the moment to look ahead from; the last event in the order table otherwise",
}


def _get_job_defaults(job: Job) -> dict[str, Any]:
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in optional_params}


def _add_options(parser: argparse.ArgumentParser, defaults: dict[str, Any]) -> None:
    for name, default in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        help_text = (
            _UNSET_OPTION_HELP.get(name) if default is None else f"default: {default}"
        )
        common_kwargs = {"default": default, "help": help_text}
        if name == "config":
            _add_options(parser, dataclasses.asdict(default))
        elif name in _OPTION_PARSERS:
            parse_value, metavar = _OPTION_PARSERS[name]
            parser.add_argument(
                flag, type=parse_value, metavar=metavar, **common_kwargs
            )
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        elif default is None or isinstance(default, (str, int, float)):
            parser.add_argument(
                flag, type=str if default is None else type(default), **common_kwargs
            )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="parcelwise", description="Marketplace delivery analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input", help="the folder that holds the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        _add_options(subparser, _get_job_defaults(job))
    return parser


def _build_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    job_kwargs = {
        name: options.get(name, default)
        for name, default in _get_job_defaults(job).items()
    }
    if config := job_kwargs.get("config"):
        overrides = {
            field.name: options[field.name] for field in dataclasses.fields(config)
        }
        job_kwargs["config"] = dataclasses.replace(config, **overrides)
    return job_kwargs


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the selected job and print or save its result."""
    jobs = jobs or available_jobs()
    options = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("parcelwise").setLevel(logging.INFO)

    job, spark = jobs[options.job], build_session()
    # If the input is a load job's output folder, read its latest published version.
    latest_version = OutputFolder(spark, options.input).latest()
    result_df = job(
        spark,
        latest_version.path if latest_version else options.input,
        **_build_job_arguments(job, vars(options)),
    )
    if options.save is None:
        result_df.show(options.show, truncate=False)
    elif options.format == "csv":
        write_csv(result_df, options.save)
    else:
        result_df.write.parquet(options.save)
