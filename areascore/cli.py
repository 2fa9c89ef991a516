"""Command-line interface: ``python -m areascore <command> --input DIR [--output DIR] ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from areascore.catalog import JOBS, REPORTS, STREAMS
from areascore.plans.exchange import FORMATS, import_table
from areascore.session import build_session
from areascore.sources.schemas import TABLES
from areascore.sources.storage import scratch_scope, write_table
from areascore.streaming.feeds import read_feed

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    dict: {"type": json.loads},
}


def _get_required_args(function: Callable) -> list[str]:
    """Return the names of required keyword-only parameters; all take strings, such as paths."""
    parameters = inspect.signature(function).parameters.values()
    return [
        p.name for p in parameters if p.kind is p.KEYWORD_ONLY and p.default is p.empty
    ]


def _get_option_defaults(function: Callable) -> dict[str, object]:
    """Return the defaults for a function's scalar keyword arguments and settings fields."""
    defaults = {
        name: p.default for name, p in inspect.signature(function).parameters.items()
    }
    options = {
        name: v
        for name, v in defaults.items()
        if isinstance(v, bool | int | float | str)
    }
    options |= dict.fromkeys(_get_required_args(function), "none, it is required")
    return options | (asdict(defaults["settings"]) if "settings" in defaults else {})


def _add_command(
    subparsers, name: str, target: object, handler: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(target)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(run=handler, target=target, usage_error=parser.error)
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="areascore", description="Housing-condition scores."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    for function in (*JOBS, *REPORTS):
        command = _add_command(subparsers, function.__name__, function, _run_batch)
        command.add_argument("--input", help="folder with the input tables")
        command.add_argument("--output", help="folder for the results")
        command.add_argument(
            "--config", type=Path, help="JSON file with any of these options"
        )
        for name, default in _get_option_defaults(function).items():
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                type(default), {"type": type(default)}
            )
            command.add_argument(
                f"--{name.replace('_', '-')}", help=f"default: {default}", **kwargs
            )

    for name, job in STREAMS.items():
        command = _add_command(subparsers, name, job, _run_stream)
        command.add_argument(
            "--input", required=True, help="folder with the tables at rest"
        )
        command.add_argument(
            "--feed", required=True, help=f"where {job.feed_table} files land"
        )
        command.add_argument(
            "--output", required=True, help="folder for results and progress"
        )
        command.add_argument(
            "--interval", help="such as '5 minutes'; without it, catch up and end"
        )

    command = _add_command(subparsers, "import_table", import_table, _run_import)
    command.add_argument("table", choices=TABLES)
    command.add_argument("source", help="the delivered file or folder")
    command.add_argument(
        "--input", required=True, help="folder that receives the table"
    )
    command.add_argument("--format", required=True, choices=FORMATS)
    command.add_argument(
        "--rename", nargs="*", default=[], metavar="DECLARED=DELIVERED"
    )
    command.add_argument(
        "--latitude-first", action="store_true", help="swap the vertices' axes"
    )
    command.add_argument(
        "--crs", help="the system of a layer that declares none; default: degrees"
    )
    return parser


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate arguments. Command-line options override those in a ``--config`` file."""
    arguments = build_parser().parse_args(argv)
    if getattr(arguments, "config", None):
        for name, value in json.loads(arguments.config.read_text()).items():
            if name not in ("input", "output", *_get_option_defaults(arguments.target)):
                arguments.usage_error(
                    f"{arguments.config} has an unknown option {name!r}"
                )
            if getattr(arguments, name) is None:
                setattr(arguments, name, value)
    if arguments.input is None:
        arguments.usage_error("an input folder is required")
    if arguments.target in JOBS and arguments.output is None:
        arguments.usage_error("a job needs an output folder")
    if arguments.target in JOBS:
        for name in _get_required_args(arguments.target):
            if getattr(arguments, name) is None:
                arguments.usage_error(f"--{name.replace('_', '-')} is required")
    return arguments


def _run_batch(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    function = arguments.target
    parameters = inspect.signature(function).parameters
    overrides = {
        name: getattr(arguments, name) for name in _get_option_defaults(function)
    }
    overrides = {name: value for name, value in overrides.items() if value is not None}
    kwargs = {name: overrides.pop(name) for name in parameters if name in overrides}
    if "settings" in parameters:
        kwargs["settings"] = replace(parameters["settings"].default, **overrides)
    if "output_dir" in parameters:
        kwargs["output_dir"] = arguments.output
    result_df = function(spark, arguments.input, **kwargs)
    if function in REPORTS and arguments.output:
        return write_table(result_df, f"{arguments.output}/reports/{function.__name__}")
    return result_df


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = arguments.target(
        spark, arguments.input, f"{arguments.output}/{arguments.command}"
    )
    stream_df = read_feed(spark, arguments.feed, job.feed_table)
    job.start(stream_df, arguments.interval).awaitTermination()
    return job.read()


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return import_table(
        spark,
        arguments.input,
        arguments.table,
        arguments.source,
        arguments.format,
        dict(pair.split("=", 1) for pair in arguments.rename),
        arguments.latitude_first,
        arguments.crs,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("areascore").setLevel(logging.INFO)
    spark = build_session(f"areascore {arguments.command}")
    with scratch_scope(spark):
        arguments.run(spark, arguments).show()
