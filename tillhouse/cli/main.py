"""CLI entry point: parse the arguments, run one command and return an exit code."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from tillhouse.cli import jobs, reports, streams
from tillhouse.quality.gate import PublicationRefused
from tillhouse.runs.lease import RunInProgress
from tillhouse.session import build_session
from tillhouse.storage.warehouse import Warehouse

EXIT_REFUSED = 3
EXIT_BUSY = 4

_logger = logging.getLogger(__name__)

# Maps parameter types to add_argument() keyword arguments.
_ARGUMENT_OPTIONS: dict[Any, dict[str, Any]] = {
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "INSTANT"},
    timedelta: {"type": lambda days: timedelta(days=float(days)), "metavar": "DAYS"},
}


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(type_args[0])
    if origin is list:
        return {**_get_argument_options(type_args[0]), "nargs": "+"}
    if origin is Literal:
        return {"choices": type_args}
    return _ARGUMENT_OPTIONS.get(annotation, {"type": annotation})


def _add_command(
    subparsers: Any, name: str, function: Callable, given: int
) -> argparse.ArgumentParser:
    """Add a function as a subcommand; parameters after the first ``given`` become options."""
    docstring = inspect.getdoc(function)
    summary = docstring.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=docstring)
    parameters = list(inspect.signature(function).parameters.values())[given:]
    for parameter in parameters:
        kwargs = _get_argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            kwargs = {**kwargs, "required": True}
        elif parameter.default is not None:
            kwargs = {
                **kwargs,
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    parser.set_defaults(
        function=function, options=[parameter.name for parameter in parameters]
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "tillhouse", description="Run a job of the retail lakehouse."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for function in (*jobs.COMMANDS, *streams.COMMANDS, *reports.COMMANDS):
        command = _add_command(
            subparsers, function.__name__.replace("_", "-"), function, given=1
        )
        command.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )

    report_parser = subparsers.add_parser(
        "report", help="Show or export a report, an audit or a model."
    )
    report_subparsers = report_parser.add_subparsers(metavar="NAME", required=True)
    for name, function in reports.discover_reports().items():
        command = _add_command(report_subparsers, name, function, given=2)
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--warehouse", help="read the published tables of this warehouse"
        )
        source_group.add_argument(
            "--folder", help="read a folder of <table>.parquet files"
        )
        command.add_argument(
            "--unpublished", action="store_true", help="read the newest tables"
        )
        command.add_argument(
            "--out", help="write all rows as Parquet to this new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code.

    Returns 0 on success, ``EXIT_REFUSED`` if checks failed, or ``EXIT_BUSY`` if another run is
    in progress.
    """
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    options = {name: getattr(args, name) for name in args.options}
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse) if args.warehouse else None
    try:
        if args.command == "report":
            tables = args.folder or reports.resolve_snapshot(
                warehouse, args.unpublished
            )
            reports.write_or_show(args.function(spark, tables, **options), args.out)
        else:
            args.function(warehouse, **options)
    except (PublicationRefused, RunInProgress) as error:
        _logger.error("%s", error)
        return EXIT_BUSY if isinstance(error, RunInProgress) else EXIT_REFUSED
    return 0
