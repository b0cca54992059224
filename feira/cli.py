"""Command-line interface: ``feira <command> <directories> [options]``.

Arguments are derived from each command's function signature. Timestamps are ISO 8601 and default to UTC, sequences
take multiple values, and mappings and dataclasses (such as a warehouse) are passed as JSON objects.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from enum import Enum
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from feira.commands import COMMAND_GROUPS
from feira.session import build_session
from feira.sources.exports import Exports
from feira.sources.report_folder import ReportFolder
from feira.sources.store import ConcurrentWriteError, MissingTableError, Store
from feira.sources.tables import Tables

# Parameter types that are passed as a directory path, mapped to their metavars.
_DIR_OPTIONS = {Tables: "data_dir", Exports: "export_dir", Store: "store_dir"}

_WRITERS = {
    "parquet": ReportFolder.write_parquet,
    "csv": ReportFolder.write_csv,
    "json": ReportFolder.write_json,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feira").setLevel(logging.INFO)
    spark = spark or build_session(f"feira {args.command}")
    try:
        result = args.function(**_resolve_arguments(args, spark))
    except (MissingTableError, ConcurrentWriteError) as error:
        raise SystemExit(f"feira {args.command}: {error}") from error
    if not isinstance(result, DataFrame):
        return
    if args.output:
        _WRITERS[args.format](
            ReportFolder(spark, args.output, args.command), "result", result
        )
    else:
        result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    epilog = "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *(
                    f"  {name:26}{_get_help_summary(function)}"
                    for name, function in commands.items()
                ),
            ]
        )
        for topic, commands in COMMAND_GROUPS.items()
    )
    parser = argparse.ArgumentParser(
        prog="feira", epilog=epilog, formatter_class=argparse.RawTextHelpFormatter
    )
    subparsers = parser.add_subparsers(
        dest="command", metavar="command", required=True, help="one of those below"
    )
    for commands in COMMAND_GROUPS.values():
        for name, function in commands.items():
            _add_arguments(
                subparsers.add_parser(name, description=inspect.getdoc(function)),
                function,
            )
    return parser


def _get_help_summary(function: Callable) -> str:
    return (
        inspect.getdoc(function)
        .splitlines()[0]
        .split(". ")[0]
        .rstrip(".")
        .replace("`", "")
    )


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add an argument for each parameter of ``function``."""
    parser.set_defaults(function=function)
    type_hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = _unwrap_optional(type_hints[name])
        if param_type is SparkSession:
            continue
        if param_type in _DIR_OPTIONS:
            parser.add_argument(name, metavar=_DIR_OPTIONS[param_type])
        elif inspect.isclass(param_type) and issubclass(param_type, Enum):
            enum_group = parser.add_mutually_exclusive_group(required=True)
            for member in param_type:
                enum_group.add_argument(
                    f"--{member.value}", dest=name, action="store_const", const=member
                )
        elif parameter.default is parameter.empty:
            parser.add_argument(name, type=_make_argument_converter(param_type))
        else:
            is_sequence = get_origin(param_type) is Sequence
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_make_argument_converter(
                    get_args(param_type)[0] if is_sequence else param_type
                ),
                nargs="+" if is_sequence else None,
                default=parameter.default,
                help="default: %(default)s" if parameter.default else None,
            )
    if Exports in type_hints.values():
        parser.add_argument(
            "--file-names",
            type=json.loads,
            help="JSON object from tables to their files",
        )
    if type_hints["return"] is DataFrame:
        parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result to a new folder below this one",
        )
        parser.add_argument("--format", choices=_WRITERS, default="parquet")
        parser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="rows to print if there is no output",
        )


def _resolve_arguments(args: argparse.Namespace, spark: SparkSession) -> dict[str, Any]:
    """Build the command's keyword arguments, wrapping directory paths in their data source objects."""
    type_hints = get_type_hints(args.function)

    def resolve_value(name: str) -> Any:
        if type_hints[name] is SparkSession:
            return spark
        if type_hints[name] is Exports:
            return Exports(spark, getattr(args, name), args.file_names)
        return (
            type_hints[name](spark, getattr(args, name))
            if type_hints[name] in _DIR_OPTIONS
            else getattr(args, name)
        )

    return {
        name: resolve_value(name)
        for name in inspect.signature(args.function).parameters
    }


def _make_argument_converter(target_type: Any) -> Callable[[str], Any]:
    expects_json = (
        dataclasses.is_dataclass(target_type) or get_origin(target_type) is Mapping
    )

    def argument(text: str) -> Any:
        return _convert_value(target_type, json.loads(text) if expects_json else text)

    return argument


def _convert_value(target_type: Any, value: Any) -> Any:
    if value is None or get_origin(target_type) is Mapping:
        return value
    if dataclasses.is_dataclass(target_type):
        type_hints = get_type_hints(target_type)
        return target_type(
            **{
                k: _convert_value(_unwrap_optional(type_hints.get(k, str)), v)
                for k, v in value.items()
            }
        )
    if target_type is datetime:
        timestamp = datetime.fromisoformat(value)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return target_type(value)


def _unwrap_optional(hint: Any) -> Any:
    """Return ``X`` for ``X | None``. Non-union types are returned unchanged."""
    return (
        next(arg for arg in get_args(hint) if arg is not NoneType)
        if isinstance(hint, UnionType)
        else hint
    )
