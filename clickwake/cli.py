"""Command-line interface. Each job and query is a subcommand, with its parameters as flags."""

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import Any, Union, get_args, get_origin

from pyspark.sql import DataFrame

from clickwake import jobs
from clickwake.session import build_session


def discover_commands() -> dict[str, Callable]:
    """Return the public job and query functions in ``clickwake.jobs``, keyed by command name."""
    commands = {}
    for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in vars(module).items():
            if inspect.isfunction(function) and function.__module__ == module_info.name:
                if not name.startswith("_") and _is_cli_command(function):
                    commands[name.replace("_", "-")] = function
    return commands


def _is_cli_command(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_session = next(iter(signature.parameters), None) == "spark"
    return takes_session and signature.return_annotation in (None, DataFrame)


def _get_command_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Dataclass parameters expand to one flag per field."""
    parser = argparse.ArgumentParser(prog="clickwake", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        for parameter in _get_command_parameters(function):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_flag(subparser, field.name, field.type, default)
            else:
                _add_flag(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        if inspect.signature(function).return_annotation is DataFrame:
            subparser.add_argument(
                "--save", help="write the result to a new folder, not the screen"
            )
    return parser


def _add_flag(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": default, "help": f"default: {default}"}
    parser.add_argument(
        f"--{name.replace('_', '-')}", **kwargs, **_get_flag_options(annotation)
    )


def _get_flag_options(annotation: Any) -> dict[str, Any]:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin in (Union, UnionType):
        return {
            "type": (
                str
                if str in type_args
                else next(t for t in type_args if t is not NoneType)
            )
        }
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "*"}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": annotation}


def flags_to_kwargs(flags: argparse.Namespace) -> dict[str, Any]:
    """Convert parsed flags to keyword arguments for the selected command."""
    kwargs = {}
    for parameter in _get_command_parameters(flags.function):
        if dataclasses.is_dataclass(parameter.default):
            field_names = [
                field.name for field in dataclasses.fields(parameter.default)
            ]
            value = type(parameter.default)(
                **{name: getattr(flags, name) for name in field_names}
            )
        else:
            value = getattr(flags, parameter.name)
        kwargs[parameter.name] = value
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command."""
    flags = build_parser().parse_args(argv)
    kwargs = flags_to_kwargs(flags)
    result = flags.function(
        build_session(flags.function.__name__, flags.master), **kwargs
    )
    if result is None:
        return
    if flags.save:
        result.write.parquet(flags.save)
    else:
        result.show(truncate=40)
