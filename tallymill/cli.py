"""Command-line interface with one subcommand per function in ``tallymill.commands``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from tallymill.commands import COMMANDS
from tallymill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result as Parquet or print the first rows."""
    args = vars(build_parser().parse_args(argv))
    command, output_path, num_rows = (
        args.pop(name) for name in ("command", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    try:
        result_df = command(build_session(f"tallymill {command.__name__}"), **args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"tallymill: {error}") from error
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=100)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the command signatures.

    Positional parameters become positional arguments, and keyword-only parameters become options.
    """
    parser = argparse.ArgumentParser(prog="tallymill")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_command_arguments(subparser, command)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
    return parser


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        options = _get_argument_options(parameter.annotation)
        if parameter.kind is not parameter.KEYWORD_ONLY:
            choices = ", ".join(options.get("choices", ())) or None
            name = parameter.name
            parser.add_argument(name, metavar=name.upper(), help=choices, **options)
        elif parameter.default is parameter.empty:
            parser.add_argument(
                f"--{_to_kebab_case(parameter.name)}", required=True, **options
            )
        else:
            options |= {"default": parameter.default, "help": "default: %(default)r"}
            parser.add_argument(f"--{_to_kebab_case(parameter.name)}", **options)


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    if isinstance(annotation, UnionType):
        # Parse an optional type, such as ``int | None``, as the first member of the union.
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is date:
        return {"type": date.fromisoformat}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        return {"nargs": "*"}
    return {"type": annotation}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
