"""Run a job or report on a directory of input tables."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone

from tallydock.commands import Command, commands
from tallydock.session import build_session
from tallydock.workspace import scratch_space

_ARGUMENT_PARSERS = {date: date.fromisoformat, int: int, float: float, str: str}

# Help text for shared parameters. Command-specific parameters are documented in the command's description.
_PARAMETER_HELP = {
    "data_dir": "the folder of input tables",
    "out_dir": "the folder that keeps the tables and the progress from run to run",
    "as_of": "the day that counts as today",
    "every": "keep running and look for new files this often, for example '5 minutes'",
    "fetched_before": "replay a past day: read only the responses fetched before this one",
    "files_per_batch": "the most files that one batch takes",
    "header_row": "the row of a sheet that holds its headers",
    "key_header": "text that the header of the product code column contains",
    "sql": "the text of the query",
}


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Command] | None = None
) -> None:
    """Run the command named in ``argv``, then save or print its result. ``offered`` defaults to all commands."""
    offered = offered or commands()
    options = vars(_build_parser(offered).parse_args(argv))
    name, spark_conf, save_to, show_rows = (
        options.pop(option) for option in ("command", "conf", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallydock").setLevel(logging.INFO)

    spark = build_session(f"tallydock {name}", dict(spark_conf))
    with scratch_space(spark):
        result_df = offered[name](spark, **options)
        if save_to:
            result_df.write.parquet(save_to)
        elif show_rows:
            result_df.show(show_rows, truncate=40)


def _build_parser(offered: Mapping[str, Command]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallydock", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in offered.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_parameters(subparser, command)
        subparser.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write the result as Parquet into this new folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, command: Command) -> None:
    """Add the directory parameter of ``command`` as a positional argument and its keyword parameters as options."""
    hints = typing.get_type_hints(command)
    _, dir_param, *keyword_params = inspect.signature(command).parameters.values()
    parser.add_argument(dir_param.name, help=_PARAMETER_HELP[dir_param.name])
    for param in keyword_params:
        name = param.name
        param_type, *_ = typing.get_args(hints[name]) or [hints[name]]
        default = (
            datetime.now(timezone.utc).date() if name == "as_of" else param.default
        )
        help_suffix = (
            " (default: %(default)s)"
            if default is not None and param_type is not str
            else ""
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_ARGUMENT_PARSERS[param_type],
            default=default,
            help=_PARAMETER_HELP.get(name, "") + help_suffix,
        )


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
