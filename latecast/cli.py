"""Command-line interface. Exposes each command in `latecast.commands` as a subcommand with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from latecast.commands import COMMANDS
from latecast.session import build_session

_OPTION_HELP = {
    "orders": "order history: a Parquet table, the output of ingest or merge, or .csv files with a header",
    "exports": "CSV exports of orders: a file or a folder",
    "encoding": "character set of CSV files that are not UTF-8, such as ISO-8859-1",
    "replies": "stored geocoder replies, as geocode appends them; for distances, the output of gazetteer will do",
    "model": "folder of the saved model",
    "requests": "Parquet table of what-if requests",
    "lines": "Parquet table of stored event lines",
    "source": "event feed: tcp://host:port, or a folder in which text files land",
    "events": "folder in which text files of events land",
    "predictions": "log of predictions: a folder, or a jdbc: address",
    "table": "table of predictions, if they are in a database",
    "statistics": "store of statistics: a folder, or a mongodb:// address",
    "collection": "collection of statistics within their store",
    "state": "folder for the job's progress and quarantine; give the same one again to resume",
    "interval": "time between two batches",
    "once": "process what has arrived, then stop",
    "compacting": "compact logs in folders every hour, and an hour later remove this run's small files",
    "output": "folder that the results are published in",
    "name": "a ready-made query from latecast.plans, such as lateness.late_rate_by_mode",
    "data_dir": "folder with one <table>.parquet for each input table",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    return command(build_session(f"latecast {command.__name__}"), **options) or 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "latecast", description="Late-delivery risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = f"--{_to_kebab_case(parameter.name)}"
        help_text = _OPTION_HELP[parameter.name]
        if parameter.default is parameter.empty:
            parser.add_argument(flag, required=True, help=help_text)
        elif parameter.default is False:
            parser.add_argument(flag, action="store_true", help=help_text)
        else:
            parser.add_argument(
                flag,
                default=parameter.default,
                help=f"{help_text} (default: %(default)s)",
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
