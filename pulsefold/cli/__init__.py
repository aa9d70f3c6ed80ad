"""Run the jobs from a shell or `spark-submit`. `python -m pulsefold --help` lists them."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pulsefold.cli import files, tables
from pulsefold.session import build_session

_COMMANDS = {
    "load-form": files.load_records,
    "time-trials": files.time_trials,
    "labs": files.labs,
    "appointments": files.appointments,
    "encoder": files.encoder,
    "query": tables.query,
    "merge": tables.merge,
    "stream": tables.stream,
    "repair-labs": tables.repair_labs,
    "research-extract": tables.research_extract,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected command."""
    parser = argparse.ArgumentParser(prog="pulsefold")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in _COMMANDS.items():
        summary = command.run.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for add_argument in command.arguments:
            add_argument(subparser)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    _COMMANDS[args.command].run(
        SparkSession.getActiveSession() or build_session(), args
    )
