"""Helpers for declaring a CLI command's arguments alongside its handler."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

Argument = Callable[[ArgumentParser], object]
CommandHandler = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    """A CLI handler (`run`) and its `arguments`. The handler's docstring is the help text."""

    run: CommandHandler
    arguments: Sequence[Argument]


def argument(name: str, **kwargs) -> Argument:
    """Declare a CLI argument, using the same options as `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(name, **kwargs)


def command(*arguments: Argument) -> Callable[[CommandHandler], Command]:
    """Return a decorator that wraps a handler in a `Command` with the given `arguments`."""
    return lambda handler: Command(handler, arguments)
