"""Helpers for declaring subcommands and their options."""

import argparse
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class Option(NamedTuple):
    """A CLI flag and its keyword arguments for ``add_argument``."""

    flag: str
    settings: dict[str, Any]


def required(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Create a required option."""
    return Option(flag, {"required": True, "help": help_text, **kwargs})


def optional(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Create an optional flag whose help text includes its default, if any."""
    suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return Option(flag, {"help": help_text + suffix, **kwargs})


class Command:
    """A subcommand that takes its name and help text from its handler's name and docstring."""

    def __init__(
        self, run: Callable[[SparkSession, argparse.Namespace], None], *options: Option
    ):
        self.run = run
        self.options = options

    def add_to(self, subparsers: Any) -> None:
        """Register this subcommand on the object returned by ``add_subparsers``."""
        name = self.run.__name__.replace("_", "-")
        description = self.run.__doc__
        parser = subparsers.add_parser(name, help=description, description=description)
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run)


ARCHIVE_OPTION = required("--archive", "folder of the snapshot archive")
PAGES_OPTION = required("--pages", "Parquet files of landed responses")
QUOTES_OPTION = required("--quotes", "Parquet files of typed quotes")
TOPIC_OPTION = required("--topic", "quote topic: kafka://host:port/name, or a folder")
