"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from quotelytics.cli import batch, streams
from quotelytics.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Parsed arguments expose the handler as ``run``."""
    parser = argparse.ArgumentParser(
        "quotelytics", description="Stock-quote analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotelytics").setLevel(logging.INFO)
    args.run(build_session(f"quotelytics {args.command}"), args)
