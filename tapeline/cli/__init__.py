"""Command-line interface with one subcommand per job. All paths are passed as options."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapeline.cli import batch_commands, query_commands, stream_commands
from tapeline.cli.options import Options
from tapeline.scaling.scratch import scratch_scope

COMMANDS = (
    *stream_commands.COMMANDS,
    *batch_commands.COMMANDS,
    *query_commands.COMMANDS,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="tapeline", description="Trade-event jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected command in the given SparkSession or a new one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tapeline").setLevel(logging.INFO)
    with scratch_scope():
        args.command.run(Options(args, spark))
