"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from lossloom.cli import data, models, streams
from lossloom.errors import InputError
from lossloom.session import open_session
from lossloom.workspace import job_folder

LOG = logging.getLogger("lossloom")


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Dispatch with ``args.run(spark, args)``."""
    parser = argparse.ArgumentParser(
        prog="lossloom", description="Predict the loss of insurance claims with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (data, models, streams):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if its input or an output path is invalid."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    LOG.setLevel(logging.INFO)
    spark = open_session(f"lossloom {args.command}")
    try:
        with job_folder(spark):
            args.run(spark, args)
    except (InputError, FileExistsError, FileNotFoundError) as exc:
        LOG.error("%s", exc)
        return 1
    return 0
