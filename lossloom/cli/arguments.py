"""Argument parsing helpers shared by the subcommands."""

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from argparse import _SubParsersAction as Commands
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from lossloom.sources.files import require_path_absent
from lossloom.sources.tables import write_table

MAX_DISPLAY_ROWS = 400

_PATH_HELP = {
    "train": "claims with their loss: a file, folder or pattern of CSV or Parquet, or a kept table",
    "test": "claims to be scored, in the same formats",
    "csv": "a header CSV file, or a folder or pattern of them",
    "lines": "Parquet of raw CSV lines: line_id, file_name, line_no, line_text",
    "feed": "Parquet of messages that report or correct claims",
    "settlements": "Parquet of settlements",
    "saved_model": "the folder of a saved model",
    "tables": "a folder with one <table>.parquet per table",
    "folder": "the folder in which the job keeps its tables",
}


def add_command(
    subparsers: Commands,
    name: str,
    run: Callable[[SparkSession, Namespace], None],
    *path_args: str,
) -> ArgumentParser:
    """Add a subcommand with positional path arguments, using the docstring of ``run`` as help."""
    parser = subparsers.add_parser(
        name,
        help=run.__doc__,
        description=run.__doc__,
        formatter_class=ArgumentDefaultsHelpFormatter,
    )
    parser.set_defaults(run=run)
    for path_arg in path_args:
        parser.add_argument(path_arg, help=_PATH_HELP[path_arg])
    return parser


def add_outputs(parser: ArgumentParser, **outputs: str) -> None:
    """Add an optional path argument for each output, plus ``--overwrite``."""
    for name, description in outputs.items():
        parser.add_argument(
            f"--{name}", metavar="PATH", help=f"where to write {description}"
        )
    parser.add_argument(
        "--overwrite", action="store_true", help="replace existing outputs"
    )


def add_table_command(
    subparsers: Commands,
    name: str,
    run: Callable[[SparkSession, Namespace], DataFrame],
    *path_args: str,
    **outputs: str,
) -> ArgumentParser:
    """Add a subcommand that writes its DataFrame to ``--output``, or prints a preview if unset."""

    @wraps(run)
    def write_or_show(spark: SparkSession, args: Namespace) -> None:
        if not args.output:
            show(run(spark, args))
            return
        if not args.overwrite:
            require_path_absent(spark, args.output)
        write_table(run(spark, args), args.output, args.overwrite)

    parser = add_command(subparsers, name, write_or_show, *path_args)
    add_outputs(
        parser, output="the whole result as Parquet, instead of printing", **outputs
    )
    return parser


def show(df: DataFrame) -> None:
    """Print the first ``MAX_DISPLAY_ROWS`` rows of a DataFrame."""
    df.show(MAX_DISPLAY_ROWS, truncate=60)
