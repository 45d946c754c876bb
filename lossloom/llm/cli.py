"""CLI for the corpus operators. Each command reads Parquet and writes its full result."""

import argparse
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from lossloom.errors import InputError
from lossloom.llm.decontamination import ContaminationThresholds, find_contamination
from lossloom.llm.jaccard_join import drop_near_duplicates, similarity_classes
from lossloom.llm.licenses import scan_licenses
from lossloom.llm.line_dedup import drop_common_lines
from lossloom.llm.neighbours import build_index, nearest_neighbours
from lossloom.llm.quality import QualityModel, fit_quality
from lossloom.llm.substring_dedup import remove_repeats
from lossloom.llm.tokenization import decode, encode
from lossloom.llm.toxicity import (
    ToxicityModel,
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    flag_toxic,
)
from lossloom.llm.url_filters import judge_urls
from lossloom.session import open_session
from lossloom.sources.files import require_path_absent
from lossloom.sources.tables import write_table
from lossloom.workspace import job_folder


class _Command(NamedTuple):
    """A subcommand's operator, its input tables in argument order, and its option types."""

    run: Callable[..., DataFrame]
    tables: Sequence[str]
    settings: dict[str, type]


def _decontaminate(
    documents: DataFrame, benchmark: DataFrame, **limits: int
) -> DataFrame:
    """Add each document's benchmark overlap and its decontaminated text."""
    return find_contamination(documents, benchmark, ContaminationThresholds(**limits))


def _find_neighbours(
    embeddings: DataFrame, queries: DataFrame, **settings: float
) -> DataFrame:
    """Find each query's nearest embeddings by cosine similarity."""
    return nearest_neighbours(build_index(embeddings), queries, **settings)


def _grade(documents: DataFrame, ratings: DataFrame, min_grade: int = 1) -> DataFrame:
    """Fit a model on the ratings and add each document's expected grade and selection flag."""
    return fit_quality(documents, ratings).score(documents, min_grade)


def _fit_quality(documents: DataFrame, ratings: DataFrame) -> DataFrame:
    """Fit a quality model on the ratings and save it for score-quality."""
    return fit_quality(documents, ratings).to_table(documents.sparkSession)


def _score_quality(
    documents: DataFrame, model: DataFrame, min_grade: int = 1
) -> DataFrame:
    """Add each document's expected grade and selection flag using a saved model."""
    return QualityModel.from_table(model).score(documents, min_grade)


def _fit_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a toxicity model on the labels and save it for score-toxicity."""
    return fit_toxicity(documents, labels).to_table(documents.sparkSession)


def _score_toxicity(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Add each document's toxicity score using a saved model."""
    return ToxicityModel.from_table(model).score(documents)


_LIMITS = {"window_words": int, "span_words": int, "coverage_percent": int}
_SHINGLES = {"similarity": float, "shingle_words": int}
_COMMANDS = {
    "decontaminate": _Command(_decontaminate, ["documents", "benchmark"], _LIMITS),
    "judge-urls": _Command(judge_urls, ["pages", "rules"], {"default": str}),
    "scan-licenses": _Command(scan_licenses, ["documents"], {"threshold": float}),
    "similarity-classes": _Command(similarity_classes, ["documents"], _SHINGLES),
    "drop-near-duplicates": _Command(drop_near_duplicates, ["documents"], _SHINGLES),
    "neighbours": _Command(
        _find_neighbours, ["embeddings", "queries"], {"k": int, "relaxation": float}
    ),
    "remove-repeats": _Command(remove_repeats, ["documents"], {"min_words": int}),
    "drop-common-lines": _Command(
        drop_common_lines, ["documents"], {"min_documents": int}
    ),
    "drop-toxic": _Command(drop_toxic, ["documents", "labels"], {}),
    "fit-toxicity": _Command(_fit_toxicity, ["documents", "labels"], {}),
    "score-toxicity": _Command(_score_toxicity, ["documents", "model"], {}),
    "calibrate": _Command(
        calibrate_thresholds, ["scored", "labels"], {"min_examples": int}
    ),
    "flag-toxic": _Command(flag_toxic, ["scored", "thresholds"], {}),
    "grade": _Command(_grade, ["documents", "ratings"], {"min_grade": int}),
    "fit-quality": _Command(_fit_quality, ["documents", "ratings"], {}),
    "score-quality": _Command(
        _score_quality, ["documents", "model"], {"min_grade": int}
    ),
    "encode": _Command(encode, ["documents"], {"model_path": str}),
    "decode": _Command(decode, ["tokens"], {"model_path": str}),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m lossloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in _COMMANDS.items():
        doc = command.run.__doc__
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for table in command.tables:
            subparser.add_argument(table, help="a Parquet file or folder")
        subparser.add_argument("output", help="a new folder for the result")
        for setting, arg_type in command.settings.items():
            flag = f"--{setting.replace('_', '-')}"
            required = setting == "model_path"
            subparser.add_argument(
                flag, type=arg_type, required=required, default=argparse.SUPPRESS
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its intermediate tables."""
    parser = _parser()
    args = vars(parser.parse_args(argv))
    spark = open_session(f"corpus {args['command']}")
    command = _COMMANDS[args["command"]]
    settings = {name: args[name] for name in command.settings if name in args}
    try:
        require_path_absent(spark, args["output"])
        with job_folder(spark):
            tables = (spark.read.parquet(args[name]) for name in command.tables)
            write_table(command.run(*tables, **settings), args["output"])
    except (InputError, FileExistsError) as exc:
        parser.exit(1, f"{exc}\n")
