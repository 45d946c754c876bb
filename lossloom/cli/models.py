"""Subcommands for training models and scoring claims."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from lossloom.cli.arguments import (
    Commands,
    add_command,
    add_outputs,
    add_table_command,
    show,
)
from lossloom.learning.base import ERRORS, WEIGHTED_F1, Learner
from lossloom.learning.data import DataSettings
from lossloom.learning.export import export_model
from lossloom.learning.network import BucketNetwork
from lossloom.learning.storage import load_model
from lossloom.learning.trees import (
    FOREST_BINS,
    FOREST_DEPTHS,
    FOREST_TREES,
    OBJECTIVES,
    BoostedTrees,
    Forest,
)
from lossloom.operators.baselines import category_mean_scores
from lossloom.operators.roles import labelled
from lossloom.plans import scoring, search, training
from lossloom.schema import TREE_BINS
from lossloom.sources.claims import read_claims, read_with_rejects
from lossloom.sources.score_files import write_scores
from lossloom.sources.tables import write_table

_SCORES_HELP = "the score file (header CSV with id and loss)"
_DATA_SETTINGS_HELP = {
    "train_rate": "share of the past claims to use",
    "test_rate": "share of the open claims to score",
    "training_share": "share that is not held out for validation",
    "folds": "number of cross-validation folds",
    "dropped": "columns to leave out",
    "seed": "seed of samples, parts and folds",
}


def register(subparsers: Commands) -> None:
    """Register the training and scoring subcommands."""
    for name, run, add_grid in (
        ("forest", _train_forest, _add_forest_grid),
        ("boosted", _train_boosted, _add_boosted_grid),
        ("network", _train_network, _add_network_grid),
        ("choose", _select_model, _add_all_grids),
    ):
        parser = add_command(subparsers, name, run, "train", "test")
        add_grid(parser)
        _add_data_settings(parser, "train_rate", "test_rate", "folds", "dropped")
        _add_training_outputs(parser)
        parser.add_argument(
            "--ledger", metavar="PATH", help="keeps fold scores for a restart"
        )
        parser.add_argument(
            "--metric",
            choices=[*ERRORS, WEIGHTED_F1],
            default="MAE" if name == "choose" else None,
            help="what to select by; RMSE for trees and weighted F1 for networks if none is given",
        )

    for name, run, add_grid, path_args in (
        ("search-forests", _search_forests, _add_forest_grid, ["train"]),
        ("search-boosted", _search_boosted, _add_boosted_grid, ["train"]),
        ("search-networks", _search_networks, _add_network_grid, ["train", "test"]),
    ):
        parser = add_table_command(subparsers, name, run, *path_args, "folder")
        add_grid(parser)
        _add_data_settings(parser, "train_rate", "folds", "dropped")

    profile_parser = add_command(
        subparsers, "profile-and-train", _profile_and_train, "train", "test"
    )
    profile_parser.add_argument(
        "--max-categories", type=int, default=TREE_BINS, help="category limit"
    )
    profile_parser.add_argument(
        "--profile", metavar="PATH", help="where to write the profile"
    )
    _add_data_settings(profile_parser, "train_rate", "test_rate")
    _add_training_outputs(profile_parser)

    retrain_parser = add_command(
        subparsers, "retrain", _retrain, "train", "test", "settlements"
    )
    _add_data_settings(retrain_parser, "train_rate", "test_rate", "dropped")
    _add_training_outputs(retrain_parser)

    split_parser = add_command(subparsers, "split", _split, "train", "folder")
    _add_data_settings(split_parser, "train_rate", "folds")
    add_outputs(split_parser)

    add_outputs(
        add_command(subparsers, "score", _score, "saved_model", "test"),
        scores=_SCORES_HELP,
    )
    add_outputs(add_command(subparsers, "export", _export, "saved_model", "folder"))
    add_command(subparsers, "rescore", _rescore, "saved_model", "test", "folder")
    baseline_parser = add_command(
        subparsers, "baseline", _score_baseline, "train", "test"
    )
    baseline_parser.add_argument(
        "--column", default="cat116", help="the column whose means predict"
    )
    add_outputs(baseline_parser, scores=_SCORES_HELP)


def _add_grid_argument(
    parser: ArgumentParser, flag: str, default: Sequence, description: str
) -> None:
    arg_type = _layers if isinstance(default[0], tuple) else type(default[0])
    parser.add_argument(
        flag, nargs="+", type=arg_type, default=default, help=f"{description} to try"
    )


def _add_forest_grid(parser: ArgumentParser, prefix: str = "--") -> None:
    _add_grid_argument(parser, f"{prefix}trees", FOREST_TREES, "numbers of trees")
    _add_grid_argument(parser, f"{prefix}depth", FOREST_DEPTHS, "depths")
    _add_grid_argument(parser, f"{prefix}bins", FOREST_BINS, "bin limits")


def _add_boosted_grid(parser: ArgumentParser, prefix: str = "--") -> None:
    _add_grid_argument(
        parser, f"{prefix}rounds", [BoostedTrees.rounds], "numbers of boosted trees"
    )
    _add_grid_argument(parser, f"{prefix}depth", [BoostedTrees.depth], "depths")
    _add_grid_argument(parser, f"{prefix}step", [BoostedTrees.step], "step sizes")
    _add_grid_argument(parser, f"{prefix}bins", [BoostedTrees.bins], "bin limits")
    _add_grid_argument(
        parser,
        f"{prefix}objective",
        [BoostedTrees.objective],
        f"errors of {OBJECTIVES}",
    )


def _add_network_grid(parser: ArgumentParser, prefix: str = "--") -> None:
    _add_grid_argument(
        parser,
        f"{prefix}layers",
        [BucketNetwork.layers],
        "shapes, such as auto,64,auto,",
    )
    _add_grid_argument(
        parser, f"{prefix}block-size", [BucketNetwork.block_size], "rows per block"
    )
    _add_grid_argument(
        parser, f"{prefix}iterations", [BucketNetwork.iterations], "iteration limits"
    )


def _add_all_grids(parser: ArgumentParser) -> None:
    _add_forest_grid(parser, "--forest-")
    _add_boosted_grid(parser, "--boosted-")
    _add_network_grid(parser, "--network-")
    parser.set_defaults(
        forest_trees=[Forest.trees],
        forest_depth=[Forest.depth],
        forest_bins=[Forest.bins],
    )


def _add_data_settings(parser: ArgumentParser, *names: str) -> None:
    for name in (*names, "training_share", "seed"):
        default = getattr(DataSettings, name)
        kwargs = (
            {"nargs": "*"} if isinstance(default, tuple) else {"type": type(default)}
        )
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, default=default, help=_DATA_SETTINGS_HELP[name], **kwargs
        )


def _add_training_outputs(parser: ArgumentParser) -> None:
    parser.set_defaults(ledger=None)
    strict_help = (
        "also reject CSV lines with NaN, infinity or an id that is not 1 to 18 digits"
    )
    parser.add_argument("--strict", action="store_true", help=strict_help)
    add_outputs(
        parser,
        scores=_SCORES_HELP,
        model="the model with its encodings",
        report="the report as JSON",
        quarantine="the training rows without a finite loss",
        rejected="the bad CSV lines of both inputs, with file, text and reason",
    )


def _layers(text: str) -> tuple[int | None, ...]:
    return tuple(None if width == "auto" else int(width) for width in text.split(","))


def _get_data_settings(args: Namespace) -> DataSettings:
    return DataSettings(
        **{name: getattr(args, name) for name in _DATA_SETTINGS_HELP if name in args}
    )


def _get_outputs(args: Namespace) -> training.Outputs:
    return training.Outputs(
        *(getattr(args, field.name) for field in fields(training.Outputs))
    )


def _inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the train and test claims and their rejected lines, failing fast on existing outputs."""
    _get_outputs(args).check(spark)
    train_df, train_rejected_df = read_with_rejects(spark, args.train, args.strict)
    test_df, test_rejected_df = read_with_rejects(spark, args.test, args.strict)
    return train_df, test_df, train_rejected_df.union(test_rejected_df)


def _get_grid_values(args: Namespace, prefix: str, *names: str) -> dict[str, list]:
    return {name: sorted(getattr(args, prefix + name)) for name in names}


def _build_forest_grid(args: Namespace, prefix: str = "") -> Sequence[Forest]:
    return Forest.grid(**_get_grid_values(args, prefix, "trees", "depth", "bins"))


def _build_boosted_grid(args: Namespace, prefix: str = "") -> Sequence[BoostedTrees]:
    names = ("rounds", "depth", "step", "bins", "objective")
    return BoostedTrees.grid(**_get_grid_values(args, prefix, *names))


def _build_network_grid(args: Namespace, prefix: str = "") -> Sequence[BucketNetwork]:
    layers = getattr(args, f"{prefix}layers")
    return BucketNetwork.grid(
        layers=layers, **_get_grid_values(args, prefix, "block_size", "iterations")
    )


def _train(spark: SparkSession, args: Namespace, grid: Sequence[Learner]) -> None:
    train_df, test_df, rejected_df = _inputs(spark, args)
    settings = _get_data_settings(args)
    outputs = _get_outputs(args)
    training.train_and_score(
        grid, train_df, test_df, settings, outputs, args.metric, rejected_df
    )


def _train_forest(spark: SparkSession, args: Namespace) -> None:
    """Tune a random forest by cross-validation, report, and score."""
    _train(spark, args, _build_forest_grid(args))


def _train_boosted(spark: SparkSession, args: Namespace) -> None:
    """Tune gradient-boosted trees by cross-validation, report, and score."""
    _train(spark, args, _build_boosted_grid(args))


def _train_network(spark: SparkSession, args: Namespace) -> None:
    """Tune a network on loss buckets by cross-validation, report, and score."""
    _train(spark, args, _build_network_grid(args))


def _select_model(spark: SparkSession, args: Namespace) -> None:
    """Choose among forests, boosted trees and networks by cross-validation, report, and score."""
    builders = {
        "boosted": _build_boosted_grid,
        "forest": _build_forest_grid,
        "network": _build_network_grid,
    }
    _train(
        spark,
        args,
        [
            learner
            for name, build in builders.items()
            for learner in build(args, f"{name}_")
        ],
    )


def _profile_and_train(spark: SparkSession, args: Namespace) -> None:
    """Drop the columns with too many categories, train a forest, report, and score."""
    train_df, test_df, rejected_df = _inputs(spark, args)
    training.train_by_profile(
        train_df,
        test_df,
        args.max_categories,
        args.profile,
        _get_data_settings(args),
        _get_outputs(args),
        rejected_df,
    )


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain boosted trees with the settled losses and score the claims still open."""
    train_df, test_df, rejected_df = _inputs(spark, args)
    settlements_df = spark.read.parquet(args.settlements)
    settings = _get_data_settings(args)
    training.retrain(
        train_df,
        test_df,
        settlements_df,
        BoostedTrees(),
        settings,
        _get_outputs(args),
        rejected_df,
    )


def _search_forests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume a grid search over forests and save the best."""
    train_df = read_claims(spark, args.train)
    return search.search_forests(
        train_df, args.folder, _build_forest_grid(args), _get_data_settings(args)
    )


def _search_boosted(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume a grid search over boosted trees and save the best."""
    train_df = read_claims(spark, args.train)
    return search.search_boosting(
        train_df, args.folder, _build_boosted_grid(args), _get_data_settings(args)
    )


def _search_networks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume a grid search over networks and save the best."""
    train_df = read_claims(spark, args.train)
    test_df = read_claims(spark, args.test)
    return search.search_networks(
        train_df,
        test_df,
        args.folder,
        _build_network_grid(args),
        _get_data_settings(args),
    )


def _split(spark: SparkSession, args: Namespace) -> None:
    """Store the labelled claims with the part and fold that the training jobs give them."""
    write_table(
        _get_data_settings(args).split(read_claims(spark, args.train)),
        args.folder,
        args.overwrite,
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score claims with a saved model."""
    claims_df = read_claims(spark, args.test)
    scores_df = scoring.score_with_saved_model(
        args.saved_model, claims_df, args.scores, args.overwrite
    )
    if not args.scores:
        show(scores_df)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a saved model as a PipelineModel that plain Spark can load."""
    export_model(
        spark, load_model(spark, args.saved_model), args.folder, args.overwrite
    )


def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Keep a model's score table current, scoring only new and changed claims."""
    model = load_model(spark, args.saved_model)
    scoring.refresh_scores(model, read_claims(spark, args.test), args.folder)


def _score_baseline(spark: SparkSession, args: Namespace) -> None:
    """Score claims by the mean past loss of their category."""
    train_df = labelled(read_claims(spark, args.train))
    test_df = read_claims(spark, args.test)
    scores_df = category_mean_scores(train_df, test_df, args.column)
    write_scores(scores_df, args.scores, args.overwrite)
    if not args.scores:
        show(scores_df)
