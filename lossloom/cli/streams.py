"""Subcommands for starting or resuming streaming jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from lossloom.cli.arguments import Commands, add_command
from lossloom.learning.encoder import FeatureEncoder
from lossloom.schema import CATEGORICAL, CSV_LINE_SCHEMA, FEED_SCHEMA, SETTLEMENT_SCHEMA
from lossloom.sources.tables import read_stream
from lossloom.streaming import claims, labels, monitors


def register(subparsers: Commands) -> None:
    """Register the streaming subcommands."""
    for parser in (
        add_command(subparsers, "stream-csv", _ingest_csv, "lines", "folder"),
        add_command(
            subparsers,
            "stream-scores",
            _score_messages,
            "saved_model",
            "feed",
            "folder",
        ),
        add_command(subparsers, "stream-profile", _update_profile, "feed", "folder"),
        add_command(
            subparsers,
            "stream-unseen",
            _track_unseen_values,
            "saved_model",
            "feed",
            "folder",
        ),
        add_command(
            subparsers, "stream-error", _track_daily_error, "settlements", "folder"
        ),
        add_command(
            subparsers, "stream-labels", _update_labels, "settlements", "folder"
        ),
        add_command(
            subparsers,
            "stream-matches",
            _match_settlements,
            "feed",
            "settlements",
            "folder",
        ),
    ):
        parser.add_argument(
            "--interval", help="keep running, with a batch every, say, '1 minute'"
        )


def _ingest_csv(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw CSV lines into the typed table as they land."""
    lines_df = read_stream(spark, args.lines, CSV_LINE_SCHEMA)
    claims.ingest_csv_lines(lines_df, args.folder, args.interval)


def _score_messages(spark: SparkSession, args: Namespace) -> None:
    """Score each message with a saved model."""
    feed_df = read_stream(spark, args.feed, FEED_SCHEMA)
    claims.score_messages(feed_df, args.saved_model, args.folder, args.interval)


def _update_profile(spark: SparkSession, args: Namespace) -> None:
    """Keep the feed's cardinality profile current."""
    feed_df = read_stream(spark, args.feed, FEED_SCHEMA)
    monitors.track_cardinality(
        feed_df, CATEGORICAL, args.folder, interval=args.interval
    )


def _track_unseen_values(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of the feed's values that a saved model does not know."""
    feed_df = read_stream(spark, args.feed, FEED_SCHEMA)
    index = FeatureEncoder.load(spark, args.saved_model).index
    monitors.track_unseen_categories(feed_df, index, args.folder, args.interval)


def _track_daily_error(spark: SparkSession, args: Namespace) -> None:
    """Keep the daily error of the loss estimates current."""
    settlements_df = read_stream(spark, args.settlements, SETTLEMENT_SCHEMA)
    monitors.track_daily_error(settlements_df, args.folder, interval=args.interval)


def _update_labels(spark: SparkSession, args: Namespace) -> None:
    """Keep each claim's current settled loss."""
    settlements_df = read_stream(spark, args.settlements, SETTLEMENT_SCHEMA)
    labels.track_current_settlements(settlements_df, args.folder, args.interval)


def _match_settlements(spark: SparkSession, args: Namespace) -> None:
    """Match messages with the settlements that follow within 30 days."""
    feed_df = read_stream(spark, args.feed, FEED_SCHEMA)
    settlements_df = read_stream(spark, args.settlements, SETTLEMENT_SCHEMA)
    labels.match_messages_with_settlements(
        feed_df, settlements_df, args.folder, interval=args.interval
    )
