"""Subcommands for profiling, loading and maintaining claims data."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from lossloom.cli.arguments import Commands, add_command, add_outputs, add_table_command
from lossloom.operators.csv_lines import infer_types, validate_lines, reconcile_files
from lossloom.operators.roles import categorical_columns, feature_columns, union_claims
from lossloom.plans import ingest, upkeep
from lossloom.queries.catalog import all_queries
from lossloom.schema import WIDE_CATEGORICAL
from lossloom.sources.claims import read_claims
from lossloom.sources.csv_files import read_csv_lines, read_header
from lossloom.sources.tables import write_table


def register(subparsers: Commands) -> None:
    """Register the data subcommands."""
    add_outputs(
        add_command(subparsers, "profile", _profile, "csv"),
        output="the profile as Parquet",
    )
    add_table_command(subparsers, "reconcile-csv", _reconcile_csv, "csv")
    add_table_command(subparsers, "infer-types", _infer_types, "csv")
    add_command(subparsers, "load-csv", _load_csv, "csv", "folder")
    quarantine_help = "the training rows without a finite loss"
    add_table_command(
        subparsers, "validate", _validate, "train", "test", quarantine=quarantine_help
    )

    index_parser = add_command(
        subparsers, "index", _build_index, "train", "test", "folder"
    )
    index_parser.add_argument(
        "--feed", help="Parquet of messages whose new values extend the index"
    )
    add_outputs(
        add_command(subparsers, "vectors", _build_vectors, "train", "test", "folder")
    )
    add_command(subparsers, "upsert-claims", _upsert_claims, "test", "feed", "folder")
    add_command(
        subparsers,
        "merge-history",
        _merge_history,
        "train",
        "test",
        "settlements",
        "folder",
    )
    add_table_command(subparsers, "sketch-weeks", _sketch_weeks, "feed", "folder")

    query_parser = add_table_command(subparsers, "query", _run_query, "tables")
    query_parser.add_argument(
        "name", choices=list(all_queries()), metavar="name", help="%(choices)s"
    )


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Count each categorical column's distinct values in CSV files."""
    lines_df = read_csv_lines(spark, args.csv)
    header = read_header(spark, args.csv)
    write_table(ingest.profile_csv_lines(lines_df, header), args.output, args.overwrite)


def _reconcile_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Account for every line of every CSV file."""
    return reconcile_files(validate_lines(read_csv_lines(spark, args.csv))).orderBy(
        "file_name"
    )


def _infer_types(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer each column's type per CSV file and overall, disagreements first."""
    types_df = infer_types(
        read_csv_lines(spark, args.csv), read_header(spark, args.csv)
    )
    return types_df.orderBy(
        types_df.file_type == types_df.overall_type, "column_name", "file_name"
    )


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into a typed table, setting bad lines aside."""
    ingest.load_csv_lines(read_csv_lines(spark, args.csv), args.folder)


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the missing values and clashing ids of both inputs."""
    train_df = read_claims(spark, args.train)
    test_df = read_claims(spark, args.test)
    issues_df = ingest.validate_inputs(
        train_df, test_df, args.quarantine, args.overwrite
    )
    return issues_df.orderBy(issues_df.row_share.desc())


def _build_index(spark: SparkSession, args: Namespace) -> None:
    """Store the frequency index of all categorical columns, or extend the stored one."""
    claims_df = union_claims(
        read_claims(spark, args.train), read_claims(spark, args.test)
    )
    columns = categorical_columns(claims_df.columns)
    upkeep.store_index(claims_df, columns, args.folder)
    if args.feed:
        upkeep.extend_index(spark.read.parquet(args.feed), columns, args.folder)


def _build_vectors(spark: SparkSession, args: Namespace) -> None:
    """Store every claim's feature vector."""
    train_df = read_claims(spark, args.train)
    test_df = read_claims(spark, args.test)
    columns = feature_columns(train_df.columns, WIDE_CATEGORICAL)
    upkeep.store_feature_vectors(
        train_df, test_df, columns, args.folder, args.overwrite
    )


def _upsert_claims(spark: SparkSession, args: Namespace) -> None:
    """Merge reported and corrected claims into the table of open claims."""
    feed_df = spark.read.parquet(args.feed)
    upkeep.upsert_open_claims(read_claims(spark, args.test), feed_df, args.folder)


def _merge_history(spark: SparkSession, args: Namespace) -> None:
    """Merge settled losses into the labelled history."""
    train_df = read_claims(spark, args.train)
    test_df = read_claims(spark, args.test)
    upkeep.merge_settlements(
        train_df, test_df, spark.read.parquet(args.settlements), args.folder
    )


def _sketch_weeks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the feed to the stored weekly sketches and show how cardinality grows."""
    feed_df = spark.read.parquet(args.feed)
    growth_df = upkeep.add_sketch_weeks(
        feed_df, categorical_columns(feed_df.columns), args.folder
    )
    return growth_df.orderBy(
        growth_df.week_start.desc(), growth_df.running_estimate.desc()
    )


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of tables."""
    return all_queries()[args.name](spark, args.tables)
