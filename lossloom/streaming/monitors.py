"""Streaming jobs that maintain monitoring tables.

Counts are held in Spark's state store, and each batch upserts only the rows that changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossloom.functions import metrics
from lossloom.functions.columns import array_of, is_finite, name_at
from lossloom.functions.times import MICROS_PER_HOUR, utc_date
from lossloom.operators.cells import melt
from lossloom.operators.indexing import CategoryIndex
from lossloom.operators.small_tables import create_column_table
from lossloom.schema import GOAL_MAE, TREE_BINS
from lossloom.sources.stored_tables import AppendTable, KeyedTable
from lossloom.streaming.runtime import deduplicate_stream, run_batches

LATE_AFTER_HOURS = 24


def track_cardinality(
    feed: DataFrame,
    columns: Sequence[str],
    folder: str,
    bins: int = TREE_BINS,
    interval: str | None = None,
) -> DataFrame:
    """Track each column's cardinality, and whether it exceeds ``bins``, in ``<folder>/profile``.

    Each batch updates the profile incrementally from its own values. The exception is a late
    message that moves the first-seen time of a column's newest value earlier. Only that column is
    then looked up in ``<folder>/arrivals``, which records a value whenever it is new or its
    first-seen time changes.
    """
    spark = feed.sparkSession
    packed = feed.select("message_id", "received_at", array_of(columns).alias("values"))
    # In a stream, current_timestamp() is the batch timestamp, which stays the same on replay.
    timestamped = deduplicate_stream(packed, "message_id").withColumn(
        "batch", F.current_timestamp()
    )
    counts = (
        melt(timestamped, F.col("values"), ["received_at", "batch"])
        .groupBy("position", "value")
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("at"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
            (F.min_by("batch", "received_at") == F.max("batch")).alias("has_moved"),
        )
    )
    schema = "value string, at timestamp, position int"
    arrivals = AppendTable(
        spark, f"{folder}/arrivals", schema, partition_by=["position"]
    )
    profile = KeyedTable(spark, f"{folder}/profile", ["feature"])
    initial_profile = create_column_table(spark, columns).selectExpr(
        *("*", "0L AS cat_num", "0L AS null_messages", "false AS too_wide"),
        *("timestamp(null) AS last_new_value_at", "string(null) AS last_new_value"),
    )

    def read_profile() -> DataFrame:
        return profile.read() if profile.exists() else initial_profile

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        arrival_updates = batch.filter("has_moved AND value IS NOT NULL").select(
            "value", "at", "position"
        )
        arrivals.commit(arrival_updates.hint("rebalance", "position"), batch_id)
        profile.commit(_update_profile(read_profile(), batch, arrivals, bins), batch_id)

    run_batches(counts, folder, upsert_batch, interval)
    return read_profile().select(
        "feature", "cat_num", "null_messages", "too_wide", "last_new_value_at"
    )


def _update_profile(
    profile: DataFrame, batch: DataFrame, arrivals: AppendTable, bins: int
):
    """Merge a batch of changed value counts into the profile, returning one row per column."""
    arrival = F.when(F.isnotnull("value"), F.struct("at", "value"))
    previous_latest = F.struct(
        F.col("last_new_value_at").alias("at"), F.col("last_new_value").alias("value")
    )
    changes = (
        batch.join(F.broadcast(profile), "position")
        .groupBy("position")
        .agg(
            F.count_if(F.col("is_new") & F.isnotnull("value")).alias("new_values"),
            F.max(F.when(F.isnull("value"), F.col("messages"))).alias("nulls"),
            F.max(arrival).alias("newest"),
            F.some(F.col("value") == F.col("last_new_value")).alias("met_again"),
        )
    )
    joined = profile.join(changes, "position", "left").select(
        "position",
        "feature",
        (F.col("cat_num") + F.coalesce("new_values", F.lit(0))).alias("cat_num"),
        F.coalesce("nulls", "null_messages").alias("null_messages"),
        F.greatest(previous_latest, "newest").alias("newest"),
        (F.col("met_again") & (F.col("newest") < previous_latest)).alias("is_outdated"),
    )
    arrow_table = joined.toArrow()
    updated = profile.sparkSession.createDataFrame(arrow_table, joined.schema)
    if stale_positions := arrow_table.filter(arrow_table["is_outdated"])[
        "position"
    ].to_pylist():
        refreshed = updated.join(
            latest_arrivals(arrivals.read(), stale_positions), "position", "left"
        )
        updated = refreshed.withColumn("newest", F.coalesce("found", "newest"))
    return updated.select(
        *("position", "feature", "cat_num", "null_messages"),
        (F.col("cat_num") + F.sign("null_messages") > bins).alias("too_wide"),
        F.col("newest.at").alias("last_new_value_at"),
        F.col("newest.value").alias("last_new_value"),
    )


def latest_arrivals(arrivals: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Return the latest first-seen time and its value as ``found``, for each given column."""
    filtered = arrivals.filter(F.col("position").isin(positions))
    first_seen = filtered.groupBy("position", "value").agg(F.min("at").alias("at"))
    return first_seen.groupBy("position").agg(
        F.max(F.struct("at", "value")).alias("found")
    )


def track_unseen_categories(
    feed: DataFrame, index: CategoryIndex, folder: str, interval: str | None = None
) -> DataFrame:
    """Upsert feed categories that are missing from ``index`` into ``<folder>/unseen``.

    Messages with only known values are filtered out at the source and never reach the state store.
    """
    candidates = feed.select(
        "message_id", "sent_at", index.unmatched_values().alias("values")
    ).filter(F.exists("values", lambda value: value.isNotNull()))
    counts = (
        melt(
            deduplicate_stream(candidates, "message_id"),
            F.col("values"),
            ["message_id", "sent_at"],
        )
        .filter(F.isnotnull("value"))
        .groupBy(
            name_at(index.columns, "position").alias("feature"),
            F.col("value").alias("category"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("message_id").alias("first_message_id"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    key_cols = ["feature", "category"]
    unseen = KeyedTable(feed.sparkSession, f"{folder}/unseen", key_cols, counts.schema)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if index.wide_table is not None:
            batch = batch.join(index.wide_table, key_cols, "left_anti")
        unseen.commit(batch, batch_id)

    run_batches(counts, folder, upsert_batch, interval)
    return unseen.read()


def track_daily_error(
    settlements: DataFrame,
    folder: str,
    goal_mae: float = GOAL_MAE,
    interval: str | None = None,
) -> DataFrame:
    """Upsert estimate error metrics per UTC settlement date into ``<folder>/daily``.

    A late settlement updates the row for its settlement date, however late it arrives.
    """
    is_valid = is_finite("loss") & is_finite("estimate") & F.isnotnull("settled_at")
    delay_micros = F.unix_micros("received_at") - F.unix_micros("settled_at")
    pairs = settlements.filter(is_valid).select(
        "settlement_id",
        "loss",
        "estimate",
        utc_date("settled_at").alias("settled_day"),
        (delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias("is_late"),
    )
    errors = (
        deduplicate_stream(pairs, "settlement_id")
        .groupBy("settled_day")
        .agg(
            F.count("*").alias("pair_count"),
            F.count_if("is_late").alias("late_pairs"),
            metrics.mae("loss", "estimate").alias("mae"),
            metrics.rmse("loss", "estimate").alias("rmse"),
        )
        .withColumn("goal_met", F.col("mae") <= goal_mae)
    )
    daily = KeyedTable(
        settlements.sparkSession, f"{folder}/daily", ["settled_day"], errors.schema
    )
    run_batches(errors, folder, daily.commit, interval)
    return daily.read()
