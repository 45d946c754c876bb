"""Streaming jobs that derive labels from settlements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossloom.concurrency import run_concurrently
from lossloom.functions.columns import is_finite, struct_of
from lossloom.operators.versions import (
    SETTLEMENT_ORDER,
    settlement_fault,
    settlements_following,
)
from lossloom.sources.stored_tables import AppendTable, KeyedTable
from lossloom.streaming.history import EventHistory
from lossloom.streaming.runtime import deduplicate_stream, run_batches
from lossloom.workspace import ScratchFolder

MATCH_WINDOW_HOURS = 720

_LABEL_SCHEMA = "id bigint, settlement_id bigint, loss double, settled_at timestamp, versions bigint"
_MATCH_SCHEMA = "message_id bigint, settlement_id bigint, id bigint, label double, wait_seconds bigint"


def track_current_settlements(
    settlements: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Upsert each claim's latest settlement and ``versions`` count into ``<folder>/labels``.

    Settlements without a claim id or a finite loss go to ``<folder>/quarantine``. Each gets its own
    grouping key, so one query feeds both tables and null ids do not cause skew.
    """
    spark = settlements.sparkSession
    quarantine_key = F.when(settlement_fault().isNotNull(), F.col("settlement_id"))
    latest = F.max_by(struct_of(settlements.columns), struct_of(SETTLEMENT_ORDER))
    latest_settlements = (
        deduplicate_stream(settlements, "settlement_id")
        .groupBy("id", quarantine_key.alias("own_group"))
        .agg(latest.alias("latest"), F.count("*").alias("versions"))
        .select("latest.*", "versions")
        .withColumn("reason", settlement_fault())
    )
    labels = KeyedTable(spark, f"{folder}/labels", ["id"], _LABEL_SCHEMA)
    quarantine = AppendTable(spark, f"{folder}/quarantine")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter(F.isnull("reason"))
        updates = valid.select("id", "settlement_id", "loss", "settled_at", "versions")
        run_concurrently(
            batch.sparkSession,
            lambda: labels.commit(updates, batch_id),
            lambda: quarantine.commit(
                batch.filter(F.isnotnull("reason")).drop("versions"), batch_id
            ),
        )

    run_batches(latest_settlements, folder, upsert_batch, interval)
    return labels.read()


def match_messages_with_settlements(
    feed: DataFrame,
    settlements: DataFrame,
    folder: str,
    window_hours: int = MATCH_WINDOW_HOURS,
    interval: str | None = None,
) -> DataFrame:
    """Join messages to settlements up to ``window_hours`` later and append to ``<folder>/matches``.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict state and
    would keep all rows of a hot key in one task. Past events are stored in ``<folder>/events``
    instead. Each batch scans its own and adjacent periods once, filters to its claim ids, and
    joins the result, salting the hot keys.
    """
    spark = feed.sparkSession
    message_events = feed.selectExpr(
        "true AS is_message", "message_id AS number", "id", "sent_at AS at"
    )
    settlement_events = settlements.filter(is_finite("loss")).selectExpr(
        "false AS is_message",
        "settlement_id AS number",
        "id",
        "settled_at AS at",
        "loss",
    )
    events = message_events.unionByName(
        settlement_events, allowMissingColumns=True
    ).filter(F.isnotnull("id") & F.isnotnull("at"))
    history = EventHistory(spark, f"{folder}/events", events.schema, window_hours)
    matches = AppendTable(spark, f"{folder}/matches", _MATCH_SCHEMA)

    def join_events(message_side: DataFrame, settlement_side: DataFrame) -> DataFrame:
        message_renames = {"number": "message_id", "at": "sent_at"}
        settlement_renames = {"number": "settlement_id", "at": "settled_at"}
        return settlements_following(
            message_side.filter("is_message").withColumnsRenamed(message_renames),
            settlement_side.filter("NOT is_message").withColumnsRenamed(
                settlement_renames
            ),
            window_hours,
        )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchFolder(spark, "partners") as scratch:
            candidates = history.partners(batch)
            if candidates is None:
                new_matches = join_events(batch, batch)
            else:
                past_events = scratch.staged(candidates)
                new_matches = join_events(batch, batch.unionByName(past_events)).union(
                    join_events(past_events, batch)
                )
            # Commit matches first, so a failure never leaves a batch in the history without them.
            matches.commit(new_matches, batch_id)
        history.commit(batch, batch_id)

    run_batches(
        deduplicate_stream(events, "is_message", "number"),
        folder,
        append_batch,
        interval,
    )
    return matches.read()
