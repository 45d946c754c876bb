"""Streaming jobs that ingest raw CSV lines into the typed claims table and score messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossloom.concurrency import map_concurrently, run_concurrently
from lossloom.functions.columns import struct_of
from lossloom.learning.storage import load_model
from lossloom.operators import csv_lines
from lossloom.sources.stored_tables import AppendTable
from lossloom.streaming.runtime import deduplicate_stream, run_batches


def ingest_csv_lines(
    lines: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Append valid lines to ``<folder>/claims`` and invalid lines to ``<folder>/rejected``.

    Returns the totals per file. They are additive, so each batch appends its partial totals to
    ``<folder>/totals`` and the stream stays stateless.
    """
    spark = lines.sparkSession
    # Each batch is cached and read by all three transforms, but only one needs the cells.
    validated = csv_lines.drop_cells(csv_lines.validate_lines(lines))
    transforms = {
        "claims": lambda batch: csv_lines.parse_accepted_claims(
            csv_lines.restore_accepted_cells(batch)
        ),
        "rejected": csv_lines.rejected_lines,
        "totals": csv_lines.file_totals,
    }
    totals = AppendTable(
        spark, f"{folder}/totals", csv_lines.file_totals(validated).schema
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        def commit_table(name: str) -> None:
            AppendTable(spark, f"{folder}/{name}").commit(
                transforms[name](batch), batch_id
            )

        map_concurrently(batch.sparkSession, commit_table, transforms)

    run_batches(validated, folder, append_batch, interval)
    partial_totals = totals.read()
    sums = (
        F.sum(name).alias(name)
        for name in partial_totals.columns
        if name != "file_name"
    )
    return partial_totals.groupBy("file_name").agg(*sums)


def score_messages(
    feed: DataFrame, model_path: str, folder: str, interval: str | None = None
) -> DataFrame:
    """Append one score per message to ``<folder>/scores`` and return that table.

    Messages without a claim id go to ``<folder>/quarantine``.
    """
    spark = feed.sparkSession
    model = load_model(spark, model_path)
    schema = "message_id bigint, id bigint, prediction double"
    scores = AppendTable(spark, f"{folder}/scores", schema)
    quarantine = AppendTable(spark, f"{folder}/quarantine")

    payload = struct_of(feed.columns)
    # Scoring before deduplication leaves three narrow columns for the stateful shuffles. A model
    # that needs a lookup join can only score inside foreachBatch, so the full payload is shuffled.
    score_before_dedup = model.encoder.index.wide_table is None
    packed = feed.withColumn(
        "message", F.when(F.isnull("id") | F.lit(not score_before_dedup), payload)
    )
    keep_cols = ["message_id", "id", "message"]
    stream = (
        model.score(packed, keep_cols)
        if score_before_dedup
        else packed.select(*keep_cols)
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        scored = batch.filter(F.isnotnull("id"))
        if not score_before_dedup:
            scored = model.score(scored.select("message.*"), ["message_id", "id"])
        run_concurrently(
            batch.sparkSession,
            lambda: scores.commit(
                scored.select("message_id", "id", "prediction"), batch_id
            ),
            lambda: quarantine.commit(
                batch.filter(F.isnull("id")).select("message.*"), batch_id
            ),
        )

    run_batches(
        deduplicate_stream(stream, "message_id"), folder, append_batch, interval
    )
    return scores.read()
