"""Shared streaming utilities for deduplication and micro-batch execution."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DEDUP_SALT_BUCKETS = 64

# State grows with every key ever seen, so store it on disk rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate a stream by key, however late duplicates arrive. The state holds only keys.

    No watermark is set because it would drop late rows. Streaming deduplication has no map-side
    reduction before the shuffle, so a salted pass runs first. It spreads a hot key across many
    tasks and leaves only a few duplicates for the final, exact pass.
    """
    salted = stream.withColumn("salt", (F.rand() * _DEDUP_SALT_BUCKETS).cast("tinyint"))
    return (
        salted.dropDuplicates([*key_cols, "salt"])
        .drop("salt")
        .dropDuplicates(list(key_cols))
    )


def run_batches(
    stream: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Call ``handler`` with each micro-batch's new and updated rows and its batch id.

    After an interruption, the last batch is replayed with the same id. Handlers commit under that
    id, which makes their output exactly-once.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # State is saved only if the whole batch is computed, so materialize it even if the handler
        # skips it.
        batch.persist().count()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _with_default_conf(stream.sparkSession, _STATE_STORE_CONF):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so that a starting query inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
