"""Message and settlement history, partitioned so that a batch can find join candidates cheaply."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossloom.concurrency import map_concurrently
from lossloom.operators.joins import with_join_hint
from lossloom.operators.versions import period_of
from lossloom.sources.stored_tables import COMPACT_AFTER, CompactedTable


class EventHistory:
    """Event store with one compacted table per event type and period of ``hours``.

    Each event has an ``is_message`` flag, a claim ``id`` and an event time ``at``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, hours: int
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._period = period_of("at", hours)

    def _table(self, is_message: bool, period: int) -> CompactedTable:
        path = f"{self._folder}/{'messages' if is_message else 'settlements'}/period{period}"
        return CompactedTable(self._spark, path, self._schema, COMPACT_AFTER)

    def _parts(self, batch: DataFrame) -> list[tuple[bool, int]]:
        return batch.select("is_message", self._period).distinct().collect()

    def partners(self, batch: DataFrame) -> DataFrame | None:
        """Return stored join candidates for the batch's claims, or ``None`` if no table applies.

        A message can match settlements in the same or next period, and a settlement can match
        messages in the same or previous period. Only those tables are read.
        """
        partitions = {
            (not is_message, period + offset if is_message else period - offset)
            for is_message, period in self._parts(batch)
            for offset in (0, 1)
        }
        dfs = [
            table.read() for key in partitions if (table := self._table(*key)).exists()
        ]
        if not dfs:
            return None
        claim_ids = with_join_hint(batch.select("id").distinct())
        return reduce(DataFrame.unionByName, dfs).join(claim_ids, "id", "left_semi")

    def commit(self, batch: DataFrame, number: int) -> None:
        """Append a batch's events. Idempotent for a given batch ``number``."""

        def commit_partition(key: tuple[bool, int]) -> None:
            is_message, period = key
            events = batch.filter(
                (F.col("is_message") == is_message) & (self._period == period)
            )
            self._table(is_message, period).commit(events, number)

        map_concurrently(batch.sparkSession, commit_partition, self._parts(batch))
