"""State buffer that persists recent trades between micro-batches.

Spark's stream-stream join and deduplication write every row to the state store, one call per row,
even when a batch spans days and the watermark is about to evict nearly all of it. Processing the
batch as a whole and persisting only its last few minutes is many times faster.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline.functions.times import to_micros, micros_between, compute_watermark
from tapeline.sources.versioned import Partitioning, VersionedTable
from tapeline.storage import Location
from tapeline.streaming.runner import Batch


class TradeStateBuffer:
    """Retains each trade until the watermark, which lags by ``delay``, is ``reach`` past it."""

    def __init__(
        self, location: Location, schema: StructType, delay: timedelta, reach: timedelta
    ):
        self.table = VersionedTable(
            location, schema, Partitioning.by_hash("trade_id", 1)
        )
        self._delay = delay
        self._reach = reach

    def is_past(self, batch: Batch) -> bool:
        """Return whether the batch already committed its state in ``hand_on``, its final step."""
        return self.table.has(batch.commit)

    def received_by(self, batch: Batch) -> DataFrame:
        """Return trades buffered by earlier batches that have not expired for this batch."""
        state_df = self.table.read()
        return (
            state_df
            if batch.watermark is None
            else state_df.filter(self._in_reach(batch.watermark))
        )

    def hand_on(self, trades_df: DataFrame, batch: Batch) -> None:
        """Overwrite the state with the trades that the next batch may still need."""
        watermark = trades_df.select(
            compute_watermark(F.max("trade_timestamp"), self._delay)
        ).scalar()
        self.table.replace(
            trades_df.filter(self._in_reach(watermark)), commit=batch.commit
        )

    def _in_reach(self, watermark: Column) -> Column:
        return micros_between("trade_timestamp", watermark) < to_micros(self._reach)
