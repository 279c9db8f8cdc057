"""Three deduplication strategies for the Silver job.

Each keeps a trade's first arrival, does not record the IDs of late rows, and treats trades added
by repair jobs as already seen. They differ in per-batch cost and in how long IDs are retained.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tapeline.jobs.silver_upkeep import append_new_trades, repaired_ids_table
from tapeline.operators.arrivals import (
    Order,
    get_marked_first_arrivals,
    unknown_first_arrivals,
    get_unmarked_first_arrivals,
    union_with_markers,
)
from tapeline.operators.metrics import WATERMARK_DELAY
from tapeline.scaling.evaluation import cached
from tapeline.schemas.layers import STRING, TIMESTAMP, columns
from tapeline.sources.tables import Table
from tapeline.storage import Location
from tapeline.streaming.carryover import TradeStateBuffer
from tapeline.streaming.event_time import (
    unshift_timestamps,
    with_watermark_tracking,
    with_shifted_watermark,
)
from tapeline.streaming.runner import Batch, Runner

_ID_TIMESTAMP_SCHEMA = columns(trade_id=STRING, trade_timestamp=TIMESTAMP)


class DedupStrategy(StrEnum):
    """Where seen trade IDs are stored. Cannot be changed once the job has a checkpoint."""

    TABLE = "table"
    STATE_STORE = "state-store"
    BOUNDED = "bounded"


@dataclass(frozen=True)
class Deduplicator(ABC):
    """Base class for deduplicating trades before they are written to Silver."""

    silver: Table
    checkpoints: Location
    delay: timedelta
    order: Order

    def stream(self, valid_df: DataFrame) -> DataFrame:
        """Return the watermarked stream whose batches are passed to ``append_new``."""
        return with_watermark_tracking(valid_df, self.delay)

    def watermark(self, batch: Batch) -> Column | None:
        """Return the event time at or before which a trade in this batch is late."""
        return batch.watermark

    @abstractmethod
    def append_new(self, on_time_df: DataFrame, batch: Batch) -> None:
        """Append the first arrival of each unseen trade and record its ID."""

    def _append_unrepaired(self, new_trades: DataFrame, batch: Batch) -> None:
        """Append trades that are new to the stream, excluding those added by a repair job."""
        repaired_ids = repaired_ids_table(self.silver)
        if repaired_ids.is_new():
            self.silver.append(new_trades, batch.commit)
            return
        with cached(new_trades):
            unseen_df = unknown_first_arrivals(
                new_trades, repaired_ids.read(), self.order
            )
            self.silver.append(unseen_df, batch.commit)


class TableDeduplicator(Deduplicator):
    """Deduplicates against the Silver table itself.

    This needs no streaming state, making it the fastest strategy for large scheduled runs.
    However, each batch scans the Silver IDs that fall within its own ID range.
    """

    def append_new(self, on_time_df: DataFrame, batch: Batch) -> None:
        with nullcontext() if self.silver.is_new() else cached(on_time_df):
            append_new_trades(on_time_df, self.silver, batch.commit, self.order)


class StateStoreDeduplicator(Deduplicator):
    """Keeps every ID in Spark's state store, so batch cost is independent of Silver's size.

    Suited to long-running jobs. ``dropDuplicates`` keeps an arbitrary duplicate, so it is applied
    only to the IDs. Its output marks which trades are new, and the first arrival of each is then
    selected from the batch's rows.
    """

    def stream(self, valid_df: DataFrame) -> DataFrame:
        new_ids = with_shifted_watermark(
            _deduplicate_ids_per_arrow_batch(valid_df), self.delay
        ).dropDuplicates(["trade_id"])
        return union_with_markers(
            valid_df, unshift_timestamps(new_ids, "trade_timestamp")
        )

    def watermark(self, batch: Batch) -> Column | None:
        return batch.previous_watermark

    def append_new(self, on_time_df: DataFrame, batch: Batch) -> None:
        self._append_unrepaired(
            get_marked_first_arrivals(on_time_df, self.order), batch
        )


class WatermarkDeduplicator(Deduplicator):
    """Evicts IDs once the watermark passes them. State is bounded, but evicted IDs can recur."""

    @cached_property
    def open_ids(self) -> TradeStateBuffer:
        """The state buffer, shared across batches so it can delete the versions it supersedes."""
        return open_watermark_dedup_state(self.checkpoints, self.delay)

    def append_new(self, on_time_df: DataFrame, batch: Batch) -> None:
        if self.open_ids.is_past(batch):
            return
        seen_ids = self.open_ids.received_by(batch)
        with cached(
            get_unmarked_first_arrivals(
                union_with_markers(on_time_df, seen_ids), self.order
            )
        ) as new_trades:
            self._append_unrepaired(new_trades, batch)
            self.open_ids.hand_on(
                seen_ids.unionByName(new_trades.select(*seen_ids.columns)), batch
            )


def create_deduplicator(
    runner: Runner,
    strategy: DedupStrategy | None,
    silver: Table,
    delay: timedelta,
    order: Order,
) -> Deduplicator:
    """Create the deduplicator for the job that owns this runner's checkpoints.

    On the first start, ``strategy`` defaults to the table in ``once`` mode and to the state store
    for long-running jobs. The choice is persisted with the checkpoints, because a different
    strategy would not have the previously seen IDs.
    """
    default = DedupStrategy.TABLE if runner.once else DedupStrategy.STATE_STORE
    strategy = DedupStrategy(runner.settled("dedup", strategy, default))
    implementations = {
        DedupStrategy.TABLE: TableDeduplicator,
        DedupStrategy.STATE_STORE: StateStoreDeduplicator,
        DedupStrategy.BOUNDED: WatermarkDeduplicator,
    }
    return implementations[strategy](silver.create(), runner.checkpoints, delay, order)


def open_watermark_dedup_state(
    checkpoints: Location, delay: timedelta = WATERMARK_DELAY
) -> TradeStateBuffer:
    """Open the ``WatermarkDeduplicator`` state, which holds unexpired IDs of accepted trades."""
    return TradeStateBuffer(
        checkpoints / "open-ids", _ID_TIMESTAMP_SCHEMA, delay, reach=delay
    )


def _deduplicate_ids_per_arrow_batch(trades: DataFrame) -> DataFrame:
    """Deduplicate IDs within each Arrow batch, so a hot ID doesn't overload one state store.

    Keeps the latest event time, so an ID is late only if all of its duplicates are.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by("trade_id", use_threads=False)
            latest = grouped.aggregate([("trade_timestamp", "max")])
            yield from latest.rename_columns(batch.schema.names).to_batches()

    return trades.select(*_ID_TIMESTAMP_SCHEMA.names).mapInArrow(
        deduplicate_batches, _ID_TIMESTAMP_SCHEMA
    )
