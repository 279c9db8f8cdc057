"""The Silver job: validate Bronze rows, drop late data and deduplicate trades."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from tapeline.operators.arrivals import Order
from tapeline.operators.lateness import is_late
from tapeline.operators.metrics import WATERMARK_DELAY
from tapeline.operators.rules import Rules, flatten
from tapeline.scaling.evaluation import cached
from tapeline.schemas.layers import ARRIVAL_ORDER
from tapeline.sources.console import Console
from tapeline.sources.tables import Table
from tapeline.streaming.bronze import EXISTING
from tapeline.streaming.runner import Batch, Runner
from tapeline.streaming.seen_ids import DedupStrategy, create_deduplicator


def start_silver(
    runner: Runner,
    bronze: Table,
    silver: Table,
    dead_letters: Table,
    *,
    late: Table | None = None,
    rules: Rules = Rules(),
    delay: timedelta = WATERMARK_DELAY,
    dedup: DedupStrategy | None = None,
    order: Order = ARRIVAL_ORDER,
) -> None:
    """Stream Bronze into the Silver and dead-letter tables, each with its own checkpoint.

    Validation runs first, so invalid rows affect neither the watermark nor deduplication. Valid
    rows at or before the watermark are dropped, or written to ``late`` if given. The rest are
    deduplicated to the first row per trade by ``order``; in an evolved table, pre-existing rows
    win ties. See ``seen_ids`` for the ``dedup`` strategies.
    """
    if "origin" in bronze.schema.names:
        order = [*order, F.col("origin") != EXISTING]
    deduplicator = create_deduplicator(runner, dedup, silver, delay, order)
    if late is not None:
        late.create()

    def write_batch(batch: Batch) -> None:
        watermark = deduplicator.watermark(batch)
        if late is None or watermark is None:
            deduplicator.append_new(batch.rows.filter(~is_late(watermark)), batch)
            return
        with cached(batch.rows) as batch_df:
            late_df = batch_df.filter(is_late(watermark)).withColumn(
                "watermark", watermark
            )
            late.append(late_df, batch.commit)
            deduplicator.append_new(batch_df.filter(~is_late(watermark)), batch)

    start_dead_letters(runner, bronze, dead_letters, rules)
    valid_df = rules.valid(flatten(bronze.read_stream()))
    runner.start_batches("silver", deduplicator.stream(valid_df), write_batch)


def start_dead_letters(
    runner: Runner, bronze: Table, dead_letters: Table, rules: Rules = Rules()
) -> None:
    """Stream invalid Bronze rows into a dead-letter table that repair jobs can also append to."""
    rejected_df = rules.rejected(flatten(bronze.read_stream()))
    dead_letters.create()
    runner.start_batches(
        "dead-letters",
        rejected_df,
        lambda batch: dead_letters.append(batch.rows, batch.commit),
    )


def start_null_audit(
    runner: Runner, bronze: Table, sink: Table | Console, column: str = "trader_id"
) -> None:
    """Write each flattened Bronze row with a null ``column`` to the sink once, as it arrives."""
    null_df = flatten(bronze.read_stream()).filter(F.col(column).isNull())
    runner.start(f"null-{column}", null_df, sink)
