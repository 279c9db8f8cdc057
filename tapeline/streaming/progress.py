"""Progress logging for each micro-batch: input rows, state size and late rows dropped."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

logger = logging.getLogger(__name__)


class ProgressLogger:
    """Logs each completed micro-batch of one or more queries once, at INFO level."""

    def __init__(self):
        self._last_batch: dict[str, int] = {}

    def update(self, query: StreamingQuery) -> None:
        """Log the batches that the query has completed since the last call."""
        if not logger.isEnabledFor(logging.INFO):
            return
        last_logged_id = self._last_batch.get(query.id, -1)
        latest_progress = query.lastProgress
        if latest_progress is None or latest_progress.batchId <= last_logged_id:
            return
        # An idle query reports the ID of its next batch, but with no addBatch duration.
        for progress in (
            query.recentProgress
            if latest_progress.batchId > last_logged_id + 1
            else [latest_progress]
        ):
            if progress.batchId > last_logged_id and "addBatch" in progress.durationMs:
                logger.info(_format_progress(progress))
                self._last_batch[query.id] = progress.batchId


def _format_progress(progress: StreamingQueryProgress) -> str:
    message = (
        f"{progress.name} batch {progress.batchId}: "
        f"{progress.numInputRows} rows read in {progress.batchDuration / 1000:.1f} s"
    )
    if not progress.stateOperators:
        return message
    num_state_rows = sum(state.numRowsTotal for state in progress.stateOperators)
    num_dropped_rows = sum(
        state.numRowsDroppedByWatermark for state in progress.stateOperators
    )
    return f"{message}, {num_state_rows} in state, {num_dropped_rows} dropped by the watermark"
