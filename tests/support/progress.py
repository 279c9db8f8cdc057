"""Input row metrics for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from tapeline.storage import Location
from tapeline.streaming.runner import Runner


def count_input_rows(
    checkpoints: Location, start_job: Callable[..., None], *args, **kwargs
) -> int:
    """Run a job once and return its last query's input row count, including repeated source reads."""
    with Runner(checkpoints, once=True) as runner:
        start_job(runner, *args, **kwargs)
    return sum(progress.numInputRows for progress in runner.queries[-1].recentProgress)
