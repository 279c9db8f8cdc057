"""Fault injection helpers for testing job recovery."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.sources.tables import Table
from tapeline.storage import Location


@dataclass(frozen=True)
class FailAfterBatchTable(Table):
    """A table that raises an error immediately after writing the batch with ID ``number``."""

    number: int = 0

    def append(self, df, commit=None) -> None:
        super().append(df, commit)
        if commit.number == self.number:
            raise RuntimeError("planned failure")


def delete_last_commit(checkpoint: Location) -> None:
    """Delete the latest commit log entry to simulate a crash between batch write and commit."""
    commits_dir = Path((checkpoint / "commits").path)
    last_batch_id = max(int(name) for name in (checkpoint / "commits").names())
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def inject_failure_on(df: DataFrame, condition: str) -> DataFrame:
    """Pass rows through unchanged, failing the task on any row that matches ``condition``."""
    return df.filter(
        F.when(F.expr(condition), F.raise_error("planned failure")).otherwise(True)
    )


def inject_failure_once_per_task(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned failure")

    return df.mapInArrow(fail_first_attempt, df.schema)
