"""Fault injection: crash a job just before it commits to verify that it recovers on restart."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException

from tapeline.sources.tables import Commit, Table
from tapeline.storage import OwnFolder


class PlannedCrash(RuntimeError):
    """Raised deliberately to simulate a crash."""


@dataclass(frozen=True)
class CrashingTable(Table):
    """A table whose writer fails after staging a batch's files but before publishing them."""

    def publish(self, staging_dir: OwnFolder, commit: Commit) -> None:
        raise PlannedCrash(f"leaving {staging_dir.path} unfinished")


def crash_and_recover(run_job: Callable[[Table], None], output: Table) -> None:
    """Run a job with a failure injected into its first ``append`` to ``output``, then rerun it.

    Any error other than the injected failure is propagated.
    """
    try:
        run_job(CrashingTable(output.location, output.schema, output.format))
    except StreamingQueryException as error:
        if PlannedCrash.__name__ not in str(error):
            raise
    run_job(output)
