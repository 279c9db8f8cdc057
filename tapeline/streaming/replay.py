"""Replay a stored table through a streaming job, one ingestion batch at a time.

Watermarks only advance between batches, so processing the full history in one batch drops no late
data. A replay simulates scheduled runs and produces the same tables and checkpoints.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tapeline.operators.lateness import delivery_date
from tapeline.scaling.scratch import create_scratch_folder, scratch_scope
from tapeline.session import UNSORTED_WRITE, applied_defaults
from tapeline.sources.tables import Table
from tapeline.storage import Location, OwnFolder
from tapeline.streaming.runner import Runner

# Each row group is read by a single task, so large row groups would limit read parallelism.
ROW_GROUP_BYTES = 4 << 20


class StagedBatches:
    """Stages rows in a hidden folder of a table and publishes them one label partition at a time.

    Rows are read and written only once, regardless of the number of labels.
    """

    def __init__(self, rows: DataFrame, label: Column, landing_table: Table):
        self._landing = landing_table.location
        self._waiting = OwnFolder.create(landing_table.location, "_waiting")
        labelled_df = rows.select(*landing_table.schema.names, label.alias("label"))
        write_options = {"parquet.block.size": ROW_GROUP_BYTES}
        with applied_defaults(rows.sparkSession, UNSORTED_WRITE):
            self._waiting.write(labelled_df, partitionBy="label", **write_options)
        self.labels = [name.removeprefix("label=") for name in self._waiting.names()]

    def release(self, label: str) -> None:
        """Publish the partition for this label to the landing table, if the partition exists."""
        if label in self.labels:
            self._waiting.part(f"label={label}").publish_as(self._landing / label)


@scratch_scope()
def replay_daily(
    source: Table,
    checkpoints: Location,
    start_job: Callable[[Runner, Table], None],
    needed: Sequence[str] | None = None,
) -> None:
    """Run a job once per UTC date of ``ingestion_time``, resuming from its checkpoints each time.

    The job reads a scratch copy of the source, pruned to the ``needed`` columns if given.
    """
    schema = StructType([source.schema[name] for name in needed or source.schema.names])
    landing_table = Table(create_scratch_folder(source.spark, "landing"), schema)
    daily_batches = StagedBatches(source.read(), delivery_date(), landing_table)
    for day in daily_batches.labels:
        daily_batches.release(day)
        with Runner(checkpoints, once=True) as runner:
            start_job(runner, landing_table)
