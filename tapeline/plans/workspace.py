"""Scratch storage for the tables and checkpoints of a single query run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tapeline.scaling.scratch import create_scratch_folder
from tapeline.sources.tables import Table
from tapeline.storage import Location
from tapeline.streaming.medallion import Lake
from tapeline.streaming.runner import Runner


class Workspace:
    """A scratch folder in which a query runs a job. The query's result reads from it."""

    def __init__(self, spark: SparkSession, label: str):
        self.folder = create_scratch_folder(spark, label)
        self.checkpoints = self.folder / "checkpoints"

    @cached_property
    def lake(self) -> Lake:
        """The medallion tables, initially empty."""
        return Lake.under(self.folder)

    def __truediv__(self, name: str) -> Location:
        return self.folder / name

    def table(self, name: str, schema: StructType) -> Table:
        """Create an additional empty table in the workspace."""
        return Table(self / name, schema).create()

    def run_once(self) -> Runner:
        """Return a runner that processes all available data, resuming from the last checkpoint."""
        return Runner(self.checkpoints, once=True)
