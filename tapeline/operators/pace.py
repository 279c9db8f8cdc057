"""A sort key that interleaves topic partitions evenly while preserving their offset order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.scaling.scratch import materialize
from tapeline.scaling.sizing import broadcast_if_small


def with_offset_progress(messages: DataFrame) -> DataFrame:
    """Add ``pace``: a message's relative position in its partition's offset range, in [0, 1)."""
    offset_ranges = messages.groupBy("partition").agg(
        F.min("offset").alias("_first"), F.max("offset").alias("_last")
    )
    joined = messages.join(broadcast_if_small(materialize(offset_ranges)), "partition")
    progress = F.expr("(offset - _first) / (_last - _first + 1)")
    return joined.select(*messages.columns, progress.alias("pace"))
