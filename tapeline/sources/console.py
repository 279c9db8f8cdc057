"""Console sink for streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tapeline.scaling.evaluation import cached
from tapeline.sources.tables import Commit

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Console:
    """A sink that prints each micro-batch as JSON lines, optionally limited to ``max_rows``.

    Rows are fetched one partition at a time, whereas Spark's console sink collects the whole batch.
    """

    max_rows: int | None = None

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that prints each non-empty micro-batch."""
        writer = stream_df.writeStream
        return writer.foreachBatch(
            lambda df, batch_id: self.append(df, Commit("print", batch_id))
        )

    def append(self, df: DataFrame, commit: Commit) -> None:
        """Print one batch."""
        with cached(df.select(F.to_json(F.struct("*"), _JSON_OPTIONS))) as json_df:
            if row_count := json_df.count():
                print(f"Batch {commit.number}: {row_count} rows")
                output_df = (
                    json_df if self.max_rows is None else json_df.limit(self.max_rows)
                )
                for (line,) in output_df.toLocalIterator():
                    print(line)
