"""Bronze ingestion for a topic whose schema evolves while the job is running.

Each message is decoded using the schema ID in its header, looked up in the registry at batch time.
Messages that arrive before their schema is registered are quarantined until they are replayed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.operators.messages import (
    RegistryDecoder,
    decode_messages,
    find_undecodable_messages,
    with_lineage,
)
from tapeline.scaling.evaluation import cached
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.schemas.layers import LONG, POSITION, STRING, build_bronze_schema, columns
from tapeline.sources.registry import LiveRegistry
from tapeline.sources.tables import Table
from tapeline.storage import Location
from tapeline.streaming.runner import Batch, Runner
from tapeline.streaming.subscription import Subscription

DIRECT, RECOVERED = "direct", "recovered"


@dataclass(frozen=True)
class _SchemaEvolvingTable(Table):
    """A table that reads all rows with the latest schema, regardless of their write-time schema."""

    decoder: RegistryDecoder = field(kw_only=True)

    def read(self) -> DataFrame:
        return self._with_defaults(super().read())

    def read_stream(self, **options) -> DataFrame:
        return self._with_defaults(super().read_stream(**options))

    def _with_defaults(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "data", self.decoder.with_defaults(df["data"], df["schema_id"])
        )


@dataclass(frozen=True)
class RegisteredBronze:
    """A Parquet Bronze table and its quarantine. Rows include ``schema_id`` and ``outcome``."""

    location: Location
    quarantine: Table
    registry: LiveRegistry

    def table(self) -> Table:
        """Return the Bronze table with the latest schema, for readers and the Silver job."""
        return self._table(self._decoder())

    def start(
        self, runner: Runner, subscription: Subscription, clock: Column | None = None
    ) -> None:
        """Start a query that appends each message to Bronze or to the quarantine table."""

        def write_batch(batch: Batch) -> None:
            # A retried batch may see newly registered schemas. Messages quarantined by an earlier
            # attempt are left for the replay, so they are not written twice.
            decoder = self._decoder()
            with cached(with_lineage(batch.rows, clock)) as messages_df:
                self.quarantine.append(
                    find_undecodable_messages(messages_df, decoder), batch.commit
                )
                quarantined_df = self.quarantine.read_commit(batch.commit).select(
                    *POSITION
                )
                decodable_df = messages_df.join(
                    broadcast_if_small(quarantined_df), list(POSITION), "left_anti"
                )
                trades = decode_messages(decodable_df, decoder).withColumn(
                    "outcome", F.lit(DIRECT)
                )
                self._table(decoder).append(trades, batch.commit)

        self.location.make_folder()
        self.quarantine.create()
        subscription.start_batches(runner, "bronze", write_batch)

    def replay(self) -> None:
        """Append quarantined messages that are now decodable to Bronze, exactly once.

        Lineage is preserved. Safe to run concurrently with the stream, but not with another replay.
        """
        decoder = self._decoder()
        recovered_df = decode_messages(self._waiting(decoder), decoder)
        self._table(decoder).append(
            recovered_df.withColumn("outcome", F.lit(RECOVERED))
        )

    def still_quarantined(self) -> DataFrame:
        """Return the messages not yet recovered by a replay, with their current failure reason."""
        decoder = self._decoder()
        reason = F.coalesce(decoder.fault(F.col("value")), "reason")
        return self._waiting(decoder).withColumn("reason", reason)

    def _waiting(self, decoder: RegistryDecoder) -> DataFrame:
        recovered_df = self._table(decoder).read().filter(F.col("outcome") == RECOVERED)
        return self.quarantine.read().join(recovered_df, list(POSITION), "left_anti")

    def _decoder(self) -> RegistryDecoder:
        registry = self.registry.own_subject().current()
        return RegistryDecoder(registry.schemas, registry.newest)

    def _table(self, decoder: RegistryDecoder) -> Table:
        schema = columns(
            build_bronze_schema(decoder.schema), schema_id=LONG, outcome=STRING
        )
        return _SchemaEvolvingTable(self.location, schema, decoder=decoder)
