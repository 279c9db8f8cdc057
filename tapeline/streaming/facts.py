"""The trade fact table of a star schema, with trader broker history as its dimension."""

from __future__ import annotations

from pyspark.sql.types import StructType

from tapeline.operators.as_of import with_broker_versions
from tapeline.schemas.layers import INT, SILVER, STRING, columns
from tapeline.sources.tables import Table
from tapeline.sources.versioned import VersionedTable
from tapeline.streaming.runner import Batch, Runner

_TRADE_COLUMNS = (
    "trade_id",
    "trader_id",
    "symbol",
    "price",
    "quantity",
    "trade_timestamp",
    "broker",
)

TRADE_FACTS = columns(
    StructType([SILVER[name] for name in _TRADE_COLUMNS]),
    version_no=INT,
    dimension_broker=STRING,
    status=STRING,
)


def start_facts(
    runner: Runner, silver: Table, broker_history: VersionedTable, facts: Table
) -> None:
    """Append each Silver trade once, joined to the dimension version valid at its event time.

    Each batch reads the current snapshot of the broker history without modifying it.
    """

    def process_batch(batch: Batch) -> None:
        facts.append(
            with_broker_versions(batch.rows, broker_history.read()), batch.commit
        )

    runner.start_batches(
        "facts", silver.read_stream().select(*_TRADE_COLUMNS), process_batch
    )
