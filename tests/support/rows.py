"""Input row builders. All trades, traders, brokers and symbols in the tests are synthetic."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeline.sources.tables import Table
from tests.support import by_hand

MIDNIGHT = datetime(2024, 5, 6)

_offsets = itertools.count()


def at(clock: str, day: int = 0) -> datetime:
    """A UTC time like "10:00" or "10:00:05.000001" on the first test day, or ``day`` days later."""
    return datetime.fromisoformat(f"{MIDNIGHT.date()}T{clock}") + timedelta(days=day)


def make_trade(trade_id: str | None = "A", clock: str = "10:00:00", **changes) -> dict:
    """Build a valid record in the trade schema, then apply ``changes`` as field overrides."""
    defaults = {
        "trade_id": trade_id,
        "symbol": "AAA",
        "price": 100.5,
        "trader_id": "T1",
        "quantity": 10,
        "trade_timestamp": at(clock).isoformat(),
        "ingestion_timestamp": at(clock).isoformat(),
        "exchange": "NYSE",
        "side": "BUY",
        "broker": "Elm",
        "metadata": {"source": "web", "version": 1},
    }
    return defaults | changes


def lineage(arrived: datetime | None = None) -> dict:
    """Build lineage columns with an offset higher than that of any previously built row."""
    arrived = arrived or at("23:00")
    position = {"topic": "trades", "partition": 0, "offset": next(_offsets)}
    return position | {"kafka_timestamp": arrived, "ingestion_time": arrived}


def bronze_row(
    trade_id="A", clock="10:00:00", arrived: datetime | None = None, **changes
) -> dict:
    return {"data": make_trade(trade_id, clock, **changes)} | lineage(arrived)


def silver_row(
    trade_id: str = "A", clock: str = "10:00:00", day: int = 0, **changes
) -> dict:
    row = by_hand.flatten_record(make_trade(trade_id, clock)) | lineage(
        at("23:00", day)
    )
    return row | {"trade_timestamp": at(clock, day)} | changes


def message(value: bytes | None, offset: int, partition: int = 0, **changes) -> dict:
    envelope = {
        "key": b"T1",
        "topic": "trades",
        "timestamp": at("23:00"),
        "timestamptype": 0,
    }
    return (
        envelope | {"value": value, "partition": partition, "offset": offset} | changes
    )


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_file(rows: Iterable[dict], schema: StructType, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(path)


def append_rows(table: Table, *rows: dict) -> Table:
    """Append rows to a table as a single new Parquet file."""
    write_file(
        rows, table.schema, Path(table.location.path) / f"{uuid.uuid4().hex}.parquet"
    )
    return table


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
