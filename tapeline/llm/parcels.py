"""Shuffle large volumes of small integer records at a few bytes per record.

Counting n-grams emits one record per word, and as Spark rows those records are several times the
size of the corpus. Each task therefore pre-aggregates by key, then sends all records for a shard as
a single compressed row: a shuffle block, stored in the ``parcel`` column. A shard is a hash range.
Even a hot key reaches its shard only once per input chunk.

With very many shards, blocks would hold only a few records each. A sender therefore splits its
records into at most ``FAN_OUT`` blocks, each covering a *span* of adjacent shards. These are split
further in the receiving task and, if a span is too wide for one task, in intermediate stages.

Records are the columns of an ``int64`` matrix with one row per field.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.arrays import find_run_boundaries, iter_runs, hash_tuples

SHUFFLE_BLOCK_SCHEMA = "route int, parcel binary"
# Target records per shard. Takes about 200 MB in a task, including the copies made by sorting.
SHARD_RECORDS = 750_000
# A task buffers up to this many compressed shards and decompresses one at a time.
SHARDS_PER_TASK = 24
FAN_OUT = 512

Batches = Iterator[pa.RecordBatch]
# The (shard id, records) pairs of one task, in ascending shard order.
Shards = Iterator[tuple[int, np.ndarray]]


def estimate_shard_count(rows: DataFrame, records: float) -> int:
    """Return the number of shards needed for the record count, with at least one per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(records / SHARD_RECORDS))


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map unsigned 64-bit hashes to shard ids using equal-width hash ranges."""
    return ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))


def sum_by_key(records: np.ndarray, key_fields: int) -> np.ndarray:
    """Group records by their first ``key_fields`` fields and sum the remaining fields."""
    hashes = hash_tuples(records[:key_fields])
    order = np.argsort(hashes)
    starts = find_run_boundaries(hashes[order])[:-1]
    aggregated = records.take(order[starts], axis=1)
    for field in range(key_fields, len(records)):
        if records[field].any():
            aggregated[field] = np.add.reduceat(records[field][order], starts)
    return aggregated


@dataclass(frozen=True)
class Shuffle:
    """Hash-partitions records into ``shards`` by ``key_fields`` and sums the other ``fields``."""

    key_fields: int
    fields: int
    shards: int

    def send(self, chunks: Iterable[np.ndarray]) -> Batches:
        """Pack a stream of records into shuffle blocks. Runs inside a task."""
        return self._gathered(chunks, plan_shuffle_spans(self.shards)[0])

    def receive(
        self,
        blocks: DataFrame,
        reducer: Callable[[Shards], Iterable[pa.RecordBatch]],
        schema: str = SHUFFLE_BLOCK_SCHEMA,
    ) -> DataFrame:
        """Run ``reducer`` on every shard, including empty ones, with records summed by key."""
        spans = plan_shuffle_spans(self.shards)
        for span in spans[1:]:
            rebalanced = blocks.hint("rebalance", "route").sortWithinPartitions("route")
            blocks = rebalanced.mapInArrow(
                partial(self._repacked, span), SHUFFLE_BLOCK_SCHEMA
            )

        def reduce_group(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from reducer(self._opened(key[0].as_py(), spans[-1], batches))

        num_tasks = math.ceil(self.shards / spans[-1])
        routes = blocks.sparkSession.range(0, num_tasks, numPartitions=1)
        placeholders = routes.select(
            F.col("id").cast("int"), F.lit(None).cast("binary")
        )
        partitioned = blocks.union(placeholders).repartitionById(num_tasks, "route")
        return partitioned.groupBy("route").applyInArrow(reduce_group, schema)

    def _packed(self, records: np.ndarray, span: int) -> pa.RecordBatch:
        records = sum_by_key(records, self.key_fields)
        routes = (
            hash_to_shard(hash_tuples(records[: self.key_fields]), self.shards) // span
        )
        order = np.argsort(records[0])
        order = order[np.argsort(routes[order], kind="stable")]
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = {
            route: _compress_records(records.take(order[run], axis=1), compressor)
            for route, run in iter_runs(routes[order])
        }
        columns = [
            pa.array(blocks.keys(), pa.int32()),
            pa.array(blocks.values(), pa.binary()),
        ]
        return pa.record_batch(columns, names=["route", "parcel"])

    def _unpacked(self, blocks: Iterable[bytes]) -> Iterator[np.ndarray]:
        decompressor = zstandard.ZstdDecompressor()
        return (
            _decompress_records(block, self.fields, decompressor)
            for block in blocks
            if block
        )

    def _gathered(self, chunks: Iterable[np.ndarray], span: int) -> Batches:
        """Buffer records and flush them as blocks whenever the buffer reaches half a shard."""
        buffer, count = [], 0
        for chunk in chunks:
            buffer.append(chunk)
            count += chunk.shape[1]
            if 2 * count >= SHARD_RECORDS:
                records, buffer, count = np.hstack(buffer), [], 0
                yield self._packed(records, span)
        if buffer:
            yield self._packed(np.hstack(buffer), span)

    def _repacked(self, span: int, batches: Batches) -> Batches:
        """Repartition a stream of blocks into narrower spans."""
        blocks = (block.as_py() for batch in batches for block in batch["parcel"])
        return self._gathered(self._unpacked(blocks), span)

    def _opened(self, route: int, span: int, batches: Batches) -> Shards:
        blocks_by_shard = defaultdict(list)
        for batch in self._repacked(1, batches) if span > 1 else batches:
            for shard, block in zip(*batch.to_pydict().values()):
                blocks_by_shard[shard].append(block)
        empty_records = np.zeros((self.fields, 0), np.int64)
        for shard in range(self.shards)[route * span : (route + 1) * span]:
            chunks = self._unpacked(blocks_by_shard.pop(shard, ()))
            yield shard, sum_by_key(
                np.hstack([empty_records, *chunks]), self.key_fields
            )


def plan_shuffle_spans(shards: int) -> list[int]:
    """Return the shards per block for each shuffle stage. The last is also the shards per task."""
    spans = [min(math.ceil(shards / FAN_OUT), SHARDS_PER_TASK)]
    while shards > spans[0] * FAN_OUT:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _compress_records(
    records: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Encode records as a header of field byte widths, then each field's compressed byte planes.

    The sorted first field is delta-encoded. Each byte plane is a separate zstd block with its own
    code table, since the high bytes have much lower entropy than the low bytes.
    """
    fields = [np.diff(records[0], prepend=0), *records[1:]]
    widths = [
        max(1, (int(field.view(np.uint64).max()).bit_length() + 7) // 8)
        for field in fields
    ]
    stream = compressor.compressobj(sum(widths) * records.shape[1])
    parts = [bytes(widths)]
    for field, width in zip(fields, widths):
        for byte in range(width):
            parts.append(stream.compress(field.view(np.uint8)[byte::8].copy()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _decompress_records(
    data: bytes, fields: int, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    plane_mask = np.arange(8) < np.frombuffer(data, np.uint8, fields)[:, None]
    planes = np.frombuffer(decompressor.decompress(data[fields:]), np.uint8)
    planes = planes.reshape(plane_mask.sum(), -1)
    records = np.zeros((fields, planes.shape[1]), np.int64)
    for (field, byte), plane in zip(np.argwhere(plane_mask).tolist(), planes):
        records.view(np.uint8)[field, byte::8] = plane
    np.cumsum(records[0], out=records[0])
    return records
