"""Sorted hash arrays and their values, written once by tasks and memory-mapped by workers.

The high bits of a hash select its shard and bucket, so only the low bits are stored (``tails``).
They are sorted within each bucket, and ``starts`` holds the bucket offsets. N-grams have few
distinct count tuples, so values are dictionary-encoded per shard: ``palette`` holds the distinct
tuples and ``codes`` holds each hash's dictionary index. This takes five or six bytes per n-gram.

Each task concatenates the arrays of its shards and writes them as a single Arrow file.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tapeline.llm.arrays import lengths_to_offsets, iter_runs, hash_tuples
from tapeline.llm.parcels import hash_to_shard

# With 32-bit tails, the false positive rate of a lookup is about 16 / 2**32.
_BUCKET_SIZE = 16


class HashArrays(NamedTuple):
    """Consecutive shards. The ``first_`` arrays hold each shard's start offset, then the end offset."""

    first_buckets: np.ndarray
    first_values: np.ndarray
    starts: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    palette: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, values: np.ndarray, tail_type: type = np.uint32
    ) -> HashArrays:
        """Build one shard from distinct hashes, each with a column of non-negative ``values``."""
        bucket_count = len(hashes) // _BUCKET_SIZE + 1
        buckets = _downcast((hashes >> 32) % bucket_count)
        tails = hashes.astype(tail_type)
        order = np.argsort(tails)
        order = order[np.argsort(buckets[order], kind="stable")]
        _, unique_indices, codes = np.unique(
            hash_tuples(values), return_index=True, return_inverse=True
        )
        return cls(
            first_buckets=np.array([0, bucket_count]),
            first_values=np.array([0, len(unique_indices)]),
            starts=lengths_to_offsets(np.bincount(buckets, minlength=bucket_count)),
            tails=tails[order],
            codes=_downcast(codes[order]),
            palette=values[:, unique_indices],
        )

    @classmethod
    def joined(cls, shards: Sequence[HashArrays]) -> HashArrays:
        """Concatenate single-shard instances in order."""
        return cls(
            first_buckets=lengths_to_offsets(
                [shard.first_buckets[-1] for shard in shards]
            ),
            first_values=lengths_to_offsets(
                [shard.first_values[-1] for shard in shards]
            ),
            starts=_downcast(
                lengths_to_offsets(
                    np.hstack([np.diff(shard.starts) for shard in shards])
                )
            ),
            tails=np.hstack([shard.tails for shard in shards]),
            codes=np.hstack([shard.codes for shard in shards]),
            palette=_downcast(np.hstack([shard.palette for shard in shards])),
        )

    @classmethod
    def mapped(cls, path: Path) -> HashArrays:
        """Memory-map a file. Pages are loaded on demand and shared by workers on the same machine."""
        with pa.memory_map(str(path)) as source:
            columns = pa.ipc.open_file(source).get_batch(0).columns
        *arrays, palette, shape = (column.values.to_numpy() for column in columns)
        return cls(*arrays, palette.reshape(shape))

    def write(self, folder_uri: str, last_shard: int) -> None:
        """Write to a hidden temp file and rename it, so a failed task never exposes a partial file."""
        arrays = self._asdict() | {"shape": np.array(self.palette.shape)}
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, a.size], a.ravel())
                for name, a in arrays.items()
            }
        )
        file_system, folder = fs.FileSystem.from_uri(folder_uri)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        file_system.move(temp_path, f"{folder}/up-to-{last_shard:09d}.arrow")

    def uses(self) -> np.ndarray:
        """Count the hashes that reference each column of ``palette``."""
        shard_codes = np.split(
            self.codes, self.starts[self.first_buckets[1:-1]].astype(int)
        )
        return np.hstack([np.bincount(codes) for codes in shard_codes])

    def lookup(self, hashes: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Look up hashes in the given shards, returning zeros for missing hashes.

        Shard indices are zero-based within this instance. Uses a vectorized binary search of each
        hash's bucket.
        """
        if not len(self.tails):
            return np.zeros((len(self.palette), len(hashes)), np.int64)
        local_buckets = (hashes >> 32).view(np.int64) % np.diff(self.first_buckets)[
            shards
        ]
        buckets = self.first_buckets[shards] + local_buckets
        query_tails = hashes.astype(self.tails.dtype)
        first = self.starts[buckets].astype(int)
        last = self.starts[buckets + 1].astype(int) - 1
        positions = first.copy()
        for power in reversed(range(int((last - first).max(initial=0)).bit_length())):
            probes = np.minimum(positions + (1 << power), last)
            positions += (probes - positions) * (self.tails[probes] <= query_tails)
        is_found = (first <= last) & (
            self.tails.take(positions, mode="clip") == query_tails
        )
        columns = self.first_values[shards] + self.codes.take(positions, mode="clip")
        return self.palette.take(columns, axis=1, mode="clip") * is_found


class MemoryMappedTable:
    """A lookup table backed by memory-mapped files, given in filename order."""

    def __init__(self, files: Sequence[Path]) -> None:
        self._files = [HashArrays.mapped(file) for file in files]
        self._first_shards = lengths_to_offsets(
            [len(file.first_buckets) - 1 for file in self._files]
        )

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return one column of values per hash, with zeros for missing hashes."""
        shards = hash_to_shard(hashes, int(self._first_shards[-1]))
        order = np.argsort(shards, kind="stable")
        file_indices, shards = np.divmod(shards[order], self._first_shards[1])
        values = np.empty((len(hashes), len(self._files[0].palette)), np.int64)
        for file_index, run in iter_runs(file_indices):
            values[order[run]] = (
                self._files[file_index].lookup(hashes[order[run]], shards[run]).T
            )
        return values.T


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
