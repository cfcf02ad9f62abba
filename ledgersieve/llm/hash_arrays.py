"""A lookup table from hashes to counts, stored as sorted arrays that workers memory-map.

Each shard is one file. Its hashes are sorted, so a small directory of bucket offsets encodes their
leading bits and only the suffixes are stored. Rows of counts are highly repetitive, so they are
dictionary-encoded. A lookup touches three pages, which the operating system shares between workers
on the same machine and evicts under memory pressure.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from ledgersieve.llm.batches import sizes_to_offsets, run_starts
from ledgersieve.llm.words import hash_rows
from ledgersieve.storage import Location
from ledgersieve.workers import resolve_arrow_path

# Upper limits on what each machine is expected to memory-map or copy locally.
MAPPED_BYTES, MAPPED_SHARDS = 16 << 30, 8192


def narrowed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def group_by_shard(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a stable sort order of the keys by shard, the non-empty shard ids and their bounds."""
    shard_ids = narrowed(keys - keys // num_shards * num_shards)
    order = np.argsort(shard_ids, kind="stable")
    starts = run_starts(shard_ids[order])
    return (
        order,
        shard_ids[order[starts]].astype(np.int64),
        np.append(starts, len(keys)),
    )


def _split_keys(
    keys: np.ndarray, bucket_bits: int, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    buckets = (keys >> (64 - bucket_bits)).view(np.int64)
    return buckets, (keys << bucket_bits >> (64 - suffix_bits)).astype(
        f"uint{suffix_bits}"
    )


class MappedShard:
    """Zero-copy view of the arrays in a shard file."""

    def __init__(self, buffer: pa.Buffer, width: int) -> None:
        batch = pa.ipc.open_file(buffer).get_batch(0)
        arrays = (column.values.to_numpy() for column in batch)
        self._directory, self._rests, self._codes, rows = arrays
        self._rows = rows.reshape(-1, width)

    def all_rows(self) -> np.ndarray:
        return self._rows.take(self._codes, axis=0)

    def get(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._rests):
            return self._rows[np.zeros(len(keys), np.int64)]
        bucket_bits = len(self._directory).bit_length() - 1
        buckets, suffixes = _split_keys(keys, bucket_bits, 8 * self._rests.itemsize)
        index = self._directory.take(buckets).astype(np.int64)
        end = self._directory[1:].take(buckets).astype(np.int64)
        for power in reversed(range(int((end - index).max()).bit_length())):
            probe = index + ((1 << power) - 1)
            index += (
                (probe < end) & (self._rests.take(probe, mode="clip") < suffixes)
            ) << power
        found = (index < end) & (self._rests.take(index, mode="clip") == suffixes)
        return self._rows.take(self._codes.take(index, mode="clip") * found, axis=0)


@dataclass(frozen=True)
class ShardedHashTable:
    """A file-backed hash table with ``width`` non-negative integers per key.

    Attributes:
        kept_bits: Hash bits stored per key. 64 preserves the full hash. 32 halves the table size,
            but one lookup in a billion returns another key's row.
        shipped_as: ``SparkFiles`` name of the executor-local copies, if the table was distributed.
    """

    uri: str
    shards: int
    width: int
    kept_bits: int = 32
    shipped_as: str | None = None
    _mapped: dict[int, MappedShard] = field(
        default_factory=dict, init=False, compare=False
    )

    def write_shard(
        self, shard: int, keys: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write a shard from sorted, distinct keys. The write is idempotent across task retries."""
        bucket_bits = max(len(keys).bit_length() - 3, 1)
        buckets, suffixes = _split_keys(keys, bucket_bits, self.kept_bits)
        encoded = pa.array(hash_rows(columns)).dictionary_encode()
        codes = encoded.indices.to_numpy() + 1
        # Row 0 is all zeros and is reserved for missing keys.
        rows = np.zeros((len(encoded.dictionary) + 1, self.width), np.uint64)
        for column_index, values in enumerate(columns):
            rows[codes, column_index] = values
        arrays = {
            "directory": narrowed(
                sizes_to_offsets(np.bincount(buckets, minlength=1 << bucket_bits))
            ),
            "rests": suffixes,
            "codes": narrowed(codes),
            "rows": narrowed(rows.ravel()),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
        )
        fs, table_dir = resolve_arrow_path(self.uri)
        fs.create_dir(table_dir)
        temp_path = f"{table_dir}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(temp_path, f"{table_dir}/{shard}.arrow")

    def mappable(self, spark: SparkSession) -> ShardedHashTable:
        """Prepare a fully written table for lookups on every worker.

        The table must satisfy :func:`tables_fit_on_worker`. On a mounted file system it is
        memory-mapped in place. Otherwise Spark copies it to each executor.
        """
        if self.uri.startswith("file:"):
            return self
        spark.sparkContext.addFile(self.uri, recursive=True)
        return replace(self, shipped_as=self.uri.rpartition("/")[2])

    def open(self, shard: int) -> MappedShard:
        """Memory-map a shard, or read it into memory if its storage does not support mapping."""
        if len(self._mapped) > MAPPED_SHARDS:
            self._mapped.clear()
        if shard not in self._mapped:
            path = SparkFiles.get(self.shipped_as) if self.shipped_as else self.uri
            fs, table_dir = resolve_arrow_path(path)
            if not isinstance(fs, arrow_fs.LocalFileSystem):
                with fs.open_input_file(f"{table_dir}/{shard}.arrow") as file:
                    return MappedShard(file.read_buffer(), self.width)
            with pa.memory_map(f"{table_dir}/{shard}.arrow") as file:
                self._mapped[shard] = MappedShard(file.read_buffer(), self.width)
        return self._mapped[shard]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up each column's values for ``keys``, returning 0 for missing keys."""
        order, shard_ids, bounds = group_by_shard(keys, self.shards)
        keys_by_shard = zip(shard_ids.tolist(), np.split(keys[order], bounds[1:-1]))
        rows = np.concatenate(
            [self.open(shard).get(shard_keys) for shard, shard_keys in keys_by_shard]
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return rows.take(inverse_order, axis=0).T


def tables_fit_on_worker(
    spark: SparkSession, tables: Sequence[ShardedHashTable], max_bytes: int
) -> bool:
    """Return whether every worker can memory-map all shards of the given tables."""
    total_bytes = sum(Location(spark, unquote(table.uri)).size() for table in tables)
    return (
        total_bytes <= max_bytes
        and sum(table.shards for table in tables) <= MAPPED_SHARDS
    )
