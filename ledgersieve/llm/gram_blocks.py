"""Aggregate n-gram counts by shuffling compressed blocks.

Shuffling one row per n-gram would take many times the size of the text. Instead, each task
pre-aggregates its counts and sends one block per shard. N-grams are hash-partitioned on all their
words, so frequent words or contexts cause no skew, and a frequent n-gram is one record per block.

With very many shards, blocks would shrink to single records. In that case the shuffle runs in
multiple steps, like a radix sort: each step resolves one more digit of the shard id and
re-aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgersieve.llm.batches import sizes_to_offsets, run_starts
from ledgersieve.llm.hash_arrays import group_by_shard, narrowed
from ledgersieve.llm.words import hash_rows

# A block stores a list of byte planes per column. The first column is delta-encoded.
BLOCK_SCHEMA = "shard int, records int, planes array<array<binary>>"
PLANES_TYPE = pa.list_(pa.list_(pa.binary()))
MAX_FAN_OUT = 512


class ShufflePlan(NamedTuple):
    """Plan for a multi-step shuffle into ``fan_out ** steps`` shards."""

    fan_out: int
    steps: int

    @classmethod
    def to_at_least(
        cls, min_shards: float, max_fan_out: int = MAX_FAN_OUT
    ) -> ShufflePlan:
        steps = max(math.ceil(math.log(max(min_shards, 1), max_fan_out)), 1)
        return cls(max(math.ceil(min_shards ** (1 / steps)), 1), steps)

    @property
    def shards(self) -> int:
        return self.fan_out**self.steps


class NgramBatch(NamedTuple):
    """Columnar n-gram records, with one array per word position and one per count."""

    words: list[np.ndarray]
    counts: list[np.ndarray]

    def summed(
        self, keys: np.ndarray, order: np.ndarray
    ) -> tuple[np.ndarray, NgramBatch]:
        """Sum counts over each run of equal ``keys`` in ``order``; return the keys and records."""
        keys = keys[order]
        starts = run_starts(keys)
        first_indices = order[starts]
        sums = (
            np.add.reduceat(column[order], starts, dtype=np.uint64)
            for column in self.counts
        )
        words = [column[first_indices] for column in self.words]
        return keys[starts], NgramBatch(words, list(map(narrowed, sums)))


def partition_ngrams(
    ngrams: NgramBatch, plan: ShufflePlan, step: int = 1
) -> pa.RecordBatch:
    """Pre-aggregate n-gram counts and encode them as one block per destination task."""
    num_buckets = plan.fan_out**step
    # Several tasks serve each bucket of resolved digits. Senders are assigned to them round-robin.
    task_group = (
        TaskContext.get().partitionId()
        // (num_buckets // plan.fan_out)
        % (plan.shards // num_buckets)
    )
    keys = hash_rows(ngrams.words)
    first_words = ngrams.words[0].astype(np.uint64)
    spare_bits = 64 - max(int(first_words.max(initial=0)).bit_length(), 1)
    first_word_order = np.argsort(
        first_words << spare_bits | keys >> 1 >> (63 - spare_bits)
    )
    keys, ngrams = ngrams.summed(keys, first_word_order)
    order, bucket_ids, bounds = group_by_shard(keys, num_buckets)
    block_slices = list(starmap(slice, pairwise(bounds.tolist())))
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks: list[list[list[bytes]]] = [[] for _ in block_slices]
    for column_index, column in enumerate([*ngrams.words, *ngrams.counts]):
        values = column[order].astype(f"<u{column.itemsize}", copy=False)
        if column_index == 0:
            for block_slice in block_slices:
                values[block_slice][1:] = np.diff(values[block_slice])
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        planes = (
            values.view(np.uint8).reshape(-1, values.itemsize).T[:byte_width].copy()
        )
        for block, block_slice in zip(blocks, block_slices):
            block.append([compress(plane[block_slice]) for plane in planes])
    return pa.record_batch(
        {
            "shard": pa.array(task_group * num_buckets + bucket_ids, pa.int32()),
            "records": pa.array(np.diff(bounds), pa.int32()),
            "planes": pa.array(blocks, PLANES_TYPE),
        }
    )


def _unpack(
    sizes: list[int], blocks: list[list[list[bytes]]], column_index: int
) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    offsets = sizes_to_offsets(sizes).tolist()
    values = np.zeros(offsets[-1], "<u8")
    byte_view = values.view(np.uint8).reshape(-1, 8)
    for start, end, block in zip(offsets, offsets[1:], blocks):
        for byte_index, plane in enumerate(block[column_index] if block else ()):
            byte_view[start:end, byte_index] = np.frombuffer(
                decompress(plane), np.uint8
            )
        if column_index == 0:
            np.cumsum(values[start:end], out=values[start:end])
    return narrowed(values)


def aggregate_shards(
    blocks: DataFrame,
    plan: ShufflePlan,
    num_words: int,
    num_counts: int,
    process_shard: Callable[[int, np.ndarray, NgramBatch], Iterable[pa.RecordBatch]],
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``process_shard`` to the sorted keys and summed counts of each shard, even if empty."""

    def aggregate_partition(
        step: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partition = pa.Table.from_batches(batches).to_pydict()
        columns = [
            _unpack(partition["records"], partition["planes"], i)
            for i in range(num_words + num_counts)
        ]
        keys = hash_rows(columns[:num_words])
        keys, ngrams = NgramBatch(columns[:num_words], columns[num_words:]).summed(
            keys, np.argsort(keys)
        )
        if step < plan.steps:
            yield partition_ngrams(ngrams, plan, step + 1)
        else:
            yield from process_shard(partition["shard"][0], keys, ngrams)

    empty_blocks = blocks.sparkSession.range(plan.shards, numPartitions=1).select(
        col("id").cast("int"), lit(0), lit(None)
    )
    for step in range(1, plan.steps + 1):
        shuffled = blocks.union(empty_blocks).repartitionById(plan.shards, "shard")
        output_schema = BLOCK_SCHEMA if step < plan.steps else schema
        blocks = shuffled.mapInArrow(partial(aggregate_partition, step), output_schema)
    return blocks
