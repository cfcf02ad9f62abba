"""Lookups that shuffle keys to shards, for tables too large to memory-map on every worker.

Each task opens only its own shards. Requests and responses are batched into one block per text
slice and shard, and keys are deduplicated within each slice before the lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from ledgersieve.llm.batches import to_binary_array, get_bytes_and_offsets, run_starts
from ledgersieve.llm.hash_arrays import ShardedHashTable, group_by_shard
from ledgersieve.storage import escape_glob, new_scratch_path

SLICES_PER_FILE = 16
MESSAGE_SCHEMA = "slice long, table long, shard long, numbers binary"


def materialize_slices(slices: DataFrame) -> DataFrame:
    """Truncate the lineage of multi-megabyte rows, capping rows per file to bound reader memory."""
    folder = new_scratch_path(slices.sparkSession, "slices")
    slices.write.option("maxRecordsPerFile", SLICES_PER_FILE).parquet(folder)
    return slices.sparkSession.read.schema(slices.schema).parquet(escape_glob(folder))


def map_slices(
    slices: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows. It must yield batches as dicts of column name to values."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from map(pa.record_batch, func(batch.slice(i, 1).to_pylist()[0]))

    return slices.mapInArrow(map_partition, schema)


def with_lookup_results(
    slices: DataFrame,
    tables: Sequence[ShardedHashTable],
    get_keys: Callable[[dict], list[np.ndarray]],
) -> DataFrame:
    """Add each table's lookup results as ``answers`` to materialized rows keyed by ``slice``."""

    def build_requests(row: dict) -> Iterator[dict]:
        for table_id, (table, keys) in enumerate(zip(tables, get_keys(row))):
            unique_keys = np.unique(keys)
            order, shards, offsets = group_by_shard(unique_keys, table.shards)
            yield {
                "slice": np.full(len(shards), row["slice"]),
                "table": np.full(len(shards), table_id),
                "shard": shards,
                "numbers": to_binary_array(unique_keys[order], offsets),
            }

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table_ids = batch["table"].to_numpy()
            shards = batch["shard"].to_numpy()
            starts = run_starts(shards * len(tables) + table_ids).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                table = tables[table_ids[start]]
                requests = batch[start:end]
                keys, offsets = get_bytes_and_offsets(requests["numbers"])
                rows = table.open(int(shards[start])).get(keys.view(np.uint64))
                values = to_binary_array(
                    rows.astype(np.uint64).ravel(), offsets // 8 * table.width
                )
                yield requests.drop_columns("numbers").append_column("numbers", values)

    sorted_results = sort_array(collect_list(struct("table", "shard", "numbers")))[
        "numbers"
    ]
    responses = (
        map_slices(slices, build_requests, MESSAGE_SCHEMA)
        .repartition("table", "shard")
        .sortWithinPartitions("table", "shard")
        .mapInArrow(process_requests, MESSAGE_SCHEMA)
        .groupBy("slice")
        .agg(sorted_results.alias("answers"))
    )
    return slices.join(responses.hint("merge"), "slice")


def unpack_lookup_results(
    row: dict, tables: Sequence[ShardedHashTable], table_keys: list[np.ndarray]
) -> Iterator:
    """Decode a row's ``answers``, yielding each table's result as :meth:`HashArrays.get` would."""
    values = np.frombuffer(b"".join(row["answers"]), np.uint64)
    for table, keys in zip(tables, table_keys):
        unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
        rows = np.empty((len(unique_keys), table.width), np.uint64)
        table_values, values = np.split(values, [rows.size])
        rows[group_by_shard(unique_keys, table.shards)[0]] = table_values.reshape(
            rows.shape
        )
        yield rows[inverse_indices].T
