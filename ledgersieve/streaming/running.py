"""Helpers for deduplicating streams and starting queries that resume from a checkpoint."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def deduplicate_stream(df: DataFrame, dedup_key: Column) -> DataFrame:
    """Keep the first row for each ``dedup_key``, which must be a non-null string or binary column.

    Spark does no map-side deduplication on streams. Duplicates are therefore first dropped within
    each Arrow batch, which is stateless and reduces shuffle skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["_identity"].dictionary_encode().indices.to_numpy()
            yield batch.take(np.unique(codes, return_index=True)[1])

    keyed_df = df.withColumn("_identity", dedup_key)
    batch_deduped_df = keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema)
    return batch_deduped_df.dropDuplicates(["_identity"]).drop("_identity")


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    interval: str | None,
    state_per_key: bool = False,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``output/progress``.

    With a trigger ``interval`` such as ``"5 minutes"``, the query keeps running. Without one, it
    processes the available data and stops, which suits scheduled jobs. ``state_per_key`` selects
    the RocksDB state store: redeliveries can be arbitrarily late, so per-key state is never
    evicted and would outgrow the heap.
    """
    settings = dict(ROCKSDB_STATE_SETTINGS) if state_per_key else {}
    if spark.sparkContext.master.startswith("local"):
        # Each partition commits a state store per batch, and Spark never coalesces small ones.
        settings[PARTITIONS_SETTING] = str(spark.sparkContext.defaultParallelism)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _temporary_defaults(spark, settings):
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
