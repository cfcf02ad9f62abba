"""Streaming exports: append all rows, deduplicate, or keep the latest version per file or key."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count_if, lpad, unhex
from pyspark.sql.streaming import StreamingQuery

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column, fingerprint
from ledgersieve.functions.paths import with_source_date
from ledgersieve.operators.duplicates import drop_null_keys
from ledgersieve.plans.incremental import replace_files
from ledgersieve.plans.latest_table import LatestTable
from ledgersieve.sinks.batch_folders import BATCH, BatchFolders
from ledgersieve.sinks.dated_table import DatePartitionedTable
from ledgersieve.sinks.export import COMPRESSION
from ledgersieve.sources.landings import LandingLog
from ledgersieve.storage import Location
from ledgersieve.streaming.running import deduplicate_stream, start

log = logging.getLogger(__name__)

ROWS_NAME = "rows.parquet"


class BatchReport(NamedTuple):
    """Row and null-key counts for one exported micro-batch."""

    batch: int
    rows: int
    null_keys: int


def read_appended(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows appended to ``output`` by committed batches."""
    return spark.read.parquet(f"{output}/{ROWS_NAME}").drop(BATCH)


def start_export(
    df: DataFrame, key: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append every arriving row to ``output/rows.parquet``, exactly once.

    A batch is stored under its number together with its counts; see :func:`batch_reports`.
    """
    batches = BatchFolders(Location(df.sparkSession, output) / ROWS_NAME)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batches.has(batch_id):
            # Upstream stateful operators only commit their state if the batch is fully consumed.
            batch_df.write.save(format="noop", mode="append")
            return
        metrics = {"null_keys": count_if(column(key).isNull())}
        report = BatchReport(
            batch_id, **batches.append(batch_df, {}, metrics, number=batch_id)
        )
        log.info("Batch %s added %s rows, %s of them without a key.", *report)

    return start(
        df.sparkSession, df.writeStream.foreachBatch(append_batch), output, interval
    )


def batch_reports(spark: SparkSession, output: str) -> list[BatchReport]:
    """Return a report for every batch that :func:`start_export` has written to ``output``."""
    batches = BatchFolders(Location(spark, output) / ROWS_NAME)
    return [
        BatchReport(batch_id, **batches.note(batch_id))
        for batch_id in batches.numbers()
    ]


def start_mirror(
    landings: LandingLog,
    table: DatePartitionedTable,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Sync the rows of each file's latest readable version to ``table``, with ``file_version``.

    Only newly landed files are read, and only their date partitions are rewritten. Batch
    processing is idempotent. Deleting a source file does not delete its rows.
    """

    def sync_batch(batch_df: DataFrame, _: int) -> None:
        files = landings.latest_editions(batch_df)
        if table.exists():
            replace_files(table, landings.rows(files), files)
        else:
            table.create(landings.rows(files))

    stream = landings.stream()
    return start(
        stream.sparkSession,
        stream.writeStream.foreachBatch(sync_batch),
        output,
        interval,
    )


def start_deduplication(
    df: DataFrame, feed: Feed, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each keyed row to ``output/rows.parquet`` unless an equal one came before.

    Rows without a key always pass. The state holds one fingerprint per distinct row. Spark's file
    sink logs each batch's files, so readers see every row exactly once.
    """
    row_hash = fingerprint([df.schema[feed.key], *feed.payload(df)])
    hex_parts = (lpad(F.hex(row_hash[part]), 16, "0") for part in ("high", "low"))
    deduped_df = deduplicate_stream(
        drop_null_keys(df, feed.key), unhex(concat(*hex_parts))
    )
    output_df = deduped_df.union(df.filter(column(feed.key).isNull()))
    writer = output_df.writeStream.format("parquet").options(
        path=f"{output}/{ROWS_NAME}", compression=COMPRESSION
    )
    return start(df.sparkSession, writer, output, interval, state_per_key=True)


def start_latest_table(
    df: DataFrame,
    table: LatestTable,
    output: str,
    interval: str | None = None,
    batches_per_snapshot: int = 100,
) -> StreamingQuery:
    """Merge each micro-batch into ``table``. Batch processing is idempotent."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(with_source_date(batch_df), f"batch {batch_id}", whole_files=False)
        if (batch_id + 1) % batches_per_snapshot == 0:
            table.compact()

    return start(
        df.sparkSession, df.writeStream.foreachBatch(merge_batch), output, interval
    )
