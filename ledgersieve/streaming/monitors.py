"""Streaming data quality monitors. They use no watermarks, so late data is never dropped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc
from pyspark.sql.streaming import StreamingQuery

from ledgersieve.functions.columns import column
from ledgersieve.functions.paths import FILENAME, SOURCE_DATE, with_source_date
from ledgersieve.operators.duplicates import duplicate_timeline
from ledgersieve.operators.schemas import feed_status, name_lists
from ledgersieve.operators.versions import first_per_group
from ledgersieve.operators.volume import LOW_RATIO, is_low_volume
from ledgersieve.sinks.export import export_parquet
from ledgersieve.storage import escape_glob
from ledgersieve.streaming.running import deduplicate_stream, start

log = logging.getLogger(__name__)

UPDATES_NAME = "updates"
HEALTH_NAME = "health.parquet"
STATUS_NAME = "status.parquet"


def start_timeline(
    df: DataFrame, key: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Write the duplicate keys updated by each micro-batch to ``output/updates/batch=N``."""

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        result = export_parquet(updates_df, f"{output}/{UPDATES_NAME}/batch={batch_id}")
        log.info("Batch %s touched %s repeated keys.", batch_id, result.row_count)

    timeline_df = duplicate_timeline(with_source_date(df), key)
    writer = timeline_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return start(df.sparkSession, writer, output, interval, state_per_key=True)


def read_timeline(spark: SparkSession, key: str, output: str) -> DataFrame:
    """Read the current duplicate timeline by taking the latest update for each key."""
    updates_df = spark.read.parquet(escape_glob(f"{output}/{UPDATES_NAME}"))
    return first_per_group(updates_df, [column(key)], [desc("batch")]).drop("batch")


def start_delivery_health(
    df: DataFrame,
    key: str,
    output: str,
    interval: str | None = None,
    ratio: float = LOW_RATIO,
) -> StreamingQuery:
    """Keep files, rows, null keys and the low-volume flag per date in ``output/health.parquet``.

    The names seen are remembered on disk, so a file whose rows span batches is counted once. A
    batch looks up only its own files, and passes on a row per date, all of which the median needs.
    """
    dated_df = with_source_date(df)
    files_df = deduplicate_stream(dated_df.select(SOURCE_DATE, FILENAME), col(FILENAME))
    daily_counts_df = (
        dated_df.select(SOURCE_DATE, column(key).isNull().alias("null_key"))
        .unionByName(files_df, allowMissingColumns=True)
        .groupBy(SOURCE_DATE)
        .agg(
            count(FILENAME).alias("file_count"),
            count("null_key").alias("row_count"),
            count_if("null_key").alias("null_key_rows"),
        )
    )

    def write_batch(health_df: DataFrame, batch_id: int) -> None:
        flagged_df = health_df.withColumn(
            "is_low", is_low_volume(col("row_count"), ratio)
        )
        result = export_parquet(flagged_df, f"{output}/{HEALTH_NAME}")
        log.info("After batch %s, %s dates have rows.", batch_id, result.row_count)

    writer = daily_counts_df.writeStream.outputMode("complete").foreachBatch(
        write_batch
    )
    return start(df.sparkSession, writer, output, interval, state_per_key=True)


def start_schema_alerts(
    footers_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Keep each feed's mismatching and unreadable files counted in ``output/status.parquet``.

    The state counts files per list of names, not per verdict. A late file that sorts first can thus
    become the baseline for the files that came before it.
    """

    def write_batch(name_lists_df: DataFrame, batch_id: int) -> None:
        result = export_parquet(feed_status(name_lists_df), f"{output}/{STATUS_NAME}")
        log.info("After batch %s, %s feeds have files.", batch_id, result.row_count)

    writer = (
        name_lists(footers_df)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
    )
    return start(footers_df.sparkSession, writer, output, interval)
