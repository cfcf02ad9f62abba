"""Track record changes across deliveries. Undated rows and null keys are excluded."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import (
    column,
    fingerprint,
    to_struct,
    null_safe_equal,
)
from ledgersieve.functions.counting import all_dates_window
from ledgersieve.functions.paths import FILENAME, delivery_date
from ledgersieve.operators.duplicates import drop_null_keys
from ledgersieve.operators.skew import SkewedKeys, find_skewed_keys, get_slice_rows
from ledgersieve.operators.versions import first_per_group, latest_first_order

# Target number of slices of skewed-key rows sorted per task, regardless of total volume.
SLICES_PER_TASK = 100


def dated(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Add the delivery date as ``date_col`` and drop rows with a null key or no valid date."""
    return (
        drop_null_keys(df, key)
        .withColumn(date_col, delivery_date())
        .filter(col(date_col).isNotNull())
    )


def _daily_states(df: DataFrame, feed: Feed, state: Column) -> DataFrame:
    """Return the latest ``_state`` per key and date, which keeps downstream windows small."""
    versions = dated(df, feed.key, "delivery_date").withColumn("_state", state)
    return first_per_group(
        versions, [column(feed.key), "delivery_date"], latest_first_order(df, feed)
    )


def delivery_changes(df: DataFrame, feed: Feed) -> DataFrame:
    """Count keys per delivery date that are new, changed or unchanged since their last delivery."""
    prev_state = lag("_state").over(
        Window.partitionBy(column(feed.key)).orderBy("delivery_date")
    )
    return (
        _daily_states(df, feed, fingerprint(feed.payload(df)))
        .select("delivery_date", (col("_state") == prev_state).alias("_same"))
        .groupBy("delivery_date")
        .agg(
            count_if(col("_same").isNull()).alias("new_ids"),
            count_if("_same").alias("unchanged_ids"),
            count_if(~col("_same")).alias("changed_ids"),
        )
        .withColumn(
            "known_ids",
            F.sum("new_ids").over(all_dates_window().orderBy("delivery_date")),
        )
    )


def value_transitions(df: DataFrame, feed: Feed, col_name: str) -> DataFrame:
    """Count a column's value transitions between a key's delivery dates, with mean and max days."""
    key_window = Window.partitionBy(column(feed.key)).orderBy("delivery_date")
    transitions = _daily_states(df, feed, column(col_name)).select(
        lag("_state").over(key_window).alias("from_value"),
        col("_state").alias("to_value"),
        datediff("delivery_date", lag("delivery_date").over(key_window)).alias("_days"),
    )
    return (
        transitions.filter("_days IS NOT NULL AND NOT from_value <=> to_value")
        .groupBy("from_value", "to_value")
        .agg(
            count("*").alias("changes"),
            avg("_days").alias("average_days"),
            F.max("_days").cast("long").alias("max_days"),
        )
    )


def find_restatements(
    df: DataFrame,
    feed: Feed,
    closing_date: date,
    event_time_col: str,
    report_cols: Sequence[str],
) -> DataFrame:
    """Find records that alter a closed period, classified as ``restated`` or ``late_addition``.

    Each of ``report_cols`` is returned with its value as of the closing date and its current value.
    """
    cutoff = lit(closing_date)
    version = struct(
        fingerprint(feed.payload(df)).alias("content"),
        (column(event_time_col).cast("date") <= cutoff).alias("in_period"),
        struct(*map(column, report_cols)).alias("shown"),
    )
    recency_until_cutoff = when(col("_date") <= cutoff, col("_recency"))
    records = (
        dated(df, feed.key, "_date")
        .select(
            column(feed.key),
            "_date",
            version.alias("_version"),
            struct(*feed.recency()).alias("_recency"),
        )
        .groupBy(column(feed.key))
        .agg(
            max_by("_version", recency_until_cutoff).alias("closed"),
            max_by("_version", "_recency").alias("current"),
            F.max("_date").alias("delivered_on"),
        )
    )
    change_type = when(
        col("closed.content") != col("current.content"), "restated"
    ).when(col("closed").isNull() & col("current.in_period"), "late_addition")
    values = [
        col(snapshot)["shown"][name].alias(f"{snapshot}_{name}")
        for name in report_cols
        for snapshot in ("closed", "current")
    ]
    changes = records.select(
        column(feed.key), change_type.alias("change"), *values, "delivered_on"
    )
    return changes.filter(col("change").isNotNull())


def _runs(
    df: DataFrame, partition_cols: Sequence[str], payload_schema: StructType
) -> DataFrame:
    """Return the first row of each run of consecutive equal payloads per window partition."""
    partition_window = Window.partitionBy(*partition_cols)
    window = partition_window.orderBy("valid_from", FILENAME, "_line")
    run_starts = df.withColumns(
        {
            "_position": row_number().over(window),
            "_repeat": null_safe_equal(
                col("_payload"), lag("_payload").over(window), payload_schema
            ),
            "_length": count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    ).filter(~col("_repeat"))
    run_end = coalesce(lead("_position").over(window), col("_length") + 1)
    return run_starts.withColumns(
        {
            "version_no": row_number().over(window).cast("long"),
            "valid_to": lead("valid_from").over(window),
            "sends": run_end - col("_position"),
        }
    ).drop("_position", "_repeat", "_length")


def _link_chunk_boundaries(runs: DataFrame, payload_schema: StructType) -> DataFrame:
    """Compute the per-chunk metadata needed to merge a key's runs across chunk boundaries."""
    chunks = runs.groupBy("_key", "_chunk").agg(
        min_by(struct("_payload", "sends"), "version_no").alias("_head"),
        max_by("_payload", "version_no").alias("_tail"),
        count("*").alias("_runs"),
        F.sum("sends").alias("_rows"),
    )
    asc_window = Window.partitionBy("_key").orderBy("_chunk")
    desc_window = Window.partitionBy("_key").orderBy(desc("_chunk"))
    continues_run = null_safe_equal(
        col("_head._payload"), lag("_tail").over(asc_window), payload_schema
    )
    carried = col("_carried")
    # Positions count back from the key's last row, so position 0 means there is no later version.
    first_start = struct(
        (col("_rows_left") - carried * col("_head.sends")).alias("rows_left"),
        col("_chunk.valid_from").alias("date"),
    )
    next_start = last(when(col("_runs") > carried, first_start), ignorenulls=True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_after = col("_rows_left") - col("_rows")
    return (
        chunks.withColumn("_carried", continues_run.cast("long"))
        .withColumn(
            "_offset", F.sum(col("_runs") - carried).over(asc_window) - col("_runs")
        )
        .withColumn("_rows_left", F.sum("_rows").over(desc_window))
        .withColumn("_next", next_start)
        .select(
            "_key",
            "_chunk",
            "_runs",
            "_carried",
            "_offset",
            col("_next.date").alias("_next_date"),
            (rows_after - coalesce("_next.rows_left", lit(0))).alias("_later_sends"),
        )
    )


def _chunked_runs(
    df: DataFrame, payload_schema: StructType, skewed_keys: SkewedKeys
) -> DataFrame:
    """Compute :func:`_runs` for skewed keys in chunks of each file's lines, then merge the chunks.

    The chunk size is about the square root of the largest key's row count, which bounds both the
    rows per chunk and the number of chunks. The partition count is set from the row count: Spark
    would use compressed size, and duplicates compress so well that it would coalesce the chunks.
    """
    slice_rows = get_slice_rows(df.sparkSession)
    chunk_size = max(math.isqrt(skewed_keys.most_rows), slice_rows)
    num_partitions = math.ceil(
        skewed_keys.total_rows / max(SLICES_PER_TASK * slice_rows, chunk_size)
    )
    chunk_id = struct(
        "valid_from", FILENAME, floor(col("_line") / chunk_size).alias("part")
    )
    chunked_df = df.withColumn("_chunk", chunk_id).repartition(
        num_partitions, "_key", "_chunk"
    )
    runs = _runs(chunked_df, ["_key", "_chunk"], payload_schema)
    is_last_run = col("version_no") == col("_runs")
    merged_cols = {
        "version_no": col("version_no") + col("_offset"),
        "valid_to": coalesce("valid_to", "_next_date"),
        "sends": col("sends") + when(is_last_run, col("_later_sends")).otherwise(0),
    }
    return (
        runs.join(_link_chunk_boundaries(runs, payload_schema), ["_key", "_chunk"])
        .filter(col("version_no") > col("_carried"))
        .withColumns(merged_cols)
        .select(*runs.drop("_chunk").columns)
    )


def version_history(df: DataFrame, feed: Feed) -> DataFrame:
    """Build an SCD Type 2 history with each record version's full payload and validity dates.

    A version is a run of consecutive rows with equal payloads, ordered by date, file and line.
    Reverting to an earlier payload starts a new version. ``valid_to`` is null for the current
    version.
    """
    line_col = feed.require_line()
    payload_schema = feed.payload(df)
    records = dated(df, feed.key, "valid_from").select(
        column(feed.key).alias("_key"),
        "valid_from",
        FILENAME,
        column(line_col).alias("_line"),
        to_struct(payload_schema).alias("_payload"),
    )
    skewed_keys = find_skewed_keys(drop_null_keys(df, feed.key), feed.key)
    versions = _runs(
        records.filter(~skewed_keys.include("_key")), ["_key"], payload_schema
    )
    if skewed_keys:
        skewed_df = records.filter(skewed_keys.include("_key"))
        versions = versions.unionByName(
            _chunked_runs(skewed_df, payload_schema, skewed_keys)
        )
    return versions.select(
        col("_key").alias(feed.key),
        "version_no",
        "valid_from",
        "valid_to",
        "sends",
        FILENAME,
        col("_line").alias(line_col),
        "_payload.*",
    )


def get_snapshot_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the :func:`version_history` rows that were current at the end of ``as_of_date``."""
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    return history.filter(
        (valid_from <= as_of_date) & (valid_to.isNull() | (valid_to > as_of_date))
    )
