"""Compaction of the small files that appends create in a date-partitioned export."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from ledgersieve.functions.paths import SOURCE_DATE
from ledgersieve.operators.skew import skew_aware_left_join
from ledgersieve.sinks.dated_table import DatePartitionedTable
from ledgersieve.storage import temporary_folder, write_new

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000
FILE_GROUPS = 256


def _compute_row_offsets(file_counts_df: DataFrame) -> DataFrame:
    """Compute each file's row offset within its date, bucketing files to parallelize the sum."""
    bucketed_df = file_counts_df.withColumn(
        "group", pmod(xxhash64("_file"), FILE_GROUPS)
    )
    bucket_cumsum = F.sum("rows").over(Window.partitionBy(SOURCE_DATE).orderBy("group"))
    file_cumsum = F.sum("count").over(
        Window.partitionBy(SOURCE_DATE, "group").orderBy("_file")
    )
    return (
        bucketed_df.groupBy(SOURCE_DATE, "group")
        .agg(F.sum("count").alias("rows"))
        .withColumn("before", bucket_cumsum - col("rows"))
        .join(bucketed_df, [SOURCE_DATE, "group"])
        .select("_file", (col("before") + file_cumsum - col("count")).alias("_start"))
    )


def compact_dates(
    table: DatePartitionedTable, rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Compact each date partition into the fewest files of at most ``rows_per_file`` rows.

    Partitions that are already compacted are skipped. Row numbers are derived from per-file row
    counts, so each output file is written by its own task regardless of partition size.
    Returns the rewritten dates.
    """
    num_files = table.files_per_date()
    file_counts_df = table.read(located=True).groupBy(SOURCE_DATE, "_file").count()
    with temporary_folder(file_counts_df.sparkSession, "compaction") as temp_dir:
        file_counts_df = write_new(file_counts_df, f"{temp_dir}/sizes")
        stats = (
            file_counts_df.groupBy(SOURCE_DATE)
            .agg(F.sum("count"), F.max("count"))
            .collect()
        )
        compacted_dates = {
            date
            for date, num_rows, max_rows in stats
            if num_files[date] == math.ceil(num_rows / rows_per_file)
            and max_rows <= rows_per_file
        }
        if dates := sorted(num_files.keys() - compacted_dates):
            offsets_df = write_new(
                _compute_row_offsets(file_counts_df), f"{temp_dir}/starts"
            )
            df = skew_aware_left_join(
                table.read(dates, located=True), offsets_df, "_file", ["_place"]
            )
            file_index = expr(f"(_start + _place) div {rows_per_file}")
            table.replace_dates(
                dates, df.repartition(SOURCE_DATE, file_index), rows_per_file
            )
    log.info("Compacted the dates %s.", dates)
    return dates
