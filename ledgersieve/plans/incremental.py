"""Incremental updates of stored exports and counts, without rereading earlier deliveries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators.refresh import (
    compare_occurrence_counts,
    upsert_files,
    count_by_file_and_key,
)
from ledgersieve.sinks.dated_table import DatePartitionedTable, get_source_dates
from ledgersieve.sinks.export import export_parquet
from ledgersieve.storage import Location, escape_glob, temporary_folder, write_new

log = logging.getLogger(__name__)


def replace_files(
    table: DatePartitionedTable, batch_df: DataFrame, files_df: DataFrame | None = None
) -> list[str]:
    """Upsert the batch's files into the table by filename and return the rewritten dates.

    Only the date partitions in the batch are read and rewritten. The operation is idempotent, even
    after an interruption. If some files may be empty, list all the batch's files in ``files_df``.
    """
    table.recover()
    dates = get_source_dates(batch_df if files_df is None else files_df)
    if dates:
        table.replace_dates(dates, upsert_files(table.read(dates), batch_df, files_df))
    log.info("Rewrote the dates %s.", dates)
    return dates


class KeyCounts:
    """Stored row counts per file and key, used to update duplicate statistics incrementally."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._folder = Location(spark, path)
        self._table = DatePartitionedTable(spark, (self._folder / "counts").path)
        self._key = key

    def create(self, df: DataFrame) -> None:
        """Initialize the counts from the existing deliveries."""
        self._table.create(count_by_file_and_key(df, self._key))

    def read(self) -> DataFrame:
        """Return the counts, which every counting operator accepts in place of the raw rows."""
        return self._table.read()

    def update(self, batch_df: DataFrame, batch_name: str) -> DataFrame:
        """Apply a batch and return the number of keys per occurrence count, before and after.

        The comparison is saved under ``batch_name`` before the counts are updated, so retrying a
        batch returns the same result. Each batch must have a unique name.
        """
        self._table.recover()
        diff_dir = self._folder / "changes" / batch_name
        with temporary_folder(batch_df.sparkSession, "drop_counts") as temp_dir:
            counts_df = write_new(count_by_file_and_key(batch_df, self._key), temp_dir)
            if not (diff_dir / "_SUCCESS").exists():
                export_parquet(
                    compare_occurrence_counts(self.read(), counts_df, self._key),
                    diff_dir.path,
                )
            replace_files(self._table, counts_df)
        return batch_df.sparkSession.read.parquet(escape_glob(diff_dir.path))
