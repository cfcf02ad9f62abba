"""A merge-on-read table with one row per key, updated by upserting each batch."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import asdict
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, min_by, when
from pyspark.sql.types import StructType

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column
from ledgersieve.functions.paths import delivery_date
from ledgersieve.functions.types import conform_to_schema, widened
from ledgersieve.operators.versions import first_per_group, latest_first_order
from ledgersieve.sinks.batch_folders import BATCH, BatchFolders
from ledgersieve.storage import Location

# Per-row metadata: the batch name, the batch number and the source file's revision.
MERGED_BY = "_merged_by"
DROP_NUMBER = "_drop_number"
EDITION = "_edition"
RETRACTED = "_retracted"
METADATA_COLUMNS = (MERGED_BY, DROP_NUMBER, EDITION, RETRACTED)
BatchMetadata = dict[int, dict[str, Any]]


class LatestTable:
    """A table of the latest version of each record, treating all null keys as one record.

    A merge only appends its batch, so its cost depends on the batch size and superseded rows remain
    recoverable. The latest versions are resolved at read time. :meth:`compact` writes them to a
    snapshot, after which reads need only that snapshot and later batches. Each operation is atomic.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self._log = BatchFolders(Location(spark, path))
        self._feed = feed

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LatestTable:
        """Open an existing table using the feed configuration from its last write."""
        commits = cls(spark, path, Feed(""))._notes()
        key, line_col, tie_break, ignored = commits[max(commits)]["feed"].values()
        return cls(spark, path, Feed(key, line_col, tuple(tie_break), tuple(ignored)))

    def merge(
        self, batch_df: DataFrame, batch_name: str, whole_files: bool = True
    ) -> None:
        """Upsert a batch by key, keeping the stored row if it was delivered later.

        The first batch creates the table, and later batches may add columns or widen their types.
        Merging is idempotent. With ``whole_files``, each file in the batch is a newer revision of
        the stored file with that name and takes precedence regardless of line numbers. Otherwise,
        it may be another part of the same file.
        """
        last_id = max(self._log.numbers(), default=-1)
        revision = (
            self._log.note(last_id)["edition"] if last_id >= 0 else 0
        ) + whole_files
        metadata = {MERGED_BY: batch_name, DROP_NUMBER: last_id + 1, EDITION: revision}
        tagged_df = batch_df.withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )
        self._append(tagged_df, kind="drop", edition=revision)

    def retract(self, delivered_on: date) -> None:
        """Retract all stored rows for a delivery date, restoring the versions they superseded."""
        commits = self._notes()
        empty_df = self._versions(commits).drop(RETRACTED).limit(0)
        revision = commits[max(commits)]["edition"]
        self._append(
            empty_df, kind="retraction", date=str(delivered_on), edition=revision
        )

    def compact(self) -> None:
        """Write a snapshot of the current rows. Earlier batches are kept to support retractions."""
        commits = self._notes()
        latest_df = self._latest(self._versions(commits)).drop(RETRACTED)
        self._append(
            latest_df, kind="snapshot", edition=commits[max(commits)]["edition"]
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        commits = self._notes()
        versions_df = self._versions(commits)
        is_snapshot = commits[max(commits)]["kind"] == "snapshot"
        return (versions_df if is_snapshot else self._latest(versions_df)).drop(
            *METADATA_COLUMNS
        )

    def read_with_actions(self, batch_name: str) -> DataFrame:
        """Return current rows, marked ``inserted``, ``replaced`` or ``kept`` by the named batch."""
        versions_df = self._versions(self._notes(all_drops=True))
        first_batch = min_by(MERGED_BY, when(~col(RETRACTED), col(DROP_NUMBER)))
        first_batch_df = versions_df.groupBy(column(self._feed.key)).agg(first_batch)
        action = (
            when(col(MERGED_BY) != batch_name, "kept")
            .when(col("_fact") == batch_name, "inserted")
            .otherwise("replaced")
        )
        return self._latest_with(versions_df, first_batch_df, action.alias("action"))

    def read_with_restored(self) -> DataFrame:
        """Return current rows, flagged ``restored`` if the key's latest version was retracted."""
        versions_df = self._versions(self._notes(all_drops=True))
        key = column(self._feed.key)
        flags_df = first_per_group(versions_df, [key], self._order(versions_df)).select(
            key, RETRACTED
        )
        return self._latest_with(versions_df, flags_df, col("_fact").alias("restored"))

    def _append(self, df: DataFrame, **metadata: Any) -> None:
        table_metadata = {
            "schema": df.schema.toNullable().json(),
            "feed": asdict(self._feed),
        }
        self._log.append(df, metadata | table_metadata)

    def _notes(self, all_drops: bool = False) -> BatchMetadata:
        """Return commit metadata back to the last snapshot not invalidated by a retraction.

        If there is none, or ``all_drops`` is set, return the full history without snapshots.
        """
        commits = {}
        for batch_id in reversed(self._log.numbers()):
            metadata = self._log.note(batch_id)
            all_drops = all_drops or metadata["kind"] == "retraction"
            if metadata["kind"] != "snapshot":
                commits[batch_id] = metadata
            elif not all_drops:
                return commits | {batch_id: metadata}
        if not commits:
            raise FileNotFoundError(f"There is no table at {self._log.location.path}")
        return commits

    def _versions(self, commits: BatchMetadata) -> DataFrame:
        """Union the given batches under a merged schema and flag retracted rows."""
        batches_by_schema = defaultdict(list)
        is_retracted = lit(False)
        for batch_id, metadata in sorted(commits.items()):
            if metadata["kind"] == "retraction":
                matches_date = delivery_date().eqNullSafe(
                    date.fromisoformat(metadata["date"])
                )
                is_retracted = is_retracted | (
                    matches_date & (col(DROP_NUMBER) < batch_id)
                )
            else:
                batches_by_schema[metadata["schema"]].append(batch_id)
        dfs = [
            self._log.read(StructType.fromJson(json.loads(schema)), batch_ids).drop(
                BATCH
            )
            for schema, batch_ids in batches_by_schema.items()
        ]
        merged_schema = reduce(widened, (df.schema for df in dfs))
        versions_df = reduce(
            DataFrame.union, (conform_to_schema(df, merged_schema) for df in dfs)
        )
        return versions_df.withColumn(RETRACTED, is_retracted)

    def _order(self, versions_df: DataFrame) -> list[Column]:
        order = latest_first_order(versions_df.drop(*METADATA_COLUMNS), self._feed)
        prefix_len = len(Feed(self._feed.key, tie_break=self._feed.tie_break).recency())
        return [
            *order[:prefix_len],
            desc(EDITION),
            *order[prefix_len:],
            desc(DROP_NUMBER),
        ]

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        active_df = versions_df.filter(~col(RETRACTED))
        return first_per_group(
            active_df, [column(self._feed.key)], self._order(versions_df)
        )

    def _latest_with(
        self, versions_df: DataFrame, lookup_df: DataFrame, extra_col: Column
    ) -> DataFrame:
        """Return current rows plus a column derived from each key's ``_fact`` in ``lookup_df``."""
        join_condition = column(self._feed.key).eqNullSafe(col("_key"))
        joined_df = self._latest(versions_df).join(
            lookup_df.toDF("_key", "_fact"), join_condition
        )
        return joined_df.select("*", extra_col).drop("_key", "_fact", *METADATA_COLUMNS)
