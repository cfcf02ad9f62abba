"""Incremental loads in which each file fully replaces the existing file of the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, every, lit, when

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column, fingerprint
from ledgersieve.functions.counting import (
    ROW_COUNT_COLUMN,
    coalesce_zero,
    widen_for_sum,
)
from ledgersieve.functions.paths import FILENAME, SOURCE_DATE
from ledgersieve.operators.files import flag_rows_by_file


def upsert_files(
    df: DataFrame, batch_df: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Upsert ``batch_df`` into ``df``, replacing existing rows by filename.

    The files to replace are those listed in ``files``, which defaults to those in the batch.
    """
    flagged_df = flag_rows_by_file(
        df, batch_df if files is None else files, "_replaced"
    )
    return flagged_df.filter(~col("_replaced")).drop("_replaced").unionByName(batch_df)


def file_changes(df: DataFrame, batch_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the keys added, withdrawn, corrected or left unchanged by each file in a batch.

    A key is corrected if its rows differ in content or count between the two versions of the file.
    Rows with a null key appear only in the row counts. ``rows_before`` is 0 for a new file.
    """
    key = column(feed.key)
    payload_hash = fingerprint(feed.payload(batch_df)).alias("_content")
    replaced_df = flag_rows_by_file(df, batch_df, "_replaced").filter("_replaced")
    before, after = col("before"), col("after")
    has_key = key.isNotNull()
    in_both = (before > 0) & (after > 0)
    return (
        replaced_df.select(FILENAME, key, payload_hash, lit(False).alias("_new"))
        .union(batch_df.select(FILENAME, key, payload_hash, lit(True)))
        .groupBy(FILENAME, key, "_content")
        .agg(count_if(~col("_new")).alias("before"), count_if("_new").alias("after"))
        .withColumn("same", before == after)
        .groupBy(FILENAME, key)
        .agg(
            F.sum(before).alias("before"),
            F.sum(after).alias("after"),
            every("same").alias("same"),
        )
        .groupBy(FILENAME)
        .agg(
            F.sum(before).alias("rows_before"),
            F.sum(after).alias("rows_after"),
            count_if(has_key & (before == 0)).alias("added_ids"),
            count_if(has_key & (after == 0)).alias("withdrawn_ids"),
            count_if(has_key & in_both & ~col("same")).alias("corrected_ids"),
            count_if(has_key & col("same")).alias("unchanged_ids"),
        )
    )


def count_by_file_and_key(df: DataFrame, key: str) -> DataFrame:
    """Count rows per file and key, so that a replaced file's counts can be removed later."""
    return df.groupBy(column(key), FILENAME, SOURCE_DATE).agg(
        F.count("*").alias(ROW_COUNT_COLUMN)
    )


def compare_occurrence_counts(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Compare the distribution of key occurrence counts before and after upserting a batch.

    Both inputs must come from :func:`count_by_file_and_key`.
    """
    count = col(ROW_COUNT_COLUMN)
    existing_counts_df = flag_rows_by_file(stored_df, batch_df, "_replaced").select(
        column(key),
        count.alias("_before"),
        when(~col("_replaced"), count).alias("_after"),
    )
    return (
        existing_counts_df.union(batch_df.select(column(key), lit(None), count))
        .groupBy(column(key))
        .agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
        .unpivot([], ["_before", "_after"], "side", "appearances")
        .filter(col("appearances").isNotNull())
        .groupBy("appearances")
        .agg(
            count_if(col("side") == "_before").alias("ids_before"),
            count_if(col("side") == "_after").alias("ids_after"),
        )
    )


def verify_export(input_df: DataFrame, export_df: DataFrame) -> DataFrame:
    """Reconcile an export with its input, counting missing and stale rows per ``source_date``.

    Rows are compared by a fingerprint of all columns, in a single aggregation over both sides.
    """

    def fingerprint_rows(df: DataFrame, is_input: bool) -> DataFrame:
        return df.select(
            SOURCE_DATE,
            fingerprint(input_df.schema).alias("row"),
            lit(is_input).alias("is_input"),
        )

    input_count = col("inputs")
    export_count = col("exports")
    return (
        fingerprint_rows(input_df, True)
        .union(fingerprint_rows(export_df.to(input_df.schema.toNullable()), False))
        .groupBy(SOURCE_DATE, "row")
        .agg(
            count_if("is_input").alias("inputs"),
            count_if(~col("is_input")).alias("exports"),
        )
        .groupBy(SOURCE_DATE)
        .agg(
            F.sum(input_count).alias("input_rows"),
            F.sum(export_count).alias("export_rows"),
            coalesce_zero(F.sum(when(export_count == 0, input_count))).alias(
                "missing_rows"
            ),
            coalesce_zero(F.sum(when(input_count == 0, export_count))).alias(
                "stale_rows"
            ),
        )
        .withColumn("up_to_date", (col("missing_rows") == 0) & (col("stale_rows") == 0))
    )


def control_totals(df: DataFrame, key: str, amount: str) -> DataFrame:
    """Compute counts and the ``amount`` total per ``source_date`` for reconciling two datasets."""
    return df.groupBy(SOURCE_DATE).agg(
        count_distinct(FILENAME).alias("file_count"),
        F.count("*").alias("row_count"),
        count_distinct(column(key)).alias("unique_ids"),
        coalesce_zero(F.sum(widen_for_sum(df, amount))).alias("amount_total"),
    )
