"""Optional deduplication, with impact previews and an audit of the removed rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import (
    column,
    fingerprint,
    to_struct,
    null_safe_equal,
)
from ledgersieve.functions.counting import coalesce_zero, widen_for_sum
from ledgersieve.functions.paths import FILENAME, SOURCE_DATE, delivery_date
from ledgersieve.operators.duplicates import (
    duplicate_summary,
    duplicates_per_date,
    drop_null_keys,
)
from ledgersieve.operators.skew import with_key_aggregates
from ledgersieve.operators.versions import NullKeys, keep_latest
from ledgersieve.operators.volume import LOW_RATIO, is_low_volume


class DeduplicationResult(NamedTuple):
    """The rows passed downstream, along with duplicate counts for the raw input."""

    working: DataFrame
    summary: DataFrame
    per_date: DataFrame


def handle_duplicates(
    df: DataFrame, feed: Feed, remove: bool = False, null_keys: NullKeys = "collapse"
) -> DeduplicationResult:
    """Detect duplicates, dropping them only if ``remove`` is true."""
    return DeduplicationResult(
        working=keep_latest(df, feed, null_keys) if remove else df,
        summary=duplicate_summary(df, feed.key),
        per_date=duplicates_per_date(df, feed.key),
    )


def _union_raw_and_deduplicated(
    df: DataFrame, feed: Feed, null_keys: NullKeys
) -> DataFrame:
    """Union raw rows with deduplicated rows flagged ``_kept``, so one aggregation totals both."""
    deduped_df = keep_latest(df, feed, null_keys)
    return df.withColumn("_kept", lit(False)).union(
        deduped_df.withColumn("_kept", lit(True))
    )


def summarize_removal(
    df: DataFrame,
    feed: Feed,
    null_keys: NullKeys = "collapse",
    ratio: float = LOW_RATIO,
) -> DataFrame:
    """Count kept and removed rows per ``source_date``, flagging low volume before and after."""
    total_rows = col("total_rows")
    kept_rows = col("kept_rows")
    return (
        _union_raw_and_deduplicated(df, feed, null_keys)
        .groupBy(SOURCE_DATE)
        .agg(
            count_if(~col("_kept")).alias("total_rows"),
            count_if("_kept").alias("kept_rows"),
        )
        .withColumns(
            {
                "removed_rows": total_rows - kept_rows,
                "low_before": is_low_volume(total_rows, ratio),
                "low_after": is_low_volume(when(kept_rows > 0, kept_rows), ratio),
            }
        )
    )


def compute_amount_impact(
    df: DataFrame,
    feed: Feed,
    by: Sequence[str],
    amount: str,
    null_keys: NullKeys = "collapse",
) -> DataFrame:
    """Compute row counts and ``amount`` totals per group, before and after deduplication."""
    widened_amount = widen_for_sum(df, amount)
    is_kept = col("_kept")
    return (
        _union_raw_and_deduplicated(df, feed, null_keys)
        .groupBy(*map(column, by))
        .agg(
            count_if(~is_kept).alias("raw_rows"),
            coalesce_zero(F.sum(when(~is_kept, widened_amount))).alias("raw_amount"),
            count_if(is_kept).alias("kept_rows"),
            coalesce_zero(F.sum(when(is_kept, widened_amount))).alias("kept_amount"),
        )
        .withColumn("overstated_amount", col("raw_amount") - col("kept_amount"))
    )


def find_unbalanced_journals(
    df: DataFrame, feed: Feed, journal: str, amount: str
) -> DataFrame:
    """Find journals whose legs do not sum to zero before or after deduplication.

    ``verdict`` says whether deduplication repaired the journal, broke it or left it unbalanced.
    """
    before = col("raw_amount")
    after = col("kept_amount")
    verdict = (
        when(after == 0, "repaired").when(before == 0, "broken").otherwise("unbalanced")
    )
    return (
        compute_amount_impact(df, feed, [journal], amount)
        .filter(column(journal).isNotNull() & ((before != 0) | (after != 0)))
        .select(
            column(journal),
            before.alias("raw_total"),
            after.alias("kept_total"),
            "kept_rows",
            verdict.alias("verdict"),
        )
    )


def removed_rows(
    df: DataFrame, feed: Feed, null_keys: NullKeys = "collapse"
) -> DataFrame:
    """Return the full rows dropped by deduplication, with the kept row's file and line.

    ``reason`` is ``exact_copy`` (no data lost), ``superseded`` (an older version is lost) or
    ``null_key`` (an unrelated record may be lost).
    """
    line = feed.require_line()
    payload_schema = feed.payload(df)
    row_struct = struct(*feed.locator, to_struct(payload_schema).alias("_payload"))
    versions_df = (
        df if null_keys == "collapse" else drop_null_keys(df, feed.key)
    ).select(
        column(feed.key),
        SOURCE_DATE,
        *map(column, feed.ignored),
        row_struct.alias("_row"),
        struct(*feed.recency()).alias("_recency"),
    )
    aggregates = {"_kept": max_by("_row", "_recency")}
    row, kept_row = col("_row"), col("_kept")
    reason = (
        when(column(feed.key).isNull(), "null_key")
        .when(
            null_safe_equal(row["_payload"], kept_row["_payload"], payload_schema),
            "exact_copy",
        )
        .otherwise("superseded")
    )
    return (
        with_key_aggregates(versions_df, feed.key, aggregates, ["_recency"])
        .filter((row[line] != kept_row[line]) | (row[FILENAME] != kept_row[FILENAME]))
        .select("*", "_row.*", "_row._payload.*")
        .select(
            *map(column, df.columns),
            kept_row[FILENAME].alias(f"kept_{FILENAME}"),
            kept_row[line].alias(f"kept_{line}"),
            reason.alias("reason"),
        )
    )


def find_latest_date_conflicts(df: DataFrame, feed: Feed, amount: str) -> DataFrame:
    """Find keys with conflicting payloads on their latest date, where file order breaks the tie."""
    versions_df = drop_null_keys(df, feed.key).select(
        column(feed.key),
        *feed.locator,
        column(amount),
        delivery_date().alias("_date"),
        fingerprint(feed.payload(df)).alias("_content"),
    )
    aggregates = {"latest_date": F.max("_date"), "_sends": count("*")}
    return (
        with_key_aggregates(
            versions_df, feed.key, aggregates, [*feed.locator, "_content"]
        )
        .filter((col("_sends") > 1) & col("_date").eqNullSafe(col("latest_date")))
        .groupBy(column(feed.key), "latest_date")
        .agg(
            count("*").alias("tied_rows"),
            count_distinct("_content").alias("distinct_payloads"),
            count_distinct(FILENAME).alias("file_count"),
            F.min(column(amount)).alias("min_amount"),
            F.max(column(amount)).alias("max_amount"),
        )
        .filter(col("distinct_payloads") > 1)
    )
