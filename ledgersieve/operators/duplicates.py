"""Duplicate key metrics: frequency, source and redelivery lag.

There are three different duplicate counts:

* ``duplicate_rows``: total rows minus distinct non-null keys, so every null-key row is included.
* ``repeated_id_rows``: all rows whose non-null key occurs more than once, including originals.
* ``removable_rows``: total rows minus key groups, with null as one group. This is the number of
  rows that deduplication would drop.

The counting operators accept either raw rows or the output of :func:`count_by_key_and_date` and
return the same result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    desc,
    grouping,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column
from ledgersieve.functions.counting import (
    ROW_COUNT_COLUMN,
    all_dates_window,
    count_rows,
    coalesce_zero,
)
from ledgersieve.functions.paths import SOURCE_DATE, delivery_date
from ledgersieve.operators.skew import find_skewed_keys

# Top-N limits for the duplicate report, and the placeholder used when no date is affected.
TOP_IDS = 10
TOP_LAGS = 5
NO_DATE = "none"


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key."""
    return df.filter(column(key).isNotNull())


def count_by_key_and_date(df: DataFrame, key: str) -> DataFrame:
    """Count rows per key and ``source_date``. Even a hot key yields at most one row per date."""
    return df.groupBy(column(key), SOURCE_DATE).agg(
        count_rows(df).alias(ROW_COUNT_COLUMN)
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Count the ``appearances`` of each key, including null."""
    return df.groupBy(column(key)).agg(count_rows(df).alias("appearances"))


def duplicate_summary(df: DataFrame, key: str) -> DataFrame:
    """Compute a one-row summary of feed size and the three duplicate counts in a single scan."""
    key_col = column(key)
    groups = df.groupingSets([[key_col], [SOURCE_DATE]], key_col, SOURCE_DATE).agg(
        count_rows(df).alias("_size"), (grouping(key_col) == 0).alias("_is_key")
    )
    size, is_key = col("_size"), col("_is_key")
    totals = groups.agg(
        coalesce_zero(F.sum(when(is_key, size))).alias("total_rows"),
        count_if(~is_key).alias("date_folders"),
        count(key_col).alias("unique_ids"),
        coalesce_zero(F.sum(when(is_key & key_col.isNull(), size))).alias(
            "null_key_rows"
        ),
        coalesce_zero(F.sum(when(key_col.isNotNull() & (size > 1), size))).alias(
            "repeated_id_rows"
        ),
        count_if(is_key).alias("key_groups"),
    )
    duplicate_count = col("total_rows") - col("unique_ids")
    return totals.select(
        "total_rows",
        "date_folders",
        "unique_ids",
        "null_key_rows",
        duplicate_count.alias("duplicate_rows"),
        coalesce_zero(try_divide(duplicate_count * 100, "total_rows")).alias(
            "duplicate_rate_pct"
        ),
        "repeated_id_rows",
        (col("total_rows") - col("key_groups")).alias("removable_rows"),
    )


def appearances_distribution(df: DataFrame, key: str) -> DataFrame:
    """Count keys by number of appearances, treating null as one key."""
    return (
        key_counts(df, key)
        .groupBy("appearances")
        .agg(count("*").alias("number_of_ids"))
    )


def top_duplicate_ids(df: DataFrame, key: str, limit: int = TOP_IDS) -> DataFrame:
    """Return the most frequent keys, breaking ties by smallest key.

    Keys that occur once are included if fewer than ``limit`` keys are duplicated.
    """
    sort_order = [desc("appearances"), column(key).asc_nulls_last()]
    return key_counts(df, key).orderBy(*sort_order).limit(limit)


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose non-null key occurs more than once, including the first occurrence.

    Non-skewed keys are counted with a window. The few skewed keys are counted separately and
    broadcast to avoid shuffling their rows.
    """
    candidates = drop_null_keys(df, key)
    skewed_keys = find_skewed_keys(candidates, key)
    duplicates = (
        candidates.filter(~skewed_keys.include(key))
        .withColumn("_appearances", count("*").over(Window.partitionBy(column(key))))
        .filter(col("_appearances") > 1)
        .drop("_appearances")
    )
    if not skewed_keys:
        return duplicates
    skewed_df = candidates.filter(skewed_keys.include(key))
    duplicate_keys = key_counts(skewed_df, key).filter(col("appearances") > 1)
    return duplicates.unionByName(
        skewed_df.join(broadcast(duplicate_keys), [key], "left_semi")
    )


def duplicates_per_date(df: DataFrame, key: str) -> DataFrame:
    """Count :func:`duplicate_rows` per ``source_date``, omitting dates without duplicates."""
    return (
        count_by_key_and_date(drop_null_keys(df, key), key)
        .withColumn(
            "_appearances",
            F.sum(ROW_COUNT_COLUMN).over(Window.partitionBy(column(key))),
        )
        .filter(col("_appearances") > 1)
        .groupBy(SOURCE_DATE)
        .agg(F.sum(ROW_COUNT_COLUMN).alias("duplicate_rows"))
    )


def rank_dates(daily_counts: DataFrame) -> DataFrame:
    """Rank :func:`duplicates_per_date` by descending count, breaking ties by earliest date."""
    rank = row_number().over(
        all_dates_window().orderBy(desc("duplicate_rows"), SOURCE_DATE)
    )
    ranked = daily_counts.withColumn("date_rank", rank.cast("long"))
    return ranked.withColumn("most_affected", col("date_rank") == 1)


def most_affected_date(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the date that has the most duplicate-key rows, or ``none``."""
    top_date = min_by(SOURCE_DATE, struct(-col("duplicate_rows"), SOURCE_DATE))
    return duplicates_per_date(df, key).agg(
        coalesce(top_date, lit(NO_DATE)).alias("most_affected_date")
    )


def duplicate_timeline(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key's first and last delivery dates and the lag between them in days.

    Undated rows only count towards appearances; a key with no dated rows has null dates and lag.
    ``df`` may be a streaming DataFrame.
    """
    return (
        drop_null_keys(df, key)
        .withColumn("_date", delivery_date())
        .groupBy(column(key))
        .agg(
            count_rows(df).alias("appearances"),
            F.min("_date").alias("first_seen"),
            F.max("_date").alias("last_seen"),
        )
        .filter(col("appearances") > 1)
        .withColumn("lag_days", datediff("last_seen", "first_seen").cast("long"))
    )


def lag_distribution(df: DataFrame, key: str, limit: int = TOP_LAGS) -> DataFrame:
    """Return the most frequent :func:`duplicate_timeline` lags, breaking ties by shortest lag."""
    return (
        duplicate_timeline(df, key)
        .filter(col("lag_days").isNotNull())
        .groupBy("lag_days")
        .agg(count("*").alias("count_ids"))
        .orderBy(desc("count_ids"), "lag_days")
        .limit(limit)
    )


def average_lag(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the unrounded mean lag of all duplicate keys, or 0 if none has a lag."""
    return duplicate_timeline(df, key).agg(
        coalesce_zero(avg("lag_days")).alias("average_lag_days")
    )


def resend_matrix(df: DataFrame, key: str) -> DataFrame:
    """Count resends by first delivery date and resend date, with each cohort's resend rate."""
    daily_counts = (
        count_by_key_and_date(drop_null_keys(df, key), key)
        .withColumn("resend_date", delivery_date())
        .withColumn(
            "first_date", F.min("resend_date").over(Window.partitionBy(column(key)))
        )
        .filter(col("resend_date").isNotNull())
    )
    is_first_date = col("resend_date") == col("first_date")
    resend_count = col(ROW_COUNT_COLUMN) - is_first_date.cast("long")
    matrix = daily_counts.groupBy("first_date", "resend_date").agg(
        datediff("resend_date", "first_date").cast("long").alias("lag_days"),
        F.sum(resend_count).alias("resent_rows"),
        count_if(resend_count > 0).alias("resent_ids"),
        count_if(is_first_date).alias("_originals"),
    )
    first_date_ids = F.sum("_originals").over(Window.partitionBy("first_date"))
    return (
        matrix.withColumn("first_date_ids", first_date_ids)
        .filter(col("resent_rows") > 0)
        .withColumn("resent_share", col("resent_ids") / col("first_date_ids"))
        .drop("_originals")
    )


def resend_rate_by_source(
    df: DataFrame, feed: Feed, sources: Mapping[str, str]
) -> DataFrame:
    """Compute the percentage of keys resent, by the original row's source, with all subtotals.

    ``sources`` maps a label to a column or struct field. ``level`` concatenates the labels a row
    is grouped by, or is ``all`` for the grand total, which distinguishes subtotals from null
    source values.
    """
    records = (
        drop_null_keys(df, feed.key)
        .select(
            column(feed.key),
            struct(*sources.values()).alias("_source"),
            feed.seniority().alias("_seniority"),
        )
        .groupBy(column(feed.key))
        .agg(
            min_by("_source", "_seniority").alias("_source"), count("*").alias("_sends")
        )
        .select("_source.*", "_sends")
    )
    source_cols = records.columns[:-1]
    labels = [
        when(grouping(name) == 0, label) for label, name in zip(sources, source_cols)
    ]
    groups = records.cube(*source_cols).agg(
        concat_ws("_", *labels).alias("level"),
        count("*").alias("entries"),
        count_if(col("_sends") > 1).alias("resent_entries"),
        F.sum(col("_sends") - 1).alias("extra_rows"),
    )
    return groups.select(
        when(col("level") == "", "all").otherwise(col("level")).alias("level"),
        *source_cols,
        "entries",
        "resent_entries",
        "extra_rows",
        (col("resent_entries") * 100 / col("entries")).alias("resent_pct"),
    )


def sample_duplicate_keys(
    df: DataFrame, key: str, keys_per_date: int = 10, seed: int = 0
) -> DataFrame:
    """Return a deterministic, uniform sample of duplicate keys, stratified by first-seen date.

    Keys are ranked by a seeded hash, so selection is independent of row order and key frequency.
    Each task shuffles only its own top ``keys_per_date`` keys for each date.
    """
    population = duplicate_timeline(df, key).select(
        column(key), "first_seen", "appearances"
    )
    key_hash = xxhash64(lit(seed), column(key))
    sample_window = Window.partitionBy("first_seen").orderBy(key_hash, column(key))
    ranked = population.withColumn("_draw", row_number().over(sample_window))
    strata = population.groupBy(col("first_seen").alias("_stratum")).agg(
        count("*").alias("stratum_ids")
    )
    return (
        ranked.filter(col("_draw") <= keys_per_date)
        .join(strata, col("first_seen").eqNullSafe(col("_stratum")))
        .drop("_draw", "_stratum")
    )
