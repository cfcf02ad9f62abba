"""Delivery volume and timeliness checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    first,
    floor,
    greatest,
    lead,
    least,
    lit,
    percentile,
    sequence,
    size,
    sort_array,
    unix_date,
    when,
)

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column
from ledgersieve.functions.counting import all_dates_window, count_rows, coalesce_zero
from ledgersieve.functions.paths import SOURCE_DATE, delivery_date, with_source_date
from ledgersieve.operators.versions import get_original_rows
from ledgersieve.storage import materialize

# A delivery is low-volume when its row count is strictly below this fraction of the median.
LOW_RATIO = 0.5


def summarize_ingest(df: DataFrame) -> DataFrame:
    """Return one row with the total row count and the distinct ``source_date`` count."""
    return df.agg(
        count_rows(df).alias("total_rows"),
        count_distinct(SOURCE_DATE).alias("date_folders"),
    )


def count_rows_per_date(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``source_date``, including empty and invalid date values."""
    return df.groupBy(SOURCE_DATE).agg(count_rows(df).alias("row_count"))


def is_low_volume(count: Column, ratio: float = LOW_RATIO) -> Column:
    """Return whether ``count`` is low, given one row per date. Null counts are ignored."""
    return coalesce(
        count < F.median(count).over(all_dates_window()) * ratio, lit(False)
    )


def flag_low_volume(counts_df: DataFrame, ratio: float = LOW_RATIO) -> DataFrame:
    """Add the exact ``median_row_count`` and ``is_low`` to :func:`count_rows_per_date` output."""
    return counts_df.withColumns(
        {
            "median_row_count": F.median("row_count").over(all_dates_window()),
            "is_low": is_low_volume(col("row_count"), ratio),
        }
    )


def daily_counts(df: DataFrame, source_col: str) -> DataFrame:
    """Return the ``row_count`` per source and ``delivery_date``, excluding undated rows."""
    # Aggregating the date prevents filter pushdown below the groupBy, which would compute it twice.
    return (
        df.groupBy(column(source_col), SOURCE_DATE)
        .agg(
            first(delivery_date()).alias("delivery_date"),
            F.count("*").alias("row_count"),
        )
        .filter(col("delivery_date").isNotNull())
        .drop(SOURCE_DATE)
    )


def detect_volume_anomalies(
    df: DataFrame,
    source_col: str,
    lookback_days: int = 28,
    min_dates: int = 5,
    low_ratio: float = LOW_RATIO,
    high_ratio: float = 2.0,
) -> DataFrame:
    """Classify each source's daily row count against the rolling median of its prior deliveries."""
    lookback_window = (
        Window.partitionBy(column(source_col))
        .orderBy(unix_date("delivery_date"))
        .rangeBetween(-lookback_days, -1)
    )
    history = col("_earlier")
    num_dates = size(history)
    rolling_median = (
        history[floor((num_dates - 1) / 2)] + history[floor(num_dates / 2)]
    ) / 2
    count = col("row_count")
    median = col("recent_median")
    verdict = (
        when(median.isNull(), "unknown")
        .when(count < median * low_ratio, "low")
        .when(count > median * high_ratio, "high")
        .otherwise("normal")
    )
    return (
        daily_counts(df, source_col)
        .withColumn(
            "_earlier", sort_array(collect_list("row_count").over(lookback_window))
        )
        .withColumn(
            "recent_median", when(num_dates >= max(min_dates, 1), rolling_median)
        )
        .withColumn("verdict", verdict)
        .drop("_earlier")
    )


def get_calendar_bounds(calendar_df: DataFrame) -> tuple[Column, Column]:
    """Return the calendar's min and max dates as literals, or an empty range if it has no rows."""
    day = unix_date("calendar_date")
    start, end = calendar_df.agg(
        coalesce(F.min(day), lit(1)), coalesce_zero(F.max(day))
    ).first()
    return date_from_unix_date(lit(start)), date_from_unix_date(lit(end))


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or none if ``end < start``."""
    return explode(when(start <= end, sequence(start, end)))


def find_missing_deliveries(
    df: DataFrame, calendar_df: DataFrame, source_col: str
) -> DataFrame:
    """Return the expected delivery dates that each source has missed since its first delivery.

    Only the gaps between a source's deliveries are exploded into dates, clipped to the calendar
    bounds. This avoids a cross join of the sources with the full calendar.
    """
    expected_df = calendar_df.filter("delivery_expected").select("calendar_date")
    start_date, end_date = get_calendar_bounds(expected_df)
    deliveries_df = materialize(daily_counts(df, source_col), "daily_counts").select(
        column(source_col), col("delivery_date").alias("last_delivered")
    )
    next_delivery = lead("last_delivered").over(
        Window.partitionBy(column(source_col)).orderBy("last_delivered")
    )
    gaps_df = deliveries_df.filter(column(source_col).isNotNull()).withColumns(
        {
            "_from": greatest(date_add("last_delivered", 1), start_date),
            "_to": least(date_sub(next_delivery, 1), end_date),
        }
    )
    active_dates_df = deliveries_df.select(
        col("last_delivered").alias("calendar_date"), lit(True).alias("_active")
    ).distinct()
    return (
        gaps_df.withColumn(
            "calendar_date", explode_date_range(col("_from"), col("_to"))
        )
        .join(
            expected_df.join(active_dates_df, "calendar_date", "left"), "calendar_date"
        )
        .select(
            column(source_col),
            "calendar_date",
            "last_delivered",
            col("_active").isNull().alias("whole_day_missing"),
        )
    )


def compute_arrival_delays(
    df: DataFrame, feed: Feed, source_col: str, event_time_col: str
) -> DataFrame:
    """Compute exact per-source quantiles of the days from a record's event time to first delivery.

    Quantiles are derived from a count per distinct delay, so memory does not grow with row count.
    """
    delay = datediff(delivery_date(), column(event_time_col).cast("date")).cast("long")
    quantiles = percentile("_delay", [0.5, 0.95])
    return (
        get_original_rows(df, feed)
        .select(column(source_col), delay.alias("_delay"))
        .filter(col("_delay").isNotNull())
        .groupBy(column(source_col))
        .agg(
            F.count("*").alias("entries"),
            count_if(col("_delay") < 0).alias("future_entries"),
            quantiles[0].alias("median_delay"),
            quantiles[1].alias("p95_delay"),
            F.max("_delay").alias("max_delay"),
        )
    )


def compute_landing_delays(footers_df: DataFrame, grace_days: int = 1) -> DataFrame:
    """Summarize per feed the days from a file's path date to its arrival, ignoring undated files.

    A file is late after ``grace_days``. Each late file changes a date that had appeared complete.
    """
    delay = datediff(col("modified_at").cast("date"), delivery_date()).cast("long")
    return (
        with_source_date(footers_df)
        .select("feed", delay.alias("_delay"))
        .groupBy("feed")
        .agg(
            F.count("_delay").alias("dated_files"),
            count_if(col("_delay") > grace_days).alias("late_files"),
            percentile("_delay", 0.95).alias("p95_delay"),
            F.max("_delay").alias("max_delay"),
        )
    )
