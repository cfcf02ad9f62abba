"""Forecast daily row counts per source, accounting for weekdays and holidays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    floor,
    greatest,
    lit,
    median,
    try_divide,
    when,
)

from ledgersieve.functions.columns import column
from ledgersieve.functions.counting import all_dates_window, coalesce_zero
from ledgersieve.operators.volume import (
    LOW_RATIO,
    get_calendar_bounds,
    daily_counts,
    explode_date_range,
)
from ledgersieve.storage import materialize


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which minimises absolute error; 0 for a mostly idle source."""
    return greatest(floor(mean + 1 / 3 - try_divide(lit(0.02), mean)), lit(0))


def _median_daily_totals(
    totals: DataFrame, calendar: DataFrame, start: Column
) -> DataFrame:
    """For each date, return the median total before ``start`` for its day kind and weekday."""
    is_due = col("delivery_expected")
    historical_median = median(
        when(is_due & (col("calendar_date") < start), coalesce_zero("total"))
    )
    baseline = coalesce(
        historical_median.over(
            Window.partitionBy("day_kind", dayofweek("calendar_date"))
        ),
        historical_median.over(all_dates_window()),
    )
    return calendar.join(totals, "calendar_date", "left").select(
        "calendar_date", coalesce_zero(when(is_due, baseline)).alias("typical_total")
    )


def forecast_volume(
    df: DataFrame,
    calendar: DataFrame,
    source_col: str,
    start: date,
    low_ratio: float = LOW_RATIO,
) -> DataFrame:
    """Return expected and actual row counts per source and date, using history before ``start``.

    The forecast is the feed's median total for comparable days, times the source's share of the
    feed since its first delivery. Medians are robust to missed and duplicate deliveries.
    """
    day = col("calendar_date")
    first_day = lit(start)
    counts = materialize(daily_counts(df, source_col), "daily_counts")
    counts = counts.withColumnRenamed("delivery_date", "calendar_date")
    history = counts.filter(day < first_day)
    totals = history.groupBy(day).agg(F.sum("row_count").alias("total"))
    totals_since = totals.select(
        day, F.sum("total").over(all_dates_window().orderBy(day.desc())).alias("since")
    )
    shares = (
        history.filter(column(source_col).isNotNull())
        .groupBy(column(source_col))
        .agg(F.min(day).alias("calendar_date"), F.sum("row_count").alias("own"))
        .join(totals_since, "calendar_date")
        .select(column(source_col), (col("own") / col("since")).alias("share"))
    )
    expected = _poisson_median(col("share") * col("typical_total")).cast("double")
    return (
        shares.withColumn(
            "calendar_date",
            explode_date_range(first_day, get_calendar_bounds(calendar)[1]),
        )
        .join(_median_daily_totals(totals, calendar, first_day), "calendar_date")
        .join(counts, [source_col, "calendar_date"], "left")
        .select(
            column(source_col),
            day,
            coalesce_zero("row_count").alias("actual_rows"),
            expected.alias("expected_rows"),
        )
        .withColumn("is_low", col("actual_rows") < col("expected_rows") * low_ratio)
    )
