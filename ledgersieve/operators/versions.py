"""Deduplicate records by selecting one version per key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column, to_comparable
from ledgersieve.operators.duplicates import drop_null_keys

NullKeys = Literal["collapse", "keep"]


def first_per_group(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the first row of each group.

    Spark also applies this limit within each task before the shuffle, so a skewed group shuffles
    at most one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def latest_first_order(df: DataFrame, feed: Feed) -> list[Column]:
    """Return a latest-first sort order that is deterministic regardless of input partitioning."""
    exprs = feed.recency()
    if feed.line is None:
        exprs += [
            to_comparable(column(field.name), field.dataType)
            for field in feed.payload(df)
        ]
    return [expr.desc_nulls_last() for expr in exprs]


def keep_latest(
    df: DataFrame, feed: Feed, null_keys: NullKeys = "collapse"
) -> DataFrame:
    """Return the most recently delivered row for each key, with all columns unchanged.

    With ``null_keys="collapse"``, rows with a null key are deduplicated to a single row.
    With ``"keep"``, they are all retained.
    """
    if null_keys == "collapse":
        return first_per_group(df, [column(feed.key)], latest_first_order(df, feed))
    if null_keys == "keep":
        return keep_latest(drop_null_keys(df, feed.key), feed).union(
            df.filter(column(feed.key).isNull())
        )
    raise ValueError(f"null_keys must be 'collapse' or 'keep', not {null_keys!r}")


def get_latest_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest row for each non-null key."""
    return keep_latest(drop_null_keys(df, feed.key), feed)


def get_original_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the first delivered row for each non-null key."""
    return first_per_group(
        drop_null_keys(df, feed.key), [column(feed.key)], [feed.seniority()]
    )
