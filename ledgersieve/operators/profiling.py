"""Exact column statistics. Each operator scans the input once, regardless of column count."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    concat_ws,
    count,
    count_if,
    explode,
    grouping,
    inline,
    lit,
    median,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from ledgersieve.functions.columns import column, to_comparable
from ledgersieve.functions.counting import coalesce_zero
from ledgersieve.functions.paths import SOURCE_DATE


def _select_comparable_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        *(
            to_comparable(column(name), df.schema[name].dataType).alias(name)
            for name in columns
        )
    )


def _value_counts(df: DataFrame, subsets: Sequence[Sequence[str]]) -> DataFrame:
    """Count the rows for each distinct value of each column subset, as ``_rows``.

    ``_subset`` holds the comma-separated column names, and ``_has_null`` flags values containing a
    null. Each subset also gets a zero-count group so that it appears even when the input is empty.
    """
    cols = {name: column(name) for name in df.columns}
    is_grouped = {name: grouping(col) == 0 for name, col in cols.items()}
    grouping_sets = [[cols[name] for name in subset] for subset in subsets]
    counts_df = df.groupingSets(grouping_sets, *cols.values()).agg(
        concat_ws(",", *(when(is_grouped[name], name) for name in cols)).alias(
            "_subset"
        ),
        reduce(or_, (is_grouped[name] & cols[name].isNull() for name in cols)).alias(
            "_has_null"
        ),
        count("*").alias("_rows"),
    )
    empty_groups_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit([",".join(subset) for subset in subsets])).alias("_subset"),
        lit(True).alias("_has_null"),
        lit(0).alias("_rows"),
    )
    return counts_df.unionByName(empty_groups_df, allowMissingColumns=True)


def _frequency_aggregates(
    null_alias: str, distinct_alias: str, top_alias: str
) -> list[Column]:
    """Build null count, distinct count and top frequency aggregates over :func:`_value_counts`."""
    has_null = F.col("_has_null")
    row_count = F.col("_rows")
    return [
        F.sum(when(has_null, row_count)).alias(null_alias),
        count_if(~has_null).alias(distinct_alias),
        coalesce_zero(F.max(when(~has_null, row_count))).alias(top_alias),
    ]


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null count, distinct count and top value frequency.

    String columns also get an empty string count and a maximum length.
    """
    str_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    length = coalesce(*(char_length(column(c)) for c in str_cols), lit(None)).cast(
        "long"
    )
    empty_count = coalesce_zero(F.sum(when(length == 0, F.col("_rows"))))
    return (
        _value_counts(
            _select_comparable_columns(df, columns), [[name] for name in columns]
        )
        .groupBy("_subset")
        .agg(
            *_frequency_aggregates("null_count", "distinct_count", "top_value_rows"),
            when(F.col("_subset").isin(str_cols), empty_count).alias("empty_count"),
            F.max(length).alias("max_length"),
        )
        .withColumnRenamed("_subset", "column_name")
    )


def candidate_keys(
    df: DataFrame, columns: Sequence[str], max_width: int = 2
) -> DataFrame:
    """Score each combination of up to ``max_width`` columns as a key for the distinct records.

    ``uniqueness`` is 1 only if the combination is non-null and unique across all records.
    """
    widths = range(1, max_width + 1)
    subsets = [subset for width in widths for subset in combinations(columns, width)]
    return (
        _value_counts(_select_comparable_columns(df, columns).distinct(), subsets)
        .groupBy(F.col("_subset").alias("candidate"))
        .agg(
            *_frequency_aggregates("null_records", "distinct_values", "max_repeat"),
            F.sum("_rows").alias("_records"),
        )
        .withColumn(
            "uniqueness", coalesce_zero(try_divide("distinct_values", "_records"))
        )
        .drop("_records")
    )


def null_rate_shifts(
    df: DataFrame, columns: Sequence[str], margin: float = 0.1
) -> DataFrame:
    """Compute each column's null rate per ``source_date``.

    ``shifted`` flags rates that exceed the column's median rate by more than ``margin``.
    """
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(column(name).isNull()).alias("null_count"),
        )
        for name in columns
    ]
    return (
        df.groupBy(SOURCE_DATE)
        .agg(count("*").alias("_rows"), array(*null_counts).alias("_nulls"))
        .select(SOURCE_DATE, "_rows", inline("_nulls"))
        .withColumn("null_rate", F.col("null_count") / F.col("_rows"))
        .withColumn(
            "median_rate", median("null_rate").over(Window.partitionBy("column_name"))
        )
        .withColumn(
            "shifted", F.round(F.col("null_rate") - F.col("median_rate"), 9) > margin
        )
        .drop("_rows")
    )
