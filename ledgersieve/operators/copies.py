"""Classify duplicate rows as exact or changed copies of their original.

A key's original is its first row by date, tie-break, file and line, with undated rows last. Every
other row with that key is a copy. Payloads are compared column by column with null-safe equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    col,
    count,
    explode,
    inline_outer,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import (
    column,
    to_comparable,
    fingerprint,
    to_struct,
    null_safe_equal,
)
from ledgersieve.functions.paths import FILENAME, SOURCE_DATE
from ledgersieve.functions.text import normalize_text
from ledgersieve.operators.duplicates import drop_null_keys
from ledgersieve.operators.skew import with_key_aggregates

CHANGE_TYPE = (
    "struct<column_name: string, before: string, after: string, reordered: boolean>"
)


def hash_variable_length_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Replace variable-length payload columns, except tie-break columns, with 64-bit hashes.

    Hashes are enough to detect changed columns and keep shuffle size independent of row width.
    """
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    return df.withColumns(
        {
            field.name: fingerprint([field])["low"]
            for field in feed.payload(df)
            if isinstance(field.dataType, variable_length_types)
            and field.name not in feed.tie_break
        }
    )


def compare_to_original(df: DataFrame, feed: Feed, **extra_aggs: Column) -> DataFrame:
    """Compare each row to its key's original in a single shuffle, treating null as one key.

    The result has the key, ``source_date``, any per-key ``extra_aggs``, the row's sort key
    (``_place``) and ``_payload``, the ``_original_place`` and ``_original_payload``, an
    ``_is_original`` flag and the names of the ``_changed`` columns.
    """
    feed.require_line()
    schema = feed.payload(df)
    versions = df.select(
        column(feed.key),
        SOURCE_DATE,
        feed.seniority().alias("_place"),
        to_struct(schema).alias("_payload"),
    )
    sort_key = col("_place")
    current = col("_payload")
    original = col("_original_payload")
    aggs = {
        "_original_place": F.min(sort_key),
        "_original_payload": min_by(current, sort_key),
    }
    diff_exprs = [
        when(
            ~null_safe_equal(current[field.name], original[field.name], field.dataType),
            field.name,
        )
        for field in schema
    ]
    # Unlike array_compact, array_except supports whole-stage codegen.
    changed = when(null_safe_equal(current, original, schema), array()).otherwise(
        array_except(array(*diff_exprs), array(lit(None)))
    )
    return with_key_aggregates(
        versions, feed.key, aggs | extra_aggs, [sort_key]
    ).withColumns(
        {
            "_is_original": sort_key == col("_original_place"),
            "_changed": changed.cast("array<string>"),
        }
    )


def classify_duplicates(df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per copy with its location, the original's location and changed columns."""
    location_cols = (FILENAME, feed.require_line())
    return (
        compare_to_original(
            hash_variable_length_columns(drop_null_keys(df, feed.key), feed), feed
        )
        .filter(~col("_is_original"))
        .select(
            *(col("_place")[name].alias(name) for name in location_cols),
            column(feed.key),
            *(
                col("_original_place")[name].alias(f"original_{name}")
                for name in location_cols
            ),
            (size("_changed") == 0).alias("is_exact"),
            array_join("_changed", ",").alias("changed_columns"),
        )
    )


def changed_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Count the copies that differ from their original, per changed column."""
    return (
        compare_to_original(
            hash_variable_length_columns(drop_null_keys(df, feed.key), feed), feed
        )
        .select(explode("_changed").alias("column_name"))
        .groupBy("column_name")
        .agg(count("*").alias("changed_copies"))
    )


def _describe_change(field: StructField) -> Column:
    """Build a change struct with before/after values for strings or a reordered flag for arrays."""
    before, after = (
        col(side)[field.name] for side in ("_original_payload", "_payload")
    )
    is_reordered = lit(False)
    if isinstance(field.dataType, ArrayType):
        old, new = (
            sort_array(to_comparable(items, field.dataType))
            for items in (before, after)
        )
        is_reordered = old == new
    if not isinstance(field.dataType, StringType):
        before = after = lit(None)
    return struct(lit(field.name), before, after, is_reordered).cast(CHANGE_TYPE)


def classify_cosmetic_changes(df: DataFrame, feed: Feed) -> DataFrame:
    """Split the :func:`changed_columns` counts into material and cosmetic changes.

    A change is cosmetic if it only affects a string's case, whitespace or Unicode form, or an
    array's order. A high cosmetic count suggests upstream formatting differences rather than
    actual data changes.
    """
    changes = array(*map(_describe_change, feed.payload(df))).cast(
        f"array<{CHANGE_TYPE}>"
    )
    is_cosmetic = col("reordered") | (
        normalize_text(col("before")) == normalize_text(col("after"))
    )
    return (
        compare_to_original(drop_null_keys(df, feed.key), feed)
        .select("_changed", inline_outer(when(size("_changed") > 0, changes)))
        .filter(array_contains("_changed", col("column_name")))
        .groupBy("column_name", "before", "after", "reordered")
        .count()
        .withColumn("cosmetic", when(is_cosmetic, col("count")).otherwise(0))
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("changed_copies"),
            F.sum("cosmetic").alias("cosmetic_copies"),
        )
        .withColumn("material_copies", col("changed_copies") - col("cosmetic_copies"))
    )
