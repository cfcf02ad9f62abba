"""Data quality checks. Failures are returned as result rows, never raised as errors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from ledgersieve.functions.columns import column
from ledgersieve.functions.paths import FILENAME, delivery_date
from ledgersieve.operators.files import flag_rows_by_file

# Key columns that must be non-null in any feed that has them.
MANDATORY_COLUMNS = ("transaction_id", "entry_id")

RULES_PER_SCAN = 200


def count_mandatory_nulls(
    df: DataFrame, columns: Sequence[str] = MANDATORY_COLUMNS
) -> DataFrame:
    """Count nulls in each of ``columns`` that exists, or return a ``missing`` row if none does."""
    present_cols = [name for name in columns if name in df.columns]
    if not present_cols:
        return df.sparkSession.range(1).select(
            lit(None).cast("string").alias("column_name"),
            lit(None).cast("long").alias("null_count"),
            lit("missing").alias("status"),
        )
    return (
        df.agg(*(count_if(column(name).isNull()).alias(name) for name in present_cols))
        .unpivot([], None, "column_name", "null_count")
        .withColumn("status", when(F.col("null_count") > 0, "warning").otherwise("ok"))
    )


def _build_rule_aggregates(
    rule: Row, schema: StructType
) -> tuple[Column, Column] | None:
    """Build a rule's checked and failed row count aggregates, or None if it does not apply."""
    if rule.column_name not in schema.names:
        return None
    value = column(rule.column_name)
    data_type = schema[rule.column_name].dataType

    def is_out_of_range(col: Column) -> Column:
        return (col < lit(rule.min_value)) | (col > lit(rule.max_value))

    match rule.rule_kind, data_type:
        case "not_null", _:
            return count("*"), count_if(value.isNull())
        case "in_set", StringType():
            allowed = [item for item in rule.allowed or [] if item is not None]
            return count(value), count(value) - count_if(value.isin(allowed))
        case "value_range", NumericType():
            return count(value), count_if(is_out_of_range(value))
        case "length_range", StringType():
            return count(value), count_if(is_out_of_range(char_length(value)))
    return None


def _apply_rules(df: DataFrame, rules: Sequence[Row]) -> DataFrame:
    skipped_counts = (lit(None), lit(None))
    result_type = "struct<rule_id:bigint,checked_rows:bigint,failed_rows:bigint>"
    results = [
        struct(
            lit(rule.rule_id),
            *(_build_rule_aggregates(rule, df.schema) or skipped_counts),
        ).cast(result_type)
        for rule in rules
    ]
    results_array = array(*results).cast(f"array<{result_type}>")
    return df.agg(results_array.alias("results")).select(inline("results"))


def evaluate_rules(
    df: DataFrame, rules_df: DataFrame, rules_per_scan: int = RULES_PER_SCAN
) -> DataFrame:
    """Evaluate each rule as ``passed``, ``failed`` or, if it does not apply, ``skipped``.

    A rule has a ``column_name`` and a ``rule_kind``: ``not_null``, ``in_set`` (with ``allowed``),
    or ``value_range`` and ``length_range`` (with inclusive, optional ``min_value``, ``max_value``).
    Rules are treated as configuration and compiled to aggregate expressions in batches of
    ``rules_per_scan``, so input rows are neither shuffled nor replicated per rule.
    """
    rule_iter = rules_df.toLocalIterator()
    batches = iter(lambda: list(islice(rule_iter, rules_per_scan)), [])
    result_dfs = [_apply_rules(df, batch) for batch in batches] or [
        _apply_rules(df, [])
    ]
    failed = F.col("failed_rows")
    status = (
        when(failed.isNull(), "skipped").when(failed > 0, "failed").otherwise("passed")
    )
    return reduce(DataFrame.union, result_dfs).withColumn("status", status)


def with_failure_reasons(
    df: DataFrame, key: str, schema_check_df: DataFrame
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed checks, or ``''`` for a valid row.

    The possible reasons are ``null_key``, ``bad_date`` and ``bad_layout``. ``schema_check_df`` has
    one row per ``filename`` with a ``names_match`` flag; files missing from it get ``bad_layout``.
    """
    valid_files_df = schema_check_df.filter("names_match")
    bad_files_df = (
        df.select(FILENAME).distinct().join(valid_files_df, FILENAME, "left_anti")
    )
    reasons = concat_ws(
        ",",
        when(column(key).isNull(), "null_key"),
        when(delivery_date().isNull(), "bad_date"),
        when(F.col("_odd"), "bad_layout"),
    )
    return (
        flag_rows_by_file(df, bad_files_df, "_odd")
        .withColumn("reasons", reasons)
        .drop("_odd")
    )
