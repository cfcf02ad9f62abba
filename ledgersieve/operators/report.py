"""The duplicate report: twelve fields covering duplicate frequency, lag and payload changes.

Each field matches the operator of the same name in ``duplicates`` or ``copies``. Running those
separately would scan the input twelve times, so here they share a single shuffle of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    count,
    datediff,
    inline,
    map_from_entries,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column, quote_identifier
from ledgersieve.functions.counting import coalesce_zero
from ledgersieve.functions.paths import SOURCE_DATE, delivery_date
from ledgersieve.operators.copies import (
    compare_to_original,
    hash_variable_length_columns,
)
from ledgersieve.operators.duplicates import TOP_IDS, TOP_LAGS, top_duplicate_ids

# Maps each measure to a SQL row filter and the array of items that each matching row counts
# towards. Distinct keys are counted through their original rows.
MEASURES = {
    "rows": ("true", f"array({SOURCE_DATE})"),
    "ids": ("_is_original AND has_key", "array('')"),
    "appearances": ("_is_original", "array(string(_sends))"),
    "repeated": ("has_key AND _sends > 1", f"array({SOURCE_DATE})"),
    "lags": (
        "_is_original AND has_key AND _sends > 1 AND lag IS NOT NULL",
        "array(string(lag))",
    ),
    "exact": ("has_key AND NOT _is_original AND size(_changed) = 0", "array('')"),
    "changed": ("has_key AND size(_changed) > 0", "array('')"),
    "columns": ("has_key", "_changed"),
}


def report_schema(key: str) -> StructType:
    """Return the schema for reading a saved report, with keys typed as strings."""
    return StructType.fromDDL(f"""
        total_rows bigint,
        unique_ids bigint,
        duplicate_rows bigint,
        duplicate_rate_pct double,
        appearances_distribution array<struct<appearances: bigint, number_of_ids: bigint>>,
        top_duplicate_ids array<struct<{quote_identifier(key)}: string, appearances: bigint>>,
        duplicates_per_date array<struct<source_date: string, duplicate_rows: bigint>>,
        average_lag_days double,
        lag_distribution map<string, bigint>,
        exact_copies bigint,
        copies_with_changes bigint,
        columns_that_changed map<string, bigint>
        """)


def _compute_measures(df: DataFrame, feed: Feed) -> DataFrame:
    """Compute the count ``n`` for each ``measure`` and ``item``."""
    compared_df = compare_to_original(
        df, feed, _sends=count("*"), _last=F.max(delivery_date())
    )
    counts_df = compared_df.groupBy(
        SOURCE_DATE,
        "_sends",
        "_is_original",
        "_changed",
        column(feed.key).isNotNull().alias("has_key"),
        datediff("_last", "_original_place._date").alias("lag"),
    ).count()
    map_entries = ", ".join(
        f"'{name}', IF({condition}, {items}, NULL)"
        for name, (condition, items) in MEASURES.items()
    )
    return (
        counts_df.selectExpr("count", f"explode(map({map_entries}))")
        .selectExpr("count", "key AS measure", "explode(value) AS item")
        .groupBy("measure", "item")
        .agg(F.sum("count").alias("n"))
    )


def _sum_measure(measure: str, value_expr: str = "n") -> Column:
    return F.expr(f"coalesce(sum(IF(measure = '{measure}', {value_expr}, NULL)), 0)")


def _collect_measure_records(measure: str, order_by: str, record_expr: str) -> Column:
    sortable = f"struct(struct({order_by}), {record_expr} AS record)"
    return F.expr(
        f"sort_array(collect_list(IF(measure = '{measure}', {sortable}, NULL))).record"
    )


def analyse_duplicates(
    df: DataFrame, feed: Feed, top_ids: int = TOP_IDS, top_lags: int = TOP_LAGS
) -> DataFrame:
    """Return a single row with the ``report`` struct and the ``date_folders`` count.

    The report's collections stay small for any input size: they are either top-N lists or have one
    item per date, column or distinct occurrence count. Rates and means are rounded half to even.
    """
    top_ids_df = top_duplicate_ids(df, feed.key, top_ids).selectExpr(
        "'top' AS measure",
        "appearances AS n",
        f"{quote_identifier(feed.key)} IS NULL AS unnamed",
        "struct(*) AS top",
    )
    item_int = "try_cast(item AS BIGINT)"
    duplicate_rows = _sum_measure("rows") - _sum_measure("ids")
    mean_lag = try_divide(_sum_measure("lags", f"n * {item_int}"), _sum_measure("lags"))
    lag_counts = _collect_measure_records("lags", f"-n, {item_int}", "struct(item, n)")
    fields = {
        "total_rows": _sum_measure("rows"),
        "unique_ids": _sum_measure("ids"),
        "duplicate_rows": duplicate_rows,
        "duplicate_rate_pct": bround(
            coalesce_zero(try_divide(duplicate_rows * 100, _sum_measure("rows"))), 2
        ),
        "appearances_distribution": _collect_measure_records(
            "appearances",
            item_int,
            f"struct({item_int} AS appearances, n AS number_of_ids)",
        ),
        "top_duplicate_ids": _collect_measure_records("top", "-n, unnamed", "top"),
        "duplicates_per_date": _collect_measure_records(
            "repeated",
            "-n, item",
            f"struct(item AS {SOURCE_DATE}, n AS duplicate_rows)",
        ),
        "average_lag_days": bround(coalesce_zero(mean_lag), 1),
        "lag_distribution": map_from_entries(F.slice(lag_counts, 1, top_lags)),
        "exact_copies": _sum_measure("exact"),
        "copies_with_changes": _sum_measure("changed"),
        "columns_that_changed": map_from_entries(
            _collect_measure_records("columns", "-n", "struct(item, n)")
        ),
    }
    return (
        _compute_measures(hash_variable_length_columns(df, feed), feed)
        .unionByName(top_ids_df, allowMissingColumns=True)
        .agg(
            struct(*(expr.alias(name) for name, expr in fields.items())).alias(
                "report"
            ),
            _sum_measure("rows", "1").alias("date_folders"),
        )
    )


def build_duplicate_report(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the duplicate report as a single row with twelve columns."""
    return analyse_duplicates(df, feed).select("report.*")


def flatten_report(report_df: DataFrame) -> DataFrame:
    """Flatten the report to ``field``, ``item``, ``value`` rows; ``item`` is null for scalars."""
    entries = []
    for name, dtype in report_df.dtypes:
        if dtype.startswith("map"):
            items = f"map_entries({name})"
        elif dtype.startswith("array"):
            items = name
        else:
            items = f"array(struct(NULL, {name}))"
        entries.append(
            f"'{name}', CAST({items} AS array<struct<item: string, value: double>>)"
        )
    fields_df = report_df.selectExpr(
        f"explode(map({', '.join(entries)})) AS (field, items)"
    )
    return fields_df.select("field", inline("items"))
