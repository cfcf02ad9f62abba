"""Skew-aware joins and windows for data where one key accounts for a large share of the rows.

Plain aggregations need no skew handling, since Spark partially aggregates before the shuffle.
Joins and windows shuffle every row, so these operators first scan the key column for skewed keys
and then salt their rows. That scan runs eagerly, when the operator is called. Treating a key as
skewed affects only how its rows are partitioned, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    nvl2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgersieve.functions.columns import column, quote_identifier

# A key is skewed if it has at least 1/N of the rows, where N is the shuffle partition count clamped
# to these limits. There are thus at most about N skewed keys, which bounds all broadcasts here.
MIN_PARTS, MAX_PARTS = 1000, 20_000
SLICE_ROWS_SETTING = "spark.ledgersieve.sliceRows"
# A frequent-items sketch that tracks M values overcounts by about 3 / M of the rows it has seen.
TRACKED_PER_SHARE = 16
MIN_SKETCH_SHARDS = 32
MIN_TRACKED, MAX_TRACKED = 100, 500

PREVIOUS = "_previous"
FOLLOWED = "_followed"


def get_slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a key can have without being salted across tasks."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, "1000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return each ``item`` in at least ``min_share`` of the rows, with its estimated ``count``.

    Null counts as a value. There are no false negatives, and counts are overestimated by at most
    ``min_share / 5`` of the total row count. Input rows are not shuffled: each task builds
    fixed-size sketches, sharded by value so that they can be merged in parallel.
    """
    num_shards = max(
        math.ceil(TRACKED_PER_SHARE / min_share / MAX_TRACKED), MIN_SKETCH_SHARDS
    )
    top_k = max(math.ceil(TRACKED_PER_SHARE / min_share / num_shards), MIN_TRACKED)
    return (
        df.select(value.alias("item"))
        .groupBy(F.expr(f"pmod(xxhash64(item), {num_shards})"))
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"approx_top_k(item, {top_k}, {top_k}) AS top"),
        )
        .selectExpr("sum(rows) AS rows", "flatten(collect_list(top)) AS top")
        .selectExpr(f"inline(filter(top, found -> found.count / rows >= {min_share}))")
    )


@dataclass(frozen=True)
class SkewedKeys:
    """Hashes of the skewed keys, with their estimated maximum and total row counts."""

    hashes: tuple[int, ...]
    most_rows: int
    total_rows: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, key: str) -> Column:
        """Return a predicate matching rows whose key, which may be null, is skewed."""
        in_list = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return F.expr(
            f"xxhash64({quote_identifier(key)}) IN ({in_list})" if in_list else "false"
        )


def find_skewed_keys(df: DataFrame, key: str) -> SkewedKeys:
    """Find the keys with too many rows for one task."""
    num_partitions = min(
        max(get_shuffle_partitions(df.sparkSession), MIN_PARTS), MAX_PARTS
    )
    frequent_df = find_frequent_values(df, xxhash64(column(key)), 1 / num_partitions)
    counts = dict(
        frequent_df.filter(col("count") > get_slice_rows(df.sparkSession)).collect()
    )
    return SkewedKeys(
        tuple(sorted(counts)), max(counts.values(), default=0), sum(counts.values())
    )


def with_key_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    salt_by: Sequence[Column | str],
) -> DataFrame:
    """Add per-key aggregates to each row, as a window would. Null keys form a single group.

    Non-skewed keys use a regular window. Skewed keys are salted by ``salt_by`` and get their values
    from a separate aggregation, which has one row per skewed key and so can be broadcast.
    """
    skewed_keys = find_skewed_keys(df, key)
    is_skewed = skewed_keys.include(key)
    window = Window.partitionBy(column(key), "_scatter")
    windowed_df = (
        df.withColumn("_scatter", when(is_skewed, F.hash(*salt_by)))
        .withColumns({name: expr.over(window) for name, expr in aggregates.items()})
        .drop("_scatter")
    )
    if not skewed_keys:
        return windowed_df
    skewed_aggs_df = (
        df.filter(is_skewed)
        .groupBy(column(key).alias("_heavy_key"))
        .agg(
            struct(*(expr.alias(name) for name, expr in aggregates.items())).alias(
                "_whole"
            )
        )
    )
    key_aggs = col("_whole")
    join_condition = column(key).eqNullSafe(col("_heavy_key"))
    return (
        windowed_df.join(broadcast(skewed_aggs_df), join_condition, "left")
        .withColumns(
            {name: nvl2(key_aggs, key_aggs[name], col(name)) for name in aggregates}
        )
        .drop("_heavy_key", "_whole")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def skew_aware_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Sequence[Column | str],
    weighed_on: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have at most one row per key.

    A small lookup table is left to Spark's broadcast join. Otherwise each skewed key, including
    null, is salted by ``salt_by``, and its lookup row is replicated for each salt value.
    Pass ``weighed_on`` to detect skew on a DataFrame that is cheaper to scan than ``df``.
    """
    columns = [
        quote_identifier(name)
        for name in dict.fromkeys([*df.columns, *lookup_df.columns])
    ]
    weighed_on = df if weighed_on is None else weighed_on
    if fits_broadcast(lookup_df) or not (
        skewed_keys := find_skewed_keys(weighed_on, key)
    ):
        return df.join(lookup_df, [key], "left").selectExpr(*columns)
    spark = df.sparkSession
    max_salts = 4 * get_shuffle_partitions(spark)
    target_salts = math.ceil(skewed_keys.most_rows / get_slice_rows(spark))
    num_salts = when(skewed_keys.include(key), min(target_salts, max_salts)).otherwise(
        1
    )
    salted_df = df.withColumn("_slice", pmod(F.hash(*salt_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_slice", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_slice"], "left").selectExpr(*columns)


def is_block_interior() -> Column:
    """Return whether :func:`lag_within_block` has found both a row's predecessor and successor."""
    return col(PREVIOUS).isNotNull() & col(FOLLOWED)


def lag_within_block(
    df: DataFrame,
    block_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Run one pass of a ``lag`` over a sequence that is too large for one task.

    Call it repeatedly with progressively larger blocks of adjacent rows. ``_previous`` is set to
    the preceding row's non-null ``value`` once both rows are in the same block. Only the first and
    last rows of each block share a partition in the next pass; interior rows are salted.
    """
    if PREVIOUS not in df.columns:
        df = df.withColumns({PREVIOUS: when(lit(False), value), FOLLOWED: lit(False)})
    window = Window.partitionBy(*block_by, "_scatter").orderBy(*order_by)
    window_cols = {
        PREVIOUS: coalesce(PREVIOUS, lag(value).over(window)),
        FOLLOWED: col(FOLLOWED) | lead(lit(True), default=False).over(window),
    }
    salted_df = df.withColumn("_scatter", when(is_block_interior(), F.hash(*order_by)))
    return salted_df.withColumns(window_cols).drop("_scatter")
