"""Estimates from compact, mergeable sketches, for when an exact result is not worth the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column
from ledgersieve.functions.counting import all_dates_window
from ledgersieve.functions.paths import SOURCE_DATE
from ledgersieve.operators.duplicates import drop_null_keys
from ledgersieve.operators.skew import find_frequent_values, skew_aware_left_join

# 2**16 registers: 64 KB per date, for a standard error of 0.4%.
DISTINCT_SKETCH_BITS = 16
# A rank error of about 0.14% at 99% confidence.
QUANTILE_SKETCH_SIZE = 2048
# Each block of eight 64-bit words holds 32 keys: two bytes per key, for about 0.1% false positives.
FILTER_WORDS = 8
KEYS_PER_FILTER_BLOCK = 32


def key_sketches(df: DataFrame, key: str) -> DataFrame:
    """Compute the exact ``row_count`` and a HyperLogLog key ``sketch`` per ``source_date``."""
    key_hash = when(column(key).isNotNull(), xxhash64(column(key)))
    return df.groupBy(SOURCE_DATE).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(key_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
    )


def estimate_unique_ids(sketches_df: DataFrame) -> DataFrame:
    """Derive daily and cumulative row and estimated key counts from :func:`key_sketches` output."""
    window = all_dates_window().orderBy(SOURCE_DATE)
    return sketches_df.select(
        SOURCE_DATE,
        "row_count",
        F.sum("row_count").over(window).alias("rows_so_far"),
        hll_sketch_estimate("sketch").alias("unique_ids"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
            "unique_ids_so_far"
        ),
    )


def find_heavy_hitter_keys(
    df: DataFrame, key: str, min_share: float = 0.001
) -> DataFrame:
    """Find duplicate keys that account for at least ``min_share`` of the rows.

    Keys are returned as strings with estimated counts. There are no false negatives, and counts
    are overestimated by at most ``min_share / 5`` of the total row count.
    """
    frequent_df = find_frequent_values(df, column(key).cast("string"), min_share)
    return frequent_df.filter("item IS NOT NULL AND count > 1").toDF(
        "key_value", "appearances"
    )


def estimate_amount_quantiles(
    df: DataFrame,
    amount: str,
    by: Sequence[str],
    percentiles: Sequence[int] = (5, 50, 95),
) -> DataFrame:
    """Estimate quantiles of the absolute ``amount`` per group, in columns such as ``p05``.

    The sketch stores unscaled decimal values as integers rather than floats, so each estimate
    exactly matches one of the absolute amounts.
    """
    amount_type = df.schema[amount].dataType
    if not isinstance(amount_type, DecimalType) or amount_type.precision > 18:
        raise TypeError(
            f"{amount!r} must be a decimal of at most 18 digits, not {amount_type}"
        )
    scale_factor = 10**amount_type.scale
    unscaled_amount = (F.abs(column(amount)) * scale_factor).cast("long")
    sketch = kll_sketch_agg_bigint(unscaled_amount, QUANTILE_SKETCH_SIZE)
    ranks = lit([pct / 100 for pct in percentiles])
    estimates = {
        f"p{pct:02}": (col("_units")[i].cast("decimal(18,0)") / scale_factor).cast(
            amount_type
        )
        for i, pct in enumerate(percentiles)
    }
    return (
        df.filter(column(amount).isNotNull())
        .groupBy(*map(column, by))
        .agg(
            count("*").alias("value_count"),
            kll_sketch_get_quantile_bigint(sketch, ranks).alias("_units"),
        )
        .withColumns(estimates)
        .drop("_units")
    )


def _bloom_filter_positions(key: str, num_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's Bloom filter block index and its bit mask for each word in that block.

    Keys are hashed as strings so that a number delivered in a narrower type still matches.
    """
    key_hash = xxhash64(column(key).cast("string"))
    one = lit(1).cast("long")
    offsets = [
        F.hash(lit(word), key_hash).bitwiseAND(63) for word in range(FILTER_WORDS)
    ]
    return pmod(key_hash, num_blocks), [
        call_function("shiftleft", one, n) for n in offsets
    ]


def key_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a blocked Bloom filter of the keys, sized by their approximate distinct count.

    The filter is a DataFrame with one row per block, so it never has to fit on a single node.
    """
    approx_key_count = df.agg(approx_count_distinct(column(key))).first()[0]
    num_blocks = approx_key_count // KEYS_PER_FILTER_BLOCK + 1
    block, masks = _bloom_filter_positions(key, num_blocks)
    return (
        drop_null_keys(df, key)
        .groupBy(block.alias("block"))
        .agg(array(*map(bit_or, masks)).alias("words"))
        .withColumn("blocks", lit(num_blocks).cast("long"))
    )


def flag_maybe_seen_keys(df: DataFrame, feed: Feed, bloom_df: DataFrame) -> DataFrame:
    """Add ``maybe_seen`` by probing a Bloom filter built by :func:`key_filter`.

    There are no false negatives, and false positives are rare.
    """
    first_row = bloom_df.select("blocks").first()
    block, masks = _bloom_filter_positions(
        feed.key, first_row.blocks if first_row else 1
    )
    blocks_df = bloom_df.select(
        col("block").alias("_block"), col("words").alias("_words")
    )
    all_set = reduce(
        and_, (col("_words")[i].bitwiseAND(m) != 0 for i, m in enumerate(masks))
    )
    probe_df = df.withColumn("_block", when(column(feed.key).isNotNull(), block))
    return (
        skew_aware_left_join(probe_df, blocks_df, "_block", feed.locator)
        .withColumn("maybe_seen", all_set.eqNullSafe(True))
        .drop("_block", "_words")
    )
