"""Key quality checks: normalization collisions, null keys and sequence gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_subtract,
    when,
)

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column, fingerprint
from ledgersieve.functions.counting import coalesce_zero
from ledgersieve.functions.text import is_ascii, normalize_nfkc, trim_and_upper
from ledgersieve.operators.duplicates import key_counts, drop_null_keys
from ledgersieve.operators.skew import (
    PREVIOUS,
    fits_broadcast,
    is_block_interior,
    lag_within_block,
    skew_aware_left_join,
)
from ledgersieve.storage import materialize

# Adjacent ranges are compared in blocks of 2**16 values, then 2**32, then 2**48, then globally.
# No block exceeds 2**17 rows, regardless of how the keys are distributed over the 64-bit range.
BLOCK_BITS = (16, 32, 48)


def find_normalization_collisions(df: DataFrame, key: str) -> DataFrame:
    """Find string keys with variants that differ only in Unicode form, padding or ASCII case.

    ASCII is already in NFKC form, so only the few non-ASCII keys go through the Python UDF.
    """
    key_col = column(key)
    ascii_keys = key_counts(df.filter(is_ascii(key_col)), key).withColumn(
        "_text", key_col
    )
    non_ascii_keys = key_counts(df.filter(~is_ascii(key_col)), key).withColumn(
        "_text", normalize_nfkc(key_col)
    )
    # A single condition prevents pushdown of the empty-key check, which would run the UDF twice.
    is_collision = when(col("spellings") > 1, col("normal_key") != "")
    return (
        ascii_keys.union(non_ascii_keys)
        .groupBy(trim_and_upper(col("_text")).alias("normal_key"))
        .agg(
            count("*").alias("spellings"),
            F.sum("appearances").alias("row_count"),
            min_by(key_col, struct(-col("appearances"), key_col)).alias(
                "commonest_spelling"
            ),
        )
        .filter(is_collision)
    )


def recover_null_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Match each null-key row to the keys delivered with the same payload.

    The outcome is ``recovered`` for one key, ``ambiguous`` for several and ``unmatched`` for none.
    """
    key_col = column(feed.key)
    hashed = df.select(
        key_col, *feed.locator, fingerprint(feed.payload(df)).alias("_content")
    )
    null_key_df = materialize(hashed.filter(key_col.isNull()), "keyless_rows")
    candidates = drop_null_keys(hashed, feed.key)
    null_key_hashes = null_key_df.select("_content")
    if fits_broadcast(null_key_hashes):
        candidates = candidates.join(null_key_hashes, "_content", "left_semi")
    key_lookup = candidates.groupBy("_content").agg(
        count_distinct(key_col).alias("_ids"), F.min(key_col).alias("_id")
    )
    num_ids = coalesce_zero("_ids")
    outcome = (
        when(num_ids == 0, "unmatched")
        .when(num_ids == 1, "recovered")
        .otherwise("ambiguous")
    )
    return skew_aware_left_join(
        null_key_df, key_lookup, "_content", feed.locator
    ).select(
        *feed.locator,
        num_ids.alias("candidate_ids"),
        when(num_ids == 1, col("_id")).alias("recovered_id"),
        outcome.alias("outcome"),
    )


def _consecutive_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """Return ranges of consecutive keys as ``first`` and ``last``, split at multiples of 64.

    Keys are shuffled as 64-bit bitmasks, which also deduplicates them.
    """
    key_col = column(key).cast("long")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key_col.bitwiseAND(63).cast("int")
    )
    bitmasks = (
        drop_null_keys(df, key)
        .groupBy(key_col.bitwiseAND(-64).alias("base"))
        .agg(bit_or(bit).alias("mask"))
    )

    def find_range_boundaries(shifted_mask: Column) -> Column:
        boundaries = col("mask").bitwiseAND(bitwise_not(shifted_mask))
        offsets = F.filter(
            sequence(lit(0), lit(63)), lambda i: bit_get(boundaries, i) == 1
        )
        return transform(offsets, lambda offset: col("base") + offset)

    range_starts = find_range_boundaries(shiftleft("mask", 1))
    range_ends = find_range_boundaries(shiftrightunsigned("mask", 1))
    return bitmasks.select(
        inline(arrays_zip(range_starts, range_ends)).alias("first", "last")
    )


def find_key_gaps(df: DataFrame, key: str) -> DataFrame:
    """Find all ranges of missing integers between the minimum and maximum key.

    ``missing_ids`` is null if the size of the gap overflows a 64-bit integer.
    """
    start, prev_end = col("first"), col(PREVIOUS)
    has_gap = prev_end + 1 < start
    ranges = _consecutive_key_ranges(df, key)
    for block in [*([shiftright(start, bits)] for bits in BLOCK_BITS), []]:
        ranges = lag_within_block(ranges, block, [start], col("last")).filter(
            has_gap | ~is_block_interior()
        )
    return ranges.filter(has_gap).select(
        (prev_end + 1).alias("gap_start"),
        (start - 1).alias("gap_end"),
        try_subtract(start - 1, prev_end).alias("missing_ids"),
    )
