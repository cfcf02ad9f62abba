"""Detect benchmark contamination in training documents using spaced seeds.

A document overlaps a benchmark item when aligned windows of the two differ in at most a few words.
The comparison ignores case and ASCII punctuation.

A seed is the hash of the words selected by a fixed mask, so it is unaffected by substitutions at
unselected positions. Masks are validated to leave at least one seed intact wherever substitutions
occur, so no overlap is missed. Training seeds are prefiltered with a Bloom filter of the benchmark
seeds and joined to them, then each hit is verified against the surrounding words. Document text is
never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ledgersieve.llm.batches import (
    to_binary_array,
    map_texts,
    get_bytes_and_offsets,
    valid_utf8_text,
)
from ledgersieve.llm.selection import select_keyed_texts, exclude_documents
from ledgersieve.llm.words import WHITE_SPACE, hash_windows, pad_segments, split_words
from ledgersieve.operators.skew import skew_aware_left_join
from ledgersieve.storage import materialize, materialize_with_metric

SEPARATORS = WHITE_SPACE + string.punctuation
# Padding sentinels for positions past either end of a text. They differ so padding never matches.
BEYOND_DOCUMENT, BEYOND_ITEM = 0, 1
# The Bloom filter is capped at 32 MB. Saturating it only makes the join larger.
BITS_PER_SEED, MAX_FILTER_BITS = 128, 1 << 28
PROBE_SHIFTS = (0, 12, 24, 36)
ROW_KEY_COLUMNS = ("doc_id", "text_hash")


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks (1 selects a word) that allow ``substitutions`` mismatches in ``window`` words."""

    masks: tuple[str, ...] = ("11110111", "110011111", "11101001011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if any(
            len(mask) > self.window or mask[0] + mask[-1] != "11" for mask in self.masks
        ):
            raise ValueError(
                "A mask starts and ends with 1, and is no longer than the window."
            )
        placements = [
            {offset + shift for offset in offsets}
            for offsets in self.selections
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"Changes to words {substituted} of a window would break every seed."
                )

    @property
    def selections(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def margin(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def _build_bloom_filter(seeds: DataFrame, num_seeds: int) -> Broadcast:
    num_bits = min(
        1 << (BITS_PER_SEED * max(num_seeds, 1)).bit_length(), MAX_FILTER_BITS
    )
    probes = [
        shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in PROBE_SHIFTS
    ]
    nonzero_words = (
        seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).cast("int").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    indices = np.arange(len(hashes))
    for shift in PROBE_SHIFTS:
        bit = (hashes >> shift).view(np.int64) & (8 * len(bloom) - 1)
        hits = np.flatnonzero(
            bloom.take(bit >> 3) >> (bit.astype(np.uint8) & 7) & 1 != 0
        )
        indices, hashes = indices[hits], hashes[hits]
    return indices


def _extract_seeds(
    texts: DataFrame, seeds: SpacedSeeds, pad_value: int, bloom: Broadcast | None = None
) -> DataFrame:
    """Return each ``seed`` with its word ``position``, ``context`` and its text's word count."""

    def extract_batch_seeds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = split_words(pc.utf8_lower(batch["text"]), SEPARATORS)
        padded, starts = pad_segments(
            words.hashes, words.counts, seeds.window, pad_value
        )
        contexts = sliding_window_view(padded, seeds.margin + seeds.window)
        for mask_offsets in seeds.selections:
            hashes = hash_windows(padded, mask_offsets)
            indices = (
                np.arange(len(hashes))
                if bloom is None
                else _probe_bloom_filter(hashes, bloom.value)
            )
            row_indices = np.searchsorted(starts, indices, "right") - 1
            positions = indices - starts[row_indices]
            word_counts = words.counts[row_indices]
            in_bounds = np.flatnonzero(
                (positions >= 0) & (positions + mask_offsets[-1] < word_counts)
            )
            seed_contexts = contexts[indices[in_bounds] - seeds.margin]
            seed_columns = {
                "seed": hashes[indices[in_bounds]].view(np.int64),
                "position": positions[in_bounds],
                "words": word_counts[in_bounds],
                "context": to_binary_array(
                    seed_contexts.ravel(),
                    np.arange(len(in_bounds) + 1) * seed_contexts.shape[1],
                ),
            }
            row_keys = batch.drop_columns("text").take(row_indices[in_bounds])
            yield pa.record_batch(
                dict(zip(row_keys.column_names, row_keys.columns)) | seed_columns
            )

    seed_fields = StructType.fromDDL(
        "seed long, position long, words long, context binary"
    )
    schema = StructType([*texts.drop("text").schema, *seed_fields])
    return map_texts(
        texts.withColumn("text", valid_utf8_text()),
        extract_batch_seeds,
        schema.toNullable().toDDL(),
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the matched word span of each hit that falls in a window with enough equal words."""
    width = seeds.margin + seeds.window
    window_offsets = np.arange(width) - np.arange(seeds.margin + 1)[:, None]
    window_masks = (window_offsets >= 0) & (window_offsets < seeds.window)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_context, item_context = (
                get_bytes_and_offsets(batch[side])[0].view("u8")
                for side in ("ours", "theirs")
            )
            is_equal = (doc_context == item_context).reshape(-1, width)
            min_matches = np.minimum(
                batch["item_words"].to_numpy(), seeds.window - seeds.substitutions
            )
            valid_windows = (
                is_equal.astype(np.int16) @ window_masks.T >= min_matches[:, None]
            )
            matched = is_equal & (valid_windows @ window_masks)
            context_start = batch["position"].to_numpy() - seeds.margin
            spans = (
                batch.select([*ROW_KEY_COLUMNS, "item_id"])
                .append_column("start", pa.array(context_start + matched.argmax(1)))
                .append_column(
                    "end", pa.array(context_start + width - matched[:, ::-1].argmax(1))
                )
            )
            yield spans.filter(valid_windows.any(1))

    schema = "doc_id long, text_hash long, item_id long, start long, end long"
    return hits.mapInArrow(verify, schema)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each document span that overlaps an item in ``benchmark`` (``item_id``, ``text``).

    Each row has ``doc_id``, ``text_hash``, ``item_id`` and the word range from ``start`` to ``end``
    (exclusive). By default, 11 of 13 words must match. Shorter items must match in full. Items
    shorter than every mask (under 8 words) are indistinguishable from ordinary prose and never
    match, nor do null or empty texts.

    Either table may be empty. Ids on both sides may be null or duplicated, and duplicate rows do
    not affect the result. Texts are searched in full, and other columns are ignored.
    """
    items = benchmark.select(col("item_id").cast("long"), "text")
    benchmark_seeds, num_seeds = materialize_with_metric(
        _extract_seeds(items, seeds, BEYOND_ITEM)
        .selectExpr("seed", "item_id", "words AS item_words", "context AS theirs")
        .distinct(),
        "benchmark_seeds",
        count("*"),
    )
    doc_seeds = _extract_seeds(
        select_keyed_texts(docs),
        seeds,
        BEYOND_DOCUMENT,
        _build_bloom_filter(benchmark_seeds, num_seeds),
    )
    candidates = materialize(
        doc_seeds.selectExpr(*ROW_KEY_COLUMNS, "seed", "position", "context AS ours"),
        "seeds",
    )
    hits = skew_aware_left_join(
        candidates, benchmark_seeds, "seed", [*ROW_KEY_COLUMNS, "position"]
    ).filter("theirs IS NOT NULL")

    span_window = Window.partitionBy(*ROW_KEY_COLUMNS, "item_id").orderBy(
        "start", "end"
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _verify_hits(hits, seeds)
        .distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("stretch", count_if("after_gap").over(span_window))
        .groupBy(*ROW_KEY_COLUMNS, "item_id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matched item count for each input row.

    ``longest_overlap`` is measured in words. See :func:`find_overlaps` for the matching rules.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy(struct(*ROW_KEY_COLUMNS).alias("row"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max(col("end") - col("start")).alias("longest_overlap"),
        )
    )
    row_keys = select_keyed_texts(docs).select(struct(*ROW_KEY_COLUMNS).alias("row"))
    return row_keys.join(overlap_stats, "row", "left").select(
        "row.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *(zeroifnull(name).alias(name) for name in ("n_items", "longest_overlap")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap the benchmark, preserving all columns."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, seeds))
