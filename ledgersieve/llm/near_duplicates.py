"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Two documents match if the Jaccard similarity of their shingle sets meets a threshold, and duplicate
groups are the connected components of the matches. Each set gets ``m`` half keys of a few
minhashes, and every pair of half keys forms the key of one LSH table. As a result, 190 tables of 8
minhashes need 80 minhashes instead of 1,520. Sets that share a bucket are candidates, and every
match is verified against the full sets.

Buckets are never capped or expanded into all their pairs:

1. Identical sets are deduplicated into one node, regardless of the number of copies.
2. Each bucket member is compared with a single pivot. This connects nearly all duplicates, at a
   cost linear in the bucket size.
3. Nodes that share a pivot in any table form a candidate group. A group that still spans several
   components is split into block pairs (tiles) of bounded size. Within each, a similarity bound
   prunes cross-component pairs with no false negatives, and the few remaining pairs are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgersieve.llm import shingles
from ledgersieve.llm.batches import (
    map_texts,
    get_bytes_and_offsets,
    run_starts,
    text_or_empty,
)
from ledgersieve.llm.selection import (
    BitmapFilter,
    select_keyed_texts,
    exclude_documents,
)
from ledgersieve.operators.components import connected_components
from ledgersieve.operators.skew import skew_aware_left_join, with_key_aggregates
from ledgersieve.storage import materialize, materialize_with_metric

PAIR_SCHEMA = "a long, b long"
COMPARISON_BATCH_WORDS = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and LSH search settings.

    Attributes:
        shingle_words: Words per shingle. Words are split on ASCII whitespace and ASCII-lowercased.
        threshold: Minimum Jaccard similarity, compared exactly as a decimal fraction.
        half_rows: Minhashes per half key; a table key has twice as many.
        miss_chance: Maximum probability that two sets exactly at the threshold share no bucket.
            Determines the number of half keys. The probability drops steeply for more similar sets.
        tile_members: Approximate number of candidate group members in each block of a block pair.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    half_rows: int = 4
    miss_chance: float = 1e-5
    tile_members: int = 256

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.half_rows, self.tile_members)
        if (
            min(sizes) < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                f"Sizes must be positive and shares between 0 and 1: {self}"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def halves(self) -> int:
        return shingles.required_half_key_count(
            self.threshold, self.half_rows, self.miss_chance
        )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    num_half_keys = similarity.halves

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_sets = shingles.shingle_sets(batch["text"], similarity.shingle_words)
        keys = shingles.half_keys(shingle_sets, num_half_keys, similarity.half_rows)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": list(map(len, shingle_sets)),
                "set_id": shingles.hash_sets(shingle_sets),
                "halves": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * num_half_keys, keys.ravel()
                ),
            }
        )

    schema = "doc_id long, text_hash long, n_shingles long, set_id binary, halves array<long>"
    return materialize(
        map_texts(select_keyed_texts(docs), sketch_batch, schema), "sketches"
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` id per distinct shingle set, with its minimum ``doc_id``."""
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_id", "halves")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    # The generated ids are nondeterministic, so materialize them before use.
    return materialize(
        distinct_sets.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``bucket`` in every table where it could collide with another node.

    A half key unique to one node cannot be part of a shared table key. Dropping these leaves most
    nodes with no bucket entries at all.
    """
    singleton_keys = (
        nodes.select("node", explode("halves").alias("half"))
        .groupBy("half")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(collect_list("half").alias("lonely"))
    )
    shared_keys = coalesce(array_except("halves", "lonely"), "halves").alias("halves")
    candidates = (
        nodes.join(singleton_keys, "node", "left")
        .select("node", shared_keys)
        .filter("size(halves) > 1")
    )
    following_keys = F.slice("halves", col("pos") + 2, F.size("halves"))
    return (
        materialize(candidates, "shared_halves")
        .select("node", "halves", posexplode("halves"))
        .select("node", "col", explode(following_keys).alias("other"))
        .select("node", xxhash64("col", "other").alias("bucket"))
    )


def _build_candidate_groups(bucket_entries: DataFrame) -> DataFrame:
    """Return distinct ``(node, pivot)`` pairs, where a pivot is the minimum node of a bucket."""
    pivots = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    pairs = skew_aware_left_join(
        bucket_entries, materialize(pivots, "pivots"), "bucket", ["node"]
    ).filter("node != pivot")
    return materialize(pairs.select("node", "pivot").distinct(), "circles")


def _compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Re-read the documents to compute ``shingles`` and ``parity`` bits for the candidate nodes."""

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_sets = shingles.shingle_sets(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "set_id": shingles.hash_sets(shingle_sets),
                "n_shingles": list(map(len, shingle_sets)),
                "parity": list(map(shingles.parity_bits, shingle_sets)),
                "shingles": [shingle_set.tobytes() for shingle_set in shingle_sets],
            }
        )

    candidates = materialize(
        candidates.select("node", "set_id", "doc_id"), "candidates"
    )
    texts = (
        BitmapFilter(candidates.select("doc_id")).passed(docs).select(text_or_empty())
    )
    schema = "set_id binary, n_shingles long, parity binary, shingles binary"
    shingle_sets = map_texts(texts, shingle_batch, schema).dropDuplicates(["set_id"])
    return materialize(
        shingle_sets.join(candidates, "set_id").drop("set_id", "doc_id"), "shingle_sets"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the node pairs ``(a, b)`` whose full shingle sets meet the similarity threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = get_bytes_and_offsets(batch["both"])
            pair_shingles = np.split(data.view(np.uint64), offsets[1:-1] // 8)
            total_size = np.diff(offsets) // 8
            union_size = np.array(
                [
                    len(run_starts(np.sort(pair, kind="stable")))
                    for pair in pair_shingles
                ]
            )
            is_match = shingles.meets_similarity_threshold(
                total_size, 2 * union_size - total_size, threshold
            )
            yield batch.select(["a", "b"]).filter(is_match)

    enriched = pairs
    for side in "ab":
        side_sets = shingle_sets.select(
            col("node").alias(side), col("shingles").alias(f"of_{side}")
        )
        enriched = skew_aware_left_join(
            enriched, side_sets, side, ["a", "b"], weighed_on=pairs
        )
    combined = enriched.select("a", "b", concat("of_a", "of_b").alias("both"))
    return combined.mapInArrow(verify_batches, PAIR_SCHEMA)


def _build_block_pairs(
    candidate_groups: DataFrame,
    labels: DataFrame,
    shingle_sets: DataFrame,
    block_size: int,
) -> DataFrame:
    """Build block pairs that cover every cross-component pair within each candidate group.

    In a large group, the largest component's blocks come last and are not paired with each other.
    """
    preceding_rows = (
        Window.partitionBy("node")
        .orderBy("pivot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    members = materialize(
        candidate_groups.join(labels, "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .withColumn("lesser_pivots", collect_list("pivot").over(preceding_rows)),
        "members",
    )
    multi_component_groups = (
        members.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(
            F.sum("count").alias("all"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .filter("all > largest.count")
    )
    minor_blocks = ceil((col("all") - col("largest.count")) / block_size)
    major_blocks = when(
        col("all") > block_size, ceil(col("largest.count") / block_size)
    ).otherwise(0)
    in_major = (major_blocks > 0) & (col("component") == col("largest.component"))
    node_hash = xxhash64("node")
    block = when(in_major, minor_blocks + pmod(node_hash, major_blocks)).otherwise(
        pmod(node_hash, minor_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(in_major, minor_blocks).otherwise(minor_blocks + major_blocks) - 1
    )
    member = struct(
        "block", "node", "component", "n_shingles", "lesser_pivots", "parity"
    )
    return (
        skew_aware_left_join(members, multi_component_groups, "pivot", ["node"])
        .filter("all IS NOT NULL")
        .join(shingle_sets.drop("shingles"), "node")
        .withColumn("block", block)
        .withColumn("partner", explode(paired_blocks))
        .groupBy(
            "pivot",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
        .agg(collect_list(member).alias("members"))
    )


def _to_bitsets(lists: pa.ListArray) -> np.ndarray:
    """Encode each list as a bitset, with one bit per distinct value across all lists."""
    values, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    bits = np.zeros((len(lists), len(values) // 64 + 1), np.int64)
    np.bitwise_or.at(bits, (row_indices, codes >> 6), 1 << (codes & 63))
    return bits


def _filter_block_pair(
    members: pa.StructArray, low: int, high: int, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield the cross-component pairs that pass the parity-bit filter.

    A pair that shares several candidate groups is emitted only for the one with the smallest pivot.
    """
    *numeric_columns, lesser_pivots, parities = members.flatten()
    block, node, component, size = (column.to_numpy() for column in numeric_columns)
    pivot_bitsets = _to_bitsets(lesser_pivots)
    bits = shingles.fold_parities(parities.to_pylist())
    all_left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    batch_size = max(COMPARISON_BATCH_WORDS // bits.size, 1)
    for left in np.split(
        all_left[:, None], range(batch_size, len(all_left), batch_size)
    ):
        min_distance = np.bitwise_count(bits[left] ^ bits[right]).sum(2, dtype=np.int64)
        min_distance = np.maximum(min_distance, abs(size[left] - size[right]))
        is_candidate = shingles.meets_similarity_threshold(
            size[left] + size[right], min_distance, threshold
        )
        is_candidate &= (component[left] != component[right]) & (
            (low < high) | (left < right)
        )
        rows, columns = np.nonzero(is_candidate)
        a, b = left[rows, 0], right[columns]
        is_first_shared_pivot = ~(pivot_bitsets[a] & pivot_bitsets[b]).any(1)
        yield node[np.stack([a, b])[:, is_first_shared_pivot]]


def _find_candidate_pairs(block_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_id_pairs = batch.select(["low", "high"]).to_pylist()
            for members, block_ids in zip(batch["members"], block_id_pairs):
                for a, b in _filter_block_pair(
                    members.values, threshold=threshold, **block_ids
                ):
                    if len(a):
                        yield pa.record_batch({"a": a, "b": b})

    return block_pairs.mapInArrow(generate_pairs, PAIR_SCHEMA)


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one match."""
    threshold = similarity.fraction
    candidate_groups = _build_candidate_groups(_assign_lsh_buckets(nodes))
    candidate_nodes = candidate_groups.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    shingle_sets = _compute_shingle_sets(
        docs, nodes.join(candidate_nodes, "node", "left_semi"), similarity
    )
    labels = connected_components(
        _verify_pairs(candidate_groups.toDF("a", "b"), shingle_sets, threshold)
    )

    block_pairs = _build_block_pairs(
        candidate_groups, labels, shingle_sets, similarity.tile_members
    )
    pairs, num_pairs = materialize_with_metric(
        _find_candidate_pairs(block_pairs, threshold), "pairs", count("*")
    )
    if not num_pairs:
        return labels
    edges = _verify_pairs(pairs, shingle_sets, threshold).union(
        labels.select("node", "component")
    )
    return connected_components(edges)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketches = _compute_sketches(docs, similarity)
    nodes = _build_nodes(sketches)
    duplicate_nodes = (
        nodes.join(_find_components(docs, nodes, similarity), "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .select("set_id", "doc_id", coalesce("component", "node").alias("component"))
    )
    aggregates = {"least_id": F.min("doc_id")}
    labeled = with_key_aggregates(
        materialize(duplicate_nodes, "groups"), "component", aggregates, ["set_id"]
    )
    return (
        skew_aware_left_join(
            sketches.drop("halves"),
            labeled.select("set_id", "least_id"),
            "set_id",
            ["doc_id"],
        )
        .withColumn("component_id", coalesce("least_id", "doc_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the minimum id in the row's duplicate group, and rows with that id are kept.
    A text shorter than a shingle has one shingle. A text that is null or has no words has no
    shingles and never matches. Matching uses only the text, so all rows in a group that share its
    minimum id are kept, and a null id is kept only if the group has no non-null id. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, with all their columns."""
    return exclude_documents(
        docs, _assign_duplicate_groups(docs, similarity).filter("NOT kept")
    )
