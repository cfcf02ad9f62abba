"""Word shingle sets, and the MinHash and parity sketches used to find and compare similar sets."""

from __future__ import annotations

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash

from ledgersieve.llm.batches import sizes_to_offsets, run_starts
from ledgersieve.llm.words import (
    hash_rows,
    hash_windows,
    hash_multipliers,
    pad_segments,
    split_words,
)

PARITY_BITS_PER_SHINGLE = 4
MAX_PARITY_BITS = 1 << 17


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return sorted, distinct shingle hashes per text; 1 to ``size`` words form a single shingle."""
    words = split_words(texts)
    padded, starts = pad_segments(words.hashes, words.counts, size - 1, 0)
    hashes = hash_windows(padded, range(size))
    ends = starts + np.maximum(words.counts - size + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def hash_sets(sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit digest of each set. Equal sets have equal digests."""
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())


def required_half_key_count(
    threshold: float, rows_per_key: int, false_negative_rate: float
) -> int:
    """Return the fewest half keys for sets at the threshold to match on two, within the error rate."""
    p_match = threshold**rows_per_key
    return next(
        num_keys
        for num_keys in count(2)
        if (1 - p_match) ** (num_keys - 1) * (1 - p_match + num_keys * p_match)
        <= false_negative_rate
    )


def half_keys(sets: list[np.ndarray], num_keys: int, rows_per_key: int) -> np.ndarray:
    """Return ``num_keys`` hashes of ``rows_per_key`` MinHashes per set, or zeros for an empty set."""
    sizes = np.array(list(map(len, sets)))
    non_empty = np.flatnonzero(sizes)
    values = np.concatenate(sets).astype(np.uint32)
    starts = sizes_to_offsets(sizes)[non_empty]
    keys = np.zeros((len(sets), num_keys), np.uint64)
    permuted = np.empty_like(values)
    multipliers = (
        hash_multipliers(num_keys * rows_per_key)
        .astype(np.uint32)
        .reshape(num_keys, rows_per_key)
    )
    for key_index, row in enumerate(multipliers):
        minhashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, permuted), starts)
            for multiplier in row
        ]
        keys[non_empty, key_index] = hash_rows(
            [np.full(len(non_empty), key_index), *minhashes]
        )
    return keys.view(np.int64)


def parity_bits(shingles: np.ndarray) -> bytes:
    """Build a power-of-two-sized bitmap where each bit is the parity of a bucket's shingle count.

    Hamming distance is a lower bound on the size of the symmetric difference, even after folding.
    """
    target_bits = 1 << (PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length()
    num_bits = min(max(target_bits, 64), MAX_PARITY_BITS)
    bucket_counts = np.bincount(
        shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(bucket_counts.astype(np.uint8) & 1).tobytes()


def fold_parities(parities: list[bytes]) -> np.ndarray:
    """XOR-fold parity bitmaps to the shortest length, returning one row of 64-bit words for each."""
    num_words = min(map(len, parities)) // 8
    unfolded = (
        np.frombuffer(parity, np.uint64).reshape(-1, num_words) for parity in parities
    )
    return np.array([np.bitwise_xor.reduce(rows) for rows in unfolded])


def meets_similarity_threshold(
    total_size: np.ndarray, diff_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check the Jaccard threshold from two sets' summed sizes and symmetric difference size."""
    return (total_size - diff_size) * threshold.denominator >= (
        total_size + diff_size
    ) * threshold.numerator
