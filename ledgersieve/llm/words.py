"""Vectorised word splitting and 64-bit hashing for batches of texts.

The hashes are non-cryptographic: they resist accidental collisions, but not adversarial ones.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersieve.llm.batches import (
    sizes_to_offsets,
    segment_positions,
    get_bytes_and_offsets,
)

WHITE_SPACE = " \t\n\v\f\r"
SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_multipliers(count: int) -> np.ndarray:
    """Return a deterministic sequence of pseudorandom odd multipliers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine integer columns into one hash per row."""
    hashes = GOLDEN_RATIO_64
    for values in columns:
        hashes = mix(hashes + values.astype(np.uint64, copy=False))
    return hashes


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at the given ``offsets`` within each complete sliding window."""
    num_windows = max(len(hashes) - max(offsets), 0)
    weights = hash_multipliers(max(offsets) + 1)
    total = np.zeros(num_windows, np.uint64)
    for offset in offsets:
        total += hashes[offset : offset + num_windows] * weights[offset]
    return mix(total)


def pad_segments(
    values: np.ndarray, sizes: np.ndarray, pad_width: int, fill_value: int
) -> tuple:
    """Pad around each segment of ``values``; return the padded array and segment start offsets."""
    shifts = pad_width * np.arange(1, len(sizes) + 1)
    padded = np.full(
        len(values) + pad_width * (len(sizes) + 1), fill_value, values.dtype
    )
    padded[np.arange(len(values)) + np.repeat(shifts, sizes)] = values
    return padded, sizes_to_offsets(sizes)[:-1] + shifts


@dataclass(frozen=True)
class Words:
    """Word hashes and byte lengths; the words of text ``i`` start at ``bounds[i]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def _hash_spans(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte chunks; most words fit in the first chunk."""
    chunks = np.ndarray(len(content), "<u8", content + bytes(8), strides=1)
    hashes = mix(chunks[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, extra_chunks)
    offsets = (segment_positions(extra_chunks) + 1) << 3
    tail = chunks[starts[span_ids] + offsets] & LOW_BYTE_MASKS.take(
        lengths[span_ids] - offsets, mode="clip"
    )
    tail += offsets.astype(np.uint64) * GOLDEN_RATIO_64
    hashes[long_spans] += np.add.reduceat(
        mix(tail), sizes_to_offsets(extra_chunks)[:-1]
    )
    return mix(hashes)


def split_words(texts: pa.Array, separators: str = WHITE_SPACE) -> Words:
    """Split texts on ASCII ``separators``, lowercase A-Z and hash each word."""
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    joined, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts, empty, space)
    )
    content = joined.tobytes().translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(content, np.uint8) != SPACE, prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - starts
    return Words(
        _hash_spans(content, starts, lengths), lengths, np.searchsorted(starts, offsets)
    )
