"""Pack tokenized documents into training windows using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) is online. It tracks the number of open windows at each fill
level and places each chunk so as to minimize the sum of the squares of those counts. This keeps
gaps of all sizes available, so most later chunks can fill a window exactly.

Chunks are hash-partitioned into lanes, which are packed independently. Each lane is processed
longest chunk first, because gaps opened near its end would stay empty and placements are never
revised. The result is independent of input partitioning and task retries.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ledgersieve.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    doc_id,
    map_texts,
    segment_positions,
    valid_utf8_text,
)
from ledgersieve.llm.tokenization import (
    TOKENIZER_SLICE_BYTES,
    load_vocabulary,
    shared_encoder,
)
from ledgersieve.operators.skew import get_shuffle_partitions
from ledgersieve.storage import materialize
from ledgersieve.workers import ship_package

WINDOW_TOKENS = 1024
# Each lane ends with some partially filled windows, so larger lanes waste less space.
DOCUMENTS_PER_LANE = 16_384
ID_TYPE = np.dtype("<u4")


class SumOfSquaresPacker:
    """Online bin packer that tracks one lane's open windows by fill level."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._opened = 0
        self._windows: dict[int, list[int]] = defaultdict(list)
        # Change in the sum of squares when a window is removed from or added to a fill level. Empty
        # and full windows do not count, and removal from a level with no windows has infinite cost.
        self._leaving = np.array([0] + [np.inf] * capacity)
        self._arriving = np.array([1.0] * capacity + [0])

    def _recount(self, level: int) -> None:
        count = len(self._windows[level])
        self._leaving[level] = 1 - 2 * count if count else np.inf
        self._arriving[level] = 1 + 2 * count

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk and return its window and offset. Ties go to the fullest window."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no window of {self._capacity}."
            )
        max_level = self._capacity - length
        costs = self._leaving[: max_level + 1] + self._arriving[length:]
        level = max_level - int(costs[::-1].argmin())
        if level:
            window = self._windows[level].pop()
            self._recount(level)
        else:
            window = self._opened
            self._opened += 1
        if level < max_level:
            self._windows[level + length].append(window)
            self._recount(level + length)
        return window, level


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str | Path, end_id: int, capacity: int = WINDOW_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``token_ids`` (little-endian uint32). A null or empty text yields only the end
    id. Rows are chunked independently, even if their ids are null or duplicated. Other columns are
    ignored, and empty input returns no chunks.
    """
    vocabulary = load_vocabulary(tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, counts = shared_encoder(vocabulary).encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id)
        doc_lengths = counts + 1
        num_chunks = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), num_chunks)
        starts = segment_positions(num_chunks) * capacity
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "token_ids": to_binary_array(
                    ids.astype(ID_TYPE, copy=False), sizes_to_offsets(lengths)
                ),
            }
        )

    schema = "doc_id long, start long, length long, doc_tokens long, token_ids binary"
    return map_texts(
        docs.select(doc_id(), valid_utf8_text()),
        chunk_batch,
        schema,
        TOKENIZER_SLICE_BYTES,
    )


def compute_lane_count(
    docs: DataFrame, documents_per_lane: int = DOCUMENTS_PER_LANE
) -> int:
    return max(math.ceil(docs.count() / documents_per_lane), 1)


def assign_windows(
    chunks: DataFrame, num_lanes: int, capacity: int = WINDOW_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, overwriting them if present.

    Chunks in a window are contiguous from offset 0. Each task streams its lanes and keeps only the
    open windows in memory. Packing uses only the lengths; the assignments are then joined back to
    the materialized chunks.
    """
    spark = chunks.sparkSession
    ship_package(spark)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane = None
        packer = SumOfSquaresPacker(capacity)
        for batch in batches:
            sequence_ids, offsets = [], []
            for lane, length in zip(
                batch["lane"].to_pylist(), batch["length"].to_pylist()
            ):
                if lane != current_lane:
                    current_lane = lane
                    packer = SumOfSquaresPacker(capacity)
                window, offset = packer.place(length)
                sequence_ids.append(window * num_lanes + lane)
                offsets.append(offset)
            yield pa.record_batch(
                {
                    "number": batch["number"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    chunk_structs = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("piece")
    )
    key_columns = {
        "arrival": xxhash64("piece"),
        "number": monotonically_increasing_id(),
    }
    keyed_chunks = materialize(chunk_structs.withColumns(key_columns), "pieces")
    num_partitions = min(num_lanes, get_shuffle_partitions(spark))
    assignments = (
        keyed_chunks.select(
            "number",
            "arrival",
            "piece.length",
            pmod("arrival", num_lanes).alias("lane"),
        )
        .repartitionById(num_partitions, pmod("lane", num_partitions).cast("int"))
        .sortWithinPartitions("lane", desc("length"), "arrival", "number")
        .mapInArrow(pack_partition, "number long, sequence_id long, offset long")
    )
    return keyed_chunks.join(assignments, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame, tokenizer: str | Path, end_id: int, capacity: int = WINDOW_TOKENS
) -> DataFrame:
    """Chunk documents with :func:`tokenize_and_chunk` and pack them with :func:`assign_windows`."""
    chunks = tokenize_and_chunk(docs, tokenizer, end_id, capacity)
    return assign_windows(chunks, compute_lane_count(docs), capacity)


def assemble_windows(
    packed: DataFrame, pad_id: int, capacity: int = WINDOW_TOKENS
) -> DataFrame:
    """Return one row per window, with its ``pieces`` and ``token_ids`` padded to ``capacity``."""
    chunk_metadata = struct("offset", "length", "doc_id", "start")
    windows = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(
            collect_list(struct(chunk_metadata.alias("piece"), "token_ids"))
        ).alias("parts"),
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = call_function("rpad", token_ids, lit(capacity * ID_TYPE.itemsize), padding)
    return windows.select(
        "sequence_id",
        "n_tokens",
        col("parts.piece").alias("pieces"),
        padded.alias("token_ids"),
    )
