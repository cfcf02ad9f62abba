"""Test sum-of-squares packing against its definition and check that all token IDs round-trip."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from ledgersieve.llm import packing, queries
from ledgersieve.llm.corpus import PACKING_TOKENIZER
from ledgersieve.llm.tokenization import tokenizer_path
from tests.llm.test_token_counts import library
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text
from tests.support import group_rows, read_rows, collect_tuples


def test_each_placement_minimises_sum_of_squares():
    capacity, rng = 12, random.Random(0)
    packer = packing.SumOfSquaresPacker(capacity)
    fill_levels = Counter()

    def compute_cost(window: object, length: int) -> int:
        counts = Counter((fill_levels + Counter({window: length})).values())
        return sum(count**2 for level, count in counts.items() if level < capacity)

    for length in rng.choices(range(2, capacity + 1), k=300):
        candidates = [
            "new",
            *(key for key, level in fill_levels.items() if level + length <= capacity),
        ]
        window, offset = packer.place(length)
        assert offset == fill_levels[window] <= capacity - length
        assert compute_cost(window, length) == min(
            compute_cost(w, length) for w in candidates
        )
        fill_levels[window] += length
    with pytest.raises(ValueError, match="fits no window"):
        packer.place(capacity + 1)


def test_windows_contain_each_token_exactly_once_for_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [" the" * 63, " the" * 64, *(generate_text(n, n) for n in range(40))]
        ),
    ]
    tokenizer = tokenizer_path(PACKING_TOKENIZER)
    packed_df = packing.pack_documents(
        documents(spark, rows), tokenizer, end_id=7, capacity=64
    )
    actual = Counter()
    for window in packing.assemble_windows(packed_df, pad_id=9, capacity=64).collect():
        ids = np.frombuffer(window.token_ids, "<u4").tolist()
        assert ids[window.n_tokens :] == [9] * (64 - window.n_tokens) and len(ids) == 64
        for offset, length, doc_id, start in window.pieces:
            actual[doc_id, start, *ids[offset : offset + length]] += 1
    encoded = [
        (doc_id, [*library(PACKING_TOKENIZER)(text or ""), 7]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, n, *ids[n : n + 64])
        for doc_id, ids in encoded
        for n in range(0, len(ids), 64)
    ]
    assert actual == Counter(expected)


def test_assignment_is_independent_of_partitioning_and_lanes_use_disjoint_windows(
    spark,
):
    pieces_df = spark.range(3000).selectExpr(
        "id", "pmod(hash(id), 50) + 1 AS length", "0 AS offset"
    )
    single_partition_df, multi_partition_df = (
        packing.assign_windows(pieces_df.repartition(n), 7, 50) for n in (1, 5)
    )
    assert collect_tuples(single_partition_df) == collect_tuples(multi_partition_df)
    fill_levels = [
        total
        for _, total in collect_tuples(
            single_partition_df.groupBy("sequence_id").sum("length")
        )
    ]
    assert max(fill_levels) == 50 and sum(fill_levels) > 0.93 * 50 * len(fill_levels)


def test_empty_input_returns_no_pieces(spark):
    packed_df = packing.pack_documents(
        documents(spark, []), tokenizer_path(PACKING_TOKENIZER), 0
    )
    assert packed_df.count() == 0


def test_query_packs_entire_corpus_with_low_padding_overhead(spark, warehouse):
    encode = library(PACKING_TOKENIZER)
    ids_by_doc = {
        row["doc_id"]: [*encode(row["text"]), 0]
        for row in read_rows(warehouse, "documents")
    }
    pieces = queries.packed_pieces(spark, warehouse).orderBy("offset").collect()
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[piece.doc_id]),
        )
    windows = group_rows(pieces, lambda piece: piece.sequence_id)
    for window_pieces in windows.values():
        *offsets, fill_level = accumulate(
            (part.length for part in window_pieces), initial=0
        )
        assert [part.offset for part in window_pieces] == offsets and fill_level <= 1024
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.97 * 1024 * len(windows)
    )
