"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgersieve.llm import queries, shingles
from ledgersieve.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    words_of,
)
from tests.support import read_rows, collect_tuples


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_groups(
    texts: dict[int, str], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(sorted(texts, key=lambda doc_id: len(sets[doc_id])), 2):
        if (
            sets[a]
            and len(sets[a]) * threshold.denominator
            >= len(sets[b]) * threshold.numerator
        ):
            overlap = len(sets[a] & sets[b])
            if overlap and overlap >= threshold * (
                len(sets[a]) + len(sets[b]) - overlap
            ):
                groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return sorted((k, len(sets[k]), min(groups[k]), k == min(groups[k])) for k in texts)


def test_groups_match_brute_force_near_similarity_threshold(spark, as_if_large):
    rng = random.Random(0)
    base_text = generate_text(1, 100)
    chain_text = generate_text(2, 200)
    texts = [
        replace_words(base_text, rng.sample(range(100), rng.randint(2, 4)), n)
        for n in range(150)
    ]
    texts += [replace_words(text, [0], "twin") for text in texts[:40]]
    texts += [replace_words(chain_text, range(0, 10 * step, 5)) for step in range(20)]
    texts += [f"{generate_text(3, 80)} {generate_text(10 + n, 12)}" for n in range(30)]
    texts += [f"{generate_text(4, 50)} {n % 30}" for n in range(90)]
    rng.shuffle(texts)
    config = SimilarityConfig(shingle_words=3, threshold=0.8, tile_members=8)
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)), config)
    assert collect_tuples(groups_df) == brute_force_groups(
        dict(enumerate(texts)), 3, Fraction(4, 5)
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    def make_text(prefix: str, shingle_count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(shingle_count + 4))

    pairs = [
        make_text("a", 80),
        make_text("a", 100),
        make_text("b", 79),
        make_text("b", 100),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*pairs, "ONE\n", f"{LONG_TEXT} more", "A row without an id"]),
    ]
    long_shingle_count = len(get_shingles(LONG_TEXT, 5))
    assert collect_tuples(near_duplicate_groups(documents(spark, rows))) == [
        *[(-9, 1, -9, True)] * 2,
        *[(-8, 1, -8, True)] * 2,
        (-7, long_shingle_count, -7, True),
        (-6, 1, -6, True),
        (-5, 3, -5, True),
        (-4, 1, -4, True),
        *[(doc_id, 0, doc_id, True) for doc_id in (-3, -2, -1)],
        (0, 80, 0, True),
        (1, 100, 0, False),
        (2, 79, 2, True),
        (3, 100, 3, True),
        (4, 1, -4, False),
        (5, long_shingle_count + 1, -7, False),
        (6, 1, 6, True),
        (None, 0, None, True),
        (None, 1, 6, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_half_key_collision_rate_matches_theory():
    word_ranges = (range(90), range(10, 100))
    texts = [
        " ".join(f"{pair}w{n}" for n in word_range)
        for pair in range(999)
        for word_range in word_ranges
    ]
    keys = shingles.half_keys(
        shingles.shingle_sets(pa.array(texts), 1), SimilarityConfig().halves, 4
    )
    collisions = (keys[::2] == keys[1::2]).sum(1)
    assert collisions.mean() == pytest.approx(keys.shape[1] * 0.8**4, rel=0.03)
    assert collisions.var() == pytest.approx(
        keys.shape[1] * 0.8**4 * (1 - 0.8**4), rel=0.2
    )
    assert collisions.min() >= 2


def test_parity_hamming_distance_is_lower_bound_on_symmetric_difference():
    sets = shingles.shingle_sets(
        pa.array([generate_text(7, size) for size in range(1, 400, 9)]), 3
    )
    for a, b in combinations(sets, 2):
        parity_a, parity_b = shingles.fold_parities(
            [shingles.parity_bits(a), shingles.parity_bits(b)]
        )
        assert np.bitwise_count(parity_a ^ parity_b).sum() <= len(np.setxor1d(a, b))


def test_query_matches_brute_force_on_corpus(spark, warehouse):
    texts = {row["doc_id"]: row["text"] for row in read_rows(warehouse, "documents")}
    groups_df = queries.near_duplicates(spark, warehouse)
    assert collect_tuples(groups_df) == brute_force_groups(texts, 3, Fraction(85, 100))
