"""Test spaced-seed matching against brute-force alignment of all documents and benchmark items."""

import random
import re
import string
from collections import defaultdict
from itertools import combinations

import pytest

from ledgersieve.llm import queries
from ledgersieve.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
)
from tests.support import create_df, read_rows, collect_tuples

ITEMS = "item_id long, text string"
QUESTION = " ".join(f"word{i}" for i in range(13))


def tokenize(text: str) -> list[str]:
    return re.findall(f"[^ \t-\r{re.escape(string.punctuation)}]+", text.lower())


def find_overlapping_pairs(
    docs: dict[int, str], items: dict[int, str]
) -> set[tuple[int, int]]:
    """Return (doc_id, item_id) pairs with at least 11 matching words in an aligned 13-word window."""
    inverted_index, pairs = defaultdict(list), set()
    for item_id, text in items.items():
        for item_pos, word in enumerate(tokenize(text)):
            inverted_index[word].append((item_id, item_pos))
    for doc_id, text in docs.items():
        diagonals = defaultdict(list)
        for doc_pos, word in enumerate(tokenize(text)):
            for item_id, item_pos in inverted_index.get(word, ()):
                diagonals[item_id, doc_pos - item_pos].append(doc_pos)
        for (item_id, _), matches in diagonals.items():
            if len(matches) > 10 and any(
                b - a < 13 for a, b in zip(matches, matches[10:])
            ):
                pairs.add((doc_id, item_id))
    return pairs


def test_tolerates_any_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs_df = documents(
        spark,
        enumerate(replace_words(QUESTION, positions) for positions in substitutions),
    )
    flagged_df = flag_contamination(docs_df, create_df(spark, ITEMS, [(1, QUESTION)]))
    assert [row[1] for row in collect_tuples(flagged_df)] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_overlaps_match_brute_force_with_skew_and_no_broadcast(spark, as_if_large):
    rng = random.Random(0)
    items = {item_id: generate_text(500 + item_id, 30) for item_id in range(6)}
    texts = {}
    for doc_id in range(150):
        passage = replace_words(
            items[doc_id % 6 * (doc_id % 3 > 0)], rng.sample(range(30), doc_id % 14)
        )
        texts[doc_id] = (
            f"{generate_text(doc_id, doc_id % 20)} {passage} {generate_text(doc_id + 200, doc_id % 7)}"
        )
    overlaps_df = find_overlaps(
        documents(spark, texts.items()), create_df(spark, ITEMS, items.items())
    )
    expected = find_overlapping_pairs(texts, items)
    assert (
        set(collect_tuples(overlaps_df, "doc_id", "item_id")) == expected
        and 50 < len(expected) < 140
    )


def test_overlap_spans_with_short_items_and_edge_case_rows(spark):
    short_item = "Écoute exactly eight words make up this item"
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, short_item),
        (3, None),
        (4, ""),
        (5, "one id"),
    ]
    contaminated_rows = [
        (1, f"a b {QUESTION.upper().replace(' ', ', ')}! c d e {QUESTION}"),
        (2, f"{LONG_TEXT} {QUESTION}"),
        (None, f"so {short_item.lower()}"),
    ]
    clean_rows = [*EDGE_CASE_ROWS, (3, replace_words(short_item, [4]))]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = create_df(spark, ITEMS, items)
    assert collect_tuples(find_overlaps(docs_df, benchmark_df).drop("text_hash")) == [
        (1, 1, 2, 15),
        (1, 1, 18, 31),
        (2, 1, 190_000, 190_013),
        (None, None, 1, 9),
    ]
    assert collect_tuples(drop_contaminated(docs_df, benchmark_df)) == collect_tuples(
        documents(spark, clean_rows)
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, QUESTION), (1, QUESTION), (None, None)]
    flagged_df = flag_contamination(documents(spark, rows), create_df(spark, ITEMS, []))
    assert collect_tuples(flagged_df) == [
        (1, False, 0, 0),
        (1, False, 0, 0),
        (None, False, 0, 0),
    ]
    assert (
        flag_contamination(documents(spark, []), create_df(spark, ITEMS, rows)).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="break every seed"):
        SpacedSeeds(masks=("1111111",))


def test_query_matches_brute_force_on_corpus(spark, warehouse):
    texts = {row["doc_id"]: row["text"] for row in read_rows(warehouse, "documents")}
    items = {row["item_id"]: row["text"] for row in read_rows(warehouse, "benchmark")}
    flagged_df = queries.contaminated_documents(spark, warehouse).filter("contaminated")
    expected = {pair[:1] for pair in find_overlapping_pairs(texts, items)}
    assert expected and set(collect_tuples(flagged_df, "doc_id")) == expected
