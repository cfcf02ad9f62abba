"""Tests for the helpers shared by all text operators."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve.llm.selection import (
    BitmapFilter,
    select_keyed_texts,
    exclude_documents,
)
from ledgersieve.llm.words import split_words
from tests.llm.texts import documents, words_of
from tests.support import create_df, collect_tuples

PARTS = st.sampled_from([*"aAé\x00 \n\x0b\x1c\u00a0", "aaaaaaaa", "bbbbbbbb"])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(PARTS, max_size=12).map("".join), min_size=2, max_size=8))
def test_hashes_match_if_and_only_if_words_match(texts):
    actual = split_words(pa.array(texts)[1:])
    expected = [words_of(text) for text in texts[1:]]
    assert actual.counts.tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = actual.hashes.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@pytest.mark.parametrize("words", [1, 1024])
def test_bitmap_filter_splits_rows_without_false_negatives(spark, words):
    filter_keys = [(None,), *((key,) for key in range(0, 200, 10))]
    df = create_df(spark, "doc_id int", [(None,), *((key,) for key in range(200))])
    bitmap_filter = BitmapFilter(create_df(spark, "doc_id long", filter_keys), words)
    passed = set(collect_tuples(bitmap_filter.passed(df)))
    rejected = set(collect_tuples(bitmap_filter.stopped(df)))
    assert (
        passed >= set(filter_keys)
        and not passed & rejected
        and len(passed | rejected) == 201
    )
    assert (len(passed) == len(filter_keys)) == (words == 1024)


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_excludes_documents_by_id_and_text_at_any_broadcast_threshold(
    spark, as_if_large, broadcast_rows
):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (None, "a"), (None, "b"), (2, None)]
    )
    remaining_df = exclude_documents(
        docs_df, select_keyed_texts(docs_df).filter("text != 'b'"), broadcast_rows
    )
    assert remaining_df.columns == docs_df.columns
    assert collect_tuples(remaining_df, "doc_id", "text") == [(1, "b"), (None, "b")]
