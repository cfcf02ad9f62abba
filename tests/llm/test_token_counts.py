"""Tests that the whole-token fast path matches the reference tokenizer libraries."""

import json
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgersieve.llm import queries
from ledgersieve.llm.corpus import COUNTING_TOKENIZER, PACKING_TOKENIZER
from ledgersieve.llm.token_counts import count_tokens
from ledgersieve.llm.tokenization import Encoder, load_vocabulary, tokenizer_path
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import read_rows, collect_tuples

UNSPLITTABLE_TOKENIZER = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\x1c\x00\u00a0\u0085\u2003\u3000▁'.;!1aéß字😀",
    " " * 17,
    "'s",
    "'ll",
    " the",
]
SPECIAL_TOKENS = ["<s>", "</s>", "<unk>", "<0x0A>", "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS + SPECIAL_TOKENS) | st.text(max_size=3),
    max_size=20,
).map("".join)


@cache
def library(name: str):
    path = str(tokenizer_path(name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def forgetful_encoder(name: str) -> Encoder:
    return Encoder(load_vocabulary(tokenizer_path(name)), remembered_bytes=500)


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, UNSPLITTABLE_TOKENIZER]
)
@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(name, texts):
    ids, counts = forgetful_encoder(name).encode(pa.array(texts))
    actual = [
        doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
    ]
    assert actual == list(map(library(name), texts))


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_whole_tokens_are_counted_without_merging(name):
    vocabulary = load_vocabulary(tokenizer_path(name))
    assert len(json.loads(vocabulary.whole_tokens)) > 10_000
    encoder = Encoder(vocabulary)
    encoder.count(pa.array(["the house of zzqxj and the zzqxj"]))
    assert encoder._merged.to_pylist() == [b" zzqxj"]


def test_edge_case_rows_are_counted_without_truncation(spark):
    path = tokenizer_path(COUNTING_TOKENIZER)
    encode = library(COUNTING_TOKENIZER)
    filled_rows = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in filled_rows
    ]
    assert Counter(
        collect_tuples(count_tokens(documents(spark, EDGE_CASE_ROWS), path))
    ) == Counter(expected)
    assert count_tokens(documents(spark, []), path).count() == 0
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text")
    assert collect_tuples(count_tokens(invalid_utf8_df, path)) == [
        (1, 2, len(encode("a\ufffd")))
    ]


def test_query_matches_reference_tokenizer_on_corpus(spark, warehouse):
    encode = library(COUNTING_TOKENIZER)
    expected_counts = {
        row["doc_id"]: len(encode(row["text"]))
        for row in read_rows(warehouse, "documents")
    }
    actual = collect_tuples(
        queries.token_counts(spark, warehouse), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == sorted(
        (doc_id, count, count > 4096) for doc_id, count in expected_counts.items()
    )
